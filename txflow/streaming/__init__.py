"""Structured Streaming jobs: continuous summaries, ingest and archive of topics,
and the tag-and-republish loop. Each job takes a streaming DataFrame of topic
messages (a broker or a folder of files) and its output and checkpoint folders."""
