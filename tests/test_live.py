"""The live programs on a folder of files, with a timed trigger and files that arrive while they run."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from txflow import live
from txflow.plans.summaries import windowed_tx_summary, windowed_tx_summary_untagged
from txflow.sources.sinks import read_latest_snapshot
from txflow.sources.topics import TOPIC_SCHEMA, read_message_stream, read_messages
from txflow.streaming.runner import await_rest


@pytest.fixture
def topics(spark, sf0001, tmp_path):
    """A folder that holds one half of the messages, and a function that adds the other."""
    rows = read_messages(spark, os.path.join(sf0001, "tx_messages.parquet"))
    folder = str(tmp_path / "topics")
    rows.where("offset % 2 = 0").coalesce(1).write.parquet(folder)
    return folder, lambda: rows.where("offset % 2 = 1 OR offset IS NULL").coalesce(1).write.mode("append").parquet(folder)


def test_summary_follows_new_files(spark, sf0001, topics, tmp_path):
    folder, add_rest = topics
    work = str(tmp_path / "work")
    (query,) = live.start(spark, "summary", "parquet", work, folder, every="1 second")
    try:
        query.processAllAvailable()
        first = read_latest_snapshot(spark, f"{work}/summary").count()
        add_rest()
        query.processAllAvailable()
    finally:
        query.stop()
    columns = ["window_start", "account", "to_json(bucket_counts) AS counts", "total_amount"]
    found = read_latest_snapshot(spark, f"{work}/summary").selectExpr(*columns)
    want = windowed_tx_summary(spark, sf0001).selectExpr(*columns)
    assert 0 < first < found.count() == want.count()
    assert found.exceptAll(want).count() == 0


def test_republish_loop_comes_to_rest(spark, topics, tmp_path):
    folder, add_rest = topics
    work = str(tmp_path / "work")
    queries = live.start(spark, "republish", "parquet", work, folder, every="1 second")
    try:
        for step in (None, add_rest, None):
            if step:
                step()
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    rows = spark.read.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true").parquet(folder)
    untagged = "value IS NOT NULL AND NOT startswith(value, CAST('updatedo' AS BINARY))"
    sources = rows.where(untagged).select("topic", "partition", "offset").distinct().count()
    copies = rows.where("partition < 0 AND startswith(value, CAST('updatedo: ' AS BINARY))")
    assert copies.count() == sources > 0
    assert spark.read.parquet(f"{work}/tagged").count() == rows.where("startswith(value, CAST('updatedo' AS BINARY))").count()


def test_both_programs_share_topics_until_they_rest(spark, sf0001, topics, tmp_path):
    """Every message counts in the summary, and so does the copy of every untagged one."""
    folder, add_rest = topics
    work = str(tmp_path / "work")
    queries = live.start(spark, "both", "parquet", work, folder, every="1 second")
    try:
        await_rest(queries)
        add_rest()
        await_rest(queries)
    finally:
        for query in queries:
            query.stop()
    count = lambda df: df.selectExpr("sum(aggregate(map_values(bucket_counts), 0L, (n, m) -> n + aggregate(map_values(m), 0L, (k, v) -> k + v)))", "sum(total_amount)").first()
    both = count(read_latest_snapshot(spark, f"{work}/summary"))
    assert both == tuple(a + b for a, b in zip(count(windowed_tx_summary(spark, sf0001)), count(windowed_tx_summary_untagged(spark, sf0001))))


def test_a_failing_query_ends_the_wait(spark, topics, tmp_path):
    messages = read_message_stream(spark, topics[0])

    def fail(batch, epoch):
        raise ValueError("made up for the test")

    start = lambda name, write: messages.writeStream.foreachBatch(write).option("checkpointLocation", str(tmp_path / name)).trigger(processingTime="1 second").start()
    queries = [start("good", lambda batch, epoch: None), start("bad", fail)]
    with pytest.raises(StreamingQueryException, match="made up"):
        await_rest(queries)
    assert not any(q.isActive for q in queries)


def test_files_need_a_path(spark, tmp_path):
    with pytest.raises(ValueError):
        live.start(spark, "summary", "parquet", str(tmp_path))
