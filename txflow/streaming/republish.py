"""Tagging, routing and watching messages on topics.

The republish job prefixes every untagged message with the tag and publishes the
copy, keyless, back to the topic it came from. Copies carry the marker, so the
filter drops them when they are read again and the loop comes to rest after one
round. A second query watches the topics and lists tagged messages; the job
waits on both so that neither fails unseen. Each query keeps its own checkpoint,
so a restart resumes where it stopped; publishing is at least once.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txflow.config import TAG_MARKER, TAG_PREFIX
from txflow.functions.tags import has_marker
from txflow.functions.text import decode_utf8
from txflow.session import ship_by_value
from txflow.sources.topics import MESSAGE_KEY, decode_messages, distinct_messages
from txflow.streaming.runner import with_trigger
from txflow.streaming.seen import first_deliveries

# Rows in a console micro-batch print; large enough to show every row.
CONSOLE_ROWS = 2_147_483_647


def copies_with_places(
    messages: DataFrame, marker: str = TAG_MARKER, prefix: str = TAG_PREFIX, deduplicate: bool = True
) -> DataFrame:
    """:func:`eligible_copies` with the ``partition`` and ``offset`` that each takes on a topic kept as files.

    A broker gives a copy its place. Among files, the copy of a message takes its offset on a mirrored partition (-1 for 0,
    -2 for 1, and so on): no original is there, and a copy published twice is one message delivered twice.
    """
    untagged = messages.select(*MESSAGE_KEY, "value").where(F.col("value").isNotNull() & ~has_marker(F.col("value"), marker, binary=True))
    if deduplicate:
        untagged = first_deliveries(untagged) if untagged.isStreaming else distinct_messages(untagged)
    return untagged.select(
        "topic",
        (F.lit(-1) - F.col("partition")).alias("partition"),
        "offset",
        F.lit(None).cast("binary").alias("key"),
        F.concat(F.lit(prefix.encode("utf-8")), F.col("value")).alias("value"),
    )


def eligible_copies(
    messages: DataFrame, marker: str = TAG_MARKER, prefix: str = TAG_PREFIX, deduplicate: bool = True
) -> DataFrame:
    """Keyless tagged copies of each distinct untagged message, routed to its topic.

    The test runs on the raw bytes; empty and blank values are eligible. Pass
    ``deduplicate=False`` when the input already holds each message once.
    """
    return copies_with_places(messages, marker, prefix, deduplicate).select("topic", "key", "value")


def file_copies(messages: DataFrame, deduplicate: bool = True) -> DataFrame:
    """The copies of :func:`copies_with_places` in the columns of a topic, as they are appended to files."""
    copies = copies_with_places(messages, deduplicate=deduplicate)
    return copies.select(*MESSAGE_KEY, "key", "value", F.current_timestamp().alias("timestamp"), F.lit(1).alias("timestampType"))


def tagged_messages(messages: DataFrame, marker: str = TAG_MARKER) -> DataFrame:
    """Messages whose value bytes begin with the marker (topic, key, value as bytes)."""
    return messages.where(has_marker(F.col("value"), marker, binary=True)).select("topic", "key", "value")


def untagged_decoded(messages: DataFrame, marker: str = TAG_MARKER) -> DataFrame:
    """Decoded messages whose value is not NULL and does not begin with the marker."""
    decoded = decode_messages(messages)
    return decoded.where(F.col("value").isNotNull() & ~has_marker(F.col("value"), marker))


def start_republish(
    messages: DataFrame,
    checkpoint: str,
    sink_format: str = "parquet",
    sink_folder: str | None = None,
    sink_options: dict[str, str] | None = None,
    trigger: dict | None = None,
    deduplicate: bool = True,
) -> StreamingQuery:
    """Publish tagged copies back to each message's own topic.

    With ``sink_format="kafka"`` the ``topic`` column routes each copy to its source
    topic. For a folder of files, each micro-batch is appended under
    ``<sink_folder>/republished/``, which a recursive reader of the folder picks up
    as new messages of the topics.
    """
    if sink_format == "kafka":
        copies = eligible_copies(messages, deduplicate=deduplicate)
        writer = copies.writeStream.outputMode("append").format("kafka").options(**(sink_options or {}))
    else:
        copies = file_copies(messages, deduplicate)
        if sink_folder is None:
            raise ValueError("a file topic needs a folder")

        def append(batch: DataFrame, epoch: int) -> None:
            out = batch.withColumn("kind", F.lit("copy"))
            # A partitioned write makes no file for a batch without rows. The loop reads this folder, so
            # an empty file would start the next batch, and so on for ever.
            writer = out.write.format(sink_format).options(**(sink_options or {})).partitionBy("kind")
            writer.mode("append").save(f"{sink_folder}/republished/epoch={epoch:012d}")

        writer = copies.writeStream.outputMode("append").foreachBatch(append)
    return with_trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def start_watch(
    messages: DataFrame, checkpoint: str, path: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """List tagged messages as they arrive: appended to a Parquet folder when ``path``
    is given, otherwise printed in full to the console."""
    tagged = tagged_messages(messages)
    writer = tagged.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if path:
        writer = writer.format("parquet").option("path", path)
    else:
        writer = writer.format("console").option("truncate", "false").option("numRows", str(CONSOLE_ROWS))
    return with_trigger(writer, trigger).start()


def start_console(
    df: DataFrame, checkpoint: str, trigger: dict | None = None, mode: str = "append", printed: str | None = None
) -> StreamingQuery:
    """Print each micro-batch in full, one JSON row to a line, without truncating cells.

    Rows are fetched partition by partition, so no batch is held whole. With ``printed`` the
    batch is written to that folder first and printed from there.
    """

    def show(batch: DataFrame, epoch: int) -> None:
        if printed:
            path = f"{printed}/batch={epoch:012d}"
            batch.write.mode("ignore").parquet(path)  # A replayed batch is there already.
            batch = batch.sparkSession.read.schema(batch.schema).parquet(path)
        print(f"-- batch {epoch}")
        for row in batch.toJSON().toLocalIterator():
            print(row)

    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(show)
    return with_trigger(writer, trigger).start()


def start_untagged_stream(
    messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Pass on each new untagged message, decoded, in append mode (stateless)."""
    writer = (
        untagged_decoded(messages)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, trigger).start()


class RowSink:
    """A user sink driven by ``writeStream.foreach``: Spark calls :meth:`open` once per
    partition and micro-batch on an executor, :meth:`process` for each row when open
    returned True, and :meth:`close` with the error, if any."""

    def open(self, partition_id: int, epoch_id: int) -> bool:
        return True

    def process(self, row: Any) -> None:
        raise NotImplementedError

    def close(self, error: BaseException | None) -> None:
        pass


def start_foreach(
    df: DataFrame, sink: RowSink, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Hand every row of a stream to a user sink."""
    ship_by_value()
    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreach(sink)
    return with_trigger(writer, trigger).start()


def republish_values(messages: DataFrame, marker: str = TAG_MARKER, prefix: str = TAG_PREFIX) -> DataFrame:
    """The tagged copies' values as text: what the republish job publishes."""
    copies = eligible_copies(messages, marker, prefix)
    return copies.select(decode_utf8("value").alias("value"))
