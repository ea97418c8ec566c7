"""Stream jobs run over a folder of tables: each reads ``tx_messages`` as a stream,
processes everything available (``availableNow``), and returns what it wrote.

In production the same functions in :mod:`txflow.streaming` run on a broker
(``format="kafka"``) with a processing-time trigger; here the folder stands in for
the topics so each job ends and its output can be read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txflow import live
from txflow.functions.tags import has_marker
from txflow.functions.text import decode_utf8
from txflow.plans import job
from txflow.plans.messages import PARSE_TRANSACTIONS_SQL, PARSED_MESSAGES_SQL, TRANSACTION_LINE_VALIDATION_SQL
from txflow.plans.summaries import WINDOWED_TX_SUMMARY_SQL
from txflow.operators.user_aggregates import BucketMap, LongTotal, Together
from txflow.session import run_dir
from txflow.sources.sinks import latest_per_key, read_latest_snapshot
from txflow.sources.tables import read_table, table_path
from txflow.sources.topics import MESSAGE_KEY, TOPIC_SCHEMA, distinct_messages, read_message_stream
from txflow.streaming import ingest, republish, summaries
from txflow.streaming.feed import ClosedWindowFeed, start_closed_window_feed
from txflow.streaming.relay import Relay, Sink, start_relay
from txflow.streaming.replay import replay
from txflow.streaming.runner import await_all, await_rest, stop_after_first_batch
from txflow.streaming.sinks import JsonLinesSink

AVAILABLE_NOW = {"availableNow": True}
# Triggers that read an exported topic where a job has to stop part-way.
EXPORT_PARTS = 4


def message_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``tx_messages`` as a stream, whether the table is one file or a folder of files."""
    # A stream takes a single file only through a pattern; this one matches just the table's name.
    table = f"{table_path(tables_dir, 'tx_messages')[:-1]}[t]"
    return read_message_stream(spark, table, max_files_per_trigger=max_files_per_trigger)


@job
def windowed_tx_summary_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The windowed summary as a complete-mode stream; returns the last snapshot."""
    work = run_dir(spark, "windowed_tx_summary_stream")
    q = summaries.start_summary_stream(message_stream(spark, tables_dir), f"{work}/summary", f"{work}/checkpoint", AVAILABLE_NOW)
    await_all([q])
    return read_latest_snapshot(spark, f"{work}/summary")


@job
def windowed_tx_summary_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The windowed summary in append mode: closed windows only, late rows dropped."""
    work = run_dir(spark, "windowed_tx_summary_watermarked")
    q = summaries.start_watermarked_summary(message_stream(spark, tables_dir), f"{work}/summary", f"{work}/checkpoint", AVAILABLE_NOW)
    await_all([q])
    return summaries.read_watermarked_summary(spark, f"{work}/summary")


@job
def account_type_frequencies_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-account type frequency maps as a complete-mode stream; the last snapshot."""
    work = run_dir(spark, "account_type_frequencies_stream")
    q = summaries.start_type_frequency_stream(message_stream(spark, tables_dir), f"{work}/maps", f"{work}/checkpoint", AVAILABLE_NOW)
    await_all([q])
    return read_latest_snapshot(spark, f"{work}/maps")


@job
def archive_topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message landed once in a folder, metadata and bytes unchanged."""
    work = run_dir(spark, "archive_topic_stream")
    q = ingest.start_archive(message_stream(spark, tables_dir), f"{work}/archive", f"{work}/checkpoint", AVAILABLE_NOW)
    await_all([q])
    return spark.read.schema(TOPIC_SCHEMA).parquet(f"{work}/archive")


def ingest_outputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    work = run_dir(spark, "transaction_ingest_stream")
    q = ingest.start_ingest(message_stream(spark, tables_dir), f"{work}/landed", f"{work}/checkpoint", AVAILABLE_NOW)
    await_all([q])
    return ingest.read_ingested(spark, f"{work}/landed")


@job
def transaction_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid transaction lines parsed into a table (rejects go to a quarantine)."""
    table, _ = ingest_outputs(spark, tables_dir)
    return table


@job
def untagged_message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New untagged messages passed on, decoded, in append mode."""
    work = run_dir(spark, "untagged_message_stream")
    q = republish.start_untagged_stream(message_stream(spark, tables_dir), f"{work}/out", f"{work}/checkpoint", AVAILABLE_NOW)
    await_all([q])
    return spark.read.parquet(f"{work}/out")


def topic_with_republished(spark: SparkSession, tables_dir: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The file-backed topics: each exported message once, plus the copies the
    republish job appended under ``<folder>/republished`` (created empty when
    absent). Appended copies have no offsets of their own, so only the exported
    messages are de-duplicated."""
    copies_dir = f"{folder}/republished"
    spark.createDataFrame([], TOPIC_SCHEMA).write.mode("append").parquet(f"{copies_dir}/epoch=init")
    copies = read_message_stream(spark, copies_dir, "*.parquet")
    return distinct_messages(message_stream(spark, tables_dir, max_files_per_trigger)).unionByName(copies)


def run_republish_round(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """One round of the loop: the republish query and the watch query run side by
    side over the topics, each with its own checkpoint, and both are waited on."""
    topics = topic_with_republished(spark, tables_dir, folder)
    writer = republish.start_republish(
        topics, f"{folder}/checkpoint/republish", sink_folder=folder, trigger=AVAILABLE_NOW, deduplicate=False
    )
    watcher = republish.start_watch(topics, f"{folder}/checkpoint/watch", f"{folder}/watch", AVAILABLE_NOW)
    await_all([writer, watcher])


def published_copies(spark: SparkSession, folder: str) -> DataFrame:
    copies = spark.read.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{folder}/republished")
    return copies.select("topic", "key", "value")


@job
def tag_and_republish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag every untagged message and publish the copy, keyless, to its own topic.

    Two rounds run: the first publishes the copies, the second reads them back and
    publishes nothing, showing the loop has come to rest. Returns the copies.
    """
    folder = run_dir(spark, "tag_and_republish")
    run_republish_round(spark, tables_dir, folder)
    run_republish_round(spark, tables_dir, folder)
    return published_copies(spark, folder)


@job
def tagged_message_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tagged messages on the topics once the loop is at rest: tagged originals plus
    the copies just published, as listed by the watch query."""
    folder = run_dir(spark, "tagged_message_watch")
    run_republish_round(spark, tables_dir, folder)
    run_republish_round(spark, tables_dir, folder)
    return spark.read.parquet(f"{folder}/watch").select("topic", "key", "value")


def export_in_parts(messages: DataFrame, path: str, parts: int = EXPORT_PARTS) -> int:
    """Write messages so that a stream needs about so many triggers, and return how many files each should read.

    Every task that reads ``messages`` deals its own out to ``parts`` files, so files don't grow with the table."""
    messages.withColumn("part", F.pmod(F.xxhash64(*MESSAGE_KEY), F.lit(parts))).write.partitionBy("part").parquet(path)
    files = len(messages.sparkSession.read.schema(TOPIC_SCHEMA).parquet(path).inputFiles())
    return max(1, -(-files // parts))


@job
def republish_with_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The republish query stopped after its first batch, with input left over, and
    restarted from its checkpoint: the restart publishes the rest and repeats nothing.

    The topic is exported first and read in several parts, so that there is something left at the stop."""
    folder = run_dir(spark, "republish_with_checkpoint")
    files = export_in_parts(read_table(spark, tables_dir, "tx_messages"), f"{folder}/export/tx_messages.parquet")
    for last in (False, True):
        topics = topic_with_republished(spark, f"{folder}/export", folder, max_files_per_trigger=files)
        q = republish.start_republish(
            topics, f"{folder}/checkpoint/republish", sink_folder=folder, trigger=AVAILABLE_NOW, deduplicate=False
        )
        if last:
            await_all([q])
        else:
            stop_after_first_batch(q)
    return published_copies(spark, folder)


@job
def live_topic_run(
    spark: SparkSession, tables_dir: str, source: str = "parquet", options: dict[str, str] | None = None, every: str = "1 second"
) -> DataFrame:
    """The summary and the republish loop at work on the same live topics until these rest; returns the final summary,
    which counts the published copies as well.

    The topics start out with all messages of ``tx_messages``, written to a new folder in the format ``source``. Both queries run on a
    timed trigger, and each has its own checkpoint."""
    work = run_dir(spark, "live_topic_run")
    topics = f"{work}/topics"
    read_table(spark, tables_dir, "tx_messages").select(*TOPIC_SCHEMA.names).write.format(source).options(**(options or {})).save(topics)
    queries = live.start(spark, "both", source, work, topics, options, every)
    try:
        await_rest(queries)
    finally:
        for query in queries:
            query.stop()
    return read_latest_snapshot(spark, f"{work}/summary")


@job
def foreach_writer_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row the republish job would publish, handed to a user sink opened per
    partition and batch; returns the rows the sink received."""
    work = run_dir(spark, "foreach_writer_delivery")
    rows = republish.republish_values(message_stream(spark, tables_dir))
    q = republish.start_foreach(rows, JsonLinesSink(f"{work}/received"), f"{work}/checkpoint", AVAILABLE_NOW)
    await_all([q])
    return spark.read.schema("value string").json(f"{work}/received")


@job
def console_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print each micro-batch of the tagged-message stream in full; returns the rows
    printed."""
    work = run_dir(spark, "console_sink")

    def as_text(messages: DataFrame) -> DataFrame:
        tagged = republish.tagged_messages(messages)
        return tagged.select("topic", decode_utf8("key").alias("key"), decode_utf8("value").alias("value"))

    tagged = as_text(message_stream(spark, tables_dir, max_files_per_trigger=1))
    q = republish.start_console(tagged, f"{work}/checkpoint", AVAILABLE_NOW, printed=f"{work}/printed")
    await_all([q])
    return spark.read.schema(tagged.schema).option("recursiveFileLookup", "true").parquet(f"{work}/printed")


# DuckDB SQL stating what the stream jobs leave behind once all input is processed.
ARCHIVE_TOPIC_STREAM_SQL = "SELECT DISTINCT * FROM tx_messages"

TRANSACTION_INGEST_STREAM_SQL = f"""
SELECT p.topic, p."partition", p."offset", p.seqid, p.event_time, p.account, p.amount, p.tx_type
FROM ({PARSE_TRANSACTIONS_SQL}) p
JOIN ({TRANSACTION_LINE_VALIDATION_SQL}) v USING (topic, "partition", "offset")
WHERE v.valid
"""

# Copies of each distinct message whose value does not begin with the marker bytes.
TAG_AND_REPUBLISH_SQL = """
SELECT topic, CAST(NULL AS BLOB) AS key, CAST('updatedo: ' AS BLOB) || value AS value
FROM (SELECT DISTINCT topic, "partition", "offset", value FROM tx_messages)
WHERE value IS NOT NULL AND NOT starts_with(CAST(value AS VARCHAR), 'updatedo')
"""

TAGGED_MESSAGE_WATCH_SQL = f"""
SELECT topic, key, value FROM (SELECT DISTINCT * FROM tx_messages)
WHERE value IS NOT NULL AND starts_with(CAST(value AS VARCHAR), 'updatedo')
UNION ALL {TAG_AND_REPUBLISH_SQL}
"""

# The summary over the messages and the copies published from them.
LIVE_TOPIC_RUN_SQL = f"""
WITH tx_messages AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM main.tx_messages
  UNION ALL SELECT topic, -1, row_number() OVER (), NULL, value FROM ({TAG_AND_REPUBLISH_SQL.replace("FROM tx_messages", "FROM main.tx_messages")})
)
SELECT * FROM ({WINDOWED_TX_SUMMARY_SQL})
"""

REPUBLISH_LOOP_EXACTLY_ONCE_SQL = f"""
SELECT 'republish' AS sink, topic, key, value FROM ({TAG_AND_REPUBLISH_SQL})
UNION ALL SELECT 'watch', topic, key, value FROM ({TAGGED_MESSAGE_WATCH_SQL})
"""

FOREACH_WRITER_DELIVERY_SQL = f"""
SELECT coalesce(try(decode(value)),
                regexp_replace(CAST(value AS VARCHAR), '\\\\x[89A-Fa-f][0-9A-Fa-f]', '�', 'g')) AS value
FROM ({TAG_AND_REPUBLISH_SQL})
"""


@job
def windowed_summary_cells_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary's flat cells as an update-mode stream with the 10-minute
    watermark: late rows are dropped, each trigger emits the changed cells, and the
    latest emitted row per cell is returned."""
    work = run_dir(spark, "windowed_summary_cells_update")
    q = summaries.start_cell_update_stream(message_stream(spark, tables_dir), f"{work}/cells", f"{work}/checkpoint", AVAILABLE_NOW)
    await_all([q])
    return summaries.latest_cells(spark, f"{work}/cells")


@job
def windowed_tx_summary_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The windowed summary for an upserting sink: each trigger sends the rows it changed,
    whole, and a 10-minute watermark closes old windows. Returns what the sink holds.

    The messages arrive over several triggers, in the order of their broker time."""
    work = run_dir(spark, "windowed_tx_summary_update")
    start = lambda messages: summaries.start_summary_update_stream(messages, work, f"{work}/checkpoint", AVAILABLE_NOW)
    replay(read_table(spark, tables_dir, "tx_messages"), f"{work}/topic", start)
    return summaries.latest_rows(spark, work)


def run_closed_window_feed(spark: SparkSession, tables_dir: str) -> ClosedWindowFeed:
    work = run_dir(spark, "closed_window_feed")
    feed = ClosedWindowFeed(spark, f"{work}/feed")
    start = lambda messages: start_closed_window_feed(messages, feed, f"{work}/checkpoint", AVAILABLE_NOW)
    replay(read_table(spark, tables_dir, "tx_messages"), f"{work}/topic", start)
    return feed


@job
def closed_window_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's summary of a 5-minute window, appended once and whole when the window closes, with messages that come later
    in a table of their own. The messages arrive over several triggers, in the order of their broker time."""
    return run_closed_window_feed(spark, tables_dir).summaries()


class Stopped(Exception):
    """Ends a stream at a chosen moment."""


def once(error: Exception, when: Callable[..., bool] = lambda *args: True) -> Callable[..., None]:
    """A function that raises ``error`` the first time that ``when`` holds for its arguments."""
    left = [error]

    def strike(*args) -> None:
        if left and when(*args):
            raise left.pop()

    return strike


@job
def republish_loop_exactly_once(spark: SparkSession, tables_dir: str, troubled: bool = True) -> DataFrame:
    """The republish loop with its watcher, from one read of the topics, run until it rests: what both sinks then hold.

    Unless ``troubled`` is false, the watcher fails at first, and the run stops after copies are written but before that is recorded. It
    then resumes from its checkpoint; neither loses or repeats a message."""
    work = run_dir(spark, "republish_loop_exactly_once")
    copies = f"{work}/topics/republished"
    spark.createDataFrame([], TOPIC_SCHEMA).write.parquet(f"{copies}/start")  # Streams need a folder to read.
    trouble = once(OSError("the watcher is away")) if troubled else lambda: None
    stop = once(Stopped("after writing"), lambda sink, batch: sink == "republish") if troubled else lambda sink, batch: None

    def watched(messages: DataFrame) -> DataFrame:
        trouble()
        return messages.where(has_marker(F.col("value"), binary=True))

    sinks = [Sink("watch", watched, f"{work}/watch"), Sink("republish", lambda m: republish.file_copies(m, deduplicate=False), copies)]
    relay = Relay(spark, work, sinks, written=stop)
    taken = None
    while True:
        messages = message_stream(spark, tables_dir).unionByName(read_message_stream(spark, copies, "*.parquet"))
        try:
            await_all([start_relay(messages, relay, f"{work}/checkpoint", AVAILABLE_NOW)])
        except StreamingQueryException as err:
            if Stopped.__name__ not in str(err):
                raise
            continue
        relay.settle()
        last = relay.inbox.last()
        if last == taken:  # A whole run found nothing new.
            break
        taken = last
    held = [relay.held(s.name).select(F.lit(s.name).alias("sink"), "topic", "key", "value") for s in sinks]
    return held[0].unionByName(held[1])


@job
def custom_aggregate_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two user-supplied aggregates side by side on the stream, per window and account: the
    whole-unit total and the nested type -> bucket -> count map."""
    work = run_dir(spark, "custom_aggregate_stream")
    both = Together(user_counts=BucketMap("amount_double", "tx_type"), user_total=LongTotal("amount_long"))
    inputs = ["amount_double", "tx_type", "amount_long"]
    q = summaries.start_aggregate_stream(message_stream(spark, tables_dir), both, inputs, f"{work}/results", f"{work}/checkpoint", AVAILABLE_NOW)
    await_all([q])
    updates = spark.read.option("recursiveFileLookup", "true").parquet(f"{work}/results")
    return latest_per_key(updates, ["window_start", "account"], "batch_id").select("window_start", "account", "result.*")


CUSTOM_AGGREGATE_STREAM_SQL = f"""
SELECT window_start, account, bucket_counts AS user_counts, total_amount AS user_total FROM ({WINDOWED_TX_SUMMARY_SQL})"""

CONSOLE_SINK_SQL = """
SELECT topic,
       coalesce(try(decode(key)), regexp_replace(CAST(key AS VARCHAR), '\\\\x[89A-Fa-f][0-9A-Fa-f]', '�', 'g')) AS key,
       decode(value) AS value
FROM tx_messages WHERE value IS NOT NULL AND starts_with(CAST(value AS VARCHAR), 'updatedo')
"""

# Read as one batch, nothing is late; append mode emits the windows that end by
# the final watermark (latest event time minus 10 minutes).
WINDOWED_TX_SUMMARY_WATERMARKED_SQL = f"""
WITH summary AS ({WINDOWED_TX_SUMMARY_SQL}),
latest AS (
  SELECT max(event_time) AS t FROM ({PARSE_TRANSACTIONS_SQL}) WHERE event_time IS NOT NULL
)
SELECT s.* FROM summary s, latest
WHERE epoch_us(s.window_start) + 300000000 <= epoch_us(latest.t) - 600000000
"""

# Read as one batch, update mode emits every cell once with its full count.
WINDOWED_SUMMARY_CELLS_UPDATE_SQL = "WITH " + PARSED_MESSAGES_SQL + """
SELECT make_timestamp(CAST(floor(epoch_us(event_time) / 300000000) AS BIGINT) * 300000000) AS window_start,
       account, type_key AS tx_type, bucket, count(*) AS tx_count, CAST(sum(coalesce(amount_long, 0)) AS BIGINT) AS amount_total
FROM tx WHERE value IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""
