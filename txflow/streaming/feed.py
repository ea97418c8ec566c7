"""The closed-window feed: each account's summary of a window, appended once and whole when the window closes.

A window is closed once the latest event time so far, less the delay, reaches its end. Spark's own watermark drops messages of
closed windows without a trace; here they go to a table of their own. Each batch adds its messages to the counts of the windows
that are still open, hands over those that close, and passes the others on to the next batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txflow.config import SUMMARY_WINDOW_SECONDS, WATERMARK_DELAY_SECONDS
from txflow.functions.times import period_start
from txflow.operators.parsing import parse_transactions, type_key, with_amount_readings
from txflow.operators.summaries import bucket_counts_long, nest_bucket_counts
from txflow.sources.sinks import read_or_empty, read_through
from txflow.sources.topics import TOPIC_COLUMNS, TOPIC_SCHEMA
from txflow.streaming.ledger import Ledger
from txflow.streaming.runner import with_trigger
from txflow.streaming.seen import first_deliveries

CELLS = "window_start timestamp, account string, tx_type string, bucket string, tx_count bigint, amount_total bigint"
SUMMARY = "window_start timestamp, account string, bucket_counts map<string,map<string,bigint>>, total_amount bigint"
KEYS = ["window_start", "account"]


class ClosedWindowFeed:
    """The feed kept in ``folder``, with windows of so many seconds that stay open for ``delay`` seconds after their end."""

    def __init__(self, spark: SparkSession, folder: str, window: int = SUMMARY_WINDOW_SECONDS, delay: int = WATERMARK_DELAY_SECONDS):
        self.folder, self.window, self.delay = folder, window, delay
        self.ledger = Ledger(spark, f"{folder}/ledger")

    def take(self, batch: DataFrame, epoch: int) -> None:
        """Take one batch of messages, each of them for the first time. A batch taken before changes nothing."""
        if self.ledger.has(epoch):
            read_through(batch)
            return
        before, path = self.ledger.last(), self.ledger.new_path(f"{self.folder}/batches", epoch)
        parsed = parse_transactions(batch, keep=TOPIC_COLUMNS)
        rows = parsed.withColumn("window_start", period_start(F.col("event_time"), self.window)).where("event_time IS NOT NULL").persist()
        latest = rows.agg(F.max(F.unix_micros("event_time"))).first()[0]
        latest = max((t for t in (latest, before and before["note"]) if t is not None), default=None)

        closed_by = lambda time: F.unix_micros("window_start") + self.window * 1_000_000 <= F.lit(time) - self.delay * 1_000_000
        late = closed_by(before["note"]) if before and before["note"] is not None else F.lit(False)
        rows.where(late).select(*TOPIC_COLUMNS).write.parquet(f"{path}/late")
        timely = with_amount_readings(rows.where(~late)).withColumn("tx_type", type_key(F.col("tx_type")))
        cells = bucket_counts_long(timely, "window_start")
        if before:
            cells = cells.unionByName(read_or_empty(batch.sparkSession, f"{before['path']}/cells/closed=false", CELLS))
        cells = cells.groupBy(*KEYS, "tx_type", "bucket").agg(F.sum("tx_count").alias("tx_count"), F.sum("amount_total").alias("amount_total"))
        cells.withColumn("closed", closed_by(latest) if latest is not None else F.lit(False)).write.partitionBy("closed").parquet(f"{path}/cells")
        closed = read_or_empty(batch.sparkSession, f"{path}/cells/closed=true", CELLS)
        nest_bucket_counts(closed, KEYS).select(*KEYS, "bucket_counts", "total_amount").write.parquet(f"{path}/feed")
        self.ledger.enter(epoch, path, latest)
        rows.unpersist()

    def summaries(self) -> DataFrame:
        """The summaries of all closed windows."""
        return self.ledger.read(SUMMARY, "/feed")

    def late_messages(self) -> DataFrame:
        """The messages that came after their window was closed."""
        return self.ledger.read(TOPIC_SCHEMA, "/late")


def start_closed_window_feed(messages: DataFrame, feed: ClosedWindowFeed, checkpoint: str, trigger: dict | None = None, deduplicate: bool = True) -> StreamingQuery:
    """Feed a stream of messages to ``feed``. ``deduplicate=False`` suits a broker source, whose offsets never repeat."""
    rows = first_deliveries(messages) if deduplicate else messages
    writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(feed.take)
    return with_trigger(writer, trigger).start()
