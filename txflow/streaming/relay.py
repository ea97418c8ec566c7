"""One read of the topics for several sinks, each of which gets every message exactly once.

Each batch is written to an inbox once and handed to every sink from there. A sink has a ledger of its own, so one that fails keeps
its place while the others go on, and takes the batches it missed as soon as it can.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txflow.sources.topics import TOPIC_SCHEMA
from txflow.streaming.ledger import Ledger
from txflow.streaming.runner import with_trigger
from txflow.streaming.seen import SeenOffsets

log = logging.getLogger(__name__)

# Every message is written to the inbox and again for each sink that takes it.
COMPRESSION = "zstd"


class Sink(NamedTuple):
    """Appends ``rows`` of each batch to ``folder``, in the columns of a topic."""

    name: str
    rows: Callable[[DataFrame], DataFrame]
    folder: str


class Relay:
    """Hands batches of messages to ``sinks``; the inbox and the ledgers lie in ``work``.

    ``deduplicate=False`` suits messages of a broker, whose offsets never repeat. ``written`` is called with the sink's name and the batch when rows are written but not yet in the ledger. What it raises
    stops the relay."""

    def __init__(self, spark: SparkSession, work: str, sinks: list[Sink], written: Callable[[str, int], None] = lambda sink, batch: None, deduplicate: bool = True):
        self.spark, self.work, self.sinks, self.written = spark, work, sinks, written
        self.seen, self.deduplicate = SeenOffsets(spark, f"{work}/seen"), deduplicate
        self.inbox = Ledger(spark, f"{work}/ledger/inbox")
        self.ledgers = {s.name: Ledger(spark, f"{work}/ledger/{s.name}") for s in sinks}
        self.failing: dict[str, Exception] = {}

    def take(self, batch: DataFrame, epoch: int) -> None:
        """Take a batch, unless it was taken before, and hand on what the sinks lack."""
        if not self.inbox.has(epoch):
            path = self.inbox.new_path(f"{self.work}/inbox", epoch)
            (self.seen.new(batch, epoch) if self.deduplicate else batch).write.parquet(path, compression=COMPRESSION)
            self.inbox.enter(epoch, path)
        self.catch_up()

    def catch_up(self) -> None:
        """Give each sink the batches it lacks, in order. A sink that fails is left for the next time and listed in ``failing``."""
        for sink in self.sinks:
            last = self.ledgers[sink.name].last()
            waiting = self.inbox.entries().where(F.col("batch") > (-1 if last is None else last["batch"])).sort("batch").collect()
            self.failing.pop(sink.name, None)
            for entry in waiting:
                ledger = self.ledgers[sink.name]
                path = ledger.new_path(sink.folder, entry.batch)
                try:
                    rows = sink.rows(self.spark.read.schema(TOPIC_SCHEMA).parquet(entry.path))
                    # A partitioned write makes no file for a batch without rows; one would wake a stream that reads the folder.
                    rows.select(*TOPIC_SCHEMA.names, F.lit(sink.name).alias("sink")).write.partitionBy("sink").parquet(path, compression=COMPRESSION)
                except Exception as err:
                    log.warning("%s fails at batch %s and will catch up later: %s", sink.name, entry.batch, err)
                    self.failing[sink.name] = err
                    break
                self.written(sink.name, entry.batch)
                ledger.enter(entry.batch, path)

    def settle(self) -> None:
        """Let every sink catch up, and raise the error of one that still can't."""
        self.catch_up()
        for err in self.failing.values():
            raise err

    def held(self, sink: str) -> DataFrame:
        """What a sink holds."""
        return self.ledgers[sink].read(TOPIC_SCHEMA)


def start_relay(messages: DataFrame, relay: Relay, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Feed a stream of messages to ``relay``."""
    return with_trigger(messages.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(relay.take), trigger).start()
