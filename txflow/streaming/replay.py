"""Replaying exported messages to a stream in the order in which the broker took them.

A stream over an export reads its files in no order that means anything. For jobs where lateness matters, the export is first
dealt into slices of broker time; the stream then gets one more slice on each run, as if the messages arrived just then.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txflow.sources.topics import TOPIC_COLUMNS, read_message_stream
from txflow.streaming.runner import await_all

SLICES = 4


def write_slices(messages: DataFrame, folder: str, slices: int = SLICES) -> None:
    """Write messages to ``<folder>/slice=0`` and so on, with about equal numbers of messages and no time in two slices."""
    micros = F.unix_micros("timestamp")
    cuts = messages.agg(F.percentile_approx(micros, [(i + 1) / slices for i in range(slices - 1)]).alias("cuts")).first()["cuts"]
    number = sum((F.coalesce(micros > cut, F.lit(False)).cast("int") for cut in cuts or []), F.lit(0))
    messages.select(*TOPIC_COLUMNS, number.alias("slice")).write.partitionBy("slice").parquet(folder)


def replay(messages: DataFrame, folder: str, start: Callable[[DataFrame], StreamingQuery], slices: int = SLICES) -> None:
    """Run the query that ``start`` gives for a stream once per slice, each time with one slice more to read.

    ``start`` keeps its checkpoint, so every run goes on from the last one. It should read what is there and stop. At most ten slices."""
    write_slices(messages, folder, slices)
    for last in range(slices):
        await_all([start(read_message_stream(messages.sparkSession, f"{folder}/slice=[0-{last}]"))])
