"""Made-up transaction traffic for tests.

Rows come from ``spark.range``, so generation is spread over all executors; each
field is drawn from its list by a hash of (row id, seed, field), so the same row
gets the same values whatever the partitioning. Event times advance by a fixed
step from a start time. ``as_messages`` encodes the rows as topic messages (the
short form without a type when ``types`` is empty).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txflow.operators.parsing import transaction_line


def _pick(values: list[str], seed: int, field: str) -> Column:
    index = F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(field)), F.lit(len(values)))
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int"))


def synthetic_transactions(
    spark: SparkSession,
    rows: int,
    start: dt.datetime,
    accounts: list[str],
    types: list[str],
    amounts: list[str],
    step_seconds: float = 1.0,
    seed: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """``rows`` transactions: seqid from 0, event time ``start + id * step``,
    account, amount and (unless ``types`` is empty) type drawn uniformly."""
    base = spark.range(0, rows, numPartitions=partitions) if partitions else spark.range(0, rows)
    start_micros = int(start.replace(tzinfo=start.tzinfo or dt.timezone.utc).timestamp() * 1_000_000)
    event_time = F.timestamp_micros(F.lit(start_micros) + (F.col("id") * F.lit(int(step_seconds * 1_000_000))))
    tx_type = _pick(types, seed, "type") if types else F.lit(None).cast("string")
    return base.select(
        F.col("id").cast("string").alias("seqid"),
        event_time.alias("event_time"),
        _pick(accounts, seed, "account").alias("account"),
        _pick(amounts, seed, "amount").alias("amount"),
        tx_type.alias("tx_type"),
    )


def as_messages(transactions: DataFrame, topic: str, partitions: int = 1) -> DataFrame:
    """Encode transactions as keyless topic messages with consecutive offsets per
    partition (partition = seqid modulo ``partitions``); broker time = event time."""
    seq = F.col("seqid").cast("bigint")
    return transactions.select(
        F.lit(topic).alias("topic"),
        F.pmod(seq, F.lit(partitions)).cast("int").alias("partition"),
        F.floor(seq / F.lit(partitions)).cast("bigint").alias("offset"),
        F.lit(None).cast("binary").alias("key"),
        transaction_line(*(F.col(c) for c in ["seqid", "event_time", "account", "amount", "tx_type"]))
        .cast("binary")
        .alias("value"),
        F.col("event_time").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
