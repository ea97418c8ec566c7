"""Audits of a topic export: per-partition completeness, lateness, account profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txflow.config import HOUR_SECONDS, WATERMARK_DELAY_SECONDS
from txflow.functions.times import period_start


def topic_offset_summary(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): distinct messages, repeated rows, offset range, gaps,
    broker-time range and messages with a NULL value.

    Each offset is first reduced to one row with its copy count (a pre-aggregated
    grouping over narrow columns), then the partition totals are summed.
    """
    per_offset = messages.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
        F.max(F.col("value").isNull().cast("int")).alias("_null_value"),
    )
    per_partition = per_offset.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("_rows").alias("_rows"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("_first").alias("first_time"),
        F.max("_last").alias("last_time"),
        F.sum("_null_value").cast("bigint").alias("null_values"),
    )
    return per_partition.select(
        "topic",
        "partition",
        "messages",
        (F.col("_rows") - F.col("messages")).alias("repeated_rows"),
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing_offsets"),
        "first_time",
        "last_time",
        "null_values",
    )


def delay_seconds(broker_time: str = "timestamp", event_time: str = "event_time") -> F.Column:
    """Broker time minus event time in seconds, with microseconds; negative when the
    producer clock runs ahead."""
    return (F.unix_micros(F.col(broker_time)) - F.unix_micros(F.col(event_time))) / F.lit(1_000_000.0)


def late_arrival_audit(parsed: DataFrame, delay_limit: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Per UTC hour of event time: messages, those later than ``delay_limit`` seconds
    at the broker, and the largest delay. Input: parsed messages with ``timestamp``."""
    rows = parsed.select(
        period_start(F.col("event_time"), HOUR_SECONDS).alias("hour_start"), delay_seconds().alias("_delay")
    )
    hours = rows.groupBy("hour_start").agg(
        F.count("_delay").alias("tx_count"),
        F.count_if(F.col("_delay") > F.lit(float(delay_limit))).alias("late_count"),
        F.max("_delay").alias("max_delay_seconds"),
    )
    # Messages without a readable time form the NULL hour, dropped after
    # aggregating so the time test is not pushed below the de-duplication.
    return hours.where(F.col("tx_count") > 0)


def account_profile(rows: DataFrame) -> DataFrame:
    """Per account: transactions, whole-unit total, first and last event time and
    number of distinct type keys. Input: summary rows (``event_time``, ``account``,
    ``tx_type`` with the unknown key filled, ``amount_long``).

    Counting distinct types as groups of a first grouping avoids a distinct
    aggregate's row expansion; both groupings pre-aggregate on the map side.
    Only messages with a readable event time count; rows without one may be in
    the input and are dropped after aggregating, on aggregate columns, so the
    optimizer does not push the time test (a full parse) below the shuffle.
    """
    timed = F.col("event_time").isNotNull()
    per_type = rows.groupBy("account", "tx_type").agg(
        F.count("event_time").alias("_n"),
        F.sum(F.when(timed, F.coalesce(F.col("amount_long"), F.lit(0)))).alias("_total"),
        F.min("event_time").alias("_first"),
        F.max("event_time").alias("_last"),
    )
    profile = per_type.groupBy("account").agg(
        F.sum("_n").cast("bigint").alias("tx_count"),
        F.coalesce(F.sum("_total"), F.lit(0)).cast("bigint").alias("total_amount"),
        F.min("_first").alias("first_event_time"),
        F.max("_last").alias("last_event_time"),
        F.count_if(F.col("_n") > 0).alias("type_count"),
    )
    return profile.where(F.col("tx_count") > 0)
