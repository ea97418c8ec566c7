"""Account summaries per event-time period: totals and nested count maps.

The nested map (type -> size bucket -> count) is built from flat counts rather
than by folding rows into maps: first a fixed-width count per (period, account,
type, bucket), which Spark pre-aggregates on the map side, then two small
groupings that nest the counts. A hot account is thus reduced to one row per type
and bucket in each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txflow.config import DAY_SECONDS, SUMMARY_WINDOW_SECONDS
from txflow.functions.times import period_start
from txflow.operators.parsing import parse_transactions, type_key, with_amount_readings
from txflow.sources.topics import distinct_messages


def collect_entries(key: Column, value: Column, keep: Column | None = None) -> Column:
    """Aggregate: the group's (key, value) pairs as an array of structs sorted by key
    (ascending code points), leaving out rows where ``keep`` is false.

    ``sort_array`` orders structs field by field in generated code; values may be
    arrays of entries themselves (a nested map in the making), which stay orderable
    where maps would not.
    """
    entry = F.struct(key.alias("k"), value.alias("v"))
    if keep is not None:
        entry = F.when(keep, entry)
    return F.sort_array(F.collect_list(entry))


def collect_map(key: Column, value: Column, keep: Column | None = None) -> Column:
    """Aggregate: a map of ``key -> value`` over the group's rows (keys unique in the
    group), keys sorted, leaving out rows where ``keep`` is false; empty when none."""
    return F.map_from_entries(collect_entries(key, value, keep))


def nested_map(entries: Column) -> Column:
    """Sorted outer entries whose values are sorted inner entries, as a nested map."""
    return F.map_from_entries(
        F.transform(entries, lambda e: F.struct(e.getField("k").alias("k"), F.map_from_entries(e.getField("v")).alias("v")))
    )


def summary_input(messages: DataFrame) -> DataFrame:
    """Distinct messages with a value, parsed, with both amount readings, the size
    bucket and the type key. Only needed columns go through the de-duplication
    shuffle.

    Messages whose time does not parse are kept here, with a NULL ``event_time``:
    a filter on the parsed time would be pushed below the de-duplication and parse
    every line twice. The aggregations drop them instead (see
    :func:`drop_untimed`)."""
    distinct = distinct_messages(messages.select("topic", "partition", "offset", "value"))
    parsed = parse_transactions(distinct.where(F.col("value").isNotNull()), keep=[])
    parsed = with_amount_readings(parsed)
    return parsed.select(
        "event_time", "account", type_key(F.col("tx_type")).alias("tx_type"), "bucket", "amount_long"
    )


LATEST = "_latest_event_time"


def latest_event_time() -> Column:
    """Aggregate marking groups that hold a readable event time."""
    return F.max("event_time").alias(LATEST)


def timed_amount() -> Column:
    """The whole-unit amount of messages that count; 0 without a readable time, so that
    messages which drop out cannot overflow a sum."""
    return F.when(F.col("event_time").isNotNull(), F.coalesce(F.col("amount_long"), F.lit(0))).otherwise(F.lit(0))


def drop_untimed(grouped: DataFrame) -> DataFrame:
    """Drop groups made only of messages without a readable time (their period is
    NULL). The test is on an aggregate column, which the optimizer keeps after the
    aggregation rather than pushing it down to the scan."""
    return grouped.where(F.col(LATEST).isNotNull()).drop(LATEST)


def bucket_counts_long(rows: DataFrame, period_col: str) -> DataFrame:
    """Flat counts per (period, account, type, bucket), with the amount total of
    each cell so that one pass yields both parts of the summary. Messages without a
    readable time are left out."""
    counted = rows.groupBy(period_col, "account", "tx_type", "bucket").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum(timed_amount()).alias("amount_total"),
        latest_event_time(),
    )
    return drop_untimed(counted)


def nest_bucket_counts(flat: DataFrame, keys: list[str], changed: str | None = None) -> DataFrame:
    """Fold flat (keys..., tx_type, bucket, tx_count, amount_total) rows into one row
    per ``keys`` with ``bucket_counts`` and ``total_amount``. ``changed`` names a boolean
    column; only keys for which it holds in any row are then returned.

    The rows are first hash-partitioned on ``keys`` only; both nesting groupings are
    then satisfied by that partitioning and need no further exchange. Each key's
    rows number at most (types x 3), whatever the input size.
    """
    clustered = flat.repartition(*keys)
    flags = [F.max(changed).alias(changed)] if changed else []
    by_type = clustered.groupBy(*keys, "tx_type").agg(
        collect_entries(F.col("bucket"), F.col("tx_count")).alias("inner"),
        F.sum("amount_total").alias("amount_total"),
        *flags,
    )
    nested = by_type.groupBy(*keys).agg(
        nested_map(collect_entries(F.col("tx_type"), F.col("inner"))).alias("bucket_counts"),
        F.coalesce(F.sum("amount_total"), F.lit(0)).cast("bigint").alias("total_amount"),
        *flags,
    )
    return nested.where(changed).drop(changed) if changed else nested


def period_summary(messages: DataFrame, seconds: int, period_col: str) -> DataFrame:
    """Per account and epoch-aligned period of ``seconds``: nested counts and total."""
    rows = summary_input(messages).withColumn(period_col, period_start(F.col("event_time"), seconds))
    nested = nest_bucket_counts(bucket_counts_long(rows, period_col), [period_col, "account"])
    return nested.select(period_col, "account", "bucket_counts", "total_amount")


def windowed_summary(messages: DataFrame, seconds: int = SUMMARY_WINDOW_SECONDS) -> DataFrame:
    """Per account and 5-minute UTC window: ``bucket_counts`` and ``total_amount``."""
    return period_summary(messages, seconds, "window_start")


def daily_summary(messages: DataFrame) -> DataFrame:
    """The same summary per account and UTC calendar day."""
    return period_summary(messages, DAY_SECONDS, "day_start")


def windowed_counts_long(messages: DataFrame, seconds: int = SUMMARY_WINDOW_SECONDS) -> DataFrame:
    """The summary's counts as flat rows, for tables that cannot hold maps."""
    rows = summary_input(messages).withColumn("window_start", period_start(F.col("event_time"), seconds))
    return bucket_counts_long(rows, "window_start").select(
        "window_start", "account", "tx_type", "bucket", "tx_count"
    )


__all__ = [
    "collect_entries",
    "collect_map",
    "nested_map",
    "summary_input",
    "bucket_counts_long",
    "nest_bucket_counts",
    "windowed_summary",
    "daily_summary",
    "windowed_counts_long",
]
