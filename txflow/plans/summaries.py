"""Batch jobs that summarise transactions: windowed and daily account summaries,
frequency maps, account profiles, and the stored-summary rollups and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType

from txflow.config import DAY_SECONDS, HOUR_SECONDS, SUMMARY_WINDOW_SECONDS, TAG_MARKER, UNKNOWN_TYPE
from txflow.functions.tags import has_marker
from txflow.functions.text import decode_utf8
from txflow.functions.times import month_start, period_start
from txflow.operators import audit, countmaps, summaries
from txflow.operators.nested import bind_nested
from txflow.operators.parsing import parse_transactions, type_key, with_amount_readings
from txflow.operators.typelabels import clean_types
from txflow.operators.udaf import run_aggregate
from txflow.operators.upsert import materialized, unreplaced_rows, upsert_summaries
from txflow.operators.user_aggregates import BucketMap, LongTotal
from txflow.plans import job
from txflow.plans.messages import KEY, PARSED_MESSAGES_SQL, distinct_values, messages
from txflow.session import run_dir
from txflow.sources.daytable import DayTable
from txflow.sources.sinks import read_latest_snapshot, read_or_empty, write_snapshot, write_split
from txflow.sources.tables import read_table
from txflow.sources.topics import distinct_messages


@job
def windowed_tx_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and 5-minute UTC window: whole-unit total and the nested count
    map type -> size bucket -> transactions. Tagged copies and retries count.

    The summary table is written (as a snapshot in a new run folder) and the
    result is read back from it."""
    table_dir = f"{run_dir(spark, 'windowed_tx_summary')}/summary_table"
    write_snapshot(summaries.windowed_summary(messages(spark, tables_dir)), table_dir)
    return read_latest_snapshot(spark, table_dir)


@job
def windowed_tx_summary_untagged(spark: SparkSession, tables_dir: str, marker: str = TAG_MARKER) -> DataFrame:
    """The windowed summary over original messages only: values that begin with the
    tag marker (byte-exact, case-sensitive) are left out before parsing."""
    rows = messages(spark, tables_dir)
    return summaries.windowed_summary(rows.where(~has_marker(F.col("value"), marker, binary=True)))


@job
def daily_tx_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary per account and UTC calendar day."""
    return summaries.daily_summary(messages(spark, tables_dir))


@job
def hourly_tx_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary per account and UTC hour: a middle grain between the 5-minute
    windows and the day, for hourly dashboards and for checking rollups."""
    return summaries.period_summary(messages(spark, tables_dir), HOUR_SECONDS, "hour_start")


@job
def windowed_bucket_counts_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary's counts as flat rows (window, account, type, bucket, count)."""
    return summaries.windowed_counts_long(messages(spark, tables_dir))


def parsed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages with a non-NULL value, parsed, with amount readings."""
    values = distinct_values(spark, tables_dir).where(F.col("value").isNotNull())
    return with_amount_readings(parse_transactions(values, keep=[]))


@job
def account_type_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: each type as written (missing as the unknown key) to its count."""
    rows = parsed_values(spark, tables_dir)
    return countmaps.frequency_map(rows, ["account"], type_key(F.col("tx_type")), "type_counts")


@job
def account_bucket_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: each size bucket to its number of messages."""
    rows = parsed_values(spark, tables_dir)
    return countmaps.frequency_map(rows, ["account"], F.col("bucket"), "bucket_counts")


@job
def account_distinct_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: the sorted distinct types it used (missing types left out)."""
    values = distinct_values(spark, tables_dir).where(F.col("value").isNotNull())
    rows = parse_transactions(values, keep=[])
    return countmaps.distinct_values(rows, ["account"], F.col("tx_type"), "types")


@job
def account_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and account: transactions with a readable time and their total."""
    rows = parsed_values(spark, tables_dir)
    day = period_start(F.col("event_time"), DAY_SECONDS).alias("day_start")
    totals = rows.groupBy(day, "account").agg(
        F.count("event_time").alias("tx_count"),
        F.sum(summaries.timed_amount()).cast("bigint").alias("total_amount"),
    )
    # Messages without a readable time form NULL days, dropped after aggregating.
    return totals.where(F.col("tx_count") > 0)


@job
def account_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account over the whole history: count, total, first and last event time,
    and distinct types."""
    return audit.account_profile(summaries.summary_input(messages(spark, tables_dir)))


@job
def message_key_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: each decoded key (NULL as the unknown key) to its message count."""
    rows = distinct_messages_with_key(spark, tables_dir)
    key = F.coalesce(decode_utf8("key"), F.lit(UNKNOWN_TYPE))
    counts = countmaps.frequency_map(rows, ["topic"], key, "key_counts")
    totals = F.aggregate(F.map_values("key_counts"), F.lit(0).cast("bigint"), lambda acc, n: acc + n)
    return counts.withColumn("messages", totals)


@job
def topic_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per topic and decoded key (NULL as the unknown key), one row each: for
    topics with more keys than one map can hold."""
    rows = distinct_messages_with_key(spark, tables_dir)
    key = F.coalesce(decode_utf8("key"), F.lit(UNKNOWN_TYPE)).alias("message_key")
    return rows.groupBy("topic", key).agg(F.count(F.lit(1)).alias("messages"))


def distinct_messages_with_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_messages(messages(spark, tables_dir).select(*KEY, "key"))


def stored_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "window_summaries")


@job
def window_summary_rollup_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored 5-minute summaries rolled up per account and UTC day, maps added key by key."""
    return countmaps.rollup_summaries(stored_summaries(spark, tables_dir), DAY_SECONDS)


@job
def window_summary_rollup_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored 5-minute summaries rolled up per account and UTC calendar month, maps
    added key by key; the same as rolling the daily rollups up by month."""
    stored = stored_summaries(spark, tables_dir)
    return countmaps.rollup_by(stored, month_start(F.col("window_start")), "month_start")


@job
def summary_type_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From stored summaries: per account, each type's count over all windows and buckets."""
    return countmaps.type_totals(stored_summaries(spark, tables_dir), ["account"])


# A stored summary: both columns and every level of the map are required.
SUMMARY_RECORD = StructType(
    [
        StructField("bucket_counts", MapType(StringType(), MapType(StringType(), LongType(), False), False), False),
        StructField("total_amount", LongType(), False),
    ]
)


@job
def summary_record_binding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored summaries checked against their declared record: one row per fault, with the path to the value that is missing.

    Valid rows are written to a table and the others, each once with all its paths, to a quarantine beside it."""
    stored = stored_summaries(spark, tables_dir)
    bound = bind_nested(stored, SUMMARY_RECORD).withColumn("_ok", F.size("faults") == 0)
    _, quarantine = write_split(bound, "_ok", run_dir(spark, "summary_record_binding"))
    rows = read_or_empty(spark, quarantine, bound.schema)
    return rows.select("window_start", "account", F.explode("faults").alias("path"))


@job
def summary_type_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored summaries with one label for transaction types that differ only in case or outer white space.

    The cleaned table is written as a snapshot that takes the stored table's place."""
    stored = materialized(stored_summaries(spark, tables_dir).withColumn("_row", F.monotonically_increasing_id()), "numbered_summaries")
    table_dir = f"{run_dir(spark, 'summary_type_cleanup')}/summary_table"
    write_snapshot(clean_types(stored, "_row"), table_dir)
    return read_latest_snapshot(spark, table_dir)


def upsert_summary_table(spark: SparkSession, table_dir: str, fresh: DataFrame, initial: DataFrame) -> DataFrame:
    """Merge ``fresh`` summaries into the summary table kept by day under ``table_dir``, and return the table as it now stands.

    ``initial`` stands in while the folder holds no table. Only the days of the fresh rows are read and written again. Merging the
    same fresh rows again leaves the table's content as it is.
    """
    table = DayTable(spark, table_dir, initial)
    table.merge(fresh)
    return table.read()


@job
def window_summary_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge fresh 5-minute summaries of the topics into the stored summaries,
    replacing stored rows of the same window and account.

    The summary table lives in a run folder that starts out as the stored table. It is
    kept by day, and read back once merged.
    """
    table_dir = f"{run_dir(spark, 'window_summary_upsert')}/summary_table"
    fresh = summaries.windowed_summary(messages(spark, tables_dir))
    return upsert_summary_table(spark, table_dir, fresh, stored_summaries(spark, tables_dir))


@job
def merged_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily per-account rollup of the stored summaries after the fresh ones replace them.

    Fresh counts stay flat: they join the counts of the stored rows that they don't
    replace, and both are nested once, by day. Each fresh window adds one row without
    counts, which makes it count as a window."""
    rows = summaries.summary_input(messages(spark, tables_dir))
    rows = rows.withColumn("window_start", period_start(F.col("event_time"), SUMMARY_WINDOW_SECONDS))
    fresh = materialized(summaries.bucket_counts_long(rows, "window_start"), "fresh_counts")
    day = period_start(F.col("window_start"), DAY_SECONDS).alias("day_start")
    kept = unreplaced_rows(stored_summaries(spark, tables_dir), fresh).withColumn("day_start", day)
    cells = countmaps.explode_bucket_counts(kept, ["day_start", "account"])
    counts = fresh.select(day, "account", "tx_type", "bucket", "tx_count", F.col("amount_total").alias("row_total"), F.lit(0).alias("row_windows"))
    windows = fresh.select("window_start", "account").distinct().select(day, "account", F.lit(0).alias("row_total"), F.lit(1).alias("row_windows"))
    cells = cells.unionByName(counts).unionByName(windows, allowMissingColumns=True)
    merged = countmaps.merge_cells(cells, ["day_start", "account"])
    return merged.select("day_start", "account", "bucket_counts", "total_amount", "windows")


@job
def custom_aggregate_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user-supplied sum aggregate per window and account; equals the built-in total."""
    rows = summaries.summary_input(messages(spark, tables_dir)).withColumn(
        "window_start", period_start(F.col("event_time"), SUMMARY_WINDOW_SECONDS)
    )
    rows = rows.withColumn("amount_long", summaries.timed_amount())
    totals = run_aggregate(rows, ["window_start", "account"], ["amount_long"], LongTotal("amount_long"), "user_total")
    # Messages without a readable time form NULL windows, dropped after aggregating.
    return totals.where(F.col("window_start").isNotNull())


@job
def custom_aggregate_bucket_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user-supplied aggregate giving the nested type -> bucket -> count map per
    window and account; equals the built-in ``bucket_counts``."""
    values = distinct_values(spark, tables_dir).where(F.col("value").isNotNull())
    parsed = with_amount_readings(parse_transactions(values, keep=[]))
    rows = parsed.withColumn("window_start", period_start(F.col("event_time"), SUMMARY_WINDOW_SECONDS))
    counts = run_aggregate(
        rows,
        ["window_start", "account"],
        ["amount_double", "tx_type"],
        BucketMap("amount_double", "tx_type"),
        "user_counts",
    )
    # Messages without a readable time form NULL windows, dropped after aggregating.
    return counts.where(F.col("window_start").isNotNull())


# DuckDB SQL stating what the summary jobs compute (see PARSED_MESSAGES_SQL).
def _nested_summary_sql(period_micros: int, period_col: str, where: str = "TRUE") -> str:
    return "WITH " + PARSED_MESSAGES_SQL + f"""
, cells AS (
  SELECT make_timestamp(CAST(floor(epoch_us(event_time) / {period_micros}) AS BIGINT) * {period_micros}) AS {period_col},
         account, type_key, bucket, count(*) AS n, sum(coalesce(amount_long, 0)) AS amt
  FROM tx WHERE value IS NOT NULL AND event_time IS NOT NULL AND {where}
  GROUP BY ALL
), by_type AS (
  SELECT {period_col}, account, type_key,
         map_from_entries(list(struct_pack(k := bucket, v := n) ORDER BY bucket)) AS inner_map, sum(amt) AS amt
  FROM cells GROUP BY {period_col}, account, type_key
)
SELECT {period_col}, account,
       map_from_entries(list(struct_pack(k := type_key, v := inner_map) ORDER BY type_key)) AS bucket_counts,
       CAST(sum(amt) AS BIGINT) AS total_amount
FROM by_type GROUP BY {period_col}, account"""


WINDOWED_TX_SUMMARY_SQL = _nested_summary_sql(300_000_000, "window_start")
WINDOWED_TX_SUMMARY_UNTAGGED_SQL = _nested_summary_sql(
    300_000_000, "window_start", "NOT starts_with(txt, 'updatedo')"
)
DAILY_TX_SUMMARY_SQL = _nested_summary_sql(86_400_000_000, "day_start")
HOURLY_TX_SUMMARY_SQL = _nested_summary_sql(3_600_000_000, "hour_start")

WINDOWED_BUCKET_COUNTS_LONG_SQL = "WITH " + PARSED_MESSAGES_SQL + """
SELECT make_timestamp(CAST(floor(epoch_us(event_time) / 300000000) AS BIGINT) * 300000000) AS window_start,
       account, type_key AS tx_type, bucket, count(*) AS tx_count
FROM tx WHERE value IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""

ACCOUNT_TYPE_FREQUENCIES_SQL = "WITH " + PARSED_MESSAGES_SQL + """
, counts AS (SELECT account, type_key, count(*) AS n FROM tx WHERE value IS NOT NULL GROUP BY ALL)
SELECT account, map_from_entries(list(struct_pack(k := type_key, v := n) ORDER BY type_key)) AS type_counts
FROM counts GROUP BY account"""

ACCOUNT_BUCKET_FREQUENCIES_SQL = "WITH " + PARSED_MESSAGES_SQL + """
, counts AS (SELECT account, bucket, count(*) AS n FROM tx WHERE value IS NOT NULL GROUP BY ALL)
SELECT account, map_from_entries(list(struct_pack(k := bucket, v := n) ORDER BY bucket)) AS bucket_counts
FROM counts GROUP BY account"""

ACCOUNT_DISTINCT_TYPES_SQL = "WITH " + PARSED_MESSAGES_SQL + """
SELECT account, coalesce(list(DISTINCT tx_type ORDER BY tx_type) FILTER (WHERE tx_type IS NOT NULL), []) AS types
FROM tx WHERE value IS NOT NULL GROUP BY account"""

ACCOUNT_DAILY_TOTALS_SQL = "WITH " + PARSED_MESSAGES_SQL + """
SELECT make_timestamp(CAST(floor(epoch_us(event_time) / 86400000000) AS BIGINT) * 86400000000) AS day_start,
       account, count(*) AS tx_count, CAST(coalesce(sum(amount_long), 0) AS BIGINT) AS total_amount
FROM tx WHERE value IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""

ACCOUNT_ACTIVITY_PROFILE_SQL = "WITH " + PARSED_MESSAGES_SQL + """
SELECT account, count(*) AS tx_count, CAST(coalesce(sum(coalesce(amount_long, 0)), 0) AS BIGINT) AS total_amount,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       count(DISTINCT type_key) AS type_count
FROM tx WHERE value IS NOT NULL AND event_time IS NOT NULL GROUP BY account"""

MESSAGE_KEY_FREQUENCIES_SQL = """
WITH msg AS (SELECT DISTINCT topic, "partition", "offset", key FROM tx_messages),
counts AS (
  SELECT topic, coalesce(coalesce(try(decode(key)), CAST(key AS VARCHAR)), '(unknown)') AS k, count(*) AS n
  FROM msg GROUP BY ALL
)
SELECT topic, map_from_entries(list(struct_pack(k := k, v := n) ORDER BY k)) AS key_counts,
       CAST(sum(n) AS BIGINT) AS messages
FROM counts GROUP BY topic"""

TOPIC_KEY_COUNTS_SQL = """
WITH msg AS (SELECT DISTINCT topic, "partition", "offset", key FROM tx_messages)
SELECT topic, coalesce(coalesce(try(decode(key)), CAST(key AS VARCHAR)), '(unknown)') AS message_key, count(*) AS messages
FROM msg GROUP BY ALL"""

CUSTOM_AGGREGATE_TOTAL_SQL = "WITH " + PARSED_MESSAGES_SQL + """
SELECT make_timestamp(CAST(floor(epoch_us(event_time) / 300000000) AS BIGINT) * 300000000) AS window_start,
       account, CAST(sum(coalesce(amount_long, 0)) AS BIGINT) AS user_total
FROM tx WHERE value IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""

# Stored summaries: both map levels exploded (NULL maps add nothing), summed and nested again.
DAY_OF_WINDOW_SQL = "make_timestamp(CAST(floor(epoch_us(window_start) / 86400000000) AS BIGINT) * 86400000000)"
MONTH_OF_WINDOW_SQL = "date_trunc('month', make_timestamp(epoch_us(window_start)))"


def _daily_rollup_sql(source: str, period: str = DAY_OF_WINDOW_SQL, period_col: str = "day_start") -> str:
    return f"""
WITH rows AS (
  SELECT {period} AS day_start,
         account, bucket_counts, total_amount
  FROM ({source})
), per_group AS (
  SELECT day_start, account, CAST(sum(coalesce(total_amount, 0)) AS BIGINT) AS total_amount,
         count(*) AS windows
  FROM rows GROUP BY day_start, account
), outer_entries AS (
  SELECT day_start, account, unnest(map_entries(bucket_counts), recursive := true) FROM rows
  WHERE bucket_counts IS NOT NULL
), cells AS (
  SELECT day_start, account, "key" AS tx_type, unnest(map_entries("value"), recursive := true)
  FROM outer_entries WHERE "value" IS NOT NULL
), sums AS (
  SELECT day_start, account, tx_type, "key" AS bucket, sum("value") AS n FROM cells GROUP BY ALL
), inner_maps AS (
  SELECT day_start, account, tx_type,
         map_from_entries(list(struct_pack(k := bucket, v := CAST(n AS BIGINT)) ORDER BY bucket)) AS inner_map
  FROM sums WHERE n > 0 GROUP BY day_start, account, tx_type
), outer_maps AS (
  SELECT day_start, account,
         map_from_entries(list(struct_pack(k := tx_type, v := inner_map) ORDER BY tx_type)) AS bucket_counts
  FROM inner_maps GROUP BY day_start, account
)
SELECT g.day_start AS {period_col}, g.account,
       coalesce(o.bucket_counts, MAP {{}}::MAP(VARCHAR, MAP(VARCHAR, BIGINT))) AS bucket_counts,
       g.total_amount, g.windows
FROM per_group g LEFT JOIN outer_maps o ON g.day_start = o.day_start AND g.account IS NOT DISTINCT FROM o.account
"""


WINDOW_SUMMARY_ROLLUP_DAILY_SQL = _daily_rollup_sql("SELECT * FROM window_summaries")
WINDOW_SUMMARY_ROLLUP_MONTHLY_SQL = _daily_rollup_sql(
    "SELECT * FROM window_summaries", MONTH_OF_WINDOW_SQL, "month_start"
)

# Stored rows whose (window, account) the fresh summary does not hold, plus the fresh rows.
WINDOW_SUMMARY_UPSERT_SQL = f"""
WITH fresh AS ({WINDOWED_TX_SUMMARY_SQL})
SELECT * FROM window_summaries s
WHERE NOT EXISTS (
  SELECT 1 FROM fresh f WHERE f.window_start = s.window_start AND f.account IS NOT DISTINCT FROM s.account
)
UNION ALL SELECT * FROM fresh
"""

MERGED_DAILY_ROLLUP_SQL = _daily_rollup_sql(WINDOW_SUMMARY_UPSERT_SQL)

SUMMARY_TYPE_FREQUENCIES_SQL = """
WITH accounts AS (SELECT DISTINCT account FROM window_summaries),
outer_entries AS (
  SELECT account, unnest(map_entries(bucket_counts), recursive := true) FROM window_summaries
  WHERE bucket_counts IS NOT NULL
), cells AS (
  SELECT account, "key" AS tx_type, unnest(map_values("value")) AS n FROM outer_entries WHERE "value" IS NOT NULL
), sums AS (
  SELECT account, tx_type, sum(n) AS n FROM cells GROUP BY ALL
), maps AS (
  SELECT account, map_from_entries(list(struct_pack(k := tx_type, v := CAST(n AS BIGINT)) ORDER BY tx_type)) AS type_counts
  FROM sums WHERE n > 0 GROUP BY account
)
SELECT a.account, coalesce(m.type_counts, MAP {}::MAP(VARCHAR, BIGINT)) AS type_counts
FROM accounts a LEFT JOIN maps m ON a.account IS NOT DISTINCT FROM m.account
"""

CUSTOM_AGGREGATE_BUCKET_MAP_SQL = f"""
SELECT window_start, account, bucket_counts AS user_counts FROM ({WINDOWED_TX_SUMMARY_SQL})
"""

# Every required value that is NULL, with the path to it.
SUMMARY_RECORD_BINDING_SQL = """
SELECT window_start, account, ['total_amount'] AS path FROM window_summaries WHERE total_amount IS NULL
UNION ALL SELECT window_start, account, ['bucket_counts'] FROM window_summaries WHERE bucket_counts IS NULL
UNION ALL SELECT window_start, account, ['bucket_counts', t.key] FROM (
  SELECT window_start, account, unnest(map_entries(bucket_counts)) AS t FROM window_summaries) WHERE t.value IS NULL
UNION ALL SELECT window_start, account, ['bucket_counts', k, b.key] FROM (
  SELECT window_start, account, t.key AS k, unnest(map_entries(t.value)) AS b FROM (
    SELECT window_start, account, unnest(map_entries(bucket_counts)) AS t FROM window_summaries)) WHERE b.value IS NULL
"""
