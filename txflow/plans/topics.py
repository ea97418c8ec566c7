"""Batch jobs about the state of topics: account statements, compaction, key profiles,
and checks of the republish loop and of the stored summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txflow.config import HOUR_SECONDS, SUMMARY_WINDOW_SECONDS, TAG_MARKER, TAG_PREFIX
from txflow.functions.amounts import amount_long
from txflow.functions.tags import has_marker
from txflow.functions.text import field
from txflow.functions.times import period_start
from txflow.operators import summaries
from txflow.operators.parsing import message_fields, parse_transactions
from txflow.operators.upsert import materialized
from txflow.plans import job
from txflow.plans.messages import KEY, PARSED_MESSAGES_SQL, messages
from txflow.plans.summaries import WINDOWED_TX_SUMMARY_SQL, stored_summaries
from txflow.session import run_dir
from txflow.sources.sinks import read_or_empty
from txflow.sources.topics import distinct_messages

# Partitions of a topic that is rebuilt for replay.
REPLAY_PARTITIONS = 12


@job
def account_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction of each account in time order, with a running total.

    Equal values on one topic are retries of one transaction; tagged copies are left
    out. Positions and totals are first taken within each hour of an account, then
    moved up by those of its earlier hours, so that a busy account is spread over many tasks.

    Both sides of that step read one shuffle of the messages by account and hour. What only the result needs of a line is taken from it
    afterwards, so that the shuffle stays small and the same for both.
    """
    values = messages(spark, tables_dir).select("topic", "value")
    parsed = parse_transactions(values.where(~has_marker(F.col("value"), TAG_MARKER, binary=True)))
    # A join on an account that can be NULL would shuffle both sides again; one on these columns does not.
    owner = {"name": F.coalesce("account", F.lit("")), "nameless": F.isnull("account")}
    rows = parsed.withColumns({"hour": period_start(F.col("event_time"), HOUR_SECONDS), **owner}).select("topic", "value", "event_time", "hour", *owner)
    rows = rows.where(F.col("hour").isNotNull())  # The join asks for this too; stated here, it holds for both sides.

    order = Window.partitionBy("hour", *owner).orderBy("event_time", "topic", "value")
    # Retries are neighbours in this order and share a rank; the first of them stays.
    rows = rows.withColumn("retry", F.row_number().over(order) > F.rank().over(order)).where("NOT retry")
    fields = message_fields(F.col("value"))
    rows = rows.withColumn("amount", F.coalesce(amount_long(field(fields, 3)), F.lit(0)).cast("bigint"))
    inside = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({"position": F.row_number().over(order), "running_total": F.sum("amount").over(inside), "last": F.lead("hour").over(order).isNull()})

    earlier = Window.partitionBy(*owner).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.where("last").select(
        "hour",
        *owner,
        F.coalesce(F.sum("position").over(earlier), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("running_total").over(earlier), F.lit(0)).alias("total_before"),
    )
    return rows.join(hours, ["hour", *owner]).select(
        F.when(~F.col("nameless"), F.col("name")).alias("account"),
        (F.col("position") + F.col("rows_before")).alias("position"),
        "topic",
        field(fields, 0).alias("seqid"),
        "event_time",
        field(fields, 4).alias("tx_type"),
        "amount",
        (F.col("running_total") + F.col("total_before")).alias("running_total"),
    )


def recent_activity(transactions: DataFrame, seconds: int) -> DataFrame:
    """The transactions with the number and amount total of those that their account made in the last so many seconds, all of
    the same time included.

    Time is cut into hours. What a later hour looks back on also stands there, as its past, so a busy account is spread over its
    hours. Counts and totals are those up to a time less those up to the start of its span, so no span is added up row by row."""
    second = F.unix_seconds("event_time")
    own = F.floor(second / HOUR_SECONDS)
    placed = transactions.withColumn("block", F.explode(F.sequence(own, F.floor((second + seconds) / HOUR_SECONDS))))
    rows = "OVER (PARTITION BY account, block ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND"
    until, before = f"{rows} CURRENT ROW)", f"{rows} INTERVAL {seconds} SECONDS PRECEDING)"
    # Totals of an hour can exceed 64 bits where those of the span don't.
    total = "sum(cast(amount AS decimal(20, 0)))"
    counted = placed.selectExpr(
        "*",
        f"count(*) {until} - count(*) {before} AS recent_count",
        f"cast({total} {until} - coalesce({total} {before}, 0) AS bigint) AS recent_total",
    )
    return counted.where(F.col("block") == own).drop("block")


@job
def transaction_velocity(spark: SparkSession, tables_dir: str, seconds: int = SUMMARY_WINDOW_SECONDS) -> DataFrame:
    """Per transaction of the account statements, how many transactions its account made in the five minutes up to it, and their total:
    for limits and fraud checks. All transactions of the same second count."""
    statement = materialized(account_statement(spark, tables_dir).select("account", "position", "event_time", "amount"), "account_statement")
    return recent_activity(statement, seconds)


@job
def transaction_replay_topic(spark: SparkSession, tables_dir: str, partitions: int = REPLAY_PARTITIONS) -> DataFrame:
    """The transaction topics rebuilt for replay: each account's messages in one partition, in the order of their event time, so that
    consumers meet no late message. Returns where every message went.

    Offsets are first counted within each hour of a partition and then moved up by those of its earlier hours, so no task
    orders a whole partition. The new topic is a folder with one sub-folder per partition."""
    rows = parse_transactions(distinct_messages(messages(spark, tables_dir).select(*KEY, "value", "timestamp")), keep=[*KEY, "value", "timestamp"])
    rows = rows.where(F.col("event_time").isNotNull()).withColumn("hour", period_start(F.col("event_time"), HOUR_SECONDS))
    rows = rows.withColumn("new_partition", F.pmod(F.xxhash64("account"), F.lit(partitions)).cast("int"))
    order = Window.partitionBy("new_partition", "hour").orderBy("event_time", "timestamp", *KEY)
    rows = rows.withColumn("place", F.row_number().over(order) - 1)

    earlier = Window.partitionBy("new_partition").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("new_partition", "hour").agg(F.count(F.lit(1)).alias("n"))
    hours = hours.select("new_partition", "hour", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = rows.join(hours, ["new_partition", "hour"]).select(
        *KEY, F.col("account").cast("binary").alias("key"), "value", "new_partition", (F.col("place") + F.col("before")).alias("new_offset"), "timestamp"
    )
    topic = f"{run_dir(spark, 'transaction_replay_topic')}/topic"
    placed.sortWithinPartitions("new_partition", "new_offset").write.partitionBy("new_partition").parquet(topic)
    return read_or_empty(spark, topic, placed.schema).select(*KEY, "key", "value", "new_partition", "new_offset")


@job
def compacted_topic_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest message per topic, partition and key. A key whose newest message has no
    value was deleted and has no row; messages without a key are left out."""
    rows = messages(spark, tables_dir).where(F.col("key").isNotNull())
    newest = rows.groupBy("topic", "partition", "key").agg(F.max(F.struct("offset", "value", "timestamp")).alias("newest"))
    return newest.select("topic", "partition", "key", "newest.*").where(F.col("value").isNotNull())


@job
def topic_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, partitions and time range per topic and key (NULL is a key), to find hot
    keys and keys that lost their order by spreading over partitions."""
    rows = distinct_messages(messages(spark, tables_dir).select(*KEY, "key", "timestamp"))
    times = [F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time")]
    parts = rows.groupBy("topic", "key", "partition").agg(F.count(F.lit(1)).alias("messages"), *times)
    return parts.groupBy("topic", "key").agg(
        F.sum("messages").alias("messages"),
        F.count(F.lit(1)).alias("partitions"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )


def untagged_value(value: Column) -> Column:
    """The bytes that a tagged copy stands for: its value without the prefix, taken off once."""
    return F.substring(value, F.lit(len(TAG_PREFIX) + 1), F.length(value))


def originals_and_copies(rows: DataFrame) -> DataFrame:
    """Messages that are originals or tagged copies, with ``is_copy`` and the original's
    bytes as ``value``. Values with the marker but not the whole prefix are neither."""
    is_copy = has_marker(F.col("value"), TAG_PREFIX, binary=True)
    rows = rows.where(is_copy | ~has_marker(F.col("value"), TAG_MARKER, binary=True)).withColumn("is_copy", is_copy)
    return rows.withColumn("value", F.when(F.col("is_copy"), untagged_value(F.col("value"))).otherwise(F.col("value")))


@job
def republish_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values whose number of tagged copies on their topic differs from their number of
    originals. No rows: the republish loop copied every message exactly once."""
    rows = originals_and_copies(distinct_messages(messages(spark, tables_dir).select(*KEY, "value")))
    counts = rows.groupBy("topic", "value").agg(
        F.count_if(~F.col("is_copy")).alias("originals"), F.count_if(F.col("is_copy")).alias("copies")
    )
    return counts.where(F.col("originals") != F.col("copies"))


@job
def late_copy_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and hour: tagged copies, those with a source, and how long after it they
    reached the broker. The source is the latest earlier original with the same value.

    Messages of one value are counted per broker time before they are put in order."""
    rows = distinct_messages(messages(spark, tables_dir).select(*KEY, "value", "timestamp"))
    rows = originals_and_copies(rows).withColumn("at", F.unix_micros("timestamp"))
    # A copy of a copy has no source: what it stands for is tagged itself.
    tagged = has_marker(F.col("value"), TAG_MARKER, binary=True)
    times = rows.groupBy("topic", "value", "at").agg(
        F.count_if("is_copy").alias("copies"), F.max(F.when(~F.col("is_copy") & ~tagged, F.col("at"))).alias("original_at")
    )
    earlier = Window.partitionBy("topic", "value").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    copies = times.withColumn("lag", F.col("at") - F.max("original_at").over(earlier)).where(F.col("copies") > 0)
    late = F.sum(F.when(F.col("lag").isNotNull(), F.col("copies")).otherwise(F.lit(0)))
    hour = period_start(F.timestamp_micros("at"), HOUR_SECONDS).alias("hour_start")
    return copies.groupBy("topic", hour).agg(
        F.sum("copies").alias("copies"),
        late.alias("late_copies"),
        (F.sum(F.col("lag").cast("double") * F.col("copies")) / F.nullif(late, F.lit(0)) / 1e6).alias("avg_lag_seconds"),
        (F.max("lag") / 1e6).alias("max_lag_seconds"),
    )


def sorted_entries(counts: Column) -> Column:
    """A nested count map as sorted arrays, which compare by content."""
    inner = F.transform(F.map_entries(counts), lambda e: F.struct(e["key"].alias("k"), F.sort_array(F.map_entries(e["value"])).alias("v")))
    return F.sort_array(inner)


@job
def window_summary_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the stored 5-minute summaries still match the topics, per window and account.

    ``unstored``: no stored row; ``unsourced``: no messages; ``same``: every stored row has
    the fresh total and counts; else ``changed``. Equal stored rows are counted before the join."""
    key = ["window_start", "account"]
    content = [F.col("total_amount").alias("total"), sorted_entries(F.col("bucket_counts")).alias("counts")]
    stored = stored_summaries(spark, tables_dir).select(*key, *content)
    stored = stored.groupBy(*key, "total", "counts").agg(F.count(F.lit(1)).alias("n")).alias("s")
    fresh = summaries.windowed_summary(messages(spark, tables_dir)).select(*key, *content).alias("f")
    same_key = (F.col("s.window_start") == F.col("f.window_start")) & F.col("s.account").eqNullSafe(F.col("f.account"))
    same = F.coalesce((F.col("s.total") == F.col("f.total")) & (F.col("s.counts") == F.col("f.counts")), F.lit(False))
    both = stored.join(fresh, same_key, "full_outer").select(
        *(F.coalesce(f"s.{k}", f"f.{k}").alias(k) for k in key),
        F.coalesce("n", F.lit(0)).alias("n"),
        F.col("f.window_start").isNotNull().alias("sourced"),
        same.alias("same"),
    )
    status = (
        F.when(F.sum("n") == 0, "unstored").when(~F.bool_or("sourced"), "unsourced").when(F.bool_and("same"), "same").otherwise("changed")
    )
    return both.groupBy(*key).agg(F.sum("n").alias("stored_rows"), status.alias("status"))


# DuckDB statements of the results above, over the same tables.

ACCOUNT_STATEMENT_SQL = "WITH " + PARSED_MESSAGES_SQL + """
, once AS (
  SELECT DISTINCT topic, value, account, seqid, event_time, tx_type, coalesce(amount_long, 0) AS amount
  FROM tx WHERE event_time IS NOT NULL AND NOT starts_with(txt, 'updatedo')
)
SELECT account, row_number() OVER w AS position, topic, seqid, event_time, tx_type, amount,
       CAST(sum(amount) OVER w AS BIGINT) AS running_total
FROM once WINDOW w AS (PARTITION BY account ORDER BY event_time, topic, value ROWS UNBOUNDED PRECEDING)"""

TRANSACTION_VELOCITY_SQL = f"""
SELECT account, position, event_time, amount, count(*) OVER w AS recent_count, CAST(sum(amount) OVER w AS BIGINT) AS recent_total
FROM ({ACCOUNT_STATEMENT_SQL})
WINDOW w AS (PARTITION BY account ORDER BY event_time RANGE BETWEEN INTERVAL 299 SECONDS PRECEDING AND CURRENT ROW)"""

COMPACTED_TOPIC_TABLE_SQL = """
WITH newest AS (
  SELECT DISTINCT topic, "partition", "key", "offset", value, "timestamp" FROM tx_messages WHERE "key" IS NOT NULL
  QUALIFY "offset" = max("offset") OVER (PARTITION BY topic, "partition", "key")
)
SELECT * FROM newest WHERE value IS NOT NULL"""

TOPIC_KEY_PROFILE_SQL = """
WITH msg AS (SELECT DISTINCT topic, "partition", "offset", "key", "timestamp" FROM tx_messages)
SELECT topic, "key", count(*) AS messages, count(DISTINCT "partition") AS partitions,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM msg GROUP BY topic, "key\""""

# Bytes are compared as hexadecimal text: 'updatedo' is 16 digits, with ': ' 20.
_COPIES_SQL = """
WITH msg AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", hex(value) AS h FROM tx_messages WHERE value IS NOT NULL
), copies AS (
  SELECT topic, "timestamp", substr(h, 21) AS h FROM msg WHERE starts_with(h, hex('updatedo: '::BLOB))
), originals AS (
  SELECT topic, "timestamp", h FROM msg WHERE NOT starts_with(h, hex('updatedo'::BLOB))
)"""

REPUBLISH_RECONCILIATION_SQL = _COPIES_SQL + """
, marked AS (SELECT topic, h, 1 AS o, 0 AS c FROM originals UNION ALL SELECT topic, h, 0, 1 FROM copies)
SELECT topic, unhex(h) AS value, CAST(sum(o) AS BIGINT) AS originals, CAST(sum(c) AS BIGINT) AS copies
FROM marked GROUP BY topic, h HAVING sum(o) <> sum(c)"""

LATE_COPY_AUDIT_SQL = _COPIES_SQL + """
, lags AS (
  SELECT c.topic, epoch_us(c."timestamp") AS copied_at, epoch_us(c."timestamp") - epoch_us(o."timestamp") AS lag
  FROM copies c ASOF LEFT JOIN originals o ON c.topic = o.topic AND c.h = o.h AND c."timestamp" > o."timestamp"
)
SELECT topic, make_timestamp(CAST(floor(copied_at / 3600000000) AS BIGINT) * 3600000000) AS hour_start,
       count(*) AS copies, count(lag) AS late_copies, avg(lag) / 1e6 AS avg_lag_seconds, max(lag) / 1e6 AS max_lag_seconds
FROM lags GROUP BY ALL"""

WINDOW_SUMMARY_DRIFT_SQL = f"""
WITH fresh AS ({WINDOWED_TX_SUMMARY_SQL}), compared AS (
  SELECT coalesce(s.window_start, f.window_start) AS window_start, coalesce(s.account, f.account) AS account,
         s.window_start IS NOT NULL AS is_stored, f.window_start IS NOT NULL AS is_fresh,
         coalesce(s.total_amount = f.total_amount AND
           list_sort(list_transform(map_entries(s.bucket_counts), lambda e: (e."key", list_sort(map_entries(e."value")))::VARCHAR))
           = list_sort(list_transform(map_entries(f.bucket_counts), lambda e: (e."key", list_sort(map_entries(e."value")))::VARCHAR)),
           false) AS is_same
  FROM window_summaries s FULL JOIN fresh f ON s.window_start = f.window_start AND s.account IS NOT DISTINCT FROM f.account
)
SELECT window_start, account, count(*) FILTER (WHERE is_stored) AS stored_rows,
       CASE WHEN NOT bool_or(is_stored) THEN 'unstored' WHEN NOT bool_or(is_fresh) THEN 'unsourced'
            WHEN bool_and(is_same) THEN 'same' ELSE 'changed' END AS status
FROM compared GROUP BY window_start, account"""
