"""Batch jobs over the topic export ``tx_messages``: decoding, parsing, encoding,
filters, tagging, validation, publishing and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txflow.config import KEYED_TX_TOPIC, TAG_MARKER, TAG_PREFIX
from txflow.functions.amounts import amount_bucket, amount_double, amount_long
from txflow.functions.tags import has_marker, tag_value
from txflow.functions.text import decode_utf8, field, split_fields
from txflow.functions.times import format_event_time, parse_event_time
from txflow.operators import audit
from txflow.operators.mapping import map_records
from txflow.operators.parsing import (
    PARSED_COLUMNS,
    encode_transactions,
    parse_transactions,
    transaction_line,
    validate_transactions,
)
from txflow.plans import job
from txflow.session import run_dir
from txflow.sources.sinks import read_file_topic, read_or_empty, write_split, write_topic
from txflow.sources.tables import table_path
from txflow.sources.topics import decode_messages, distinct_messages, read_messages

KEY = ["topic", "partition", "offset"]


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_messages(spark, table_path(tables_dir, "tx_messages"))


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message once with its value; the common input of the parsing jobs."""
    return distinct_messages(messages(spark, tables_dir).select(*KEY, "value"))


def decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row, key and value decoded as UTF-8 (repeated rows included)."""
    return decode_messages(messages(spark, tables_dir))


@job
def decode_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and value bytes as text, row for row."""
    return decoded(spark, tables_dir)


@job
def topic_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message once with its metadata and decoded key and value."""
    distinct = distinct_messages(messages(spark, tables_dir))
    return distinct.select(
        *KEY,
        "timestamp",
        "timestampType",
        decode_utf8("key").alias("key_text"),
        decode_utf8("value").alias("value_text"),
    )


@job
def split_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's value split at every comma, with the field count."""
    fields = split_fields(decode_utf8("value"))
    return (
        distinct_values(spark, tables_dir)
        .select(*KEY, fields.alias("fields"))
        .withColumn("field_count", F.when(F.col("fields").isNotNull(), F.size("fields")))
    )


@job
def parse_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's line as seqid, event time, account, amount text and type."""
    return parse_transactions(distinct_values(spark, tables_dir), keep=KEY)


@job
def parse_event_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field 1 of each line and its reading as a UTC event time."""
    text = field(split_fields(decode_utf8("value")), 1)
    return (
        distinct_values(spark, tables_dir)
        .select(*KEY, text.alias("time_text"))
        .withColumn("event_time", parse_event_time(F.col("time_text")))
    )


@job
def format_event_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed event times written back as month-first, 24-hour text."""
    parsed = parse_event_time_job(spark, tables_dir).where(F.col("event_time").isNotNull())
    return parsed.select(*KEY, format_event_time(F.col("event_time")).alias("event_time_text"))


def amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    values = distinct_values(spark, tables_dir).where(F.col("value").isNotNull())
    return values.select(*KEY, field(split_fields(decode_utf8("value")), 3).alias("amount"))


@job
def amount_bucket_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each amount read as a double and labelled Low, Average or Large."""
    rows = amounts(spark, tables_dir).withColumn("amount_value", amount_double(F.col("amount")))
    return rows.withColumn("bucket", amount_bucket(F.col("amount_value")))


@job
def coerce_amount_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each amount read both as a double (for buckets) and a whole number (for totals)."""
    return amounts(spark, tables_dir).withColumns(
        {"amount_double": amount_double(F.col("amount")), "amount_long": amount_long(F.col("amount"))}
    )


@job
def encode_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed transactions back to comma-separated lines (four fields when untyped)."""
    values = distinct_values(spark, tables_dir).where(F.col("value").isNotNull())
    return encode_transactions(parse_transactions(values, keep=KEY), keep=KEY)


@job
def filter_untagged(spark: SparkSession, tables_dir: str, marker: str = TAG_MARKER) -> DataFrame:
    """Decoded messages whose value does not begin with the marker (NULLs dropped)."""
    rows = decoded(spark, tables_dir)
    return rows.where(F.col("value").isNotNull() & ~has_marker(F.col("value"), marker))


@job
def filter_tagged(spark: SparkSession, tables_dir: str, marker: str = TAG_MARKER) -> DataFrame:
    """Decoded messages whose value begins with the marker (NULLs dropped)."""
    rows = decoded(spark, tables_dir)
    return rows.where(has_marker(F.col("value"), marker))


@job
def tag_messages(spark: SparkSession, tables_dir: str, prefix: str = TAG_PREFIX) -> DataFrame:
    """Every non-NULL decoded value with the tag in front; the key is dropped."""
    rows = decoded(spark, tables_dir).where(F.col("value").isNotNull())
    return rows.select(tag_value(F.col("value"), prefix).alias("value"))


@job
def transaction_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sort messages into valid lines and rejects with one reason each.

    One pass writes valid lines as parsed rows to ``table`` and rejects with their
    reason to ``quarantine`` (under a new run folder); the result lists every
    message with ``valid`` and ``reason``, read back from what was written.
    """
    checked = validate_transactions(distinct_values(spark, tables_dir))
    folder = run_dir(spark, "transaction_line_validation")
    table, quarantine = write_split(checked, "valid", folder)
    schema = checked.schema
    written = read_or_empty(spark, table, schema).unionByName(read_or_empty(spark, quarantine, schema))
    return written.select(*KEY, F.col("reason").isNull().alias("valid"), "reason")


@job
def publish_transactions_keyed(
    spark: SparkSession, tables_dir: str, topic: str = KEYED_TX_TOPIC, fmt: str = "parquet", options=None
) -> DataFrame:
    """Publish each parsed transaction with a readable time and an account as a keyed
    message (key the account, value the re-encoded line) to ``topic``."""
    parsed = parse_transactions(distinct_values(spark, tables_dir), keep=[])
    publishable = parsed.where(F.col("event_time").isNotNull() & F.col("account").isNotNull())
    out = publishable.select(
        F.col("account").alias("key"), transaction_line(*(F.col(c) for c in PARSED_COLUMNS)).alias("value")
    )
    if fmt == "kafka":
        write_topic(out, topic, fmt, options=options)
        return out.select(F.lit(topic).alias("topic"), "key", "value")
    folder = run_dir(spark, "publish_transactions_keyed")
    write_topic(out, topic, fmt, folder, options)
    published = read_file_topic(spark, folder, topic, fmt)
    return published.select("topic", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


@job
def topic_offset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: messages, repeats, offset range and gaps, broker times."""
    rows = messages(spark, tables_dir).select(*KEY, "timestamp", "value")
    return audit.topic_offset_summary(rows)


@job
def late_arrival_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event-time hour: messages, those beyond the watermark delay, largest delay."""
    rows = distinct_messages(messages(spark, tables_dir).select(*KEY, "value", "timestamp"))
    parsed = parse_transactions(rows.where(F.col("value").isNotNull()), keep=["timestamp"])
    return audit.late_arrival_audit(parsed)


def tag_record(record: dict) -> dict:
    """A user record function: the tagged value of a decoded message."""
    return {"value": TAG_PREFIX + record["value"]}


@job
def map_records_tagging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user function applied to each untagged decoded record, giving a one-field
    record with the tagged value."""
    return map_records(filter_untagged(spark, tables_dir), tag_record, "value string")


# DuckDB SQL stating what the message jobs compute, over a view ``tx_messages``.
# Shared steps: each message once, value decoded (in an undecodable value each
# non-ASCII byte becomes U+FFFD, keeping comma positions), split, parsed, with both
# amount readings.
PARSED_MESSAGES_SQL = r"""
msg AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM tx_messages
), decoded AS (
  SELECT *, coalesce(try(decode(value)),
    regexp_replace(CAST(value AS VARCHAR), '\\x[89A-Fa-f][0-9A-Fa-f]', '�', 'g')) AS txt FROM msg
), split AS (
  SELECT *, string_split(txt, ',') AS flds FROM decoded
), parsed AS (
  SELECT *, flds[1] AS seqid,
    CASE WHEN regexp_full_match(flds[2], '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(flds[2], '%m/%d/%Y %H:%M:%S') END AS event_time,
    flds[3] AS account, flds[4] AS amount, flds[5] AS tx_type,
    regexp_replace(flds[4], '^\s+|\s+$', '', 'g') AS amount_trim
  FROM split
), readings AS (
  SELECT *,
    CASE WHEN regexp_full_match(amount_trim, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
           OR regexp_full_match(amount_trim, '[+-]?(?i:nan|infinity)')
         THEN try_cast(amount_trim AS DOUBLE) END AS amount_double,
    CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+([.][0-9]*)?')
         THEN try_cast(regexp_extract(amount, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS amount_long
  FROM parsed
), tx AS (
  SELECT *,
    CASE WHEN amount_double IS NULL OR isnan(amount_double) THEN 'Low'
         WHEN amount_double > 450 THEN 'Large' WHEN amount_double > 300 THEN 'Average'
         ELSE 'Low' END AS bucket,
    coalesce(tx_type, '(unknown)') AS type_key
  FROM readings
)"""

PARSE_TRANSACTIONS_SQL = "WITH " + PARSED_MESSAGES_SQL + """
SELECT topic, "partition", "offset", seqid, event_time, account, amount, tx_type FROM tx"""

AMOUNT_BUCKET_SQL = "WITH " + PARSED_MESSAGES_SQL + """
SELECT topic, "partition", "offset", amount, amount_double AS amount_value, bucket
FROM tx WHERE value IS NOT NULL"""

COERCE_AMOUNT_SQL = "WITH " + PARSED_MESSAGES_SQL + """
SELECT topic, "partition", "offset", amount, amount_double, amount_long
FROM tx WHERE value IS NOT NULL"""

PARSE_EVENT_TIME_SQL = "WITH " + PARSED_MESSAGES_SQL + """
SELECT topic, "partition", "offset", flds[2] AS time_text, event_time FROM tx"""

FORMAT_EVENT_TIME_SQL = "WITH " + PARSED_MESSAGES_SQL + """
SELECT topic, "partition", "offset", strftime(event_time, '%m/%d/%Y %H:%M:%S') AS event_time_text
FROM tx WHERE event_time IS NOT NULL"""

SPLIT_FIELDS_SQL = "WITH " + PARSED_MESSAGES_SQL + """
SELECT topic, "partition", "offset", flds AS fields, CAST(len(flds) AS INTEGER) AS field_count FROM tx"""

TOPIC_OFFSET_SUMMARY_SQL = """
WITH per_offset AS (
  SELECT topic, "partition", "offset", count(*) AS n, min("timestamp") AS t0, max("timestamp") AS t1,
         max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS null_value
  FROM tx_messages GROUP BY ALL
)
SELECT topic, "partition", count(*) AS messages, CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       min(t0) AS first_time, max(t1) AS last_time, CAST(sum(null_value) AS BIGINT) AS null_values
FROM per_offset GROUP BY topic, "partition"
"""

LATE_ARRIVAL_AUDIT_SQL = "WITH " + PARSED_MESSAGES_SQL + """
, delays AS (
  SELECT make_timestamp(CAST(floor(epoch_us(event_time) / 3600000000) AS BIGINT) * 3600000000) AS hour_start,
         (epoch_us("timestamp") - epoch_us(event_time)) / 1000000.0 AS delay
  FROM tx WHERE value IS NOT NULL AND event_time IS NOT NULL
)
SELECT hour_start, count(*) AS tx_count, count(*) FILTER (WHERE delay > 600) AS late_count,
       max(delay) AS max_delay_seconds
FROM delays GROUP BY hour_start
"""

FILTER_TAGGED_SQL = """
SELECT coalesce(try(decode(key)), CAST(key AS VARCHAR)) AS key, decode(value) AS value
FROM tx_messages WHERE starts_with(coalesce(try(decode(value)), CAST(value AS VARCHAR)), 'updatedo')
"""

# Text of a byte column: UTF-8, and where that fails, each non-ASCII byte as U+FFFD.
def _decoded_sql(column: str) -> str:
    return (
        f"coalesce(try(decode({column})), "
        f"regexp_replace(CAST({column} AS VARCHAR), '\\\\x[89A-Fa-f][0-9A-Fa-f]', '�', 'g'))"
    )


DECODE_MESSAGES_SQL = f"""
SELECT {_decoded_sql('key')} AS key, {_decoded_sql('value')} AS value FROM tx_messages
"""

FILTER_UNTAGGED_SQL = f"""
SELECT key, value FROM ({DECODE_MESSAGES_SQL}) WHERE value IS NOT NULL AND NOT starts_with(value, 'updatedo')
"""

TAG_MESSAGES_SQL = f"""
SELECT 'updatedo: ' || value AS value FROM ({DECODE_MESSAGES_SQL}) WHERE value IS NOT NULL
"""

MAP_RECORDS_TAGGING_SQL = f"""
SELECT 'updatedo: ' || value AS value FROM ({FILTER_UNTAGGED_SQL})
"""

TOPIC_TAIL_SQL = f"""
SELECT topic, "partition", "offset", "timestamp", timestampType,
       {_decoded_sql('key')} AS key_text, {_decoded_sql('value')} AS value_text
FROM (SELECT DISTINCT * FROM tx_messages)
"""

TRANSACTION_LINE_VALIDATION_SQL = "WITH " + PARSED_MESSAGES_SQL + """
, checked AS (
  SELECT topic, "partition", "offset",
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN len(flds) < 4 THEN 'too_few_fields'
         WHEN event_time IS NULL THEN 'bad_time'
         WHEN NOT regexp_full_match(amount, '[+-]?[0-9]+([.][0-9]*)?') THEN 'bad_amount'
         WHEN len(flds) > 5 THEN 'too_many_fields' END AS reason
  FROM tx
)
SELECT topic, "partition", "offset", reason IS NULL AS valid, reason FROM checked"""

ENCODE_TRANSACTIONS_SQL = "WITH " + PARSED_MESSAGES_SQL + """
SELECT topic, "partition", "offset",
  concat_ws(',', coalesce(seqid, ''), coalesce(strftime(event_time, '%m/%d/%Y %H:%M:%S'), ''),
            coalesce(account, ''), coalesce(amount, ''))
  || CASE WHEN tx_type IS NULL THEN '' ELSE ',' || tx_type END AS line
FROM tx WHERE value IS NOT NULL"""

PUBLISH_TRANSACTIONS_KEYED_SQL = "WITH " + PARSED_MESSAGES_SQL + """
SELECT 'payments.tx.keyed' AS topic, account AS key,
  concat_ws(',', coalesce(seqid, ''), strftime(event_time, '%m/%d/%Y %H:%M:%S'), account, coalesce(amount, ''))
  || CASE WHEN tx_type IS NULL THEN '' ELSE ',' || tx_type END AS value
FROM tx WHERE event_time IS NOT NULL AND account IS NOT NULL"""
