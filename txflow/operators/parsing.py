"""Transaction lines: parsing, re-encoding and validation.

A transaction line is ``seq,MM/dd/yyyy HH:mm:ss,account,amount,type`` with no
quoting or header; legacy producers omit the type. Parsing is positional: split
on every comma and take fields 0-4, so missing fields are NULL and extra ones are
ignored. Nothing checks the sequence field, so a tagged copy keeps its tag there
and still parses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txflow.config import UNKNOWN_TYPE
from txflow.functions.amounts import amount_bucket, amount_double, amount_long, is_whole_amount
from txflow.functions.text import decode_utf8, field, split_fields
from txflow.functions.times import format_event_time, parse_event_time

PARSED_COLUMNS = ["seqid", "event_time", "account", "amount", "tx_type"]


def message_fields(value: Column) -> Column:
    """The decoded message value split at every comma."""
    return split_fields(decode_utf8(value))


def parse_transactions(messages: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Add the five named fields of each message's transaction line.

    ``keep`` lists the input columns to carry along (by default all of them).
    A NULL value gives NULL in all five fields.
    """
    keep = list(messages.columns) if keep is None else keep
    fields = message_fields(F.col(value_col))
    return messages.select(*keep, fields.alias("_fields")).select(
        *keep,
        field(F.col("_fields"), 0).alias("seqid"),
        parse_event_time(field(F.col("_fields"), 1)).alias("event_time"),
        field(F.col("_fields"), 2).alias("account"),
        field(F.col("_fields"), 3).alias("amount"),
        field(F.col("_fields"), 4).alias("tx_type"),
    )


def with_amount_readings(parsed: DataFrame, amount_col: str = "amount") -> DataFrame:
    """Add ``amount_long`` (for totals), ``amount_double`` and ``bucket`` (for counts)."""
    amount = F.col(amount_col)
    double = amount_double(amount)
    return parsed.withColumns(
        {
            "amount_long": amount_long(amount),
            "amount_double": double,
            "bucket": amount_bucket(double),
        }
    )


def type_key(tx_type: Column, unknown: str = UNKNOWN_TYPE) -> Column:
    """The type as written, with a missing type mapped to ``unknown``."""
    return F.coalesce(tx_type, F.lit(unknown))


def transaction_line(
    seqid: Column, event_time: Column, account: Column, amount: Column, tx_type: Column
) -> Column:
    """The comma-joined line of a parsed transaction: five fields, or four when the
    type is NULL. Other NULL fields are written empty so positions do not shift
    (``concat_ws`` alone would skip them)."""
    front = [
        F.coalesce(seqid, F.lit("")),
        F.coalesce(format_event_time(event_time), F.lit("")),
        F.coalesce(account, F.lit("")),
        F.coalesce(amount, F.lit("")),
    ]
    return F.when(tx_type.isNull(), F.concat_ws(",", *front)).otherwise(F.concat_ws(",", *front, tx_type))


def encode_transactions(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parsed transactions back to lines, in a column ``line``; the inverse of parsing."""
    keep = [] if keep is None else keep
    line = transaction_line(*(F.col(c) for c in PARSED_COLUMNS))
    return parsed.select(*keep, line.alias("line"))


def validation_reason(value: Column, fields: Column, event_time: Column, amount: Column) -> Column:
    """The first reason a message is not a usable transaction line, else NULL.

    Order: NULL value, fewer than four fields, unreadable time, amount that is not
    a whole or decimal number without exponent, more than five fields.
    """
    n = F.size(fields)
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(n < 4, F.lit("too_few_fields"))
        .when(event_time.isNull(), F.lit("bad_time"))
        .when(~is_whole_amount(amount), F.lit("bad_amount"))
        .when(n > 5, F.lit("too_many_fields"))
    )


def validate_transactions(messages: DataFrame) -> DataFrame:
    """Parse each message and add ``reason`` (NULL when valid) and ``valid``."""
    fields = message_fields(F.col("value"))
    parsed = messages.select("topic", "partition", "offset", "value", fields.alias("_fields")).select(
        "topic",
        "partition",
        "offset",
        "value",
        "_fields",
        field(F.col("_fields"), 0).alias("seqid"),
        parse_event_time(field(F.col("_fields"), 1)).alias("event_time"),
        field(F.col("_fields"), 2).alias("account"),
        field(F.col("_fields"), 3).alias("amount"),
        field(F.col("_fields"), 4).alias("tx_type"),
    )
    reason = validation_reason(F.col("value"), F.col("_fields"), F.col("event_time"), F.col("amount"))
    return parsed.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).drop("_fields", "value")
