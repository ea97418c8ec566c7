"""Column -> Column helpers. All of them are built-in Spark expressions, so they
stay inside whole-stage code generation and work on tables and streams."""

from txflow.functions.amounts import amount_bucket, amount_double, amount_long, is_whole_amount
from txflow.functions.tags import has_marker, tag_value
from txflow.functions.text import decode_utf8, field, split_fields
from txflow.functions.times import format_event_time, month_start, parse_event_time, period_start

__all__ = [
    "amount_bucket",
    "amount_double",
    "amount_long",
    "is_whole_amount",
    "has_marker",
    "tag_value",
    "decode_utf8",
    "field",
    "split_fields",
    "format_event_time",
    "month_start",
    "parse_event_time",
    "period_start",
]
