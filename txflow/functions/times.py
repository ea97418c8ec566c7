"""Event-time parsing, formatting and period alignment.

All three are independent of the session time zone: event times are read and
written as UTC wall-clock text, and periods are aligned on the epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txflow.config import EVENT_TIME_PATTERN

# Exact layout of an event time: two-digit month, day, hour, minute and second,
# four-digit year, single separators and nothing else.
EVENT_TIME_LAYOUT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_event_time(text: Column, pattern: str = EVENT_TIME_PATTERN) -> Column:
    """Read ``MM/dd/yyyy HH:mm:ss`` text as a UTC timestamp; NULL unless it is exact.

    Unpadded parts, other layouts, fractions, surrounding spaces and impossible
    dates (02/30, hour 24) give NULL rather than an error. The fixed ``+00:00``
    offset makes the result independent of the session time zone.
    """
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit(pattern + " xxx"))
    return F.when(text.rlike(EVENT_TIME_LAYOUT), parsed)


def format_event_time(ts: Column) -> Column:
    """Write a timestamp as ``MM/dd/yyyy HH:mm:ss`` UTC text, fractions of a second
    dropped; the inverse of :func:`parse_event_time`.

    The date and the time of day are computed from epoch seconds, so the text does
    not depend on the session time zone (not even across its daylight-saving gaps).
    """
    seconds = F.floor(F.unix_micros(ts) / F.lit(1_000_000))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / F.lit(86400)).cast("int"))
    of_day = F.pmod(seconds, F.lit(86400))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        F.date_format(day, "MM/dd/yyyy"),
        F.lit(" "),
        two(F.floor(of_day / 3600)),
        F.lit(":"),
        two(F.floor(F.pmod(of_day, F.lit(3600)) / 60)),
        F.lit(":"),
        two(F.pmod(of_day, F.lit(60))),
    )


def period_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned period of ``seconds`` that holds ``ts``.

    Equals ``window(ts, ...).start`` for tumbling windows (5 minutes, an hour, a
    UTC day) but is a plain projection, so batch plans need no window struct.
    """
    micros = F.unix_micros(ts)
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def month_start(ts: Column) -> Column:
    """Midnight UTC of the first day of the calendar month that holds ``ts``.

    The UTC date is computed from epoch seconds, truncated to its month as a date
    (dates carry no zone) and turned back into a timestamp from epoch days, so the
    result does not depend on the session time zone.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
    first = F.trunc(day, "month")
    return F.timestamp_seconds(F.unix_date(first).cast("bigint") * F.lit(86400))
