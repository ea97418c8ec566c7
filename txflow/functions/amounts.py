"""The two readings of a transaction amount, and its size bucket.

The same amount text is read twice: as a floating number for the size bucket and
as a whole number for totals. ``300.7`` is therefore Average but adds 300, and
``1e3`` is Large but adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txflow.config import AVERAGE, AVERAGE_LIMIT, LARGE, LARGE_LIMIT, LOW

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. ASCII digits only.
DECIMAL_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Not-a-number and infinity, in any case, with an optional sign.
SPECIAL_NUMBER = r"^[+-]?(?i:nan|infinity)\z"
# A whole amount: optional sign, ASCII digits, then optionally '.' and digits.
WHOLE_AMOUNT = r"^([+-]?[0-9]+)([.][0-9]*)?\z"
# White space around an amount (space, tab, CR, LF, vertical tab, form feed).
# Patterns end in \z, not $, which in Java also matches before a final line break.
SURROUNDING_SPACE = r"^\s+|\s+\z"


def amount_double(amount: Column) -> Column:
    """Trimmed amount read as a double (exponent, NaN, Infinity allowed); else NULL."""
    trimmed = F.regexp_replace(amount, SURROUNDING_SPACE, "")
    readable = trimmed.rlike(DECIMAL_NUMBER) | trimmed.rlike(SPECIAL_NUMBER)
    return F.when(readable, trimmed.try_cast("double"))


def is_whole_amount(amount: Column) -> Column:
    """True when the untrimmed amount is sign, digits and an optional '.digits' part."""
    return amount.rlike(WHOLE_AMOUNT)


def amount_long(amount: Column) -> Column:
    """Integer part of a whole amount if it fits 64 bits; NULL otherwise.

    ``'300.7'`` gives 300, ``'-200.7'`` gives -200, ``'12.'`` gives 12, while
    ``'1e3'``, ``' 300'`` and full-width digits give NULL.
    """
    integer_part = F.regexp_extract(amount, WHOLE_AMOUNT, 1)
    return F.when(is_whole_amount(amount), integer_part.try_cast("bigint"))


def amount_bucket(
    value: Column,
    average_limit: float = AVERAGE_LIMIT,
    large_limit: float = LARGE_LIMIT,
    labels: tuple[str, str, str] = (LOW, AVERAGE, LARGE),
) -> Column:
    """Size bucket of a double amount: above ``large_limit`` Large, above
    ``average_limit`` Average, otherwise Low. NULL and NaN are Low (NaN would
    otherwise compare above every number in Spark SQL)."""
    low, average, large = labels
    return (
        F.when(value.isNull() | F.isnan(value), F.lit(low))
        .when(value > F.lit(large_limit), F.lit(large))
        .when(value > F.lit(average_limit), F.lit(average))
        .otherwise(F.lit(low))
    )
