"""The tag that marks a republished message."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txflow.config import TAG_MARKER, TAG_PREFIX


def has_marker(value: Column, marker: str = TAG_MARKER, binary: bool = False) -> Column:
    """Literal, case-sensitive prefix test; NULL for a NULL value.

    With ``binary=True`` the test runs on the raw bytes, so it needs no decoding;
    for an ASCII marker it agrees with the test on decoded text. ``startswith``
    keeps ``%`` and ``_`` in a marker literal, unlike ``LIKE``.
    """
    if binary:
        raw = marker.encode("utf-8")
        return F.substring(value, 1, len(raw)) == F.lit(raw)
    return value.startswith(marker)


def tag_value(value: Column, prefix: str = TAG_PREFIX) -> Column:
    """Prefix a value with the tag. Already tagged values are prefixed again."""
    return F.concat(F.lit(prefix), value)
