"""Decoding and field splitting of message text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(col: Column | str) -> Column:
    """Bytes to text as UTF-8; each invalid byte sequence becomes U+FFFD.

    NULL stays NULL and the empty byte string becomes the empty string. Nothing is
    trimmed, so a byte-order mark or a trailing CR LF stays in the text.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def split_fields(text: Column | str) -> Column:
    """Split on every comma, keeping empty and trailing fields. Quotes mean nothing."""
    c = F.col(text) if isinstance(text, str) else text
    return F.split(c, ",", -1)


def field(fields: Column, index: int) -> Column:
    """0-based field of a split line; NULL when the line has fewer fields."""
    return F.get(fields, index)
