"""Column functions: event times, amounts, buckets, tags, decoding."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from txflow.functions import (
    amount_bucket,
    amount_double,
    amount_long,
    decode_utf8,
    format_event_time,
    has_marker,
    parse_event_time,
    period_start,
    split_fields,
    tag_value,
)


def one_column(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_event_time_accepts_only_exact_layout(spark):
    texts = [
        "01/05/2019 10:00:00",
        "1/05/2019 10:00:00",
        "01/05/20190 10:00:00",
        "02/30/2019 10:00:00",
        "02/29/2024 23:59:59",
        "01/05/2019 24:00:00",
        "01/05/2019 10:00:00 ",
        "01/05/2019 10:00:00\n",
        "01/05/2019 10:00:00.5",
        "2019-01-05 10:00:00",
        "01-05-2019 10:00:00",
        None,
    ]
    # The session runs in UTC, so collected times show the UTC wall clock.
    got = [r.t for r in one_column(spark, texts).select(parse_event_time(F.col("s")).alias("t")).collect()]
    want = [dt.datetime(2019, 1, 5, 10), None, None, None, dt.datetime(2024, 2, 29, 23, 59, 59)] + [None] * 7
    assert [g.replace(tzinfo=None) if g else None for g in got] == want


def test_event_time_round_trip_ignores_session_zone(spark):
    df = one_column(spark, ["12/31/1999 23:59:59", "03/08/2026 02:30:00"])
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = df.select(F.col("s"), format_event_time(parse_event_time(F.col("s"))).alias("back")).collect()
        starts = df.select(period_start(parse_event_time(F.col("s")), 300).cast("long").alias("p")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert all(r.s == r.back for r in rows)
    assert starts[0].p == 946684500  # 1999-12-31 23:55:00 UTC


AMOUNTS = [
    # text, double reading, whole reading, bucket
    ("300", 300.0, 300, "Low"),
    ("300.7", 300.7, 300, "Average"),
    ("450", 450.0, 450, "Average"),
    ("450.5", 450.5, 450, "Large"),
    ("1e3", 1000.0, None, "Large"),
    (" 300", 300.0, None, "Low"),
    ("451\r\n", 451.0, None, "Large"),
    ("12.", 12.0, 12, "Low"),
    ("-200.7", -200.7, -200, "Low"),
    ("+5", 5.0, 5, "Low"),
    (".5", 0.5, None, "Low"),
    ("３００", None, None, "Low"),
    ("NaN", float("nan"), None, "Low"),
    ("-infinity", float("-inf"), None, "Low"),
    ("Infinity", float("inf"), None, "Large"),
    ("inf", None, None, "Low"),
    ("1d", None, None, "Low"),
    ("1,000", None, None, "Low"),
    ("abc", None, None, "Low"),
    ("", None, None, "Low"),
    ("9223372036854775807", 9.223372036854776e18, 9223372036854775807, "Large"),
    ("9223372036854775808", 9.223372036854776e18, None, "Large"),
    (None, None, None, "Low"),
]


def test_amount_readings_and_bucket(spark):
    df = one_column(spark, [a[0] for a in AMOUNTS])
    d = amount_double(F.col("s"))
    rows = df.select(d.alias("d"), amount_long(F.col("s")).alias("l"), amount_bucket(d).alias("b")).collect()
    for (text, want_d, want_l, want_b), r in zip(AMOUNTS, rows):
        if want_d is None:
            assert r.d is None, text
        elif math.isnan(want_d):
            assert math.isnan(r.d), text
        else:
            assert r.d == pytest.approx(want_d), text
        assert r.l == want_l, text
        assert r.b == want_b, text


def test_decode_replaces_invalid_bytes_like_python(spark):
    raw = [b"abc\xff\xfedef", b"\xe2\x82", b"", None, b"\xef\xbb\xbfx\r\n", b"\xf0\x9f\x98\x80z", b"\xed\xa0\x80x"]
    rows = spark.createDataFrame([(b,) for b in raw], "b binary").select(decode_utf8("b").alias("s")).collect()
    assert [r.s for r in rows] == [None if b is None else b.decode("utf-8", "replace") for b in raw]


def test_split_keeps_empty_fields(spark):
    rows = one_column(spark, ["a,,b,", "", "x", None, '"q,r"']).select(split_fields(F.col("s")).alias("f")).collect()
    assert [r.f for r in rows] == [["a", "", "b", ""], [""], ["x"], None, ['"q', 'r"']]


def test_marker_is_literal_and_case_sensitive(spark):
    values = ["updatedo", "updatedo:x", "updatedo: x", "Updatedo: x", "UPDATEDO: x", " updatedo", "", "hello", None]
    df = one_column(spark, values)
    text = [r.m for r in df.select(has_marker(F.col("s")).alias("m")).collect()]
    raw = [r.m for r in df.select(has_marker(F.col("s").cast("binary"), binary=True).alias("m")).collect()]
    want = [True, True, True, False, False, False, False, False, None]
    assert text == want
    assert raw == want
    tagged = [r.t for r in df.select(tag_value(F.col("s")).alias("t")).collect()]
    assert tagged[:3] == ["updatedo: updatedo", "updatedo: updatedo:x", "updatedo: updatedo: x"]
    assert tagged[-1] is None
