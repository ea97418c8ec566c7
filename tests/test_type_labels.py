"""Cleaning the types of stored summaries, against a version in plain Python."""

import os
from collections import Counter, defaultdict

import pytest

from txflow.operators.typelabels import clean_types
from txflow.plans.summaries import summary_type_cleanup

COLUMNS = "_row int, bucket_counts map<string,map<string,bigint>>"


def add(values):
    given = [v for v in values if v is not None]
    return sum(given) if given else None


def plain(maps):
    spellings, same = Counter(), defaultdict(set)
    for m in maps:
        for t, counts in (m or {}).items():
            t = t.strip(" \t\r\n")
            spellings[t] += sum(n or 0 for n in (counts or {}).values())
            same[t.lower()].add(t)
    label = {k: min(v, key=lambda t: (-spellings[t], t)) for k, v in same.items()}
    out = []
    for m in maps:
        parts = defaultdict(list)
        for t, counts in (m or {}).items():
            parts[label[t.strip(" \t\r\n").lower()]].append(counts)
        merge = lambda cs: {b: add([c.get(b) for c in cs]) for b in {b for c in cs for b in c}}
        out.append(None if m is None else {t: merge([c for c in cs if c is not None]) if any(c is not None for c in cs) else None for t, cs in parts.items()})
    return out


def test_odd_maps(spark):
    maps = [
        {"Fuel": {"Low": 1}, " fuel\t": {"Low": 2, "Large": None}, "FUEL": None}, {"fuel": {"Low": 9}}, None, {}, {"FUEL ": None}, {"x": {}},
        {"b": {"Low": 1}}, {"B": {"Low": 1}}, {"\xa0b": {"Low": None}},
    ]
    rows = spark.createDataFrame(list(enumerate(maps)), COLUMNS).selectExpr("_row", "_row AS n", "bucket_counts")
    found = {r.n: r.bucket_counts for r in clean_types(rows, "_row").collect()}
    assert [found[i] for i in range(len(maps))] == plain(maps)
    assert found[0] == {"fuel": {"Low": 3, "Large": None}} and found[6] == {"B": {"Low": 1}}


def test_cells_are_not_dealt_out_by_type(spark):
    """Three types would leave the whole table to three tasks."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(1000).selectExpr("id AS _row", "map(concat('t', id % 3), map('Low', id)) AS bucket_counts")
        plan = clean_types(rows, "_row")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin [same" in plan and "SortMergeJoin [same" not in plan


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_stored_summaries(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = spark.read.parquet(f"{tables}/window_summaries.parquet").collect()
    spelled = lambda r, m: (r.window_start, r.account, r.total_amount, repr(m and {t: c and sorted(c.items()) for t, c in sorted(m.items())}))
    want = Counter(spelled(r, m) for r, m in zip(rows, plain([r.bucket_counts for r in rows])))
    assert Counter(spelled(r, r.bucket_counts) for r in summary_type_cleanup(spark, tables).collect()) == want
