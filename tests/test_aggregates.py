"""Aggregates and user-defined aggregates against brute-force Python."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from txflow.operators.aggregates import geometric_mean, global_average, product_sum, sum_count
from txflow.plans import records as R
from txflow.plans import summaries as S


def brute_product(xs):
    xs = [x for x in xs if x is not None]
    if any(math.isnan(x) for x in xs):
        return float("nan")
    if any(x == 0 for x in xs):
        return 0.0
    if not xs:
        return 1.0
    sign = -1.0 if sum(1 for x in xs if x < 0) % 2 else 1.0
    log_sum = math.fsum(math.log(abs(x)) for x in xs)
    return sign * math.exp(log_sum) if log_sum < 709.78 else sign * float("inf")


def brute_geo(xs):
    xs = [x for x in xs if x is not None]
    if not xs:
        return None
    if any(math.isnan(x) or x < 0 for x in xs):
        return float("nan")
    if any(x == 0 for x in xs):
        return 0.0
    return math.exp(math.fsum(math.log(x) for x in xs) / len(xs))


def close(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    if math.isinf(a) or math.isinf(b) or a == 0 or b == 0:
        return a == b
    return math.isclose(a, b, rel_tol=1e-9)


def test_product_and_geometric_mean_on_odd_values(spark):
    # Made-up groups: overflow part-way, zeros, negatives, NaN, NULL, empty.
    groups = {
        1: [1e150, 1e150, 1e150, 1e-150, 1e-150],
        2: [2.0, None, 3.0],
        3: [-2.0, 3.0, -4.0],
        4: [0.0, float("nan"), 5.0],
        5: [0.0, 5.0],
        6: [None, None],
        7: [1e200, 1e200],
        8: [1e-200, 1e-200],
        9: list(range(1, 400)),
    }
    rows = [(g, float(x) if x is not None else None, 1.0) for g, xs in groups.items() for x in xs]
    df = spark.createDataFrame(rows, "group_id long, x double, y double")
    prod = {r.group_id: r for r in product_sum(df, ["group_id"], "x", "y").collect()}
    geo = {r.group_id: r for r in geometric_mean(df, ["group_id"], "x", "y").collect()}
    for g, xs in groups.items():
        xs = [float(x) if x is not None else None for x in xs]
        assert close(prod[g].x_product, brute_product(xs)), (g, prod[g].x_product)
        assert prod[g].row_count == len(xs)
        assert close(geo[g].geo_mean, brute_geo(xs)), (g, geo[g].geo_mean)
        assert geo[g].x_count == sum(1 for x in xs if x is not None)
    assert geo[9].geo_mean == pytest.approx(148.230724, rel=1e-8)


def test_product_does_not_depend_on_order(spark, sf001):
    df = spark.read.parquet(f"{sf001}/measure_pairs.parquet")
    a = {r.group_id: r.x_product for r in product_sum(df, ["group_id"], "x", "y").collect()}
    b = {r.group_id: r.x_product for r in product_sum(df.orderBy(F.desc("rec_id")).repartition(5), ["group_id"], "x", "y").collect()}
    assert all(close(a[g], b[g]) for g in a)


def test_sum_count_and_average(spark):
    # Made-up salaries by name.
    rows = [("a", 3000), ("a", 3500), ("b", 4500), ("c", 4000), ("c", 200), ("c", 4000), ("d", 300), ("d", 300)]
    df = spark.createDataFrame(rows, "name string, salary long")
    got = {r.name: (r["sum"], r["count"]) for r in sum_count(df, ["name"], "salary").collect()}
    assert got == {"a": (6500, 2), "b": (4500, 1), "c": (8200, 3), "d": (600, 2)}
    avg = global_average(df, "salary").first()
    assert (avg["sum"], avg["count"], avg["mean"]) == (19800, 8, 2475.0)
    empty = global_average(df.where("false"), "salary").first()
    assert empty["count"] == 0 and empty["mean"] is None


def test_user_total_equals_builtin(spark, sf001):
    user = {(r.window_start, r.account): r.user_total for r in S.custom_aggregate_total(spark, sf001).collect()}
    built = {(r.window_start, r.account): r.total_amount for r in S.windowed_tx_summary(spark, sf001).collect()}
    assert user == built


def test_user_bucket_map_equals_builtin(spark, sf001):
    user = {(r.window_start, r.account): r.user_counts for r in S.custom_aggregate_bucket_map(spark, sf001).collect()}
    built = {(r.window_start, r.account): r.bucket_counts for r in S.windowed_tx_summary(spark, sf001).collect()}
    assert user == built


def test_typed_aggregate_equals_sum_count(spark, sf001):
    typed = {r.name: (r.average_salary["sum"], r.average_salary["count"]) for r in R.salary_typed_aggregate(spark, sf001).collect()}
    plain = {r.name: (r["sum"], r["count"]) for r in R.salary_sum_count(spark, sf001).collect()}
    assert typed == plain


def test_small_groups_from_a_range(spark):
    # Made-up range: x = id, y = id + 1 for id in 1..19, grouped by id % 3.
    df = spark.range(1, 20).selectExpr("id % 3 AS group_id", "CAST(id AS DOUBLE) AS x", "CAST(id + 1 AS DOUBLE) AS y")
    got = {r.group_id: r for r in geometric_mean(df, ["group_id"], "x", "y").collect()}
    counts = {r.group_id: r.row_count for r in product_sum(df, ["group_id"], "x", "y").collect()}
    assert counts == {0: 6, 1: 7, 2: 6}
    assert got[0].geo_mean == pytest.approx(8.981385, rel=1e-6) and got[0].y_sum == 69
    assert got[1].geo_mean == pytest.approx(7.301717, rel=1e-6) and got[1].y_sum == 77
    assert got[2].geo_mean == pytest.approx(7.706253, rel=1e-6) and got[2].y_sum == 63
