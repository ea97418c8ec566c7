"""Numeric group aggregates: sum/count pairs, means, products and geometric means.

All are built-in aggregate expressions, so Spark computes them partially on each
map task and merges the partial buffers after the shuffle; a hot group costs one
buffer per task, not one row per input row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Natural logarithm of the largest finite double; a log-sum above it overflows.
LOG_MAX_DOUBLE = math.log(1.7976931348623157e308)


def sum_count(df: DataFrame, keys: list[str], value: str, name: str | None = None) -> DataFrame:
    """Per group, the sum and count of non-NULL ``value``; it does not divide.

    With ``name`` the pair is one struct column ``name`` of (sum, count); otherwise
    two columns ``sum`` and ``count``. A 64-bit overflow raises (ANSI arithmetic).
    """
    total = F.sum(F.col(value)).alias("sum")
    count = F.count(F.col(value)).alias("count")
    if name:
        return df.groupBy(*keys).agg(F.struct(total, count).alias(name))
    return df.groupBy(*keys).agg(total, count)


def global_average(df: DataFrame, value: str) -> DataFrame:
    """One row over the whole table: sum, count and mean (NULL when count is 0)."""
    return df.agg(
        F.sum(F.col(value)).alias("sum"),
        F.count(F.col(value)).alias("count"),
        F.avg(F.col(value).cast("double")).alias("mean"),
    )


def _nan_count(x: Column) -> Column:
    return F.sum(F.when(F.isnan(x), 1).otherwise(0))


def product_parts(x: Column) -> list[Column]:
    """Aggregates from which :func:`finish_product` and :func:`finish_geometric_mean`
    build their results: NaN, zero, negative and non-NULL counts, the sum of
    natural logs of absolute values, and the plain product."""
    nonzero = F.when((x != 0) & ~F.isnan(x), x)
    return [
        _nan_count(x).alias("_nans"),
        F.sum(F.when(x == 0, 1).otherwise(0)).alias("_zeros"),
        F.sum(F.when(x < 0, 1).otherwise(0)).alias("_negatives"),
        F.count(x).alias("_n"),
        F.sum(F.log(F.abs(nonzero))).alias("_log_sum"),
        F.product(nonzero).alias("_plain"),
    ]


def _plain_product_ok() -> Column:
    """True where the plain product stayed in range and agrees with the log-space
    estimate, so it can be used for its last-bit accuracy."""
    sign = F.when(F.pmod(F.col("_negatives"), F.lit(2)) == 1, F.lit(-1.0)).otherwise(F.lit(1.0))
    log_sum = F.col("_log_sum")
    estimate = sign * F.exp(log_sum)
    plain = F.col("_plain")
    return (
        (F.abs(log_sum) < F.lit(LOG_MAX_DOUBLE - 1.0))
        & plain.isNotNull()
        & (plain != 0)
        & ~F.isnan(plain)
        & (F.abs(plain) != F.lit(float("inf")))
        & (F.abs(plain - estimate) <= F.abs(estimate) * F.lit(1e-9))
    )


def finish_product() -> Column:
    """The product of the non-NULL values rounded to a double, independent of order.

    NaN if a factor is NaN; 0 if a factor is 0; otherwise sign times
    ``exp(sum of logs)``, which gives infinity beyond the double range and 0 on
    underflow without overflowing part-way. Where the plain product is finite,
    non-zero and agrees, it is used for its last-bit accuracy. 1.0 when empty.
    """
    sign = F.when(F.pmod(F.col("_negatives"), F.lit(2)) == 1, F.lit(-1.0)).otherwise(F.lit(1.0))
    estimate = sign * F.exp(F.col("_log_sum"))
    plain = F.col("_plain")
    plain_ok = _plain_product_ok()
    return (
        F.when(F.col("_nans") > 0, F.lit(float("nan")))
        .when(F.col("_zeros") > 0, F.lit(0.0))
        .when(F.col("_n") == 0, F.lit(1.0))
        .when(plain_ok, plain)
        .otherwise(estimate)
    )


def finish_geometric_mean() -> Column:
    """n-th root of the product. Where the plain product stays in range it is the
    root of that product (exact for a single value); otherwise the exponent of the
    mean log, which stays finite when the product overflows. NULL with no values;
    NaN if one is NaN or negative; 0.0 if one is 0."""
    root = F.pow(F.col("_plain"), F.lit(1.0) / F.col("_n"))
    return (
        F.when(F.col("_n") == 0, F.lit(None).cast("double"))
        .when((F.col("_nans") > 0) | (F.col("_negatives") > 0), F.lit(float("nan")))
        .when(F.col("_zeros") > 0, F.lit(0.0))
        .when(_plain_product_ok(), root)
        .otherwise(F.exp(F.col("_log_sum") / F.col("_n")))
    )


def double_sum(y: Column) -> Column:
    """Sum of non-NULL doubles; NaN if one is NaN; 0.0 when there are none."""
    return F.coalesce(F.sum(y), F.lit(0.0))


def product_sum(df: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """Per group in one pass: row count, product of ``x`` and sum of ``y``, starting
    from 0, 1.0 and 0.0. NULLs are skipped by the product and the sum but counted
    as rows."""
    grouped = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"), *product_parts(F.col(x)), double_sum(F.col(y)).alias("y_sum")
    )
    return grouped.select(*keys, "row_count", finish_product().alias("x_product"), "y_sum")


def geometric_mean(df: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """Per group: count of non-NULL ``x``, geometric mean of ``x`` and sum of ``y``."""
    grouped = df.groupBy(*keys).agg(*product_parts(F.col(x)), double_sum(F.col(y)).alias("y_sum"))
    return grouped.select(*keys, F.col("_n").alias("x_count"), finish_geometric_mean().alias("geo_mean"), "y_sum")
