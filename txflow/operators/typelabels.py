"""One label for transaction types that differ only in case or outer white space, in nested count maps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txflow.operators.summaries import collect_entries, nested_map
from txflow.operators.upsert import BROADCAST_LIMIT, KEY_ROW_OVERHEAD, materialized

SPACES = " \t\r\n"


def stripped(tx_type: Column) -> Column:
    return F.btrim(tx_type, F.lit(SPACES))


def type_labels(cells: DataFrame) -> DataFrame:
    """``same`` (the type without outer white space, in lower case) and its ``label``: of its spellings the one with the highest sum of
    ``tx_count`` in all cells, the first by code point among equals."""
    sums = cells.groupBy(stripped(F.col("tx_type")).alias("spelling")).agg(F.coalesce(F.sum("tx_count"), F.lit(0)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("minus_n"), "spelling"))
    return sums.groupBy(F.lower("spelling").alias("same")).agg(best.getField("spelling").alias("label"))


def sent_along(labels: DataFrame, limit: int = BROADCAST_LIMIT) -> DataFrame:
    """``labels`` to join with, broadcast while they surely take fewer bytes than ``limit``.

    There are few types as a rule. A join that shuffles by type would then bring the cells of the whole table to a few tasks."""
    labels = materialized(labels, "type_labels")
    size = labels.agg(F.sum(F.octet_length("same") + F.octet_length("label") + KEY_ROW_OVERHEAD)).first()[0]
    return F.broadcast(labels) if (size or 0) <= limit else labels


def clean_types(rows: DataFrame, row_id: str) -> DataFrame:
    """``rows`` with each type key of ``bucket_counts`` replaced by its label, counts of equal labels added bucket by bucket.

    ``row_id`` names a column that numbers the rows; it is left out of the result. NULL adds nothing: a map or a count is NULL only if all
    that went into it is. Empty maps stay."""
    types = rows.select(row_id, F.explode("bucket_counts").alias("tx_type", "inner"))
    cells = types.select(row_id, "tx_type", F.col("inner").isNotNull().alias("given"), F.explode_outer("inner").alias("bucket", "tx_count"))
    cells = cells.withColumn("same", F.lower(stripped(F.col("tx_type"))))
    summed = cells.join(sent_along(type_labels(cells)), "same").groupBy(row_id, "label", "bucket").agg(F.sum("tx_count").alias("tx_count"), F.max("given").alias("given"))
    by_type = summed.groupBy(row_id, "label").agg(
        F.max("given").alias("given"), collect_entries(F.col("bucket"), F.col("tx_count"), F.col("bucket").isNotNull()).alias("counts")
    )
    by_type = by_type.select(row_id, "label", F.when(F.col("given"), F.col("counts")).alias("counts"))
    cleaned = by_type.groupBy(row_id).agg(nested_map(collect_entries(F.col("label"), F.col("counts"))).alias("_cleaned"))
    joined = rows.join(cleaned, row_id, "left")
    return joined.withColumn("bucket_counts", F.coalesce("_cleaned", "bucket_counts")).drop("_cleaned", row_id)
