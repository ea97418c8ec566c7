"""Embedding columns: which vectors count, and Arrow lists as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> F.Column:
    """True for a vector without NULL or non-finite components that isn't all zero."""
    v = F.col(vector)
    fine = F.forall(v, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x))
    return F.coalesce(fine & F.exists(v, lambda x: x != 0), F.lit(False))


def usable_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector counts: usable, and as long as most of them are."""
    rows = rows.where(usable(vector))
    usual = rows.groupBy(F.size(vector).alias("d")).count().orderBy(F.desc("count"), "d").first()
    return rows.where(F.size(vector) == (usual["d"] if usual else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths as a double matrix with one row per list."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)
