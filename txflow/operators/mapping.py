"""Applying a user function to each record, giving records of a new type."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txflow.session import ship_by_value


def map_records(
    df: DataFrame, fn: Callable[[dict[str, Any]], dict[str, Any]], schema: StructType | str
) -> DataFrame:
    """Apply ``fn`` to each record (a dict of column values) and return records of
    ``schema``. Rows travel to Python in Arrow batches, so integers stay exact beside NULLs; where the function can be
    written as a column expression, prefer the expression, which stays in the JVM.
    """
    ship_by_value()
    out_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(out_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([fn(r) for r in batch.to_pylist()], schema=arrow_schema)

    return df.mapInArrow(apply, out_schema)
