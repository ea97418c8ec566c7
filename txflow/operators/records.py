"""Record shape: lifting struct fields, and binding rows to a typed record.

Binding checks a table against a declared record type. A field declared
non-nullable is required; a required field inside an optional struct is required
only when the struct is present. Rows that fail go to a quarantine with the first
reason that applies; other columns of the table are kept, not dropped (unlike
``DataFrame.to``, which also fills missing columns with NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def flatten_structs(df: DataFrame) -> DataFrame:
    """Replace each top-level struct column by its fields, in place and in order.

    A NULL struct gives NULL fields. Field names must not clash with other columns.
    """
    cols: list[Column] = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StructType):
            cols.extend(F.col(f.name).getField(sub.name).alias(sub.name) for sub in f.dataType.fields)
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def required_field_checks(record: StructType) -> list[tuple[str, Column]]:
    """Ordered (reason, failing-condition) pairs for a record type.

    Top-level required fields come first, as ``missing_<field>``; then required
    fields inside optional structs, as ``missing_<struct>_field``.
    """
    checks: list[tuple[str, Column]] = []
    for f in record.fields:
        if not f.nullable:
            checks.append((f"missing_{f.name}", F.col(f.name).isNull()))
    for f in record.fields:
        if isinstance(f.dataType, StructType) and f.nullable:
            required = [sub.name for sub in f.dataType.fields if not sub.nullable]
            if required:
                missing = F.lit(False)
                for sub in required:
                    missing = missing | F.col(f.name).getField(sub).isNull()
                checks.append((f"missing_{f.name}_field", F.col(f.name).isNotNull() & missing))
    return checks


def bind_reason(record: StructType, first: list[tuple[str, Column]] | None = None) -> Column:
    """The first failing check's reason, or NULL when the row binds."""
    reason = None
    for name, failing in list(first or []) + required_field_checks(record):
        reason = F.when(failing, F.lit(name)) if reason is None else reason.when(failing, F.lit(name))
    return reason if reason is not None else F.lit(None).cast("string")


def bind_record(df: DataFrame, record: StructType, first: list[tuple[str, Column]] | None = None) -> DataFrame:
    """Add ``reason`` (NULL when the row binds) and cast the record's fields to their
    declared types; other columns are kept."""
    missing = [f.name for f in record.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table lacks record fields {missing}")
    casts = {
        f.name: F.col(f.name).cast(f.dataType.simpleString())
        for f in record.fields
        if df.schema[f.name].dataType.simpleString() != f.dataType.simpleString()
    }
    return df.withColumns(casts).withColumn("reason", bind_reason(record, first))
