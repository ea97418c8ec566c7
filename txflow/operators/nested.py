"""Binding rows to a declared record of any depth: structs, arrays and maps.

A field, array element or map value declared as not nullable is required wherever its parent is present. Each fault is reported with the
path to it: field names, map keys as stored and array positions from 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

PATHS = "array<array<string>>"


def missing_paths(value: Column, field: DataType, required: bool, path: Column) -> Column:
    """Paths to all required values that are NULL in ``value``, a column of type ``field`` found at ``path``."""
    parts = []
    if isinstance(field, StructType):
        parts = [missing_paths(value[f.name], f.dataType, not f.nullable, step(path, F.lit(f.name))) for f in field.fields if may_lack(f)]
    elif isinstance(field, MapType) and (not field.valueContainsNull or may_lack(StructField("", field.valueType))):
        parts = [each(F.map_entries(value), lambda e, i: missing_paths(e["value"], field.valueType, not field.valueContainsNull, step(path, e["key"].cast("string"))))]
    elif isinstance(field, ArrayType) and (not field.containsNull or may_lack(StructField("", field.elementType))):
        parts = [each(value, lambda e, i: missing_paths(e, field.elementType, not field.containsNull, step(path, i.cast("string"))))]
    none = F.array().cast(PATHS)
    inside = F.concat(*parts) if parts else none
    return F.when(value.isNotNull(), inside).otherwise(F.array(path) if required else none)


def may_lack(field: StructField) -> bool:
    """Whether a field of this type requires any value at all."""
    t = field.dataType
    if not field.nullable:
        return True
    if isinstance(t, StructType):
        return any(may_lack(f) for f in t.fields)
    if isinstance(t, MapType):
        return may_lack(StructField("", t.valueType, t.valueContainsNull))
    return isinstance(t, ArrayType) and may_lack(StructField("", t.elementType, t.containsNull))


def step(path: Column, name: Column) -> Column:
    return F.concat(path, F.array(name))


def each(values: Column, paths) -> Column:
    return F.flatten(F.transform(values, paths))


def bind_nested(df: DataFrame, record: StructType, faults: str = "faults") -> DataFrame:
    """``df`` with a column of the paths to every required value of ``record`` that is NULL; a row that binds has none.

    Other columns are kept. Raises an error if a field of the record is missing or has another type."""
    for f in record.fields:
        if f.name not in df.columns or df.schema[f.name].dataType.simpleString() != f.dataType.simpleString():
            raise ValueError(f"the table has no column {f.name} of type {f.dataType.simpleString()}")
    empty = F.array().cast("array<string>")
    parts = [missing_paths(F.col(f.name), f.dataType, not f.nullable, step(empty, F.lit(f.name))) for f in record.fields if may_lack(f)]
    return df.withColumn(faults, F.concat(*parts) if parts else F.array().cast(PATHS))
