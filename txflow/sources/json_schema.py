"""Inferring one schema for JSON lines, and loading them with it.

Spark names the type of every record (``OBJECT<name: STRING, salary: BIGINT>``). Records of a file have few different
types, so these are counted first, and only the distinct ones are taken apart into fields and merged. Merging is done per
task before the shuffle and doesn't depend on the order of the lines.

Types that differ merge as follows: void (only nulls) yields to any type, ``bigint`` and ``double`` give ``double``, arrays merge
their elements and structs their fields, and other mixtures give ``string``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from txflow.session import ship_by_value
from txflow.sources.payroll import BLANK_LINE, JSON_OPTIONS, OBJECT_LINE

DUPLICATE_KEYS_CONF, CASE_CONF = "spark.sql.variant.allowDuplicateKeys", "spark.sql.caseSensitive"

# A type is the name of a plain one, ["array", element] or {key: type, ...}; all of them can be written as JSON.
JsonType = str | list | dict
_TOKEN = re.compile(r"`(?:[^`]|``)*`|[A-Za-z0-9_]+(?:\(\d+,\s*\d+\))?|[<>:,]")


def read_type(text: str) -> JsonType:
    """A type as Spark writes it for a variant, e.g. ``OBJECT<x: ARRAY<DECIMAL(2,1)>>``."""
    tokens = _TOKEN.findall(text)[::-1]

    def take() -> JsonType:
        name = tokens.pop()
        if name == "ARRAY":
            tokens.pop()
            found: JsonType = ["array", take()]
            tokens.pop()
        elif name == "OBJECT":
            found = {}
            while tokens.pop() != ">":  # "<" or ","; an object without keys is written OBJECT<>.
                if tokens[-1] == ">":
                    continue
                key = tokens.pop()
                tokens.pop()
                found[key[1:-1].replace("``", "`") if key[0] == "`" else key] = take()
        else:
            plain = {"BIGINT": "bigint", "BOOLEAN": "boolean", "VOID": "void", "DOUBLE": "double", "FLOAT": "double"}
            found = plain.get(name, "double" if name.startswith("DECIMAL") else "string")
        return found

    return take()


def merge_types(a: JsonType, b: JsonType) -> JsonType:
    """One type for the values of both."""
    if a == b or b == "void":
        return a
    if a == "void":
        return b
    if isinstance(a, list) and isinstance(b, list):
        return ["array", merge_types(a[1], b[1])]
    if isinstance(a, dict) and isinstance(b, dict):
        return {k: merge_types(a.get(k, "void"), b.get(k, "void")) for k in a | b}
    return "double" if a in ("bigint", "double") and b in ("bigint", "double") else "string"


def without_void(t: JsonType) -> JsonType:
    """The type with ``string`` in place of void."""
    if isinstance(t, list):
        return ["array", without_void(t[1])]
    if isinstance(t, dict):
        return {k: without_void(v) for k, v in t.items()}
    return "string" if t == "void" else t


def type_name(t: JsonType) -> str:
    """The type as text, struct keys in code-point order."""
    if isinstance(t, list):
        return f"array<{type_name(t[1])}>"
    return "struct<" + ",".join(f"{k}:{type_name(t[k])}" for k in sorted(t)) + ">" if isinstance(t, dict) else t


def spark_type(t: JsonType) -> DataType:
    if isinstance(t, list):
        return ArrayType(spark_type(t[1]))
    if isinstance(t, dict):
        return StructType([StructField(k, spark_type(t[k])) for k in sorted(t)])
    return StructType.fromDDL(f"x {t}").fields[0].dataType


def record_types(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``record_type`` and how many ``records`` have it. Lines that aren't one complete JSON object are left out.

    A key that an object repeats has its last value, given that the session allows repeated keys."""
    line = F.col(line_col)
    # As the only element of an array, a line with anything before or after its object fails to parse.
    values = F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<variant>", JSON_OPTIONS)
    types = lines.where(~line.rlike(BLANK_LINE) & line.rlike(OBJECT_LINE)).select(values.alias("v")).where(F.size("v") == 1)
    return types.select(F.schema_of_variant(F.get("v", F.lit(0))).alias("record_type")).where("record_type LIKE 'OBJECT<%'").groupBy("record_type").agg(F.count("*").alias("records"))


def field_types(types: DataFrame) -> DataFrame:
    """``field``, ``value_type``, the same as JSON in ``tree``, and ``records``, from the counted :func:`record_types`."""
    ship_by_value()
    schema = StructType.fromDDL("field string, value_type string, tree string, records bigint")
    arrow = to_arrow_schema(schema)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("record_type").to_pylist(), batch.column("records").to_pylist())
            found = [(k, type_name(t), json.dumps(t, sort_keys=True), n) for text, n in rows for k, t in read_type(text).items()]
            yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, r)) for r in found], schema=arrow)

    return types.mapInArrow(split, schema).groupBy("field", "value_type", "tree").agg(F.sum("records").alias("records"))


def merged_fields(fields: DataFrame) -> DataFrame:
    """``field``, ``merged_type`` and the same as JSON in ``merged_tree``, merged within each task and then across tasks."""
    ship_by_value()
    schema = StructType.fromDDL("field string, merged_type string, merged_tree string")
    arrow = to_arrow_schema(schema)

    def merged(batches: Iterable[pa.RecordBatch], last: bool) -> pa.Table:
        found: dict[str, JsonType] = {}
        for batch in batches:
            for field, text in zip(batch.column("field").to_pylist(), batch.column("merged_tree").to_pylist()):
                found[field] = merge_types(found.get(field, "void"), json.loads(text))
        trees = {k: without_void(t) if last else t for k, t in found.items()}
        rows = [{"field": k, "merged_type": type_name(t), "merged_tree": json.dumps(t, sort_keys=True)} for k, t in trees.items()]
        return pa.Table.from_pylist(rows, schema=arrow)

    parts = fields.select("field", F.col("tree").alias("merged_tree")).mapInArrow(lambda batches: merged(batches, False).to_batches(), schema)
    return parts.groupBy("field").applyInArrow(lambda group: merged(group.to_batches(), True), schema)


def infer_fields(lines: DataFrame, store: Callable[[DataFrame], DataFrame], line_col: str = "line") -> DataFrame:
    """Per field and type found in it: ``field``, ``value_type``, ``records``, and the type of all its values as text in ``merged_type`` and
    as JSON in ``merged_tree``. Records that lack the field are counted with a NULL ``value_type``.

    ``store`` writes a small intermediate table and reads it back."""
    with session_conf(lines.sparkSession, DUPLICATE_KEYS_CONF, "true"):
        types = store(record_types(lines, line_col))
    fields = store(field_types(types))
    total = types.agg(F.coalesce(F.sum("records"), F.lit(0)).alias("total"))  # One row.
    lacking = fields.groupBy("field").agg(F.sum("records").alias("having")).join(F.broadcast(total), F.lit(True))
    lacking = lacking.select("field", F.lit(None).cast("string").alias("value_type"), (F.col("total") - F.col("having")).alias("records")).where("records > 0")
    return fields.drop("tree").unionByName(lacking).join(merged_fields(fields), "field")


def inferred_schema(fields: DataFrame) -> StructType:
    """The schema that holds every value of the fields of :func:`infer_fields`."""
    return spark_type({r.field: json.loads(r.merged_tree) for r in fields.select("field", "merged_tree").distinct().collect()})


def load_records(lines: DataFrame, schema: StructType, path: str, line_col: str = "line") -> None:
    """Write the records among ``lines`` as a Parquet table: the other columns, and each record as the struct ``record``.

    A value of another type is kept as its JSON text where the merged type is ``string``. Keys may differ in case alone; then the
    session that reads the table needs ``spark.sql.caseSensitive`` too."""
    if not schema.fields:
        return
    line = F.col(line_col)
    values = F.from_json(F.concat(F.lit("["), line, F.lit("]")), ArrayType(schema), JSON_OPTIONS)
    rows = lines.where(~line.rlike(BLANK_LINE) & line.rlike(OBJECT_LINE)).withColumn("record", values)
    with session_conf(lines.sparkSession, CASE_CONF, "true"):
        rows.where(F.size("record") == 1).withColumn("record", F.get("record", F.lit(0))).drop(line_col).write.parquet(path)


class session_conf:
    """Give a setting another value for a while."""

    def __init__(self, spark, key: str, value: str):
        self.spark, self.key, self.value = spark, key, value

    def __enter__(self) -> None:
        self.before = self.spark.conf.get(self.key, None)
        self.spark.conf.set(self.key, self.value)

    def __exit__(self, *error) -> None:
        if self.before is None:
            self.spark.conf.unset(self.key)
        else:
            self.spark.conf.set(self.key, self.before)
