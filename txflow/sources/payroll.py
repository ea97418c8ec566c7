"""JSON-lines files: scanning lines into the columns of a declared schema, keeping
corrupt lines apart.

Each line is parsed once, with every declared field kept as a semi-structured value, and
each field is taken only when its JSON type matches the declared type: a string field needs a
JSON string, an integer field a JSON integer literal that fits, a floating field
any JSON number. So a salary written as ``"4500"``, ``4500.0`` or ``1e3`` is NULL
in a ``bigint`` column rather than coerced. (Spark's JSON reader would instead mark
the whole record corrupt on a type mismatch.) A line that is not one complete JSON
object is kept whole in the corrupt-record column; blank lines give no row. Other keys,
repeated ones included, do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# The record of a salary file line.
PAYROLL_SCHEMA = StructType([StructField("name", StringType()), StructField("salary", LongType())])

# JSON integer literals parse to one of these variant types; other numbers to these.
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
BLANK_LINE = r"^\s*\z"
# Only white space may surround the object.
OBJECT_LINE = r"(?s)^\s*\{.*\}\s*\z"
# Strict JSON: no single quotes, no NaN or Infinity.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def typed_json_field(value: Column, field: StructField) -> Column:
    """The value of a JSON field when its JSON type fits the declared type."""
    json_type = F.schema_of_variant(value)
    dtype: DataType = field.dataType
    if isinstance(dtype, StringType):
        fits = json_type == "STRING"
    elif isinstance(dtype, (ByteType, ShortType, IntegerType, LongType)):
        fits = json_type.isin(INTEGER_TYPES)
    elif isinstance(dtype, (FloatType, DoubleType)):
        fits = json_type.isin(INTEGER_TYPES) | json_type.startswith("DECIMAL") | (json_type == "DOUBLE")
    elif isinstance(dtype, BooleanType):
        fits = json_type == "BOOLEAN"
    else:
        raise ValueError(f"unsupported declared type {dtype.simpleString()} for {field.name}")
    return F.when(fits, F.try_variant_get(value, "$", dtype.simpleString()))


def scan_json_lines(
    lines: DataFrame,
    schema: StructType = PAYROLL_SCHEMA,
    line_col: str = "line",
    keep: list[str] | None = None,
    corrupt_col: str = "corrupt_record",
) -> DataFrame:
    """One row per non-blank line: ``keep`` columns, the declared fields, and
    ``corrupt_col`` (the line as written when it is not one JSON object)."""
    keep = [c for c in lines.columns if c != line_col] if keep is None else keep
    line = F.col(line_col)
    loose = StructType([StructField(f.name, VariantType()) for f in schema.fields])
    # As the only element of an array, a line with anything before or after its object fails to parse.
    objects = F.from_json(F.concat(F.lit("["), line, F.lit("]")), ArrayType(loose), JSON_OPTIONS)
    parsed = lines.where(~line.rlike(BLANK_LINE)).select(*keep, line, objects.alias("_o"))
    is_object = F.coalesce((F.size("_o") == 1) & F.get("_o", F.lit(0)).isNotNull(), F.lit(False)) & line.rlike(OBJECT_LINE)
    fields = [F.when(is_object, typed_json_field(F.get("_o", F.lit(0))[f.name], f)).alias(f.name) for f in schema.fields]
    return parsed.select(*keep, *fields, F.when(~is_object, line).alias(corrupt_col))
