"""Binding rows to nested records."""

import pytest
from pyspark.sql.types import ArrayType, IntegerType, MapType, StringType, StructField, StructType

from txflow.operators.nested import bind_nested

ITEM = StructType([StructField("n", IntegerType(), False), StructField("note", StringType())])
RECORD = StructType(
    [
        StructField("items", ArrayType(ITEM, False)),
        StructField("by_name", MapType(StringType(), ArrayType(IntegerType(), False)), False),
        StructField("free", MapType(StringType(), StringType())),
    ]
)
TYPES = "id int, items array<struct<n:int,note:string>>, by_name map<string,array<int>>, free map<string,string>"


def test_every_level_is_checked(spark):
    rows = [
        (1, [(1, None)], {"a": [1]}, {"x": None}),
        (2, None, {}, None),
        (3, [], None, {}),
        (4, [(1, "a"), None, (None, "b")], {"a.b": [1, None, None], "c": None}, None),
    ]
    found = bind_nested(spark.createDataFrame(rows, TYPES), RECORD)
    assert {r.id: r.faults for r in found.collect()} == {
        1: [],
        2: [],
        3: [["by_name"]],
        4: [["items", "1"], ["items", "2", "n"], ["by_name", "a.b", "1"], ["by_name", "a.b", "2"]],
    }


def test_missing_or_other_columns(spark):
    df = spark.createDataFrame([(1, "x")], "id int, items string")
    with pytest.raises(ValueError, match="items"):
        bind_nested(df, RECORD)
    loose = StructType([StructField("id", IntegerType())])
    assert bind_nested(df, loose).first().faults == []
