"""Inferring and loading JSON lines, against a version in plain Python."""

import json
import os
from collections import Counter

import pytest
from txflow.plans.records import payroll_schema_inference
from txflow.sources.json_schema import  read_type
from txflow.sources.payroll import scan_json_lines

LINES = [
    '{"name":"a","salary":5,"x":NaN}', '{"name":"b","x":-Infinity}', '{"name":"c"} 1', "[1]", "{'a':1}", '{"a":1,}', "", " ",
    '{"a":1,"a":"last"}', ' {"a":2.0, "A":[], "n":[1,2.5], "deep":{"z":null,"b c":1}} ', '{"a":99999999999999999999,"A":[null],"n":["x"],"deep":{"z":[{"q":true}]}}',
    '{"only`null":null,"deep":{"b c":1e3}}', '{"n":[[1],["a"]],"":0}', "{}", "{}",
]


def reject(text):
    raise ValueError(text)


def value_type(v):
    if v is None or isinstance(v, (bool, str)):
        return "void" if v is None else "boolean" if isinstance(v, bool) else "string"
    if isinstance(v, list):
        t = "void"
        for x in v:
            t = merged(t, value_type(x))
        return ("array", t)
    if isinstance(v, dict):
        return {k: value_type(x) for k, x in v.items()}
    return "bigint" if isinstance(v, int) and -(2**63) <= v < 2**63 else "double"


def merged(a, b):
    if "void" in (a, b) or a == b:
        return b if a == "void" else a
    if isinstance(a, tuple) and isinstance(b, tuple):
        return ("array", merged(a[1], b[1]))
    if isinstance(a, dict) and isinstance(b, dict):
        return {k: merged(a.get(k, "void"), b.get(k, "void")) for k in {**a, **b}}
    return "double" if {str(a), str(b)} == {"bigint", "double"} else "string"


def spelled(t, void="void"):
    if isinstance(t, tuple):
        return f"array<{spelled(t[1], void)}>"
    if isinstance(t, dict):
        return "struct<" + ",".join(f"{k}:{spelled(t[k], void)}" for k in sorted(t)) + ">"
    return void if t == "void" else t


def plain(lines):
    records = []
    for line in lines:
        try:
            value = json.loads(line, parse_constant=reject)
        except ValueError:
            continue
        if isinstance(value, dict):
            records.append(value)
    rows = Counter()
    for k in {k for r in records for k in r}:
        whole = "void"
        for r in records:
            if k in r:
                whole = merged(whole, value_type(r[k]))
        for r in records:
            rows[k, spelled(value_type(r[k])) if k in r else None, spelled(whole, "string")] += 1
    return {(k, t, n, m) for (k, t, m), n in rows.items()}, len(records)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_payroll_fields(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    lines = [r.line for r in spark.read.parquet(f"{tables}/payroll_lines.parquet").collect()]
    assert {tuple(r) for r in payroll_schema_inference(spark, tables).collect()} == plain(lines)[0]


def test_numbers_must_be_json(spark):
    """A line with NaN or Infinity isn't JSON, so it is kept whole and gives no record."""
    found = scan_json_lines(spark.createDataFrame([(x,) for x in LINES[:2]], "line string")).collect()
    assert [(r.name, r.salary, r.corrupt_record) for r in found] == [(None, None, x) for x in LINES[:2]]


def test_reading_types():
    assert read_type("OBJECT<`a``b`: ARRAY<DECIMAL(2,1)>, c: OBJECT<>, d: VARIANT>") == {"a`b": ["array", "double"], "c": {}, "d": "string"}
