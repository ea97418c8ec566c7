"""Salary scanning and binding, struct flattening, record binding, record maps."""


from pyspark.sql import functions as F

from txflow.operators.mapping import map_records
from txflow.operators.records import bind_record, flatten_structs
from txflow.plans import messages as M
from txflow.plans import records as R
from txflow.sources.payroll import scan_json_lines


def test_json_scan_takes_only_typed_values(spark):
    # Made-up salary lines, including malformed and mistyped ones.
    lines = [
        '{"name": "Ann", "salary": 4500}',
        '{"salary": 3000000000, "name": " Ann  "}',
        '{"name": "Bo", "salary": "4500"}',
        '{"name": "Bo", "salary": 4500.0}',
        '{"name": "Bo", "salary": 1e3}',
        '{"name": "Bo", "salary": null}',
        '{"name": 7, "salary": -5}',
        '{"name": "Cy", "salary": 99999999999999999999}',
        '{"name": "Cy", "sal',
        "[1, 2]",
        "   ",
        "",
        '{"name": "Dee", "salary": 1, "note": "x"}',
    ]
    df = spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(lines)], "source_file string, line_no long, line string")
    got = {r.line_no: (r.name, r.salary, r.corrupt_record) for r in scan_json_lines(df).collect()}
    assert got == {
        1: ("Ann", 4500, None),
        2: (" Ann  ", 3000000000, None),
        3: ("Bo", None, None),
        4: ("Bo", None, None),
        5: ("Bo", None, None),
        6: ("Bo", None, None),
        7: (None, -5, None),
        8: ("Cy", None, None),
        9: (None, None, '{"name": "Cy", "sal'),
        10: (None, None, "[1, 2]"),
        13: ("Dee", 1, None),
    }
    reasons = {r.line_no: r.reason for r in R.bind_payroll(scan_json_lines(df)).collect()}
    assert reasons[1] is None and reasons[3] == "missing_salary" and reasons[7] == "missing_name"
    assert reasons[9] == "corrupt"


def test_binding_splits_rows_exactly(spark, sf001):
    scanned = R.payroll_json_scan(spark, sf001)
    bound = R.payroll_schema_binding(spark, sf001)
    reasons = R.bind_payroll(scanned).where(F.col("reason").isNotNull())
    assert bound.count() + reasons.count() == scanned.count()


def test_flatten_and_nested_binding(spark):
    # Made-up records: NULL structs, NULL fields inside them and NULL amounts.
    rows = [
        (1, (1.0, 2.0), 3.0, (4, 5)),
        (2, None, 3.0, None),
        (3, (None, 2.0), 3.0, (None, None)),
        (4, (1.0, 2.0), None, (1, 1)),
        (5, (None, None), None, None),
    ]
    df = spark.createDataFrame(rows, "rec_id long, dummy struct<a:double,b:double>, amt double, gummy struct<p:int,q:int>")
    flat = flatten_structs(df)
    assert flat.columns == ["rec_id", "a", "b", "amt", "p", "q"]
    assert flat.where("rec_id = 2").first().asDict() == {"rec_id": 2, "a": None, "b": None, "amt": 3.0, "p": None, "q": None}
    reasons = {r.rec_id: r.reason for r in bind_record(df, R.NESTED_RECORD).collect()}
    assert reasons == {1: None, 2: None, 3: "missing_dummy_field", 4: "missing_amt", 5: "missing_amt"}


def test_record_map_equals_filter_then_tag(spark, sf0001):
    mapped = sorted(r.value for r in M.map_records_tagging(spark, sf0001).collect())
    expected = sorted("updatedo: " + r.value for r in M.filter_untagged(spark, sf0001).collect())
    assert mapped == expected
    doubled = map_records(spark.range(3), lambda r: {"twice": r["id"] * 2}, "twice long")
    assert sorted(r.twice for r in doubled.collect()) == [0, 2, 4]


def test_filters_split_non_null_rows(spark, sf001):
    untagged = M.filter_untagged(spark, sf001).count()
    tagged = M.filter_tagged(spark, sf001).count()
    non_null = M.decode_messages_job(spark, sf001).where(F.col("value").isNotNull()).count()
    assert untagged + tagged == non_null


def test_encode_inverts_parse(spark, sf001):
    parsed = M.parse_transactions_job(spark, sf001)
    lines = M.encode_transactions_job(spark, sf001)
    fields = M.split_fields_job(spark, sf001)
    joined = lines.join(parsed, ["topic", "partition", "offset"]).join(fields, ["topic", "partition", "offset"])
    exact = joined.where(F.col("event_time").isNotNull() & F.col("field_count").isin(4, 5))
    values = M.topic_tail(spark, sf001).select("topic", "partition", "offset", "value_text")
    bad = exact.join(values, ["topic", "partition", "offset"]).where(F.col("line") != F.col("value_text"))
    assert bad.count() == 0
    assert exact.count() > 0


def test_publish_round_trip(spark, sf0001):
    published = M.publish_transactions_keyed(spark, sf0001)
    assert published.where(F.col("topic") != "payments.tx.keyed").count() == 0
    key_ok = published.select(F.col("key") == F.split("value", ",").getItem(2)).collect()
    assert all(r[0] for r in key_ok)


def test_validation_reasons(spark, sf001):
    checked = M.transaction_line_validation(spark, sf001)
    reasons = {r.reason for r in checked.select("reason").distinct().collect()}
    assert reasons <= {None, "null_value", "too_few_fields", "bad_time", "bad_amount", "too_many_fields"}
    assert checked.where(F.col("valid") != F.col("reason").isNull()).count() == 0
    assert checked.count() == M.topic_tail(spark, sf001).count()


def test_repeated_other_keys_do_not_spoil_a_line(spark):
    from txflow.sources.payroll import scan_json_lines

    lines = ['{"name":"a","salary":1,"note":"x","note":"y"}', '{"name":"b","salary":2} {"x":1}', "{'name':'c'}"]
    rows = scan_json_lines(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert [tuple(r) for r in rows] == [("a", 1, None), (None, None, lines[1]), (None, None, lines[2])]
