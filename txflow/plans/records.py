"""Batch jobs over salary files, measure pairs and nested records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from txflow.operators import aggregates
from txflow.operators.records import bind_record, flatten_structs
from txflow.operators.udaf import run_aggregate
from txflow.operators.upsert import materialized
from txflow.operators.user_aggregates import SumCount
from txflow.plans import job
from txflow.session import run_dir
from txflow.sources.json_schema import infer_fields, inferred_schema, load_records
from txflow.sources.payroll import PAYROLL_SCHEMA, scan_json_lines
from txflow.sources.sinks import read_or_empty, write_split
from txflow.sources.tables import read_table

# The employee record salary files bind to: a name and a 64-bit salary, both required.
EMPLOYEE = StructType([StructField("name", StringType(), False), StructField("salary", LongType(), False)])

# The nested record: optional id, an optional pair whose two doubles are required
# when present, a required amount and an optional pair of optional integers.
NESTED_RECORD = StructType(
    [
        StructField("rec_id", LongType(), True),
        StructField(
            "dummy",
            StructType([StructField("a", DoubleType(), False), StructField("b", DoubleType(), False)]),
            True,
        ),
        StructField("amt", DoubleType(), False),
        StructField(
            "gummy",
            StructType([StructField("p", IntegerType(), True), StructField("q", IntegerType(), True)]),
            True,
        ),
    ]
)


@job
def payroll_json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON-lines salary files to name and salary, corrupt lines kept apart."""
    lines = read_table(spark, tables_dir, "payroll_lines")
    return scan_json_lines(lines, PAYROLL_SCHEMA, keep=["source_file", "line_no"])


def bind_payroll(scanned: DataFrame) -> DataFrame:
    """Scanned salary rows with ``reason`` ('corrupt', 'missing_name', 'missing_salary' or NULL)."""
    return bind_record(scanned, EMPLOYEE, first=[("corrupt", F.col("corrupt_record").isNotNull())])


def bound_payroll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary records that bind to the employee record (valid rows only)."""
    bound = bind_payroll(payroll_json_scan(spark, tables_dir))
    return bound.where(F.col("reason").isNull()).select("source_file", "line_no", "name", "salary")


@job
def payroll_schema_binding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bind scanned salary rows to the employee record; failing rows go to a
    quarantine with their reason, written in the same pass as the bound rows."""
    bound = bind_payroll(payroll_json_scan(spark, tables_dir)).withColumn("_ok", F.col("reason").isNull())
    table, _ = write_split(bound, "_ok", run_dir(spark, "payroll_schema_binding"))
    return read_or_empty(spark, table, bound.schema).select("source_file", "line_no", "name", "salary")


@job
def salary_sum_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact name: salary sum and count, without dividing."""
    return aggregates.sum_count(bound_payroll(spark, tables_dir), ["name"], "salary")


@job
def salary_global_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Over all bound salary records: sum, count and mean."""
    return aggregates.global_average(bound_payroll(spark, tables_dir), "salary")


@job
def salary_typed_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user-supplied typed aggregator over whole salary records per name, giving a
    struct of sum and count under the user's column name."""
    return run_aggregate(bound_payroll(spark, tables_dir), ["name"], ["salary"], SumCount("salary"), "average_salary")


@job
def payroll_schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields of the salary files with the types found in each, how many records have them, and the type that holds all.

    The records are then loaded into a table with the merged types, in the same run folder."""
    work, lines = run_dir(spark, "payroll_schema_inference"), read_table(spark, tables_dir, "payroll_lines")
    fields = materialized(infer_fields(lines, lambda df: materialized(df, "json_types")), "json_fields")
    load_records(lines, inferred_schema(fields), f"{work}/records")
    return fields.select("field", "value_type", "records", "merged_type")


def measure_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "measure_pairs")


@job
def group_product_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group: row count, order-independent product of x, sum of y."""
    return aggregates.product_sum(measure_pairs(spark, tables_dir), ["group_id"], "x", "y")


@job
def group_geometric_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group: non-NULL x count, geometric mean of x without overflow, sum of y."""
    return aggregates.geometric_mean(measure_pairs(spark, tables_dir), ["group_id"], "x", "y")


@job
def flatten_nested_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Struct fields of each record lifted beside the other columns."""
    return flatten_structs(read_table(spark, tables_dir, "nested_records"))


@job
def nested_schema_binding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested records checked against the typed record: valid rows pass unchanged,
    the rest go to a quarantine with 'missing_amt' or 'missing_dummy_field'."""
    records = read_table(spark, tables_dir, "nested_records")
    bound = bind_record(records, NESTED_RECORD).withColumn("_ok", F.col("reason").isNull())
    table, _ = write_split(bound, "_ok", run_dir(spark, "nested_schema_binding"))
    return read_or_empty(spark, table, bound.schema).select(*records.columns)


# DuckDB SQL stating what the record jobs compute, over views of the same names.
PAYROLL_JSON_SCAN_SQL = r"""
WITH lines AS (
  SELECT source_file, line_no, line,
         coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false)
           AND regexp_full_match(line, '(?s)\s*\{.*\}\s*') AS ok
  FROM payroll_lines WHERE NOT regexp_full_match(line, '(?s)\s*')
)
SELECT source_file, line_no,
       CASE WHEN ok THEN CASE WHEN json_type(line, '$.name') = 'VARCHAR' THEN json_extract_string(line, '$.name') END
       END AS name,
       CASE WHEN ok THEN CASE WHEN json_type(line, '$.salary') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract_string(line, '$.salary') AS BIGINT) END END AS salary,
       CASE WHEN NOT ok THEN line END AS corrupt_record
FROM lines
"""

PAYROLL_SCHEMA_BINDING_SQL = f"""
SELECT source_file, line_no, name, salary FROM ({PAYROLL_JSON_SCAN_SQL})
WHERE corrupt_record IS NULL AND name IS NOT NULL AND salary IS NOT NULL
"""

SALARY_SUM_COUNT_SQL = f"""
SELECT name, CAST(sum(salary) AS BIGINT) AS sum, count(*) AS count FROM ({PAYROLL_SCHEMA_BINDING_SQL}) GROUP BY name
"""

SALARY_GLOBAL_AVERAGE_SQL = f"""
SELECT CAST(sum(salary) AS BIGINT) AS sum, count(salary) AS count, avg(salary) AS mean
FROM ({PAYROLL_SCHEMA_BINDING_SQL})
"""

# The geometric mean: the n-th root of the plain product where it stays in range
# and agrees with exp(sum of logs), else exp(mean of logs).
GROUP_GEOMETRIC_MEAN_SQL = """
WITH parts AS (
  SELECT group_id, count(x) AS n,
         count(*) FILTER (WHERE isnan(x)) AS nans,
         count(*) FILTER (WHERE x < 0) AS negatives,
         count(*) FILTER (WHERE x = 0) AS zeros,
         sum(ln(abs(x))) FILTER (WHERE x <> 0 AND NOT isnan(x)) AS log_sum,
         product(x) FILTER (WHERE x <> 0 AND NOT isnan(x)) AS plain,
         CASE WHEN count(*) FILTER (WHERE x < 0) % 2 = 1 THEN -1.0 ELSE 1.0 END AS sign,
         CASE WHEN count(y) = 0 THEN 0.0 ELSE sum(y) END AS y_sum
  FROM measure_pairs GROUP BY group_id
)
SELECT group_id, n AS x_count,
       CASE WHEN n = 0 THEN NULL
            WHEN nans > 0 OR negatives > 0 THEN 'NaN'::DOUBLE
            WHEN zeros > 0 THEN 0.0
            WHEN abs(log_sum) < 708.782712893384 AND plain IS NOT NULL AND plain <> 0 AND isfinite(plain)
                 AND abs(plain - sign * exp(log_sum)) <= abs(sign * exp(log_sum)) * 1e-9
                 THEN pow(plain, 1.0 / n)
            ELSE exp(log_sum / n) END AS geo_mean,
       y_sum
FROM parts
"""

# The product: NaN, then 0, then 1.0 for no values; otherwise the plain product
# where it stays in range and agrees with sign * exp(sum of logs), else the latter.
GROUP_PRODUCT_SUM_SQL = """
WITH parts AS (
  SELECT group_id, count(*) AS row_count,
         count(*) FILTER (WHERE isnan(x)) AS nans,
         count(*) FILTER (WHERE x = 0) AS zeros,
         count(x) AS n,
         CASE WHEN count(*) FILTER (WHERE x < 0) % 2 = 1 THEN -1.0 ELSE 1.0 END AS sign,
         sum(ln(abs(x))) FILTER (WHERE x <> 0 AND NOT isnan(x)) AS log_sum,
         product(x) FILTER (WHERE x <> 0 AND NOT isnan(x)) AS plain,
         CASE WHEN count(y) = 0 THEN 0.0 ELSE sum(y) END AS y_sum
  FROM measure_pairs GROUP BY group_id
)
SELECT group_id, row_count,
       CASE WHEN nans > 0 THEN 'NaN'::DOUBLE
            WHEN zeros > 0 THEN 0.0
            WHEN n = 0 THEN 1.0
            WHEN abs(log_sum) < 708.782712893384 AND plain IS NOT NULL AND plain <> 0 AND isfinite(plain)
                 AND abs(plain - sign * exp(log_sum)) <= abs(sign * exp(log_sum)) * 1e-9 THEN plain
            ELSE sign * exp(log_sum) END AS x_product,
       y_sum
FROM parts
"""

FLATTEN_NESTED_RECORDS_SQL = """
SELECT rec_id, dummy.a AS a, dummy.b AS b, amt, gummy.p AS p, gummy.q AS q FROM nested_records
"""

NESTED_SCHEMA_BINDING_SQL = """
SELECT rec_id, dummy, amt, gummy FROM nested_records
WHERE amt IS NOT NULL AND (dummy IS NULL OR (dummy.a IS NOT NULL AND dummy.b IS NOT NULL))
"""

SALARY_TYPED_AGGREGATE_SQL = f"""
SELECT name, struct_pack(sum := CAST(sum(salary) AS BIGINT), count := count(*)) AS average_salary
FROM ({PAYROLL_SCHEMA_BINDING_SQL}) GROUP BY name
"""
