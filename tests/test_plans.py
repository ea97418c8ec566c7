"""Plan checks: core jobs stay in the JVM, read only the columns they need, and
nest count maps without extra shuffles."""

import re

import pytest

from txflow.operators.summaries import windowed_summary
from txflow.plans import messages as M
from txflow.plans import records as R
from txflow.plans import summaries as S

def windowed_summary_transform(spark, tables):
    return windowed_summary(M.messages(spark, tables))


CORE = [
    windowed_summary_transform,
    S.windowed_tx_summary_untagged,
    S.daily_tx_summary,
    S.windowed_bucket_counts_long,
    S.account_type_frequencies,
    S.account_bucket_frequencies,
    S.account_distinct_types,
    S.account_daily_totals,
    S.account_activity_profile,
    S.message_key_frequencies,
    S.window_summary_rollup_daily,
    S.summary_type_frequencies,
    M.parse_transactions_job,
    M.amount_bucket_job,
    M.coerce_amount_job,
    M.encode_transactions_job,
    M.filter_untagged,
    M.filter_tagged,
    M.tag_messages,
    M.topic_offset_summary,
    M.late_arrival_audit,
    R.payroll_json_scan,
    R.salary_sum_count,
    R.group_product_sum,
    R.group_geometric_mean,
    R.flatten_nested_records,
]


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", CORE, ids=lambda f: f.__name__)
def test_core_jobs_run_no_python(spark, sf0001, job):
    plan = executed_plan(job(spark, sf0001))
    assert not re.search(r"Python|ArrowEval|MapInPandas|FlatMapGroupsInPandas", plan)


def test_summary_reads_four_columns_and_shuffles_three_times(spark, sf0001):
    plan = executed_plan(windowed_summary_transform(spark, sf0001))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,value:binary>" in plan
    assert plan.count("Exchange") == 3


def test_filters_reach_the_scan(spark, sf0001):
    plan = executed_plan(M.filter_untagged(spark, sf0001))
    assert "PushedFilters: [IsNotNull(value)]" in plan
    assert "Exchange" not in plan
