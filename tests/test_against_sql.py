"""Each query against a DuckDB statement of its result over the same tables."""

import os

import pytest

from compare import assert_same, duck
from txflow.plans import messages as M
from txflow.plans import records as R
from txflow.plans import summaries as S
from txflow.plans import topics as T

CASES = {
    "windowed_tx_summary": (S.windowed_tx_summary, S.WINDOWED_TX_SUMMARY_SQL),
    "windowed_tx_summary_untagged": (S.windowed_tx_summary_untagged, S.WINDOWED_TX_SUMMARY_UNTAGGED_SQL),
    "daily_tx_summary": (S.daily_tx_summary, S.DAILY_TX_SUMMARY_SQL),
    "hourly_tx_summary": (S.hourly_tx_summary, S.HOURLY_TX_SUMMARY_SQL),
    "windowed_bucket_counts_long": (S.windowed_bucket_counts_long, S.WINDOWED_BUCKET_COUNTS_LONG_SQL),
    "account_type_frequencies": (S.account_type_frequencies, S.ACCOUNT_TYPE_FREQUENCIES_SQL),
    "account_bucket_frequencies": (S.account_bucket_frequencies, S.ACCOUNT_BUCKET_FREQUENCIES_SQL),
    "account_distinct_types": (S.account_distinct_types, S.ACCOUNT_DISTINCT_TYPES_SQL),
    "account_daily_totals": (S.account_daily_totals, S.ACCOUNT_DAILY_TOTALS_SQL),
    "account_activity_profile": (S.account_activity_profile, S.ACCOUNT_ACTIVITY_PROFILE_SQL),
    "message_key_frequencies": (S.message_key_frequencies, S.MESSAGE_KEY_FREQUENCIES_SQL),
    "topic_key_counts": (S.topic_key_counts, S.TOPIC_KEY_COUNTS_SQL),
    "custom_aggregate_total": (S.custom_aggregate_total, S.CUSTOM_AGGREGATE_TOTAL_SQL),
    "window_summary_rollup_daily": (S.window_summary_rollup_daily, S.WINDOW_SUMMARY_ROLLUP_DAILY_SQL),
    "window_summary_rollup_monthly": (S.window_summary_rollup_monthly, S.WINDOW_SUMMARY_ROLLUP_MONTHLY_SQL),
    "summary_type_frequencies": (S.summary_type_frequencies, S.SUMMARY_TYPE_FREQUENCIES_SQL),
    "summary_record_binding": (S.summary_record_binding, S.SUMMARY_RECORD_BINDING_SQL),
    "window_summary_upsert": (S.window_summary_upsert, S.WINDOW_SUMMARY_UPSERT_SQL),
    "merged_daily_rollup": (S.merged_daily_rollup, S.MERGED_DAILY_ROLLUP_SQL),
    "parse_transactions": (M.parse_transactions_job, M.PARSE_TRANSACTIONS_SQL),
    "amount_bucket": (M.amount_bucket_job, M.AMOUNT_BUCKET_SQL),
    "coerce_amount": (M.coerce_amount_job, M.COERCE_AMOUNT_SQL),
    "parse_event_time": (M.parse_event_time_job, M.PARSE_EVENT_TIME_SQL),
    "format_event_time": (M.format_event_time_job, M.FORMAT_EVENT_TIME_SQL),
    "split_fields": (M.split_fields_job, M.SPLIT_FIELDS_SQL),
    "topic_offset_summary": (M.topic_offset_summary, M.TOPIC_OFFSET_SUMMARY_SQL),
    "late_arrival_audit": (M.late_arrival_audit, M.LATE_ARRIVAL_AUDIT_SQL),
    "filter_tagged": (M.filter_tagged, M.FILTER_TAGGED_SQL),
    "payroll_json_scan": (R.payroll_json_scan, R.PAYROLL_JSON_SCAN_SQL),
    "payroll_schema_binding": (R.payroll_schema_binding, R.PAYROLL_SCHEMA_BINDING_SQL),
    "salary_sum_count": (R.salary_sum_count, R.SALARY_SUM_COUNT_SQL),
    "salary_global_average": (R.salary_global_average, R.SALARY_GLOBAL_AVERAGE_SQL),
    "group_geometric_mean": (R.group_geometric_mean, R.GROUP_GEOMETRIC_MEAN_SQL),
    "group_product_sum": (R.group_product_sum, R.GROUP_PRODUCT_SUM_SQL),
    "flatten_nested_records": (R.flatten_nested_records, R.FLATTEN_NESTED_RECORDS_SQL),
    "nested_schema_binding": (R.nested_schema_binding, R.NESTED_SCHEMA_BINDING_SQL),
    "salary_typed_aggregate": (R.salary_typed_aggregate, R.SALARY_TYPED_AGGREGATE_SQL),
    "custom_aggregate_bucket_map": (S.custom_aggregate_bucket_map, S.CUSTOM_AGGREGATE_BUCKET_MAP_SQL),
    "decode_messages": (M.decode_messages_job, M.DECODE_MESSAGES_SQL),
    "filter_untagged": (M.filter_untagged, M.FILTER_UNTAGGED_SQL),
    "tag_messages": (M.tag_messages, M.TAG_MESSAGES_SQL),
    "map_records_tagging": (M.map_records_tagging, M.MAP_RECORDS_TAGGING_SQL),
    "topic_tail": (M.topic_tail, M.TOPIC_TAIL_SQL),
    "transaction_line_validation": (M.transaction_line_validation, M.TRANSACTION_LINE_VALIDATION_SQL),
    "encode_transactions": (M.encode_transactions_job, M.ENCODE_TRANSACTIONS_SQL),
    "publish_transactions_keyed": (M.publish_transactions_keyed, M.PUBLISH_TRANSACTIONS_KEYED_SQL),
    "account_statement": (T.account_statement, T.ACCOUNT_STATEMENT_SQL),
    "transaction_velocity": (T.transaction_velocity, T.TRANSACTION_VELOCITY_SQL),
    "compacted_topic_table": (T.compacted_topic_table, T.COMPACTED_TOPIC_TABLE_SQL),
    "topic_key_profile": (T.topic_key_profile, T.TOPIC_KEY_PROFILE_SQL),
    "republish_reconciliation": (T.republish_reconciliation, T.REPUBLISH_RECONCILIATION_SQL),
    "late_copy_audit": (T.late_copy_audit, T.LATE_COPY_AUDIT_SQL),
    "window_summary_drift": (T.window_summary_drift, T.WINDOW_SUMMARY_DRIFT_SQL),
}
# Products are compared to 7 significant digits: the SQL statement multiplies in
# log space, the query keeps the plain product where it is exact enough.
DIGITS = {"group_product_sum": 7, "group_geometric_mean": 7}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, tables, name):
    query, sql = CASES[name]
    assert_same(query(spark, tables), duck(tables), sql, DIGITS.get(name, 9))
