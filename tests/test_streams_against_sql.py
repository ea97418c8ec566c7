"""Stream jobs, run over the whole table, against DuckDB statements of what they
leave behind."""

import os

import pytest

from compare import assert_same, duck
from txflow.plans import messages as M
from txflow.plans import streams as T
from txflow.plans import summaries as S

CASES = {
    "windowed_tx_summary_stream": (T.windowed_tx_summary_stream, S.WINDOWED_TX_SUMMARY_SQL),
    "account_type_frequencies_stream": (T.account_type_frequencies_stream, S.ACCOUNT_TYPE_FREQUENCIES_SQL),
    "archive_topic_stream": (T.archive_topic_stream, T.ARCHIVE_TOPIC_STREAM_SQL),
    "transaction_ingest_stream": (T.transaction_ingest_stream, T.TRANSACTION_INGEST_STREAM_SQL),
    "untagged_message_stream": (T.untagged_message_stream, M.FILTER_UNTAGGED_SQL),
    "tag_and_republish": (T.tag_and_republish, T.TAG_AND_REPUBLISH_SQL),
    "republish_with_checkpoint": (T.republish_with_checkpoint, T.TAG_AND_REPUBLISH_SQL),
    "tagged_message_watch": (T.tagged_message_watch, T.TAGGED_MESSAGE_WATCH_SQL),
    "foreach_writer_delivery": (T.foreach_writer_delivery, T.FOREACH_WRITER_DELIVERY_SQL),
    "console_sink": (T.console_sink, T.CONSOLE_SINK_SQL),
    "windowed_tx_summary_watermarked": (T.windowed_tx_summary_watermarked, T.WINDOWED_TX_SUMMARY_WATERMARKED_SQL),
    "windowed_summary_cells_update": (T.windowed_summary_cells_update, T.WINDOWED_SUMMARY_CELLS_UPDATE_SQL),
    "republish_loop_exactly_once": (T.republish_loop_exactly_once, T.REPUBLISH_LOOP_EXACTLY_ONCE_SQL),
    "live_topic_run": (T.live_topic_run, T.LIVE_TOPIC_RUN_SQL),
    "custom_aggregate_stream": (T.custom_aggregate_stream, T.CUSTOM_AGGREGATE_STREAM_SQL),
}


@pytest.fixture(scope="module")
def folder_tables(spark, data_root, tmp_path_factory):
    """The same messages as a folder of several files."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.read.parquet(f"{data_root}/odd/tx_messages.parquet").repartition(3).write.parquet(f"{folder}/tx_messages.parquet")
    return folder


@pytest.mark.parametrize("form", ["file", "folder"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_sql(spark, data_root, folder_tables, name, form):
    tables = os.path.join(data_root, "odd")
    query, sql = CASES[name]
    assert_same(query(spark, tables if form == "file" else folder_tables), duck(tables), sql)
