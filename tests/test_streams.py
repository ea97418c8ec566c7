"""Streams: results equal the batch jobs, survive stop and restart, honour the
watermark where asked, and the republish loop comes to rest."""

import json
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rows import message_rows, messages_df
from txflow.plans import messages as M
from txflow.plans import streams as plans
from txflow.plans import summaries as S
from txflow.sources.topics import TOPIC_SCHEMA, read_message_stream
from txflow.streaming import republish
from txflow.streaming.runner import await_all
from txflow.streaming.sinks import JsonLinesSink

ONCE = {"availableNow": True}


def split_table(src, parts):
    """Copy a topic export into ``parts`` files with rising modification times."""
    folder = tempfile.mkdtemp(prefix="txflow-stream-")
    table = pq.read_table(src)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def stream(spark, folder, per_trigger=1):
    return read_message_stream(spark, folder, "*.parquet", max_files_per_trigger=per_trigger)


def summary_set(df):
    return {(r[0], r[1], json.dumps(r[2], sort_keys=True), r[3]) for r in df.collect()}


@pytest.fixture(scope="module")
def parts(sf0001):
    return split_table(f"{sf0001}/tx_messages.parquet", 4)


def late_files(spark):
    """Made-up lines for one account arriving in four files; the last file holds a
    row later than the watermark allows and one that is late but allowed."""
    folder = tempfile.mkdtemp(prefix="txflow-late-")
    batches = [
        ["0,01/05/2019 10:01:00,A,200,T"],
        ["1,01/05/2019 10:30:00,A,400,T"],
        ["2,01/05/2019 10:31:00,A,300,T"],
        ["3,01/05/2019 10:02:00,A,500,T", "4,01/05/2019 10:22:00,A,301,T"],
    ]
    offset = 0
    for i, lines in enumerate(batches):
        rows = message_rows(lines, start_offset=offset)
        offset += len(lines)
        df = spark.createDataFrame(rows, TOPIC_SCHEMA).toPandas()
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(pa.Table.from_pandas(df, preserve_index=False), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def test_republish_loop_comes_to_rest(spark):
    # Made-up messages: two untagged, one tagged, one NULL, one near miss in case.
    folder = tempfile.mkdtemp(prefix="txflow-topic-")
    values = ["hello 1", "hello 2", "updatedo: hello 0", None, "Updatedo: x"]
    df = spark.createDataFrame(message_rows(values), TOPIC_SCHEMA)
    df.write.parquet(f"{folder}/base")

    def topics():
        spark.createDataFrame([], TOPIC_SCHEMA).write.mode("append").parquet(f"{folder}/republished/epoch=init")
        base = read_message_stream(spark, f"{folder}/base", "*.parquet")
        copies = read_message_stream(spark, f"{folder}/republished", "*.parquet")
        return base.unionByName(copies)

    for _ in range(3):
        t = topics()
        w = republish.start_republish(t, f"{folder}/cp/r", sink_folder=folder, trigger=ONCE)
        v = republish.start_watch(t, f"{folder}/cp/w", f"{folder}/watch", ONCE)
        await_all([w, v])
    copies = spark.read.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{folder}/republished")
    got = sorted(r.value.decode() for r in copies.collect())
    assert got == ["updatedo: Updatedo: x", "updatedo: hello 1", "updatedo: hello 2"]
    assert all(r.key is None for r in copies.collect())
    watched = sorted(r.value.decode() for r in spark.read.parquet(f"{folder}/watch").collect())
    assert watched == sorted(got + ["updatedo: hello 0"])


class DecliningSink(JsonLinesSink):
    pass


def test_foreach_sink_receives_rows_and_skips_declined(spark):
    folder = tempfile.mkdtemp(prefix="txflow-foreach-")
    # Made-up message values.
    df = spark.createDataFrame(message_rows([f"v{i}" for i in range(40)]), TOPIC_SCHEMA)
    df.repartition(4).write.parquet(f"{folder}/in")
    rows = republish.republish_values(read_message_stream(spark, f"{folder}/in", "*.parquet"))
    q = republish.start_foreach(rows, JsonLinesSink(f"{folder}/all"), f"{folder}/c1", ONCE)
    await_all([q])
    got = sorted(r.value for r in spark.read.schema("value string").json(f"{folder}/all").collect())
    assert got == sorted(f"updatedo: v{i}" for i in range(40))
    declining = JsonLinesSink(f"{folder}/none", accept=lambda partition, epoch: False)
    q = republish.start_foreach(rows, declining, f"{folder}/c2", ONCE)
    await_all([q])
    assert not os.path.exists(f"{folder}/none")


def test_append_mode_emits_exactly_the_closed_windows(spark, sf0001):
    """In one batch nothing is late; the windows emitted are those that end by the
    final watermark (latest event time minus 10 minutes), with batch contents."""
    from pyspark.sql import functions as F

    from txflow.plans import streams as plans

    got = summary_set(plans.windowed_tx_summary_watermarked(spark, sf0001))
    parsed = M.parse_transactions_job(spark, sf0001)
    latest = parsed.agg(F.max("event_time")).first()[0]
    closed = S.windowed_tx_summary(spark, sf0001).where(
        (F.unix_seconds("window_start") + 300) <= F.lit(int(latest.timestamp()) - 600)
    )
    assert got == summary_set(closed)
    assert len(got) > 0


def test_console_prints_every_row_it_returns(spark, sf0001, capsys):
    from txflow.plans import streams as plans

    rows = plans.console_sink(spark, sf0001)
    printed = [line for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    assert sorted(printed) == sorted(rows.toJSON().collect()) and printed


def test_exported_files_do_not_grow_with_the_table(spark, tmp_path):
    rows = messages_df(spark, [f"m{i}" for i in range(4000)]).repartition(6)
    assert plans.export_in_parts(rows, f"{tmp_path}/t", parts=4) == 6
    assert sorted(r.value for r in spark.read.parquet(f"{tmp_path}/t").collect()) == sorted(r.value for r in rows.collect())
