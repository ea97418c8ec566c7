"""The windowed summary on hand-made edge cases, and its laws on the tables."""

import datetime as dt
import json

from pyspark.sql import functions as F

import pytest
from rows import messages_df
from txflow.operators.summaries import daily_summary, windowed_counts_long, windowed_summary
from txflow.plans import summaries as S

# Made-up transaction lines covering bucket limits, both amount readings, NULL and
# NaN amounts, missing and extra fields, a line with no time and a tagged copy.
EDGE_LINES = [
    "0,01/05/2019 10:00:00,K-101,300,Books",
    "1,01/05/2019 10:01:00,K-101,301,Books",
    "2,01/05/2019 10:02:00,K-101,450,Books",
    "3,01/05/2019 10:04:59,K-101,451,Rail",
    "4,01/05/2019 10:05:00,K-101,505,Garden Tools",
    "5,01/05/2019 10:00:10,K-102,300.7,Books",
    "6,01/05/2019 10:00:20,K-102,1e3,Rail",
    "7,01/05/2019 10:00:30,K-103,abc,Misc",
    "8,01/05/2019 10:00:40,K-103,NaN,Misc",
    "9,01/05/2019 10:00:50,K-104,404",
    "10,01/05/2019 10:00:55,K-104,-200.7,Courier,extra",
    "hello 1",
    "updatedo: 4,01/05/2019 10:05:00,K-101,505,Garden Tools",
]

EXPECTED = {
    ("10:00", "K-101"): ({"Books": {"Average": 2, "Low": 1}, "Rail": {"Large": 1}}, 1502),
    ("10:00", "K-102"): ({"Books": {"Average": 1}, "Rail": {"Large": 1}}, 300),
    ("10:00", "K-103"): ({"Misc": {"Low": 2}}, 0),
    ("10:00", "K-104"): ({"(unknown)": {"Average": 1}, "Courier": {"Low": 1}}, 204),
    ("10:05", "K-101"): ({"Garden Tools": {"Large": 2}}, 1010),
}


def summary_dict(df, period="window_start"):
    out = {}
    for r in df.select(period, "account", F.to_json("bucket_counts").alias("m"), "total_amount").collect():
        out[(r[0].strftime("%H:%M"), r.account)] = (json.loads(r.m), r.total_amount)
    return out


def test_edge_cases(spark):
    df = messages_df(spark, EDGE_LINES)
    assert summary_dict(windowed_summary(df)) == EXPECTED


def test_repeated_rows_count_once(spark):
    df = messages_df(spark, EDGE_LINES)
    doubled = df.unionByName(df).repartition(3)
    assert summary_dict(windowed_summary(doubled)) == EXPECTED


def test_result_ignores_partitioning(spark, sf0001):
    one = S.windowed_tx_summary(spark, sf0001)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = S.windowed_tx_summary(spark, sf0001)
        a = {(r[0], r[1], json.dumps(r[2], sort_keys=True), r[3]) for r in one.collect()}
        b = {(r[0], r[1], json.dumps(r[2], sort_keys=True), r[3]) for r in other.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_long_counts_nest_to_summary(spark, sf0001):
    tx = spark.read.parquet(f"{sf0001}/tx_messages.parquet")
    nested = {}
    for r in windowed_counts_long(tx).collect():
        nested.setdefault((r.window_start, r.account), {}).setdefault(r.tx_type, {})[r.bucket] = r.tx_count
    summary = {(r.window_start, r.account): r.bucket_counts for r in windowed_summary(tx).collect()}
    assert nested == summary
    assert all(n > 0 for m in nested.values() for inner in m.values() for n in inner.values())


def test_untagged_counts_at_most_all(spark, sf0001):
    full = {(r[0], r[1]): r[2] for r in S.windowed_tx_summary(spark, sf0001).collect()}
    untagged = {(r[0], r[1]): r[2] for r in S.windowed_tx_summary_untagged(spark, sf0001).collect()}
    for key, maps in untagged.items():
        for t, inner in maps.items():
            for b, n in inner.items():
                assert n <= full[key][t][b]


def test_synthetic_traffic_round_trips(spark):
    from traffic import as_messages, synthetic_transactions
    from txflow.operators.parsing import parse_transactions

    accounts, types, amounts = ["K-1", "K-2", "K-3"], ["rent", "books"], ["12", "299.5", "777"]

    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    tx = synthetic_transactions(spark, 5000, start, accounts, types, amounts, step_seconds=1.0, seed=7)
    again = synthetic_transactions(spark, 5000, start, accounts, types, amounts, step_seconds=1.0, seed=7, partitions=5)
    key = lambda df: sorted(tuple(r) for r in df.collect())
    assert key(tx) == key(again)  # independent of partitioning
    assert {r.account for r in tx.select("account").distinct().collect()} == set(accounts)
    assert {r.tx_type for r in tx.select("tx_type").distinct().collect()} == set(types)
    assert {r.amount for r in tx.select("amount").distinct().collect()} <= set(amounts)
    parsed = parse_transactions(as_messages(tx, "payments.tx", partitions=3), keep=[])
    assert key(parsed.select("seqid", "event_time", "account", "amount", "tx_type")) == key(tx)
    summary = windowed_summary(as_messages(tx, "payments.tx", partitions=3))
    assert summary.agg(F.sum(F.aggregate(F.map_values("bucket_counts"), F.lit(0).cast("bigint"),
        lambda acc, m: acc + F.aggregate(F.map_values(m), F.lit(0).cast("bigint"), lambda a, n: a + n)))).first()[0] == 5000


def test_upsert_table_rerun_leaves_content(spark, sf0001, tmp_path):
    from txflow.operators.summaries import windowed_summary as fresh_summary
    from txflow.sources.sinks import latest_snapshot

    table = str(tmp_path / "summary_table")
    fresh = fresh_summary(spark.read.parquet(f"{sf0001}/tx_messages.parquet")).checkpoint()
    stored = S.stored_summaries(spark, sf0001)
    first = S.upsert_summary_table(spark, table, fresh, stored)
    rows = lambda df: sorted((str(r[0]), str(r[1]), json.dumps(r[2], sort_keys=True), r[3]) for r in df.collect())
    once = rows(first)
    second = S.upsert_summary_table(spark, table, fresh, stored)
    assert rows(second) == once
    assert latest_snapshot(spark, f"{table}/manifest") == 1


def test_merge_rewrites_only_the_days_it_touches(spark, tmp_path):
    from txflow.sources.daytable import DayTable

    schema = "window_start timestamp, account string, bucket_counts map<string,map<string,bigint>>, total_amount bigint"
    row = lambda day, account, total: (dt.datetime(2026, 3, day, 23, 55, tzinfo=dt.timezone.utc), account, None, total)
    table = DayTable(spark, str(tmp_path), spark.createDataFrame([row(1, "A", 1), row(1, "A", 1), row(2, "A", 2), row(3, "B", 3)], schema))
    table.merge(spark.createDataFrame([row(3, "B", 30)], schema))
    before = table.manifest()
    files = {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")}
    table.merge(spark.createDataFrame([row(2, "A", 20), row(4, None, 4)], schema))
    after = table.manifest()
    assert {d for d in after if after[d] != before.get(d)} == {max(after) - 2, max(after)}
    assert all(f.stat().st_mtime_ns == t for f, t in files.items())
    assert sorted(r.total_amount for r in table.read().collect()) == [1, 1, 4, 20, 30]
    table.merge(spark.createDataFrame([], schema))
    assert table.manifest() == after and table.read().count() == 5


def test_hot_account_summary_equals_brute_force(spark):
    """One account carries half of all rows; the summary still equals a direct count."""
    from collections import defaultdict

    from traffic import as_messages, synthetic_transactions

    accounts = ["HOT"] * 4 + ["A1", "A2", "A3", "A4"]
    amounts = ["250", "300.5", "451", "1e3", "abc", "-7"]
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    tx = synthetic_transactions(spark, 6000, start, accounts, ["rent", "books"], amounts, step_seconds=0.5, seed=3)
    got = summary_dict(windowed_summary(as_messages(tx, "payments.tx", partitions=4).repartition(7)))
    want_maps = defaultdict(lambda: defaultdict(lambda: defaultdict(int)))
    want_totals = defaultdict(int)
    for r in tx.collect():
        key = (r.event_time.replace(minute=r.event_time.minute // 5 * 5, second=0, microsecond=0).strftime("%H:%M"), r.account)
        value = float(r.amount) if r.amount not in ("abc",) else None
        bucket = "Low" if value is None or value <= 300 else ("Average" if value <= 450 else "Large")
        want_maps[key][r.tx_type][bucket] += 1
        whole = r.amount.split(".")[0]
        want_totals[key] += int(whole) if whole.lstrip("-").isdigit() else 0
    want = {k: ({t: dict(b) for t, b in m.items()}, want_totals[k]) for k, m in want_maps.items()}
    assert got == want
    hot_rows = sum(sum(n for b in m.values() for n in b.values()) for (w, a), (m, _) in got.items() if a == "HOT")
    assert hot_rows > 2000


def test_month_start_is_calendar_and_zone_free(spark):
    from txflow.functions.times import month_start

    # Made-up instants at month edges.
    df = spark.createDataFrame(
        [(dt.datetime(2026, 3, 1, 0, 0, tzinfo=dt.timezone.utc),), (dt.datetime(2026, 2, 28, 23, 59, 59, tzinfo=dt.timezone.utc),)],
        "t timestamp",
    )
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = [r.m for r in df.select(F.unix_seconds(month_start(F.col("t"))).alias("m")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [1772323200, 1769904000]  # 2026-03-01 and 2026-02-01, 00:00 UTC


def untimed_messages(spark, amounts):
    """Made-up messages: one with a good time, and one without for each of ``amounts``."""
    lines = ["0,01/05/2019 10:00:00,K-1,7,books"] + [f"{i},no time,K-1,{a},books" for i, a in enumerate(amounts, 1)]
    return messages_df(spark, lines)


def test_messages_without_a_time_cannot_overflow_a_sum(spark, tmp_path, sf0001):
    import shutil

    untimed_messages(spark, ["9000000000000000000"] * 2).write.parquet(f"{tmp_path}/tx_messages.parquet")
    shutil.copy(f"{sf0001}/window_summaries.parquet", f"{tmp_path}/window_summaries.parquet")
    for job in (S.windowed_tx_summary, S.windowed_tx_summary_untagged, S.hourly_tx_summary, S.daily_tx_summary, S.account_daily_totals):
        assert [r["total_amount"] for r in job(spark, str(tmp_path)).collect()] == [7]
    assert [r["user_total"] for r in S.custom_aggregate_total(spark, str(tmp_path)).collect()] == [7]
    for job in (S.window_summary_upsert, S.merged_daily_rollup):
        assert job(spark, str(tmp_path)).where("account = 'K-1'").count() == 1


def test_a_real_overflow_still_fails(spark):
    lines = [f"{i},01/05/2019 10:00:00,K-1,9000000000000000000,books" for i in range(2)]
    with pytest.raises(Exception, match="(?i)overflow"):
        windowed_summary(messages_df(spark, lines)).collect()


def test_snapshots_are_numbered_on_and_replays_change_nothing(spark, tmp_path):
    from txflow.sources.sinks import read_latest_snapshot, write_snapshot

    folder = str(tmp_path / "table")
    for checkpoint, batch, rows in [("a", 0, 3), ("a", 1, 5), ("b", 0, 1), ("b", 0, 9), ("a", 1, 9)]:
        write_snapshot(spark.range(rows), folder, checkpoint, batch)
    assert read_latest_snapshot(spark, folder).count() == 1
