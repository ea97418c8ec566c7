"""Which messages count once windows close: jobs that read the messages in broker order, over several triggers."""

import datetime as dt
import os

import pytest

from rows import messages_df
from txflow.plans.streams import run_closed_window_feed, windowed_tx_summary_update
from txflow.plans.summaries import windowed_tx_summary
from txflow.operators.parsing import parse_transactions
from txflow.operators.summaries import windowed_summary
from txflow.sources.topics import TOPIC_SCHEMA, distinct_messages, read_message_stream
from txflow.streaming.feed import ClosedWindowFeed, start_closed_window_feed
from txflow.streaming.runner import await_all

NOW = {"availableNow": True}
WINDOW, DELAY = dt.timedelta(minutes=5), dt.timedelta(minutes=10)


def arrive(spark, folder, times, start):
    """Send one message per trigger, each with the given event time; every message is delivered twice."""
    for i, time in enumerate(times):
        messages_df(spark, [f"{i},01/05/2019 {time},7,10,x"] * 1, start_offset=i).union(
            messages_df(spark, [f"{i},01/05/2019 {time},7,10,x"], start_offset=i)
        ).coalesce(1).write.mode("append").parquet(folder)
        await_all([start(read_message_stream(spark, folder))])


def found(rows):
    return {r.window_start.strftime("%H:%M"): r.total_amount // 10 for r in rows.collect()}


def test_feed_gives_each_window_once(spark, tmp_path):
    """The 12:00 window closes with the message of 12:15; what comes for it later is kept apart."""
    feed = ClosedWindowFeed(spark, str(tmp_path / "feed"))
    start = lambda messages: start_closed_window_feed(messages, feed, str(tmp_path / "checkpoint"), NOW)
    arrive(spark, str(tmp_path / "in"), ["12:02:30", "12:12:00", "12:01:00", "12:15:00", "12:04:00", "12:09:59", "12:20:00"], start)
    assert found(feed.summaries()) == {"12:00": 2, "12:05": 1}
    assert [bytes(r.value)[:1] for r in feed.late_messages().collect()] == [b"4"]
    batch = spark.createDataFrame([], TOPIC_SCHEMA)
    feed.take(batch, feed.ledger.last()["batch"])  # A batch taken again changes nothing.
    assert found(feed.summaries()) == {"12:00": 2, "12:05": 1}


def test_stop_before_the_ledger(spark, tmp_path, monkeypatch):
    """Rows written by an attempt that was stopped are never read."""
    feed = ClosedWindowFeed(spark, str(tmp_path))
    batch = messages_df(spark, ["1,01/05/2019 12:00:00,7,10,x", "2,01/05/2019 13:00:00,7,10,x"])
    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(feed.ledger, "enter", lambda *args: (_ for _ in ()).throw(InterruptedError()))
        feed.take(batch, 0)
    assert feed.summaries().count() == 0
    feed.take(batch, 0)
    assert found(feed.summaries()) == {"12:00": 1}


def keyed(rows):
    return {(r.window_start, r.account): (r.total_amount, {t: dict(b) for t, b in r.bucket_counts.items()}) for r in rows.collect()}


def late_keys(spark, tables):
    """Windows and accounts with a message that may count as late, and the latest event time of all."""
    rows = parse_transactions(distinct_messages(spark.read.parquet(f"{tables}/tx_messages.parquet").select(*TOPIC_SCHEMA.names)))
    rows = sorted(rows.where("event_time IS NOT NULL").select("timestamp", "event_time", "account").collect(), key=lambda r: r.timestamp)
    keys, latest, i = set(), dt.datetime.min, 0
    while i < len(rows):
        same = i
        while i < len(rows) and rows[i].timestamp == rows[same].timestamp:
            latest, i = max(latest, rows[i].event_time), i + 1
        for r in rows[same:i]:
            start = r.event_time - (r.event_time - dt.datetime(2000, 1, 1)) % WINDOW
            if start + WINDOW <= latest - DELAY:
                keys.add((start, r.account))
    return keys, latest


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_update_loses_only_late_messages(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got, want, (late, _) = keyed(windowed_tx_summary_update(spark, tables)), keyed(windowed_tx_summary(spark, tables)), late_keys(spark, tables)
    assert {k: v for k, v in got.items() if k not in late} == {k: v for k, v in want.items() if k not in late}
    assert set(got) <= set(want)
    assert all(n <= want[k][1][t][b] for k, (_, m) in got.items() for t, c in m.items() for b, n in c.items())


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_feed_and_late_messages_give_the_summary(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    feed, want, (late, latest) = run_closed_window_feed(spark, tables), keyed(windowed_tx_summary(spark, tables)), late_keys(spark, tables)
    rows = feed.summaries().collect()
    got = keyed(feed.summaries())
    assert len(rows) == len(got) > 0
    closed = {k: v for k, v in want.items() if k[0] + WINDOW <= latest - DELAY}
    assert {k: v for k, v in got.items() if k not in late} == {k: v for k, v in closed.items() if k not in late}
    left_out = feed.late_messages()
    rest = keyed(windowed_summary(left_out))
    assert set(rest) <= late and left_out.count() == left_out.distinct().count()
    assert set(got) | set(rest) == set(closed)
    for k in closed:
        parts = [p[k] for p in (got, rest) if k in p]
        count = lambda counts: sum(n for c in counts.values() for n in c.values())
        assert (sum(p[0] for p in parts), sum(count(p[1]) for p in parts)) == (closed[k][0], count(closed[k][1]))
