"""Account statements and recent activity: odd accounts, retries, and how often messages are shuffled."""

import datetime as dt
import random
import re

from txflow.plans.topics import account_statement, recent_activity
from txflow.sources.topics import TOPIC_SCHEMA

START = dt.datetime(2020, 1, 1, 9, 58, tzinfo=dt.timezone.utc)


def write_messages(spark, folder, values):
    # Made-up transaction lines, each in its own message.
    rows = [("t", 0, i, None, v if v is None else v.encode(), START, 0) for i, v in enumerate(values)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(f"{folder}/tx_messages.parquet")


def test_retries_and_odd_accounts(spark, tmp_path):
    """A NULL account is not the empty one, retries count once, and positions go on from hour to hour."""
    lines = ["1,01/01/2020 09:58:00", "2,01/01/2020 10:00:00", "3,01/01/2020 09:58:00,,7,A", "4,01/01/2020 10:01:00,,x,A", "5,01/01/2020 12:00:00,,2", "6,no time,,1,A"]
    write_messages(spark, tmp_path, [*lines, *lines[:4], f"updatedo: {lines[2]}", "", None])
    found = account_statement(spark, str(tmp_path)).select("account", "position", "seqid", "tx_type", "amount", "running_total")
    want = [(None, 1, "1", None, 0, 0), (None, 2, "2", None, 0, 0), ("", 1, "3", "A", 7, 7), ("", 2, "4", "A", 0, 7), ("", 3, "5", None, 2, 9)]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[2]) == want


def test_statement_shuffles_messages_once(spark, tmp_path):
    """Both sides of the join read the same shuffle, also where only some columns are asked for."""
    write_messages(spark, tmp_path, ["1,01/01/2020 09:58:00,a,1,A", "2,01/01/2020 10:58:00,b,1,A"])
    statement = account_statement(spark, str(tmp_path))
    for found in (statement, statement.select("account", "position", "amount")):
        found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert plan.count("ReusedExchange") == 1
        assert len(re.findall(r"(?<!Reused)(?<!Broadcast)Exchange ", plan)) <= 3  # The messages, and twice the sums of hours.


def test_recent_activity_for_any_span(spark):
    """Spans within an hour and over several, with equal seconds, a NULL account and totals that only fit 64 bits within the span."""
    draw = random.Random(5)
    rows = [(draw.choice(["a", None]), START + dt.timedelta(seconds=draw.choice([0, 1, 59, 60]) + 60 * draw.randrange(400)), draw.randrange(9)) for _ in range(300)]
    rows += [("rich", START + dt.timedelta(minutes=m), 2**63 - 1) for m in (10, 20, 30)]
    for seconds in (1, 60, 300, 9000):
        some = [r for r in rows if r[0] != "rich" or seconds <= 300]
        found = recent_activity(spark.createDataFrame(some, "account string, event_time timestamp, amount bigint"), seconds)
        want = []
        for account, time, amount in some:
            recent = [a for who, t, a in some if who == account and 0 <= (time - t).total_seconds() < seconds]
            want.append((str(account), time.timestamp(), amount, len(recent), sum(recent)))
        got = [(str(r.account), r.event_time.astimezone(dt.timezone.utc).timestamp(), r.amount, r.recent_count, r.recent_total) for r in found.collect()]
        assert sorted(got) == sorted(want)
