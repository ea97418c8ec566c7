"""The rebuilt topic: every message in its account's partition, without gaps and in event-time order."""

import os
from collections import defaultdict

import pytest

from txflow.operators.parsing import parse_transactions
from txflow.plans.topics import transaction_replay_topic
from txflow.sources.topics import TOPIC_SCHEMA


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_order_of_the_new_topic(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    messages = spark.read.parquet(f"{tables}/tx_messages.parquet").select(*TOPIC_SCHEMA.names).distinct()
    parsed = {(r.topic, r.partition, r.offset): r for r in parse_transactions(messages).where("event_time IS NOT NULL").collect()}
    found = transaction_replay_topic(spark, tables).collect()
    assert len(found) == len(parsed)
    partitions, homes = defaultdict(list), defaultdict(set)
    for r in found:
        source = parsed[r.topic, r.partition, r.offset]
        assert r.value == source.value and (r.key and r.key.decode()) == source.account
        partitions[r.new_partition].append((r.new_offset, (source.event_time, source.timestamp, r.topic, r.partition, r.offset)))
        homes[r.key and bytes(r.key)].add(r.new_partition)
    assert all(len(p) == 1 for p in homes.values())
    assert set(partitions) <= set(range(12)) and (len(partitions) == 12 or len(homes) < 60)
    for rows in partitions.values():
        rows.sort()
        assert [offset for offset, _ in rows] == list(range(len(rows)))
        assert [order for _, order in rows] == sorted(order for _, order in rows)
