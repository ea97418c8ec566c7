"""The bitmap memory of seen offsets, and the feed of closed windows."""

import datetime as dt
import os

from txflow.sources.topics import TOPIC_SCHEMA
from txflow.streaming.relay import Relay, Sink

NOW = {"availableNow": True}


def test_relay_reads_a_repeated_batch_only_once(spark, tmp_path):
    relay = Relay(spark, str(tmp_path), [Sink("all", lambda m: m, str(tmp_path / "all"))])
    batch = spark.createDataFrame([("t", 0, 1, None, b"a", None, 1)], TOPIC_SCHEMA)
    relay.take(batch, 0)
    relay.take(batch.selectExpr("*", "raise_error('read again') AS unread"), 0)
    assert relay.held("all").count() == 1
