"""Building small message tables in tests."""

from __future__ import annotations

import datetime as dt

from txflow.sources.topics import TOPIC_SCHEMA

BROKER_TIME = dt.datetime(2019, 1, 5, 11, 0, tzinfo=dt.timezone.utc)


def message_rows(values, topic="payments.tx", start_offset=0, broker_time=BROKER_TIME, keys=None):
    rows = []
    for i, v in enumerate(values):
        raw = v.encode("utf-8") if isinstance(v, str) else v
        key = None if keys is None else keys[i]
        key = key.encode("utf-8") if isinstance(key, str) else key
        rows.append((topic, 0, start_offset + i, key, raw, broker_time, 0))
    return rows


def messages_df(spark, values, **kw):
    return spark.createDataFrame(message_rows(values, **kw), TOPIC_SCHEMA)
