"""Writers: topic publishing, split table/quarantine writes and table snapshots.

Nothing here deletes data. Tables are appended to, or written as new snapshot
folders that a reader resolves to the newest one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def write_topic(
    messages: DataFrame,
    topic: str,
    fmt: str = "parquet",
    folder: str | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Publish ``key`` and ``value`` columns to ``topic``.

    ``fmt="kafka"`` sends to a broker (``options`` holds ``kafka.bootstrap.servers``);
    a file format appends to ``<folder>/topic=<topic>``. A NULL key publishes a
    keyless message.
    """
    rows = messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    if fmt == "kafka":
        rows.write.format("kafka").options(**(options or {})).option("topic", topic).save()
        return
    if folder is None:
        raise ValueError("a file topic needs a folder")
    rows.write.format(fmt).options(**(options or {})).mode("append").save(f"{folder}/topic={topic}")


def read_file_topic(spark: SparkSession, folder: str, topic: str, fmt: str = "parquet") -> DataFrame:
    """Messages appended by :func:`write_topic` to a file topic."""
    return spark.read.format(fmt).load(f"{folder}/topic={topic}").select(F.lit(topic).alias("topic"), "key", "value")


def write_split(df: DataFrame, flag: str, folder: str, fmt: str = "parquet") -> tuple[str, str]:
    """Write rows where ``flag`` is true to ``<folder>/status=table`` and the others
    to ``<folder>/status=quarantine`` in one pass (a write partitioned by a
    ``status`` column), and return both paths."""
    status = F.when(F.col(flag), F.lit("table")).otherwise(F.lit("quarantine"))
    df.withColumn("status", status).write.format(fmt).partitionBy("status").mode("append").save(folder)
    return f"{folder}/status=table", f"{folder}/status=quarantine"


def read_or_empty(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read a written folder; an empty table of ``schema`` when nothing was written."""
    try:
        return spark.read.format(fmt).schema(schema).load(path)
    except Exception as err:  # A partition folder with no rows is never created.
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_through(batch: DataFrame) -> None:
    """Read a batch of a stream to its end without keeping anything. The state of a stream is saved only where its batches are
    read whole, also those that a sink has taken before."""
    batch.write.format("noop").mode("overwrite").save()


SNAPSHOT_LOG = "_snapshots"
SNAPSHOT_SCHEMA = "number bigint, run string, path string, source string, batch bigint"


def write_snapshot(df: DataFrame, folder: str, source: str | None = None, batch: int | None = None, fmt: str = "parquet") -> str:
    """Write a full table as the next snapshot, ``<folder>/snapshot=<n>/run=<id>``, then
    record it in the folder's snapshot log (``_snapshots``, one row per snapshot).

    Snapshots are numbered after the newest logged one, whoever wrote it. A stream passes its
    checkpoint as ``source`` and its batch number: a batch that is logged already is a replay, and
    changes nothing. The log row is written only after the data is committed, so a write
    that fails part-way never becomes the current table.
    """
    spark = df.sparkSession
    log = _snapshot_log(spark, folder)
    if log is not None and source is not None:
        done = log.where((F.col("source") == source) & (F.col("batch") == batch)).select("path").first()
        if done is not None:
            read_through(df)
            return done["path"]
    latest = latest_snapshot(spark, folder)
    number, run = 0 if latest is None else latest + 1, uuid.uuid4().hex
    path = f"{folder}/snapshot={number:012d}/run={run}"
    df.write.format(fmt).save(path)
    entry = spark.createDataFrame([(number, run, path, source, batch)], SNAPSHOT_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{folder}/{SNAPSHOT_LOG}")
    return path


def _snapshot_log(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{folder}/{SNAPSHOT_LOG}")
    except Exception as err:  # No snapshot has been written yet.
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def _latest_entry(spark: SparkSession, folder: str) -> Row | None:
    log = _snapshot_log(spark, folder)
    return None if log is None else log.agg(F.max(F.struct("number", "run", "path")).alias("m")).first()["m"]


def latest_snapshot(spark: SparkSession, folder: str) -> int | None:
    """The number of the newest snapshot under ``folder``, or None when there is none."""
    entry = _latest_entry(spark, folder)
    return None if entry is None else int(entry["number"])


def read_latest_snapshot(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """The newest snapshot written by :func:`write_snapshot`, found through the
    snapshot log (one small table), so reading stays cheap however many snapshots
    the folder holds."""
    entry = _latest_entry(spark, folder)
    if entry is None:
        raise FileNotFoundError(f"no snapshot under {folder}")
    return spark.read.format(fmt).load(entry["path"])


def latest_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Per key, the row with the greatest ``order_col`` (the last update of a group).

    ``max_by`` is a mergeable aggregate, so each task keeps one candidate per key
    before the shuffle.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    last = F.max_by(F.struct(*others), F.col(order_col)).alias("_last")
    return df.groupBy(*keys).agg(last).select(*keys, *[F.col("_last").getField(c).alias(c) for c in others])
