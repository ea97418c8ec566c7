"""Topic messages: the reader schema, batch and stream readers, and de-duplication.

A topic export holds one row per delivered message in the shape a topic reader
yields (topic, partition, offset, key, value, timestamp, timestampType). The same
reader serves a live broker (``format="kafka"``) and folders of exported files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from txflow.functions.text import decode_utf8
from txflow.session import keep_state_on_disk

# Columns of a topic reader, as the Kafka source yields them.
TOPIC_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)
TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]
MESSAGE_KEY = ["topic", "partition", "offset"]


def kafka_options(
    bootstrap_servers: str,
    topics: str | list[str],
    starting_offsets: str = "earliest",
    **extra: str,
) -> dict[str, str]:
    """Options for ``format("kafka")`` that subscribe to ``topics``.

    Starting offsets are explicit: without them a new query reads only messages
    that arrive after it starts.
    """
    subscribe = topics if isinstance(topics, str) else ",".join(topics)
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": subscribe,
        "startingOffsets": starting_offsets,
    }
    options.update(extra)
    return options


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """A topic export (Parquet file or folder) as a table with the reader's columns."""
    return spark.read.parquet(path).select(*TOPIC_COLUMNS)


def read_message_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Messages as a stream.

    ``fmt="kafka"`` reads a broker with ``options`` (see :func:`kafka_options`).
    Any file format reads new files that land under ``folder`` (recursively),
    with the topic reader's schema; ``file_glob`` picks file names. The session keeps
    the state of its streams on disk from then on (see :func:`keep_state_on_disk`).
    """
    keep_state_on_disk(spark)
    reader = spark.readStream
    if fmt == "kafka":
        return reader.format("kafka").options(**(options or {})).load().select(*TOPIC_COLUMNS)
    reader = reader.format(fmt).schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(folder)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) once.

    Rows sharing those three columns are copies of one message (re-deliveries and
    double exports, identical in every column), so keeping any one is exact.

    On a table the de-duplication runs over the columns the caller kept: a
    keys-only hash aggregate with map-side combining, where a first-value
    aggregate over binary or text would need a sort. Its shuffle is hashed on the
    offset triple among others, so it spreads evenly whatever the account or
    topic skew. On a stream only the offset triple is kept in the state store.
    """
    if messages.isStreaming:
        return messages.dropDuplicates(MESSAGE_KEY)
    missing = [c for c in MESSAGE_KEY if c not in messages.columns]
    if missing:
        raise ValueError(f"de-duplication needs the message key columns, missing {missing}")
    return messages.distinct()


def decode_messages(messages: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text, row for row."""
    return messages.select(decode_utf8("key").alias("key"), decode_utf8("value").alias("value"))
