"""Source options and readers."""

from txflow.sources.topics import TOPIC_COLUMNS, kafka_options, read_messages


def test_kafka_options_subscribe_with_explicit_offsets():
    opts = kafka_options("broker-1:9092,broker-2:9092", ["payments.tx", "payments.tx.legacy"])
    assert opts == {
        "kafka.bootstrap.servers": "broker-1:9092,broker-2:9092",
        "subscribe": "payments.tx,payments.tx.legacy",
        "startingOffsets": "earliest",
    }
    assert kafka_options("b:1", "t", "latest", maxOffsetsPerTrigger="1000")["maxOffsetsPerTrigger"] == "1000"


def test_topic_export_has_reader_columns(spark, sf0001):
    df = read_messages(spark, f"{sf0001}/tx_messages.parquet")
    assert df.columns == TOPIC_COLUMNS
    assert dict(df.dtypes) == {
        "topic": "string",
        "partition": "int",
        "offset": "bigint",
        "key": "binary",
        "value": "binary",
        "timestamp": "timestamp",
        "timestampType": "int",
    }
