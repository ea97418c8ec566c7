"""Run the account summary, the republish loop or both on live topics, until stopped or until the topics rest.

    python -m txflow.live summary --source kafka --option kafka.bootstrap.servers=broker:9092 \\
        --option subscribe=payments.tx --option startingOffsets=earliest \\
        --work hdfs:///shared/summary --every "25 seconds"
    python -m txflow.live republish --source parquet --path /data/topics --work /data/loop --every "5 seconds"
    python -m txflow.live both --source parquet --path /data/topics --work /data/both --every "5 seconds" --until-rest

``--work`` keeps the checkpoints and what the queries write; starting again with the same
folder goes on where the last run stopped. The ``kafka`` source needs Spark's Kafka connector.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from txflow.session import build_session
from txflow.sources.topics import read_message_stream
from txflow.streaming.republish import start_republish, start_watch
from txflow.streaming.runner import await_all, await_rest
from txflow.streaming.summaries import start_summary_stream


PROGRAMS = ["summary", "republish", "both"]


def start(
    spark: SparkSession, program: str, source: str, work: str, path: str | None = None, options: dict[str, str] | None = None, every: str = "25 seconds"
) -> list[StreamingQuery]:
    """Start the queries of ``program`` with a trigger every so often.

    ``summary`` replaces the summary table ``<work>/summary`` on each trigger. ``republish`` publishes tagged copies to
    the topics they come from and lists tagged messages in ``<work>/tagged``. ``both`` publishes the copies and keeps the summary
    of everything on the topics, copies included. Messages of file exports can repeat and count once; a broker's can't.

    The queries are returned in the order in which they feed each other.
    """
    if program not in PROGRAMS:
        raise ValueError(f"unknown program {program}")
    broker = source == "kafka"
    if not broker and path is None:
        raise ValueError("a source of files needs a path")
    messages = read_message_stream(spark, path, fmt=source, options=options)
    trigger = {"processingTime": every}
    summary = lambda: start_summary_stream(messages, f"{work}/summary", f"{work}/checkpoint/summary", trigger, deduplicate=not broker)
    if program == "summary":
        return [summary()]
    servers = {k: v for k, v in (options or {}).items() if k.startswith("kafka.")}
    writer = start_republish(
        messages, f"{work}/checkpoint/republish", source, path, servers if broker else None, trigger, deduplicate=not broker
    )
    if program == "both":
        return [writer, summary()]
    return [writer, start_watch(messages, f"{work}/checkpoint/watch", f"{work}/tagged", trigger)]


def main() -> None:
    parser = argparse.ArgumentParser(prog="txflow.live", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("program", choices=PROGRAMS)
    parser.add_argument("--source", default="kafka", help="kafka, or the format of a folder of exported files")
    parser.add_argument("--path", help="the folder of exported files")
    parser.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="an option of the source; may be repeated")
    parser.add_argument("--work", required=True, help="shared folder for checkpoints and results")
    parser.add_argument("--every", default="25 seconds", help="time between triggers")
    parser.add_argument("--seconds", type=float, help="stop after so many seconds; by default run on")
    parser.add_argument("--until-rest", action="store_true", help="stop once nothing on the topics is left to copy or to count")
    parser.add_argument("--master", default=None, help="e.g. local[8]; by default spark-submit's master")
    args = parser.parse_args()
    options = dict(o.split("=", 1) for o in args.option)
    queries = start(build_session(args.master), args.program, args.source, args.work, args.path, options, args.every)
    if args.until_rest:
        await_rest(queries)
    else:
        await_all(queries, args.seconds)
    for query in queries:
        query.stop()


if __name__ == "__main__":
    main()
