"""Run one job over a folder of tables and write its result.

    python -m txflow windowed_tx_summary --tables /data/tables --out /data/out/summary
    python -m txflow --list

Jobs are the functions of ``txflow.plans`` marked with ``@job``.
The session comes from ``spark-submit`` settings when present.
"""

from __future__ import annotations

import argparse
import inspect

from txflow.plans import messages, records, streams, summaries, topics
from txflow.session import build_session

MODULES = (summaries, messages, records, streams, topics)


def find_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if getattr(fn, "is_job", False) and fn.__module__ == module.__name__:
                jobs[name.removesuffix("_job")] = fn
    return jobs


def main() -> None:
    parser = argparse.ArgumentParser(prog="txflow", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("--tables", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", help="folder to write the result to (a new folder)")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master", default=None, help="e.g. local[8]; by default spark-submit's master")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args()
    jobs = find_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.tables or not args.out:
        parser.error("give a known job, --tables and --out")
    spark = build_session(args.master)
    jobs[args.job](spark, args.tables).write.format(args.format).mode("errorifexists").save(args.out)


if __name__ == "__main__":
    main()
