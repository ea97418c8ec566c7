"""A summary table kept by day, so that a merge rewrites only the days it touches.

Each day's rows lie in a folder of their own. A manifest, itself a small table with snapshots, names the folders that make up the table at
present. A merge writes new folders for the days of the fresh rows and then a new manifest, which goes on naming the old folders of
all other days. Nothing is deleted, so a merge that stops part-way leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txflow.config import DAY_SECONDS
from txflow.operators.upsert import materialized, upsert_summaries
from txflow.session import run_dir
from txflow.sources.sinks import latest_snapshot, read_latest_snapshot, write_snapshot

DAY = "_day"


def day_number(time: str = "window_start") -> Column:
    """Days since 1970-01-01, in UTC."""
    return F.floor(F.unix_seconds(time) / DAY_SECONDS).cast("int")


def days(rows: DataFrame) -> set[int]:
    return {r[0] for r in rows.select(day_number()).distinct().collect()}


class DayTable:
    """The table in ``folder``; ``initial`` stands in for it until the first merge."""

    def __init__(self, spark: SparkSession, folder: str, initial: DataFrame):
        self.spark, self.folder, self.initial = spark, folder, initial

    def manifest(self) -> dict[int, str]:
        """The folder of each day. It has one entry per day, so it is small enough for the driver."""
        if latest_snapshot(self.spark, f"{self.folder}/manifest") is None:
            return {}
        return {r.day: r.path for r in read_latest_snapshot(self.spark, f"{self.folder}/manifest").collect()}

    def read(self) -> DataFrame:
        return self._read(self.manifest().values()) if latest_snapshot(self.spark, f"{self.folder}/manifest") is not None else self.initial

    def _read(self, paths) -> DataFrame:
        return self.spark.read.schema(self.initial.schema).parquet(*paths) if paths else self.initial.limit(0)

    def merge(self, fresh: DataFrame) -> None:
        """Replace stored rows by the fresh ones of the same window and account, and add the others."""
        fresh = materialized(fresh, "fresh_summaries")
        manifest, touched = self.manifest(), days(fresh)
        if manifest:
            current = self._read([manifest[d] for d in sorted(touched & set(manifest))])
        else:  # The first merge deals the initial table into days.
            current = self.read()
            touched |= days(current)
        merged = upsert_summaries(current, fresh, materialize=False).withColumn(DAY, day_number())
        data = f"{self.folder}/data/{run_dir(self.spark, 'merge').rsplit('/', 1)[-1]}"
        # Rows are gathered by day, and large days are split over several files.
        merged.hint("rebalance", F.col(DAY)).write.partitionBy(DAY).parquet(data)
        manifest |= {day: f"{data}/{DAY}={day}" for day in touched}
        write_snapshot(self.spark.createDataFrame(sorted(manifest.items()), "day int, path string").coalesce(1), f"{self.folder}/manifest")
