"""Session helpers: building a session for command-line runs and finding the
shared folder where jobs keep checkpoints, stream state and written tables."""

from __future__ import annotations

import logging
import sys
import tempfile
import uuid

from pyspark import cloudpickle

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "txflow", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, ANSI arithmetic.

    Without ``master`` the one given to ``spark-submit`` (or Spark's default) is used.
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    builder = (
        builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(STATE_STORE_CONF, ROCKSDB_STORE)
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def keep_state_on_disk(spark: SparkSession) -> None:
    """Keep the state of new streams in RocksDB rather than in executor memory, unless the
    session names a store. Streams restarted from a checkpoint keep the store they began with."""
    if spark.conf.get(STATE_STORE_CONF, None) is None:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STORE)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A session on a cluster must name one. When a local one names none, a fresh folder is made and set
    as the checkpoint folder, so that ``checkpoint()`` and the jobs agree.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # A remote (Spark Connect) session has no context here.
        sc = None
    current = sc.getCheckpointDir() if sc is not None else None
    if not current:
        current = spark.conf.get(CHECKPOINT_DIR_CONF, None)
        if not current:
            if sc is None or not sc.master.startswith("local[") and sc.master != "local":
                raise ValueError(f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach")
            current = tempfile.mkdtemp(prefix="txflow-")
            log.warning("%s is unset; using local folder %s", CHECKPOINT_DIR_CONF, current)
        if sc is not None:
            sc.setCheckpointDir(current)
            current = sc.getCheckpointDir() or current
    return current.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder; never reused."""
    return f"{shared_dir(spark)}/txflow/{job}/{uuid.uuid4().hex}"


def ship_by_value() -> None:
    """Serialise this package's functions and classes by value, so Python workers
    run user code (aggregates, record maps, sinks) without the package installed
    on every executor."""
    cloudpickle.register_pickle_by_value(sys.modules["txflow"])
