"""Session construction and the shared folder that holds job state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "slateflow",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs are designed for.

    Adaptive execution re-plans joins at run time: a side that turns out
    small is broadcast (bounded by the adaptive broadcast threshold), and a
    partition inflated by a hot product or customer is split by the skew-join
    rule. Timestamps are interpreted in UTC, since day boundaries are UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def state_root(spark: SparkSession) -> str:
    """The shared folder for written state, taken from ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system that survives executor
    loss. Only a local-mode session without the setting gets a fresh folder
    of its own, which is then also registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder; jobs write their state there")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="slateflow-state-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_state_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job`` under the state root."""
    return f"{state_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
