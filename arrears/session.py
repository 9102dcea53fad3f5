"""Session settings and the shared folder that jobs write state into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are built for: UTC for display, adaptive execution so
# shuffle partitions coalesce on small inputs and skewed join partitions are
# split on large ones, and RocksDB for streaming state so large window and
# deduplication state lives off the JVM heap with incremental checkpoints.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "arrears",
                  conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the package's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach (HDFS,
    object store).  Only a local session without the setting gets a private
    temporary folder, so tests and laptop runs work out of the box.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder all executors share")
        root = tempfile.mkdtemp(prefix="arrears-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), "arrears", *parts])


def fresh_dir(spark: SparkSession, kind: str) -> str:
    """A new, unused path under the shared folder for one run's state or output."""
    return shared_dir(spark, kind, uuid.uuid4().hex)


def fresh_table_name(prefix: str) -> str:
    """A table name no earlier run used."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
