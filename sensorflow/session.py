"""Session settings and scratch locations shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on. Times are interpreted in UTC so that epoch arithmetic and
#: ``window()`` boundaries do not depend on the machine's zone. Rows go to Python in batches that
#: stay small when each row holds a whole document. A task that writes several outputs keeps their
#: files open side by side; only with more outputs than that does it sort its rows by output.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

#: State store for stateful streaming queries; RocksDB keeps large keyed state off the JVM heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to a session handed in by the caller."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def use_rocksdb_state(spark: SparkSession) -> None:
    """Select the RocksDB state store; call before a stateful stream first starts."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, intermediate tables and job outputs of the table-driven queries are
    placed beneath it, so every executor sees them and they survive the loss of an executor.
    A session on a local master without the setting gets a fresh folder of its own machine,
    which is all its executors can see anyway; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder name beneath the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/sensorflow/{label}-{uuid.uuid4().hex}"
