"""Spark session defaults and the shared folders jobs write to."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and partition counts from runtime
# sizes, and skewed join partitions are split instead of landing in one task.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Checkpoint files go when the DataFrame they belong to is no longer used.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (dedup keys, running aggregates) lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "quarry", conf: dict | None = None) -> SparkSession:
    """Return a session with the package defaults; ``conf`` entries win over them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared, durable folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there, streaming jobs keep their progress there and batch jobs
    that must leave a table behind write under it when the caller gives no folder. On a cluster the
    setting must name storage every executor can reach, so it is required. Only a session running
    in local mode, where the one machine is the whole cluster, gets a fresh folder of its own when
    the setting is missing.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example with SparkContext.setCheckpointDir) before running this job"
            )
        found = tempfile.mkdtemp(prefix="quarry-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return found.rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the checkpoint root for one job's outputs or state."""
    return "/".join([checkpoint_root(spark), "quarry", *parts])


def input_key(root: str) -> str:
    """A short name for an input folder, so that jobs over different inputs keep separate outputs."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]


def cut_lineage(df):
    """Reliable checkpoint: write the rows to the checkpoint folder and drop the lineage.

    Used where a result is read by several later branches or rounds, so it is computed once and a
    lost executor replays nothing before it. The rows are persisted while the checkpoint is
    written, since writing an unpersisted DataFrame would compute it a second time.
    """
    checkpoint_root(df.sparkSession)
    df = df.persist()
    out = df.checkpoint(eager=True)
    df.unpersist()
    return out
