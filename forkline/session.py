"""Spark session settings and the shared work folder.

The settings below are the ones every job in this package relies on:
UTC session time (timestamps are stored without a zone), adaptive query
execution with skew-join splitting (one restaurant receives a large share of
all orders), and size-checked broadcast joins.  Spark broadcasts a join side
only when its measured size is under the threshold; larger sides fall back to
a sort-merge join whose hot partitions AQE splits.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

#: Settings applied by :func:`build_session` and recommended for clusters.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target size of a shuffle partition after AQE coalescing; with
    # spark.sql.shuffle.partitions set high on a cluster (tens of thousands
    # for 100 TB), AQE merges small partitions up to this size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    # Broadcast only sides measured under 32 MB; beyond that a sort-merge
    # join with AQE skew splitting takes over.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Streaming state (de-duplication keys) lives in RocksDB on local disk,
    # checkpointed to the shared folder, so it can outgrow executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "forkline",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, curated tables written between stages and other
    job state live under this folder so that every executor sees them and a
    lost executor can be replaced without losing progress.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        # Fall back to the catalog's warehouse, the other location a cluster
        # names for data every executor can reach.
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        log.warning("spark.checkpoint.dir is not set; keeping job state under %s", warehouse)
        found = f"{warehouse.rstrip('/')}/_forkline_state"
        spark.sparkContext.setCheckpointDir(found)
    return found.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A sub-folder of :func:`shared_dir` for one job's state or output."""
    return "/".join([shared_dir(spark), *[p.strip("/") for p in parts]])


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under :func:`shared_dir`."""
    import time
    import uuid

    return job_dir(spark, job, f"run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python file functions can use a path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local(path: str) -> bool:
    """True when ``path`` lives on this machine's file system."""
    return "://" not in path or path.startswith("file:")
