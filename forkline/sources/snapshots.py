"""Stored tables that are replaced by publishing immutable snapshots.

A table lives in a folder: each publish writes a new ``snapshot=<id>``
sub-folder and, once every file is in place, appends one line to the table's
``_log``.  Readers take the newest logged snapshot, so

* publishing twice leaves one visible copy (replace, never append);
* a reader never sees a half-written table, and a crash before the log line
  leaves the previous snapshot in force;
* nothing is ever deleted by a job; old snapshots can be removed by retention
  housekeeping once no reader needs them.

A log line may carry a tag (for example a stream's batch id) so that a
replayed batch is recognised and skipped, which makes updates idempotent.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

LOG_SCHEMA = "snapshot_id string, tag string, written_at string, row_count bigint"


def new_snapshot_id() -> str:
    """Ids sort in publish order: nanosecond clock, then a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class SnapshotTable:
    """A table folder holding snapshots and their log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.path}/_log"

    def snapshot_path(self, snapshot_id: str) -> str:
        return f"{self.path}/snapshot={snapshot_id}"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).json(self.log_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise  # a log that cannot be read must never pass for an empty table
            return None  # no log yet: the table has never been published

    def current_id(self) -> str | None:
        log = self._log()
        if log is None:
            return None
        return log.agg(F.max("snapshot_id")).first()[0]

    def has_tag(self, tag: str) -> bool:
        log = self._log()
        return log is not None and log.where(F.col("tag") == tag).limit(1).count() > 0

    def logged_rows(self, snapshot_id: str) -> int:
        """Rows of a published snapshot, as recorded in the log."""
        log = self._log()
        return log.where(F.col("snapshot_id") == snapshot_id).select("row_count").first()[0]

    def exists(self) -> bool:
        return self.current_id() is not None

    def read(self) -> DataFrame:
        """The newest published snapshot."""
        sid = self.current_id()
        if sid is None:
            raise FileNotFoundError(f"no snapshot published under {self.path}")
        return self.spark.read.parquet(self.snapshot_path(sid))

    def read_all(self) -> DataFrame:
        """The rows of every published snapshot, for tables that only grow."""
        log = self._log()
        if log is None:
            raise FileNotFoundError(f"no snapshot published under {self.path}")
        data = self.spark.read.parquet(self.path)
        return data.join(log, data.snapshot == log.snapshot_id, "left_semi").drop("snapshot")

    def publish(self, df: DataFrame, partition_by: tuple[str, ...] = (), tag: str | None = None) -> str:
        """Write ``df`` as a new snapshot and make it the current one; the
        log line records the rows read back from the written files."""
        sid = new_snapshot_id()
        if partition_by:
            # One task would otherwise write a file for every partition it holds.
            df = df.hint("rebalance", *[F.col(c) for c in partition_by])
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.snapshot_path(sid))
        rows = self.spark.read.parquet(self.snapshot_path(sid)).count()
        self.log_snapshot(sid, tag, rows)
        return sid

    def log_snapshot(self, snapshot_id: str, tag: str | None = None, rows: int | None = None) -> None:
        """Put a snapshot whose files are all written in force."""
        line = self.spark.createDataFrame(
            [(snapshot_id, tag, dt.datetime.now(dt.timezone.utc).isoformat(), rows)], LOG_SCHEMA
        )
        line.coalesce(1).write.mode("append").json(self.log_path)


def publish_tables(
    spark: SparkSession,
    root: str,
    tables: dict[str, DataFrame],
    partitions: dict[str, tuple[str, ...]] | None = None,
    keep_going: bool = False,
) -> DataFrame:
    """Publish each table under ``<root>/<name>`` and report the rows read
    back from each new snapshot (table_name, row_count).

    With ``keep_going`` a table that fails is logged and reported with a null
    row_count, its earlier snapshot stays, and the others are still published.
    """
    partitions = partitions or {}

    def one(name: str) -> tuple[str, int | None]:
        store = SnapshotTable(spark, f"{root.rstrip('/')}/{name}")
        try:
            sid = store.publish(tables[name], partitions.get(name, ()))
        except Exception as error:
            if not keep_going:
                raise
            log.warning("table %s could not be published: %s", name, error)
            return name, None
        return name, store.logged_rows(sid)

    # Tables are independent: publish them as concurrent Spark jobs so that
    # small tables do not wait behind the large ones.
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        rows = list(pool.map(one, list(tables)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current snapshot of table ``name`` under ``root``."""
    return SnapshotTable(spark, f"{root.rstrip('/')}/{name}").read()
