"""Merging order changes into a stored current-orders table.

The stored table holds one row per order: its latest version.  A change
batch may hold new orders, newer versions, stale versions and exact repeats.
Merging keeps, per order, the version with the greatest ``updated_at``; as
rows equal in (order_id, updated_at) are copies, equal or older versions
change nothing, so replaying a batch leaves the table as it was.

Storage: the table is partitioned by the year and month an order was placed,
and every partition is kept as immutable versions::

    <table>/order_year=2023/order_month=5/version=<id>/part-*.parquet
    <table>/_log/    one JSON line per (partition, version, batch tag)

A merge rewrites only the months its batch falls in and the months where the
batch's orders are stored now, so an order whose placement time was corrected
leaves its old month.  It reads their current versions, merges, writes each as a
new version and then appends the log lines that make those versions current.
Readers take the newest logged version of every partition; a month left without
orders has a logged version without files.  Nothing is ever deleted, and a crash
before the log lines leaves the previous versions in force.  Of all other months
a merge reads only the order ids.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.operators.versions import latest_versions
from forkline.sources.snapshots import new_snapshot_id

#: Curated orders are partitioned by the year and month they were placed.
ORDER_PARTITIONS = ("order_year", "order_month")

_LOG_SCHEMA = "order_year int, order_month int, version string, tag string"


def with_order_partitions(orders: DataFrame, placed: str = "order_date") -> DataFrame:
    return orders.withColumns({"order_year": F.year(placed), "order_month": F.month(placed)})


def merge_latest(current: DataFrame | None, changes: DataFrame, key: str = "order_id", version: str = "updated_at") -> DataFrame:
    """Latest version per ``key`` over the stored rows and the changes."""
    cols = [c for c in changes.columns if c not in ORDER_PARTITIONS]
    both = changes.select(*cols)
    if current is not None:
        both = current.select(*cols).unionByName(both)
    return latest_versions(both, key, version)


def _same_partition(a: DataFrame, b: DataFrame, extra: tuple[str, ...] = ()):
    return [a[c].eqNullSafe(b[c]) for c in (*ORDER_PARTITIONS, *extra)]


class CurrentOrders:
    """The current-orders table, versioned per order-month partition."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log_path = f"{self.path}/_log"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).json(self.log_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise  # a log that cannot be read must never pass for an empty table
            return None  # no log yet: nothing has been merged

    def exists(self) -> bool:
        log = self._log()
        return log is not None and log.limit(1).count() > 0

    def has_tag(self, tag: str) -> bool:
        log = self._log()
        return log is not None and log.where(F.col("tag") == tag).limit(1).count() > 0

    def months_merged(self, tag: str) -> DataFrame:
        """The order months that the batch with this tag rewrote."""
        log = self._log()
        if log is None:
            return self.spark.createDataFrame([], "order_year int, order_month int")
        return log.where(F.col("tag") == tag).select(*ORDER_PARTITIONS).distinct()

    def _current_versions(self, log: DataFrame) -> DataFrame:
        return log.groupBy(*ORDER_PARTITIONS).agg(F.max("version").alias("version"))

    def _read_partitions(self, touched: DataFrame | None = None) -> DataFrame | None:
        log = self._log()
        if log is None:
            return None
        versions = self._current_versions(log)
        if touched is not None:
            versions = versions.join(touched, _same_partition(versions, touched), "left_semi")
        # Naming the versions lets Spark skip the files of all others at planning.
        named = [row.version for row in versions.select("version").distinct().collect()]
        if not named:
            return None
        data = self.spark.read.option("basePath", self.path).parquet(self.path).where(F.col("version").isin(named))
        # One row per order month: a calendar-bounded list, so broadcasting
        # it is safe; the join keeps each month's own version.
        return data.join(F.broadcast(versions), _same_partition(data, versions, ("version",)), "left_semi")

    def read(self, partitions: DataFrame | None = None) -> DataFrame | None:
        """The current orders; with ``partitions`` (order_year, order_month
        rows) only those months are read."""
        data = self._read_partitions(partitions)
        if data is None:
            return None
        return data.drop(*ORDER_PARTITIONS, "version")

    def upsert(self, changes: DataFrame, tag: str | None = None) -> bool:
        """Merge ``changes``; a batch whose ``tag`` was already merged is
        skipped.  Returns whether anything was written."""
        if tag is not None and self.has_tag(tag):
            return False
        changes = with_order_partitions(changes)
        months = changes.select(*ORDER_PARTITIONS)
        stored = self._read_partitions()
        if stored is not None:
            held = stored.join(changes.select("order_id"), "order_id", "left_semi")
            months = months.unionByName(held.select(*ORDER_PARTITIONS))
        # At most one row per order month, so the list is bounded by the calendar.
        months = months.distinct().collect()
        touched = self.spark.createDataFrame(months, "order_year int, order_month int")
        stored = self._read_partitions(touched)
        if stored is not None:
            stored = stored.drop("version")
        merged = with_order_partitions(merge_latest(stored, changes))
        version = new_snapshot_id()
        (
            merged.hint("rebalance", *[F.col(c) for c in ORDER_PARTITIONS])
            .withColumn("version", F.lit(version))
            .write.mode("append")
            .partitionBy(*ORDER_PARTITIONS, "version")
            .parquet(self.path)
        )
        touched.select(
            *ORDER_PARTITIONS, F.lit(version).alias("version"), F.lit(tag).cast("string").alias("tag")
        ).coalesce(1).write.mode("append").json(self.log_path)
        return True
