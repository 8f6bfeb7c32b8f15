"""Stored tables that belong together and are replaced as one.

A set lives in a folder.  Each load writes all its tables into a new
``snapshot=<id>`` sub-folder and then appends one line to the set's log.  Readers
open all tables of the newest logged snapshot, so they see either all old or all
new tables, also while a load runs or after it was cut off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forkline.sources.snapshots import SnapshotTable, new_snapshot_id


class TableSet(SnapshotTable):
    """Tables under one folder that switch to new content together."""

    def draft(self) -> "TableSetDraft":
        """Begin new content; readers see it once :meth:`TableSetDraft.commit` is called."""
        return TableSetDraft(self, new_snapshot_id())

    def tables(self) -> "TableSetDraft":
        """The tables in force."""
        current = self.current_id()
        if current is None:
            raise FileNotFoundError(f"no tables published under {self.path}")
        return TableSetDraft(self, current)


class TableSetDraft:
    """The tables of one snapshot of a set."""

    def __init__(self, table_set: TableSet, snapshot_id: str):
        self.table_set, self.snapshot_id = table_set, snapshot_id
        self.spark: SparkSession = table_set.spark

    def _path(self, name: str) -> str:
        return f"{self.table_set.snapshot_path(self.snapshot_id)}/{name}"

    def write(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Store ``df`` as table ``name`` and return the stored table."""
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(self._path(name))
        return self.read(name, df.schema)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """A stored table; pass ``schema`` where a partitioned table may hold no rows, and so no files."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self._path(name))

    def commit(self) -> None:
        """Put this snapshot in force."""
        self.table_set.log_snapshot(self.snapshot_id)
