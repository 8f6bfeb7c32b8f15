"""Lazy access to the raw marketplace tables stored as Parquet.

Each table is one Parquet file or folder named after the table under a root
folder.  Reading is lazy: a query that projects two columns reads only those
two (column pruning reaches the scan), and filters are pushed into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from forkline.schemas import RAW_TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from ``root``."""
    return spark.read.parquet(table_path(root, name))


@dataclass
class Tables:
    """The raw tables of one data set, read on first use and then reused.

    Reusing one DataFrame per table keeps every report of a job on the same
    snapshot of the files.
    """

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_TABLES:
            raise AttributeError(name)
        return self[name]
