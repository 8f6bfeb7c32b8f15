"""Current versions and distinct rows of the raw feeds.

The order feed is a change log: an order may have a later version (refund,
changed tip) and rows may repeat exactly.  The current order is the version
with the greatest ``updated_at``; repeats of the same version are identical,
so any one of them will do.  Other tables repeat whole rows only, and rows
that share a key are copies, so a ``distinct`` over a projection that keeps
the key yields one row per key.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Frames known to hold one row per key already (current orders, distinct
# deliveries), for instance because a job de-duplicated and checkpointed
# them once for several reports; they are not de-duplicated again.
_ONE_ROW_PER_KEY: "weakref.WeakSet[DataFrame]" = weakref.WeakSet()


def mark_unique(df: DataFrame) -> DataFrame:
    """Declare that ``df`` holds one row per key (its latest versions or its
    distinct rows), so readers skip their own de-duplication."""
    _ONE_ROW_PER_KEY.add(df)
    return df


def is_unique(df: DataFrame) -> bool:
    return df in _ONE_ROW_PER_KEY


def latest_versions(food_orders: DataFrame, key: str = "order_id", version: str = "updated_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Planned as a per-key ``row_number`` with a filter on 1.  Spark turns this
    into a group limit that runs before and after the shuffle, so each task
    ships at most one row per order and per partition: a hot key costs no
    more than a cold one.  Unused columns are pruned down to the scan.
    """
    if is_unique(food_orders):
        return food_orders
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return food_orders.withColumn("_version_rank", F.row_number().over(w)).where(
        F.col("_version_rank") == 1
    ).drop("_version_rank")


def distinct_on_key(
    df: DataFrame, key: str, columns: list[str] | None = None, cluster_by: str | None = None
) -> DataFrame:
    """Distinct rows of ``df`` projected to ``columns`` (which must hold ``key``).

    Rows sharing the key are copies, so the result has one row per key.
    With ``cluster_by`` (a projected column the next join uses), rows are
    hash-partitioned on it first; the distinct runs within those partitions
    and the join reuses them instead of shuffling the rows a second time.
    """
    cols = list(columns) if columns else df.columns
    if key not in cols:
        cols = [key] + cols
    if is_unique(df):
        return df.select(*cols)
    if cluster_by and cluster_by in cols:
        df = df.repartition(cluster_by)
    return df.select(*cols).distinct()


def current_orders(food_orders: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest version of each order, optionally projected to ``columns``."""
    cur = latest_versions(food_orders)
    if columns:
        cols = list(columns)
        if "order_id" not in cols:
            cols = ["order_id"] + cols
        cur = cur.select(*cols)
    return cur


def completed(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly ``Completed`` (case matters)."""
    return orders.where(F.col("status") == "Completed")
