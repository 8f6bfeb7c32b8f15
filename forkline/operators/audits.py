"""Integrity audits of the raw tables: row counts, primary keys, required
names and foreign keys.

Each audit is one aggregate per table, unioned into one small result.  The
foreign-key audit first counts child rows per key (map-side partial
aggregation collapses a hot key such as the busiest restaurant to one row
per task) and only then anti-joins the distinct keys against the parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.schemas import PRIMARY_KEYS, RAW_TABLES

#: Child column, parent table and parent key of each of the seven relations.
RELATIONS = (
    ("menu_items", "restaurant_id", "restaurants", "restaurant_id"),
    ("food_orders", "customer_id", "customers", "customer_id"),
    ("food_orders", "restaurant_id", "restaurants", "restaurant_id"),
    ("order_items", "order_id", "food_orders", "order_id"),
    ("order_items", "item_id", "menu_items", "item_id"),
    ("deliveries", "order_id", "food_orders", "order_id"),
    ("deliveries", "driver_id", "drivers", "driver_id"),
)

#: Tables whose schema requires a name.
NAMED_TABLES = ("restaurants", "menu_items", "customers", "drivers")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_row_counts(tables, names=RAW_TABLES) -> DataFrame:
    """Rows of each raw table, repeats and versions included."""
    return _union(
        [tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n in names]
    )


def audit_primary_keys(tables, keys: dict[str, str] = PRIMARY_KEYS) -> DataFrame:
    """Per table: rows, rows with a null key, and rows with a non-null key
    beyond the number of distinct non-null keys (repeats and versions)."""
    frames = []
    for name, key in keys.items():
        k = F.col(key)
        frames.append(
            tables[name]
            .agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(k.isNull()).alias("null_keys"),
                (F.count(k) - F.count_distinct(k)).alias("duplicate_rows"),
            )
            .select(F.lit(name).alias("table_name"), "row_count", "null_keys", "duplicate_rows")
        )
    return _union(frames)


def audit_not_null(tables, names=NAMED_TABLES, column: str = "name") -> DataFrame:
    """Per table: rows (repeats included) whose required name is null."""
    return _union(
        [
            tables[n].agg(F.count_if(F.col(column).isNull()).alias("null_names")).select(
                F.lit(n).alias("table_name"), "null_names"
            )
            for n in names
        ]
    )


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One row: child rows whose non-null ``column`` matches no parent key."""
    per_key = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_k")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    keys = parent.select(F.col(parent_key).alias("_k")).distinct()
    missing = per_key.join(keys, "_k", "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows"))


def audit_foreign_keys(tables, relations=RELATIONS) -> DataFrame:
    """Per relation ``child.column``: rows pointing at no parent row."""
    return _union(
        [
            orphan_rows(tables[c], col, tables[p], pk).select(F.lit(f"{c}.{col}").alias("relation"), "orphan_rows")
            for c, col, p, pk in relations
        ]
    )


def _sql_union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


TABLE_ROW_COUNTS_SQL = _sql_union([f"SELECT '{n}' AS table_name, COUNT(*) AS row_count FROM {n}" for n in RAW_TABLES])

AUDIT_PRIMARY_KEYS_SQL = _sql_union(
    [
        f"SELECT '{n}' AS table_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE {k} IS NULL) AS null_keys, "
        f"COUNT({k}) - COUNT(DISTINCT {k}) AS duplicate_rows FROM {n}"
        for n, k in PRIMARY_KEYS.items()
    ]
)

AUDIT_NOT_NULL_SQL = _sql_union(
    [f"SELECT '{n}' AS table_name, COUNT(*) FILTER (WHERE name IS NULL) AS null_names FROM {n}" for n in NAMED_TABLES]
)

AUDIT_FOREIGN_KEYS_SQL = _sql_union(
    [
        f"SELECT '{c}.{col}' AS relation, COUNT(*) AS orphan_rows FROM {c} ch WHERE ch.{col} IS NOT NULL "
        f"AND NOT EXISTS (SELECT 1 FROM {p} pa WHERE pa.{pk} = ch.{col})"
        for c, col, p, pk in RELATIONS
    ]
)
