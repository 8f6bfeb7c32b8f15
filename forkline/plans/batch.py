"""Batch jobs: curation, publishing, the report suite, the dashboard refresh
and ad-hoc SQL.

Curation reads the seven raw tables with their declared schemas, removes
repeats and superseded order versions, imputes missing values, derives time
and lateness columns, attaches the restaurant and customer rollups and
publishes the curated tables as snapshots (orders partitioned by order year
and month).  A table that cannot be read is reported and skipped; the others
are still published.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from forkline.functions.measures import exact_avg
from forkline.operators import cleaning
from forkline.operators.enrichment import (
    DEFAULT_AS_OF,
    customer_recency,
    customer_rollup_columns,
    delivery_lateness,
    order_calendar_parts,
    restaurant_rollup,
)
from forkline.operators.slicing import Slice
from forkline.operators.upsert import ORDER_PARTITIONS
from forkline.operators.versions import latest_versions, mark_unique
from forkline.plans import dashboard as D
from forkline.plans import reports as R
from forkline.plans.common import SQL_CURRENT_ORDERS
from forkline.schemas import PRIMARY_KEYS, RAW_SCHEMAS
from forkline.sources.snapshots import publish_tables, read_published
from forkline.sources.tables import read_table

log = logging.getLogger(__name__)

#: Curated table name of each raw table.
CURATED_NAMES = {
    "restaurants": "restaurants",
    "menu_items": "menu_items",
    "customers": "customers",
    "drivers": "drivers",
    "food_orders": "orders",
    "order_items": "order_items",
    "deliveries": "deliveries",
}

#: How each curated table is partitioned when published.
CURATED_PARTITIONS = {"orders": ORDER_PARTITIONS}


def read_declared(spark: SparkSession, root: str) -> tuple[dict[str, DataFrame], list[str]]:
    """Raw tables conformed to their declared schemas, and the names of the
    tables that could not be read."""
    frames, failed = {}, []
    for name, schema in RAW_SCHEMAS.items():
        try:
            df = read_table(spark, root, name)
            df.schema  # resolves the files now, so a missing table fails here
            frames[name] = cleaning.conform(df, schema)
        except Exception as err:  # report and continue with the other tables
            log.warning("raw table %s could not be read: %s", name, str(err).splitlines()[0] if str(err) else err)
            failed.append(name)
    return frames, failed


def _clean(df: DataFrame, key: str) -> DataFrame:
    df = cleaning.impute_zero(df, [c for c in df.columns if c in cleaning.ZERO_FILLED_ORDER_COLUMNS or c == "price"])
    df = cleaning.impute_mean(df, cleaning.mean_imputed_columns(df, (key,)))
    return cleaning.impute_unknown(df)


def curate_base(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Curated tables (by curated name) without the entity rollups: repeats
    and superseded order versions removed, values imputed, orders with
    calendar columns and deliveries with lateness columns."""
    cleaned = {}
    for name, df in frames.items():
        deduped = latest_versions(df) if name == "food_orders" else df.distinct()
        cleaned[CURATED_NAMES[name]] = _clean(deduped, PRIMARY_KEYS[name])
    if "orders" in cleaned:
        cleaned["orders"] = order_calendar_parts(cleaned["orders"])
    if "deliveries" in cleaned:
        cleaned["deliveries"] = delivery_lateness(cleaned["deliveries"])
    return cleaned


def attach_rollups(
    base: dict[str, DataFrame], orders: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF
) -> dict[str, DataFrame]:
    """Restaurants and customers with their order rollups, from curated
    (current, imputed) ``orders``."""
    out = {}
    if "restaurants" in base:
        tip_mean = orders.select(exact_avg("tip")).scalar()
        out["restaurants"] = restaurant_rollup(
            base["restaurants"], orders.select("restaurant_id", "total", "tip"), tip_mean
        )
    if "customers" in base:
        out["customers"] = customer_recency(
            customer_rollup_columns(base["customers"], orders.select("customer_id", "order_date", "total")), as_of
        ).drop("spent_dec")
    return out


def curate_delivery_tables(
    spark: SparkSession, raw_root: str, curated_root: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the whole curation job and publish the curated tables under
    ``curated_root``.  Returns (table_name, row_count) per curated table;
    a table that could not be read or written has a null row_count, and the
    others are published all the same (without rollups if the orders failed).

    Two phases: the fact and catalogue tables are published first (in
    parallel); the restaurant and customer rollups are then computed from
    the published orders, so the order feed is de-duplicated once and the
    rollups read a stored table instead of re-running its lineage.
    """
    frames, failed = read_declared(spark, raw_root)
    base = curate_base(frames)
    first = {name: df for name, df in base.items() if name not in ("restaurants", "customers") or "orders" not in base}
    reports = [publish_tables(spark, curated_root, first, CURATED_PARTITIONS, keep_going=True)]
    if "orders" in base:
        rest = {name: base[name] for name in ("restaurants", "customers") if name in base}
        if reports[0].where("table_name = 'orders' and row_count is not null").count():
            rest = attach_rollups(base, read_published(spark, curated_root, "orders"), as_of)
        if rest:
            reports.append(publish_tables(spark, curated_root, rest, keep_going=True))
    if failed:
        reports.append(
            spark.createDataFrame([(CURATED_NAMES[n], None) for n in failed], "table_name string, row_count bigint")
        )
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    return report


def publish_curated_tables(spark: SparkSession, tables, root: str) -> DataFrame:
    """Store each given raw table under its curated name (food_orders as
    orders, partitioned by order year and month) replacing what was stored
    before, and report the rows read back."""
    named = {}
    for raw, curated in CURATED_NAMES.items():
        df = tables[raw]
        if curated == "orders":
            df = df.withColumns({"order_year": F.year("order_date"), "order_month": F.month("order_date")})
        named[curated] = df
    return publish_tables(spark, root, named, CURATED_PARTITIONS)


def curated_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The published curated tables under their raw names, for running the
    reports and dashboard on them: orders are current versions stored by
    year and month (so slices prune partitions) and deliveries are distinct,
    so neither is de-duplicated again."""
    tables = {raw: read_published(spark, root, curated) for raw, curated in CURATED_NAMES.items()}
    mark_unique(tables["food_orders"])
    mark_unique(tables["deliveries"])
    return tables


# ------------------------------------------------------------ report suite

#: Order columns the reports and dashboard read; only these are kept.
REPORTED_ORDER_COLUMNS = (
    "order_id", "customer_id", "restaurant_id", "order_date", "day_of_week", "status",
    "total", "tip", "delivery_fee", "updated_at",
)


class one_row_per_key:
    """The tables with the order feed reduced to current orders and the
    deliveries to distinct rows, each computed once and kept (memory, then
    local disk) while a job runs several reports over them; the reports then
    skip their own de-duplication: one shuffle of each fact table instead of
    one per report.  A lost executor's share is recomputed from the lineage.

    Use as a context manager: the kept data is released on exit, so a later
    job never reads a stale copy.
    """

    def __init__(self, tables):
        self.tables = {name: tables[name] for name in RAW_SCHEMAS}
        self._kept: list[DataFrame] = []

    def __enter__(self) -> dict[str, DataFrame]:
        level = StorageLevel.MEMORY_AND_DISK
        feed = self.tables["food_orders"]
        columns = [c for c in REPORTED_ORDER_COLUMNS if c in feed.columns]
        orders = latest_versions(feed).select(*columns).persist(level)
        deliveries = self.tables["deliveries"].repartition("order_id").distinct().persist(level)
        self._kept = [orders, deliveries]
        out = dict(self.tables)
        out["food_orders"] = mark_unique(orders)
        out["deliveries"] = mark_unique(deliveries)
        return out

    def __exit__(self, *exc) -> None:
        for df in self._kept:
            df.unpersist()
        self._kept = []


def store_results(spark: SparkSession, parts: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Store every result in full as ``<folder>/<name>`` and return the stored tables."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda name: parts[name].write.parquet(f"{folder}/{name}"), parts))
    return {name: spark.read.parquet(f"{folder}/{name}") for name in parts}


def figures(parts: dict[str, DataFrame], kind: str, keyless: tuple[str, ...] = ()) -> DataFrame:
    """Results of any shape as one table: a row per result, result row and column.

    Columns: ``kind`` (the result's name), row_key (its first column as text; 'all'
    for ``keyless`` results), field, value (numbers) and label (anything else, as text).
    """
    def long(name: str, df: DataFrame) -> DataFrame:
        key = F.lit("all") if name in keyless else F.col(df.columns[0]).cast("string")
        cells = []
        for f in df.schema.fields[0 if name in keyless or len(df.columns) == 1 else 1:]:
            number = isinstance(f.dataType, NumericType)
            value, text = (F.col(f.name), F.lit(None)) if number else (F.lit(None), F.col(f.name))
            cells.append(F.struct(
                F.lit(f.name).alias("field"), value.cast("double").alias("value"), text.cast("string").alias("label")
            ))
        return df.select(F.lit(name).alias(kind), key.alias("row_key"), F.inline(F.array(*cells)))

    return reduce(DataFrame.unionByName, [long(name, df) for name, df in parts.items()])


def stored_reports(tables, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Run the ten reports over one set of table frames and store each under its name."""
    with one_row_per_key(tables) as once:
        return store_results(tables["food_orders"].sparkSession, R.report_suite(once, as_of), folder)


def report_counts(reports: dict[str, DataFrame]) -> DataFrame:
    """(report, row_count) of stored reports."""
    counts = [df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("report"), "row_count")
              for name, df in reports.items()]
    return reduce(DataFrame.unionByName, counts)


# -------------------------------------------------------- dashboard refresh

#: Sliced queries behind each dashboard tab.
DASHBOARD_TABS = {
    "trends": ("sliced_monthly_trends", "sliced_peak_hours", "sliced_weekly_patterns"),
    "restaurants": ("sliced_price_ranges", "sliced_popular_restaurants", "sliced_popular_cuisines"),
    "delivery": ("sliced_area_delivery", "sliced_driver_performance", "sliced_delivery_issues"),
}


def dashboard_refresh(tables, sl: Slice = D.DEFAULT_SLICE, tab: str = "trends") -> dict[str, DataFrame]:
    """What one refresh shows: the filter domains, the KPI cards and the
    chosen tab's sliced queries, by name."""
    t = tables
    fo, rs, dv, dr = t["food_orders"], t["restaurants"], t["deliveries"], t["drivers"]
    parts: dict[str, DataFrame] = {
        "distinct_cuisines": D.distinct_cuisines(rs),
        "order_date_range": D.order_date_range(fo),
        "sliced_kpis": D.sliced_kpis(fo, rs, dv, sl),
    }
    builders = {
        "sliced_monthly_trends": lambda: D.sliced_monthly_trends(fo, rs, sl),
        "sliced_peak_hours": lambda: D.sliced_peak_hours(fo, rs, sl),
        "sliced_weekly_patterns": lambda: D.sliced_weekly_patterns(fo, rs, sl),
        "sliced_price_ranges": lambda: D.sliced_price_ranges(fo, rs, sl),
        "sliced_popular_restaurants": lambda: D.sliced_popular_restaurants(fo, rs, sl),
        "sliced_popular_cuisines": lambda: D.sliced_popular_cuisines(fo, rs, sl),
        "sliced_area_delivery": lambda: D.sliced_area_delivery(fo, rs, dv, sl),
        "sliced_driver_performance": lambda: D.sliced_driver_performance(fo, rs, dv, dr, sl),
        "sliced_delivery_issues": lambda: D.sliced_delivery_issues(fo, rs, dv, sl),
    }
    for name in DASHBOARD_TABS[tab]:
        parts[name] = builders[name]()
    return parts


#: Results of a refresh that have one row and no key column.
SINGLE_ROW_PARTS = ("sliced_kpis", "order_date_range")


def dashboard_refresh_figures(tables, folder: str, sl: Slice = D.DEFAULT_SLICE, tab: str = "trends") -> DataFrame:
    """Everything one refresh shows, as :func:`figures`; the parts are stored in ``folder``."""
    with one_row_per_key(tables) as once:
        parts = store_results(tables["food_orders"].sparkSession, dashboard_refresh(once, sl, tab), folder)
    return figures(parts, "part", SINGLE_ROW_PARTS)


def dashboard_figures(tables, folder: str, sl: Slice | None = None) -> DataFrame:
    """The KPI cards and the tables of all tabs for one slice, as :func:`figures`.

    By default the slice is what the dashboard opens with: from the day of the first
    order to the day of the last, that day excluded, and all cuisines.
    """
    if sl is None:
        first, last = D.order_date_range(tables["food_orders"]).first()
        sl = Slice(first and first.date(), last and last.date(), ())
    parts: dict[str, DataFrame] = {}
    with one_row_per_key(tables) as once:
        for tab, names in DASHBOARD_TABS.items():
            shown = dashboard_refresh(once, sl, tab)
            parts |= {name: shown[name] for name in ("sliced_kpis", *names)}
        stored = store_results(tables["food_orders"].sparkSession, parts, folder)
    return figures(stored, "part", SINGLE_ROW_PARTS)


# ------------------------------------------------------------- ad-hoc SQL

def run_sql(spark: SparkSession, tables, query: str, args: dict | None = None, names=None) -> DataFrame:
    """Run an analyst's Spark SQL over the tables registered as temporary
    views under their own names; values are bound as named parameters,
    never spliced into the text."""
    for name in names or RAW_SCHEMAS:
        tables[name].createOrReplaceTempView(name)
    return spark.sql(query, args=args or {})


def run_curated_sql(spark: SparkSession, curated_root: str, query: str, args: dict | None = None) -> DataFrame:
    """Run an analyst's Spark SQL over the published curated tables, under their curated names."""
    tables = {name: read_published(spark, curated_root, name) for name in CURATED_NAMES.values()}
    return run_sql(spark, tables, query, args, list(tables))


#: An example analyst query: revenue and orders per payment method and status.
PAYMENT_MIX_SQL = """
SELECT payment_method, status, COUNT(*) AS orders, CAST(SUM(CAST(total AS DECIMAL(28,12))) AS DOUBLE) AS revenue
FROM orders WHERE order_date >= CAST(:start AS TIMESTAMP_NTZ)
GROUP BY payment_method, status ORDER BY payment_method, status
"""

#: What sells in each menu category, over completed orders.
CATEGORY_SALES_QUERY = """
SELECT COALESCE(i.category, 'Unknown') AS category, COUNT(DISTINCT l.order_id) AS order_count,
       CAST(SUM(l.quantity) AS BIGINT) AS units,
       CAST(SUM(CAST(l.quantity * COALESCE(l.price, 0.0) AS DECIMAL(28,12))) AS DOUBLE) AS sales
FROM order_items l JOIN orders o ON l.order_id = o.order_id JOIN menu_items i ON l.item_id = i.item_id
WHERE o.status = 'Completed'
GROUP BY COALESCE(i.category, 'Unknown')
"""

#: The same over the raw tables.
CATEGORY_SALES_SQL = f"""
WITH {SQL_CURRENT_ORDERS}, lines AS (SELECT DISTINCT * FROM order_items)
{CATEGORY_SALES_QUERY.replace("order_items l JOIN orders o", "lines l JOIN cur o")}
"""


# ------------------------------------------------------------ SQL twins

def _counts_sql(pairs) -> str:
    return "\nUNION ALL\n".join(f"SELECT '{label}' AS table_name, {expr} AS row_count FROM {src}" for label, expr, src in pairs)


#: Curated tables keep one row per key of each raw table.
CURATE_DELIVERY_TABLES_SQL = _counts_sql(
    [(CURATED_NAMES[n], f"COUNT(DISTINCT {k})", n) for n, k in PRIMARY_KEYS.items()]
)

#: Published, exported and round-tripped tables keep every row.
PUBLISH_CURATED_TABLES_SQL = _counts_sql([(CURATED_NAMES[n], "COUNT(*)", n) for n in RAW_SCHEMAS])
EXPORT_RAW_CSV_SQL = _counts_sql([(n, "COUNT(*)", n) for n in RAW_SCHEMAS])
DATABASE_ROUNDTRIP_SQL = EXPORT_RAW_CSV_SQL

REPORT_SUITE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, (SELECT COUNT(*) FROM ({getattr(R, name.upper() + '_SQL')})) AS row_count"
    for name in R.REPORT_NAMES
)
