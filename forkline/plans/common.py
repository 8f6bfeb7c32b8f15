"""Inputs shared by the reports: current orders, distinct deliveries and the
global means used to fill missing tips and ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.functions.measures import exact_avg
from forkline.operators.enrichment import delay_micros
from forkline.operators.versions import current_orders, distinct_on_key

DELIVERY_COLUMNS = [
    "delivery_id",
    "order_id",
    "driver_id",
    "estimated_delivery_time",
    "actual_delivery_time",
    "delivery_duration_minutes",
    "customer_rating",
    "issue_reported",
]


def orders_now(food_orders: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current version of every order (any status)."""
    return current_orders(food_orders, columns)


def deliveries_once(deliveries: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct delivery rows with their delay in microseconds (``delay_us``).

    The rows are hash-partitioned by order_id before de-duplication: the
    distinct is then computed within those partitions, and the join with
    the current orders (also partitioned by order_id) needs no second
    shuffle of the deliveries.
    """
    d = distinct_on_key(deliveries, "delivery_id", columns or DELIVERY_COLUMNS, cluster_by="order_id")
    if "estimated_delivery_time" in d.columns and "actual_delivery_time" in d.columns:
        d = d.withColumn("delay_us", delay_micros())
    return d


def customers_once(customers: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct customers projected to ``columns``, hash-partitioned by
    customer_id so that the join with per-customer order figures that
    follows reuses that partitioning."""
    return distinct_on_key(customers, "customer_id", columns, cluster_by="customer_id")


def mean_tip(orders: DataFrame) -> Column:
    """Mean non-null tip over current orders of every status (scalar)."""
    return orders.select(exact_avg("tip")).scalar()


def mean_rating(deliveries: DataFrame) -> Column:
    """Mean non-null customer rating over distinct deliveries (scalar)."""
    return deliveries.select(exact_avg("customer_rating")).scalar()


def mean_restaurant_rating(restaurants: DataFrame) -> Column:
    """Mean non-null restaurant rating over all restaurants (scalar)."""
    return restaurants.select(exact_avg("rating")).scalar()


def present(df: DataFrame, *order) -> DataFrame:
    """Sort a report result for display.

    Report results hold one row per category (hour, area, segment, tier,
    weekday, ...), a handful of rows whatever the data size, so they are
    gathered into one partition and sorted there instead of being range
    partitioned across the cluster.
    """
    return df.coalesce(1).orderBy(*order)


def filled(c: str, mean: Column) -> Column:
    """Column ``c`` with nulls replaced by ``mean``."""
    return F.coalesce(F.col(c), mean)


# SQL twins of the inputs above, as DuckDB common table expressions over the
# raw tables registered under their own names.
SQL_CURRENT_ORDERS = (
    "cur AS (SELECT * FROM food_orders QUALIFY row_number() OVER "
    "(PARTITION BY order_id ORDER BY updated_at DESC) = 1)"
)
SQL_DISTINCT_DELIVERIES = (
    "dlv AS (SELECT *, date_diff('microsecond', estimated_delivery_time, "
    "actual_delivery_time) AS delay_us FROM (SELECT DISTINCT * FROM deliveries))"
)
SQL_MEAN_TIP = "mt AS (SELECT CAST(SUM(CAST(tip AS DECIMAL(28,12))) AS DOUBLE) / COUNT(tip) AS m FROM cur)"
SQL_MEAN_RATING = (
    "mr AS (SELECT CAST(SUM(CAST(customer_rating AS DECIMAL(28,12))) AS DOUBLE) "
    "/ COUNT(customer_rating) AS m FROM dlv)"
)
SQL_MEAN_RESTAURANT_RATING = (
    "mrr AS (SELECT CAST(SUM(CAST(rating AS DECIMAL(28,12))) AS DOUBLE) / COUNT(rating) AS m FROM restaurants)"
)


def sql_sum(expr: str) -> str:
    """SQL twin of :func:`forkline.functions.measures.exact_sum`."""
    return f"CAST(SUM(CAST({expr} AS DECIMAL(28,12))) AS DOUBLE)"


def sql_round2(expr: str) -> str:
    """SQL twin of :func:`forkline.functions.measures.round_half_away`."""
    return f"(sign({expr}) * floor(abs({expr}) * 100.0 + 0.5) / 100.0 + 0.0)"
