"""Derived columns and entity rollups of the curated tables.

Rollups are computed at the grain of the entity they describe (one row per
restaurant or customer) before they are joined back, so the fact table is
shuffled once on its own key with map-side partial aggregation: a restaurant
or customer holding a large share of all orders adds one pre-aggregated row
per task to the shuffle, not its orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.functions.measures import (
    dec_sum,
    floor_days_between,
    micros_between,
    ratio,
)

#: As-of time of the recency measures: the first instant after the history.
DEFAULT_AS_OF = dt.datetime(2024, 1, 1, 0, 0, 0)

#: A delivery is late when it arrives strictly more than this many minutes
#: after its estimate.
LATE_GRACE_MINUTES = 5


def ts_literal(value: dt.datetime | dt.date | str) -> Column:
    """A timestamp-without-zone literal."""
    if isinstance(value, str):
        return F.lit(value).cast("timestamp_ntz")
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


# ---------------------------------------------------------------- orders

def order_calendar_parts(orders: DataFrame, ts: str = "order_date") -> DataFrame:
    """Add order_year, order_month, order_day, order_hour, order_minute and
    is_weekend (Saturday or Sunday by the timestamp, false when it is null)."""
    t = F.col(ts)
    return orders.withColumns(
        {
            "order_year": F.year(t),
            "order_month": F.month(t),
            "order_day": F.dayofmonth(t),
            "order_hour": F.hour(t),
            "order_minute": F.minute(t),
            # weekday(): Monday is 0, so 5 and 6 are the weekend.
            "is_weekend": F.coalesce(F.weekday(t) >= 5, F.lit(False)),
        }
    )


# ------------------------------------------------------------ deliveries

def delay_micros(df: DataFrame | None = None) -> Column:
    """Actual minus estimated delivery time in microseconds (signed)."""
    return micros_between("estimated_delivery_time", "actual_delivery_time")


def late_flag(delay_us: Column, grace_minutes: float = LATE_GRACE_MINUTES) -> Column:
    """Late when the delay is strictly above the grace; null delay is on time."""
    return F.coalesce(delay_us > F.lit(int(grace_minutes * 60_000_000)), F.lit(False))


def delivery_lateness(deliveries: DataFrame, grace_minutes: float = LATE_GRACE_MINUTES) -> DataFrame:
    """Add delivery_delay_minutes (signed, fractional) and is_late."""
    d = delay_micros()
    return deliveries.withColumns(
        {
            "delivery_delay_minutes": d / 60_000_000.0,
            "is_late": late_flag(d, grace_minutes),
        }
    )


# ----------------------------------------------------------- restaurants

def restaurant_order_stats(orders: DataFrame, tip: Column | None = None) -> DataFrame:
    """Per restaurant_id of ``orders``: count, exact total and tip sums.

    ``tip`` is the tip expression to sum (for instance with nulls filled);
    the total counts a null as zero.  Sums stay decimal so that they can be
    rolled up further without rounding.
    """
    tip = F.col("tip") if tip is None else tip
    return orders.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        dec_sum(F.coalesce(F.col("total"), F.lit(0.0))).alias("total_dec"),
        dec_sum(tip).alias("tip_dec"),
    )


def restaurant_rollup(restaurants: DataFrame, orders: DataFrame, mean_tip: Column) -> DataFrame:
    """Attach order_count, avg_order_value, avg_tip and total_tips to each
    restaurant over its current orders of every status (zeros without orders).

    ``mean_tip`` fills null tips (the mean non-null tip over all orders).
    """
    stats = restaurant_order_stats(orders, F.coalesce(F.col("tip"), mean_tip))
    joined = restaurants.join(stats, "restaurant_id", "left")
    n = F.col("order_count")
    return joined.withColumns(
        {
            "order_count": F.coalesce(n, F.lit(0)).cast("bigint"),
            "avg_order_value": F.coalesce(ratio(F.col("total_dec"), n), F.lit(0.0)),
            "avg_tip": F.coalesce(ratio(F.col("tip_dec"), n), F.lit(0.0)),
            "total_tips": F.coalesce(F.col("tip_dec").cast("double"), F.lit(0.0)),
        }
    ).drop("total_dec", "tip_dec")


# ------------------------------------------------------------- customers

def customer_order_stats(orders: DataFrame) -> DataFrame:
    """Per non-null customer_id of ``orders``: order count, exact spend
    (null total counts 0) and first and last order time."""
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            dec_sum(F.coalesce(F.col("total"), F.lit(0.0))).alias("spent_dec"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def customer_rollup_columns(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers with order_count, spent_dec (exact), total_spent,
    avg_order_value, first_order_date and last_order_date.  A customer
    without orders has 0, 0.0, 0.0 and null times.  ``customers`` should
    already hold one row per customer_id."""
    stats = customer_order_stats(orders)
    joined = customers.join(stats, "customer_id", "left")
    n = F.col("order_count")
    spent = F.coalesce(F.col("spent_dec"), F.lit(0).cast("decimal(38,6)"))
    return joined.withColumns(
        {
            "order_count": F.coalesce(n, F.lit(0)).cast("bigint"),
            "spent_dec": spent,
            "total_spent": spent.cast("double"),
            "avg_order_value": F.coalesce(ratio(F.col("spent_dec"), n), F.lit(0.0)),
        }
    )


def customer_recency(customers: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Add days_since_last_order and customer_lifetime_days (floored days of
    24 hours; null without orders) to a frame holding first/last order dates."""
    return customers.withColumns(
        {
            "days_since_last_order": floor_days_between(F.col("last_order_date"), ts_literal(as_of)),
            "customer_lifetime_days": floor_days_between(F.col("first_order_date"), F.col("last_order_date")),
        }
    )


__all__ = [
    "DEFAULT_AS_OF",
    "LATE_GRACE_MINUTES",
    "customer_order_stats",
    "customer_recency",
    "customer_rollup_columns",
    "delay_micros",
    "delivery_lateness",
    "late_flag",
    "order_calendar_parts",
    "restaurant_order_stats",
    "restaurant_rollup",
    "ts_literal",
]
