"""Data behind the charts: shares, scaled counts, ranks and colour bands.

These run on report results of a handful of rows, so a window over the whole
result (a single small partition) is the simplest correct plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkline.functions.labels import hour_label_12h, lateness_band, membership_label
from forkline.plans import reports as R
from forkline.plans.common import SQL_CURRENT_ORDERS


def subscription_scaled_counts(food_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Subscriber and non-subscriber customer and order counts, each also as
    a percent of the largest count in either column."""
    rows = R.subscription_impact(food_orders, customers)
    top = F.max(F.greatest("customer_count", "order_count")).over(Window.partitionBy())
    return rows.select(
        membership_label("has_dashpass").alias("membership"),
        "customer_count",
        "order_count",
        (F.try_divide(F.col("customer_count").cast("double"), top) * 100.0).alias("customer_pct"),
        (F.try_divide(F.col("order_count").cast("double"), top) * 100.0).alias("order_pct"),
    )


def top_three_hours(food_orders: DataFrame, k: int = 3) -> DataFrame:
    """The busiest hours of completed orders (top 3) with 12-hour labels."""
    rows = R.peak_hours(food_orders).orderBy(F.desc("order_count"), "order_hour").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("order_count"), "order_hour"))
    return rows.select(
        rank.cast("int").alias("rank"),
        "order_hour",
        hour_label_12h("order_hour").alias("hour_label"),
        "order_count",
    ).orderBy("rank")


TOP_THREE_HOURS_SQL = f"""
WITH {SQL_CURRENT_ORDERS},
h AS (SELECT CAST(hour(order_date) AS INTEGER) AS order_hour, COUNT(*) AS order_count FROM cur
  WHERE status = 'Completed' GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY order_count DESC, order_hour) AS INTEGER) AS rank, * FROM h)
SELECT rank, order_hour,
  CAST(CASE WHEN order_hour % 12 = 0 THEN 12 ELSE order_hour % 12 END AS VARCHAR)
    || CASE WHEN order_hour < 12 THEN ' AM' ELSE ' PM' END AS hour_label,
  order_count FROM r WHERE rank <= 3 ORDER BY rank
"""


def area_lateness_bands(deliveries: DataFrame, food_orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Colour band per area from its late percentage: red above 20, orange
    above 10, else green."""
    rows = R.delivery_time_by_area(deliveries, food_orders, restaurants)
    return rows.select("area", "late_percentage", lateness_band("late_percentage").alias("band"))


SUBSCRIPTION_SCALED_COUNTS_SQL = f"""
WITH rep AS ({R.SUBSCRIPTION_IMPACT_SQL})
SELECT CASE WHEN has_dashpass THEN 'DashPass' WHEN NOT has_dashpass THEN 'Non-DashPass' END AS membership,
  customer_count, order_count,
  CAST(customer_count AS DOUBLE) / MAX(greatest(customer_count, order_count)) OVER () * 100.0 AS customer_pct,
  CAST(order_count AS DOUBLE) / MAX(greatest(customer_count, order_count)) OVER () * 100.0 AS order_pct
FROM rep
"""

AREA_LATENESS_BANDS_SQL = f"""
WITH rep AS ({R.DELIVERY_TIME_BY_AREA_SQL})
SELECT area, late_percentage,
  CASE WHEN late_percentage > 20 THEN 'red' WHEN late_percentage > 10 THEN 'orange' ELSE 'green' END AS band
FROM rep
"""
