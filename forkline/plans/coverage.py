"""Where customers live far from restaurants and where deliveries run late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.operators.enrichment import late_flag
from forkline.operators.nearest_place import EARTH_RADIUS_KM, nearest_km
from forkline.plans.common import SQL_CURRENT_ORDERS, SQL_DISTINCT_DELIVERIES, customers_once, deliveries_once, orders_now


def _map_cell(c: str) -> Column:
    """Number of the 0.05 degree cell of a coordinate."""
    return F.floor(F.col(c) * 20).cast("int")


def delivery_coverage_map(
    customers: DataFrame, restaurants: DataFrame, food_orders: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Per map cell with customers: their number, mean distance to the nearest restaurant, deliveries and late percentage.

    The nearest restaurant may lie in any cell; the mean is null when no
    restaurant has coordinates, the late percentage when a cell has no deliveries.
    """
    people = customers_once(customers, ["customer_id", "latitude", "longitude"])
    # Deliveries are counted per order and per customer before they meet the map.
    per_order = deliveries_once(deliveries, ["order_id", "estimated_delivery_time", "actual_delivery_time"]).groupBy(
        "order_id"
    ).agg(F.count("*").alias("n"), F.count_if(late_flag(F.col("delay_us"))).alias("late"))
    per_customer = per_order.join(orders_now(food_orders, ["customer_id"]), "order_id").groupBy("customer_id").agg(
        F.sum("n").alias("n"), F.sum("late").alias("late")
    )
    distances = nearest_km(people, restaurants, "customer_id")
    known = people.join(distances, "customer_id", "left").join(per_customer, "customer_id", "left")
    return known.groupBy(_map_cell("latitude").alias("cell_lat"), _map_cell("longitude").alias("cell_lon")).agg(
        F.count("*").alias("customer_count"),
        F.avg("nearest_km").alias("mean_nearest_km"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("delivery_count"),
        F.try_divide(F.sum("late") * 100.0, F.sum("n")).alias("late_percentage"),
    )


DELIVERY_COVERAGE_MAP_SQL = f"""
WITH {SQL_CURRENT_ORDERS}, {SQL_DISTINCT_DELIVERIES},
c AS (SELECT DISTINCT customer_id, latitude, longitude FROM customers),
k AS (SELECT customer_id, MIN(2 * {EARTH_RADIUS_KM} * asin(sqrt(pow(sin(radians(r.latitude - c.latitude) / 2), 2)
  + cos(radians(c.latitude)) * cos(radians(r.latitude)) * pow(sin(radians(r.longitude - c.longitude) / 2), 2)))) AS km
  FROM c LEFT JOIN restaurants r ON r.latitude IS NOT NULL AND r.longitude IS NOT NULL GROUP BY 1),
d AS (SELECT o.customer_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE dlv.delay_us > 300000000) AS late
  FROM dlv JOIN cur o ON dlv.order_id = o.order_id GROUP BY 1)
SELECT CAST(floor(latitude * 20) AS INT) AS cell_lat, CAST(floor(longitude * 20) AS INT) AS cell_lon,
  COUNT(*) AS customer_count, AVG(km) AS mean_nearest_km, COALESCE(SUM(n), 0) AS delivery_count,
  SUM(late) * 100.0 / SUM(n) AS late_percentage
FROM c JOIN k USING (customer_id) LEFT JOIN d USING (customer_id) GROUP BY 1, 2
"""
