"""How many deliveries are under way at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkline.functions.labels import or_unknown
from forkline.functions.measures import clock_hour
from forkline.operators.versions import distinct_on_key
from forkline.plans.common import SQL_CURRENT_ORDERS, orders_now


def deliveries_under_way(deliveries: DataFrame, food_orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """(area, starts, ends) of every delivery that takes any time."""
    times = ["order_id", "estimated_delivery_time", "actual_delivery_time"]
    once = distinct_on_key(deliveries, "delivery_id", ["delivery_id", *times], cluster_by="order_id")
    orders = orders_now(food_orders, ["restaurant_id", "order_date"])
    areas = restaurants.select("restaurant_id", or_unknown("area").alias("area"))
    spans = once.join(orders, "order_id").join(areas, "restaurant_id").select(
        "area", F.col("order_date").alias("starts"),
        F.coalesce("actual_delivery_time", "estimated_delivery_time").alias("ends"),
    )
    return spans.where("starts < ends")


def peak_parallel(spans: DataFrame) -> DataFrame:
    """Most ``spans`` (area, starts, ends) under way at one moment of each area and hour.

    A span is under way from its start until just before its end.  Starts and
    ends are swept within each hour; what is already under way when an hour
    begins is carried over from sums per hour, so an area's whole history is
    never swept by one task.
    """
    moves = spans.select("area", F.inline(F.array(
        F.struct(F.col("starts").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("ends").alias("at"), F.lit(-1).alias("change")),
    )))
    moves = moves.groupBy("area", "at").agg(F.sum("change").alias("change"))
    # Every hour from an area's first start to its last end: as many rows as the calendar has hours.
    ranges = spans.groupBy("area").agg(clock_hour(F.min("starts")).alias("first"), clock_hour(F.max("ends")).alias("last"))
    hours = ranges.select("area", F.explode(F.expr("sequence(first, last, interval 1 hour)")).alias("hour_start"))
    changes = moves.groupBy("area", clock_hour("at").alias("hour_start")).agg(F.sum("change").alias("change"))
    before = Window.partitionBy("area").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.join(changes, ["area", "hour_start"], "left").select(
        "area", "hour_start", F.col("hour_start").alias("at"),
        F.coalesce(F.sum("change").over(before), F.lit(0)).alias("change"),
    )
    # The carried number counts from the hour's first moment on, together with what changes right then.
    swept = moves.select("area", clock_hour("at").alias("hour_start"), "at", "change").unionByName(carried)
    swept = swept.groupBy("area", "hour_start", "at").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("area", "hour_start").orderBy("at")
    moments = swept.select("area", "hour_start", "at", F.sum("change").over(so_far).alias("under_way"))
    peaks = moments.groupBy("area", "hour_start").agg(
        F.max("under_way").alias("peak_deliveries"), F.min_by("at", F.struct(-F.col("under_way"), F.col("at"))).alias("peak_at")
    )
    return peaks.where("peak_deliveries > 0")


def peak_parallel_deliveries(deliveries: DataFrame, food_orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Most deliveries under way at once per restaurant area and hour, and the first moment with so many."""
    return peak_parallel(deliveries_under_way(deliveries, food_orders, restaurants))


PEAK_PARALLEL_DELIVERIES_SQL = f"""
WITH {SQL_CURRENT_ORDERS},
s AS (SELECT COALESCE(r.area, 'Unknown') AS area, c.order_date AS starts,
  COALESCE(d.actual_delivery_time, d.estimated_delivery_time) AS ends
  FROM (SELECT DISTINCT * FROM deliveries) d JOIN cur c ON d.order_id = c.order_id
  JOIN restaurants r ON c.restaurant_id = r.restaurant_id),
v AS (SELECT * FROM s WHERE starts < ends),
h AS (SELECT DISTINCT area, UNNEST(generate_series(date_trunc('hour', starts),
  date_trunc('hour', ends - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour_start FROM v),
m AS (SELECT DISTINCT h.area, h.hour_start, GREATEST(h.hour_start, v.starts) AS moment FROM h
  JOIN v ON v.area = h.area AND v.starts < h.hour_start + INTERVAL 1 HOUR AND v.ends > h.hour_start),
n AS (SELECT m.area, m.hour_start, m.moment, COUNT(*) AS under_way FROM m
  JOIN v ON v.area = m.area AND v.starts <= m.moment AND v.ends > m.moment GROUP BY 1, 2, 3)
SELECT area, hour_start, under_way AS peak_deliveries, moment AS peak_at FROM n
QUALIFY row_number() OVER (PARTITION BY area, hour_start ORDER BY under_way DESC, moment) = 1
"""
