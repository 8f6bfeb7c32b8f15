"""Hourly demand forecast per area, for planning driver shifts.

Demand follows the hour of the day and the day of the week.  The forecast is the
rate of orders that each area had in the same hour of the same weekday, drawn
towards a plainer rate where few orders were seen: the area's share of all
demand in that hour on working days or weekends.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.functions.labels import or_unknown
from forkline.functions.measures import clock_hour
from forkline.operators.enrichment import ts_literal
from forkline.operators.versions import latest_versions

#: Orders recorded before this time are known to the forecast.
KNOWN_UNTIL = dt.datetime(2023, 11, 1)
FORECAST_UNTIL = dt.datetime(2024, 1, 1)

#: Hours of the plainer rate that count as much as hours of the area's own: an
#: own rate needs this many expected orders to outweigh the plainer one.
PRIOR_ORDERS = 20.0


def hourly_orders(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """(area, hour_start, orders) for every area and hour with orders."""
    per_restaurant = orders.groupBy("restaurant_id", clock_hour("order_date").alias("hour_start")).agg(
        F.count("*").alias("orders")
    )
    areas = restaurants.select("restaurant_id", or_unknown("area").alias("area"))
    return per_restaurant.join(areas, "restaurant_id").groupBy("area", "hour_start").agg(F.sum("orders").alias("orders"))


def _grid(areas: DataFrame, start: Column, end: Column) -> DataFrame:
    """Every area and clock hour from ``start`` up to, not including, ``end``."""
    hours = F.sequence(start, F.timestamp_add("HOUR", F.lit(-1), end), F.expr("interval 1 hour"))
    return areas.select("area", F.explode(hours).alias("hour_start"))


def demand_forecast(
    food_orders: DataFrame,
    restaurants: DataFrame,
    known_until: dt.datetime = KNOWN_UNTIL,
    forecast_until: dt.datetime = FORECAST_UNTIL,
) -> DataFrame:
    """Expected orders per area and hour from ``known_until`` to ``forecast_until``.

    Only rows recorded before ``known_until`` are used.  Every order counts
    once, whatever its status.  An area without orders gets zeros.
    """
    now = ts_literal(known_until)
    known = latest_versions(food_orders.where(F.col("updated_at") < now).select("order_id", "restaurant_id", "order_date", "updated_at"))
    areas = restaurants.select(or_unknown("area").alias("area")).distinct()
    # From here on there is one row per area and hour of the calendar.
    seen = hourly_orders(known.where(F.col("order_date") < now), restaurants)
    first_day = F.to_date(seen.select(F.min("hour_start")).scalar()).cast("timestamp_ntz")
    past = _grid(areas, F.coalesce(first_day, F.timestamp_add("DAY", F.lit(-7), now)), now)
    past = past.join(seen, ["area", "hour_start"], "left").fillna(0, ["orders"])

    slot = {"weekday": F.weekday("hour_start"), "hour": F.hour("hour_start"), "weekend": F.weekday("hour_start") >= 5}
    own = past.withColumns(slot).groupBy("area", "weekend", "weekday", "hour").agg(
        F.sum("orders").alias("orders"), F.count("*").alias("hours")
    )
    by_area = own.groupBy("area").agg(F.sum("orders").alias("area_orders"))
    by_hour = own.groupBy("weekend", "hour").agg((F.sum("orders") / F.max("hours") / F.count_distinct("weekday")).alias("city_rate"))
    total = own.agg(F.sum("orders").alias("all_orders"))
    plain = F.col("city_rate") * F.coalesce(F.try_divide("area_orders", F.lit(total.scalar())), F.lit(0.0))
    weight = F.try_divide(F.lit(PRIOR_ORDERS), F.col("plain"))  # hours in which the plain rate brings that many orders
    rates = own.join(by_area, "area").join(by_hour, ["weekend", "hour"]).withColumn("plain", plain).select(
        "area", "weekday", "hour",
        F.coalesce((F.col("orders") + PRIOR_ORDERS) / (F.col("hours") + weight), F.lit(0.0)).alias("expected_orders"),
    )
    coming = _grid(areas, now, ts_literal(forecast_until)).withColumns({k: slot[k] for k in ("weekday", "hour")})
    return coming.join(rates, ["area", "weekday", "hour"]).select("area", "hour_start", "expected_orders")


def forecast_errors(
    forecast: DataFrame, food_orders: DataFrame, restaurants: DataFrame, known_until: dt.datetime = KNOWN_UNTIL
) -> DataFrame:
    """Mean squared error per forecast hour over all areas, beside that of the past mean.

    One row: hours, model_mse, baseline_mse (always predicting the mean hourly
    count before ``known_until``) and their ratio.
    """
    now = ts_literal(known_until)
    orders = latest_versions(food_orders.select("order_id", "restaurant_id", "order_date", "updated_at"))
    placed = hourly_orders(orders, restaurants).groupBy("hour_start").agg(F.sum("orders").alias("placed"))
    past = placed.where(F.col("hour_start") < now)
    hours = F.timestamp_diff("HOUR", F.to_date(F.min("hour_start")).cast("timestamp_ntz"), now)
    mean = past.agg(F.sum("placed") / hours).scalar()
    expected = forecast.groupBy("hour_start").agg(F.sum("expected_orders").alias("expected"))
    compared = expected.join(placed, "hour_start", "left").fillna(0, ["placed"])
    return compared.agg(
        F.count("*").alias("hours"),
        F.avg(F.pow(F.col("expected") - F.col("placed"), 2)).alias("model_mse"),
        F.avg(F.pow(F.col("placed") - mean, 2)).alias("baseline_mse"),
    ).withColumn("mse_ratio", F.try_divide("model_mse", "baseline_mse"))
