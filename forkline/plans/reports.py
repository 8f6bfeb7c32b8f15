"""The ten whole-history reports.

Each report is a function from DataFrames to one lazy DataFrame.  The plans
aggregate the order and delivery facts at the grain of the dimension they are
reported by (restaurant, customer, driver) before joining that dimension, so
a hot restaurant or customer is reduced by map-side partial aggregation
instead of being shuffled row by row into one join task.

Each report has a SQL twin (``*_SQL``) over the raw tables registered under
their own names; the tests run it on DuckDB and compare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.functions.labels import (
    FREQUENCY_BUCKETS,
    WEEKDAYS,
    domain_rank,
    frequency_bucket,
    or_unknown,
)
from forkline.functions.measures import (
    dec_sum,
    micros_sum,
    ratio,
)
from forkline.operators.enrichment import (
    DEFAULT_AS_OF,
    customer_recency,
    customer_rollup_columns,
    late_flag,
)
from forkline.operators.versions import completed
from forkline.plans.common import (
    customers_once,
    present,
    SQL_CURRENT_ORDERS,
    SQL_DISTINCT_DELIVERIES,
    SQL_MEAN_RATING,
    SQL_MEAN_RESTAURANT_RATING,
    SQL_MEAN_TIP,
    deliveries_once,
    filled,
    mean_rating,
    mean_restaurant_rating,
    mean_tip,
    orders_now,
    sql_sum,
)

def _zero() -> F.Column:
    return F.lit(0.0)


def _total0() -> F.Column:
    return F.coalesce(F.col("total"), _zero())


# ------------------------------------------------------------ peak_hours

def hourly_orders(orders: DataFrame) -> DataFrame:
    """order_hour, order_count, avg_order_value, total_revenue of ``orders``
    (null total counts 0), one row per hour with orders, unsorted."""
    agg = orders.groupBy(F.hour("order_date").alias("order_hour")).agg(
        F.count(F.lit(1)).alias("order_count"),
        dec_sum(_total0()).alias("total_dec"),
    )
    return agg.select(
        "order_hour",
        "order_count",
        ratio(F.col("total_dec"), F.col("order_count")).alias("avg_order_value"),
        F.col("total_dec").cast("double").alias("total_revenue"),
    )


def peak_hours(food_orders: DataFrame) -> DataFrame:
    """Completed orders per hour of day with mean order value and revenue,
    busiest hour first (ties by hour)."""
    cur = orders_now(food_orders, ["order_date", "status", "total"])
    return present(hourly_orders(completed(cur)), F.desc("order_count"), "order_hour")


PEAK_HOURS_SQL = f"""
WITH {SQL_CURRENT_ORDERS}
SELECT CAST(hour(order_date) AS INTEGER) AS order_hour, COUNT(*) AS order_count,
  {sql_sum('COALESCE(total, 0.0)')} / COUNT(*) AS avg_order_value,
  {sql_sum('COALESCE(total, 0.0)')} AS total_revenue
FROM cur WHERE status = 'Completed' GROUP BY 1 ORDER BY order_count DESC, order_hour
"""


# ------------------------------------------------- delivery_time_by_area

def delivery_stats(deliveries: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: delivery count, exact duration sum, delay microsecond
    sum and count, late count.  ``deliveries`` carries ``delay_us``."""
    return deliveries.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        dec_sum("delivery_duration_minutes").alias("dur_dec"),
        micros_sum("delay_us").alias("delay_sum"),
        F.count("delay_us").alias("delay_n"),
        F.count_if(late_flag(F.col("delay_us"))).alias("late_n"),
    )


def _area_measures(stats: DataFrame, group: F.Column, name: str) -> DataFrame:
    """Roll per-key delivery stats up to ``group`` and derive the measures."""
    agg = stats.groupBy(group.alias(name)).agg(
        F.sum("n").alias("delivery_count"),
        F.sum("dur_dec").alias("dur_dec"),
        F.sum("delay_sum").alias("delay_sum"),
        F.sum("delay_n").alias("delay_n"),
        F.sum("late_n").alias("late_n"),
    )
    return agg.select(
        name,
        "delivery_count",
        ratio(F.col("dur_dec"), F.col("delivery_count")).alias("avg_delivery_time"),
        (ratio(F.col("delay_sum"), F.col("delay_n")) / 60_000_000.0).alias("avg_delay"),
        F.try_divide(F.col("late_n").cast("double") * 100.0, F.col("delivery_count")).alias("late_percentage"),
    )


def area_delivery(deliveries: DataFrame, orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Delivery measures per restaurant area, unsorted.

    ``deliveries`` are distinct rows with ``delay_us``; ``orders`` are the
    orders they may belong to.  Deliveries are joined to orders on order_id
    (evenly spread), summed per restaurant, and only then joined to the
    restaurants: the busy branch never becomes one oversized join task.
    """
    per_restaurant = delivery_stats(
        deliveries.join(orders.select("order_id", "restaurant_id"), "order_id"),
        ["restaurant_id"],
    )
    with_area = per_restaurant.join(restaurants.select("restaurant_id", "area"), "restaurant_id")
    return _area_measures(with_area, or_unknown("area"), "area")


def delivery_time_by_area(deliveries: DataFrame, food_orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Delivery count, mean duration, mean delay and late percentage per area
    of the delivering restaurant, slowest area first."""
    dlv = deliveries_once(
        deliveries,
        ["delivery_id", "order_id", "estimated_delivery_time", "actual_delivery_time", "delivery_duration_minutes"],
    )
    cur = orders_now(food_orders, ["restaurant_id"])
    return present(area_delivery(dlv, cur, restaurants), F.desc("avg_delivery_time"), "area")


def _sql_area_measures(label: str) -> str:
    return f"""COUNT(*) AS delivery_count,
  {sql_sum('delivery_duration_minutes')} / COUNT(*) AS avg_delivery_time,
  CAST(SUM(delay_us) AS DOUBLE) / COUNT(delay_us) / 60000000.0 AS avg_delay,
  CAST(COUNT(*) FILTER (WHERE delay_us > 300000000) AS DOUBLE) * 100.0 / COUNT(*) AS late_percentage"""


DELIVERY_TIME_BY_AREA_SQL = f"""
WITH {SQL_CURRENT_ORDERS}, {SQL_DISTINCT_DELIVERIES}
SELECT COALESCE(r.area, 'Unknown') AS area, {_sql_area_measures('area')}
FROM dlv d JOIN cur o ON d.order_id = o.order_id
JOIN restaurants r ON o.restaurant_id = r.restaurant_id
GROUP BY 1 ORDER BY avg_delivery_time DESC, area
"""


# --------------------------------------------------- popular_restaurants

def restaurant_leaders(
    orders: DataFrame, restaurants: DataFrame, mean_tip_value: F.Column, limit: int | None
) -> DataFrame:
    """Per restaurant of ``orders``: attributes and order, revenue and tip
    measures, best first (ties by restaurant_id), cut to ``limit``."""
    stats = orders.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        dec_sum(_total0()).alias("total_dec"),
        dec_sum(filled("tip", mean_tip_value)).alias("tip_dec"),
    )
    r = restaurants.select(
        "restaurant_id",
        or_unknown("name").alias("name"),
        or_unknown("cuisine").alias("cuisine"),
        or_unknown("price_range").alias("price_range"),
        filled("rating", mean_restaurant_rating(restaurants)).alias("rating"),
    )
    joined = r.join(stats, "restaurant_id")
    out = joined.select(
        "restaurant_id",
        "name",
        "cuisine",
        "price_range",
        "rating",
        "order_count",
        F.col("total_dec").cast("double").alias("total_revenue"),
        ratio(F.col("total_dec"), F.col("order_count")).alias("avg_order_value"),
        F.col("tip_dec").cast("double").alias("total_tips"),
        ratio(F.col("tip_dec"), F.col("order_count")).alias("avg_tip"),
    ).orderBy(F.desc("order_count"), "restaurant_id")
    return out.limit(limit) if limit else out


def popular_restaurants(food_orders: DataFrame, restaurants: DataFrame, limit: int = 20) -> DataFrame:
    """The restaurants with most completed orders (top 20 by default) with
    revenue, mean order value and tips; null tips count as the mean tip."""
    cur = orders_now(food_orders, ["restaurant_id", "status", "total", "tip"])
    return restaurant_leaders(completed(cur), restaurants, mean_tip(cur), limit)


def _popular_restaurants_sql(where: str, limit: int) -> str:
    return f"""
WITH {SQL_CURRENT_ORDERS}, {SQL_MEAN_TIP}, {SQL_MEAN_RESTAURANT_RATING}
SELECT r.restaurant_id, COALESCE(r.name, 'Unknown') AS name, COALESCE(r.cuisine, 'Unknown') AS cuisine,
  COALESCE(r.price_range, 'Unknown') AS price_range, COALESCE(r.rating, (SELECT m FROM mrr)) AS rating,
  COUNT(*) AS order_count,
  {sql_sum('COALESCE(o.total, 0.0)')} AS total_revenue,
  {sql_sum('COALESCE(o.total, 0.0)')} / COUNT(*) AS avg_order_value,
  {sql_sum('COALESCE(o.tip, (SELECT m FROM mt))')} AS total_tips,
  {sql_sum('COALESCE(o.tip, (SELECT m FROM mt))')} / COUNT(*) AS avg_tip
FROM cur o JOIN restaurants r ON o.restaurant_id = r.restaurant_id
WHERE o.status = 'Completed' {where}
GROUP BY r.restaurant_id, r.name, r.cuisine, r.price_range, r.rating
ORDER BY order_count DESC, restaurant_id LIMIT {limit}
"""


POPULAR_RESTAURANTS_SQL = _popular_restaurants_sql("", 20)


# ---------------------------------------------------- customer_retention

def customer_profiles(customers: DataFrame, food_orders: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per distinct customer: segment, has_dashpass, rollup and
    recency columns over current orders of every status."""
    cust = customers_once(customers, ["customer_id", "segment", "has_dashpass"])
    cur = orders_now(food_orders, ["customer_id", "order_date", "total"])
    return customer_recency(customer_rollup_columns(cust, cur), as_of)


def customer_retention(customers: DataFrame, food_orders: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per segment: customers, mean orders, mean spend, mean lifetime of
    customers with orders, and the percent active in the last 30 days;
    highest mean spend first."""
    prof = customer_profiles(customers, food_orders, as_of)
    agg = prof.groupBy(or_unknown("segment").alias("segment")).agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("order_count").alias("orders"),
        F.sum("spent_dec").alias("spent_dec"),
        F.sum("customer_lifetime_days").alias("life_sum"),
        F.count("customer_lifetime_days").alias("life_n"),
        F.count_if(F.col("days_since_last_order") <= 30).alias("active_n"),
    )
    return present(agg.select(
        "segment",
        "customer_count",
        ratio(F.col("orders"), F.col("customer_count")).alias("avg_orders_per_customer"),
        ratio(F.col("spent_dec"), F.col("customer_count")).alias("avg_total_spent"),
        ratio(F.col("life_sum"), F.col("life_n")).alias("avg_lifetime_days"),
        F.try_divide(F.col("active_n").cast("double") * 100.0, F.col("customer_count")).alias(
            "active_last_30_days_pct"
        ),
    ), F.desc("avg_total_spent"), "segment")


def _sql_customer_profiles(as_of: str = "2024-01-01 00:00:00") -> str:
    return f"""{SQL_CURRENT_ORDERS},
cust AS (SELECT DISTINCT customer_id, segment, has_dashpass FROM customers),
stats AS (SELECT customer_id, COUNT(*) AS order_count, SUM(CAST(COALESCE(total, 0.0) AS DECIMAL(28,12))) AS spent_dec,
  MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date
  FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id),
prof AS (SELECT c.customer_id, c.segment, c.has_dashpass, COALESCE(s.order_count, 0) AS order_count,
  COALESCE(s.spent_dec, 0) AS spent_dec, s.first_order_date, s.last_order_date,
  CAST(floor(date_diff('microsecond', s.last_order_date, TIMESTAMP '{as_of}') / 86400000000.0) AS BIGINT) AS days_since_last_order,
  CAST(floor(date_diff('microsecond', s.first_order_date, s.last_order_date) / 86400000000.0) AS BIGINT) AS customer_lifetime_days
  FROM cust c LEFT JOIN stats s ON c.customer_id = s.customer_id)"""


CUSTOMER_RETENTION_SQL = f"""
WITH {_sql_customer_profiles()}
SELECT COALESCE(segment, 'Unknown') AS segment, COUNT(*) AS customer_count,
  CAST(SUM(order_count) AS DOUBLE) / COUNT(*) AS avg_orders_per_customer,
  CAST(SUM(spent_dec) AS DOUBLE) / COUNT(*) AS avg_total_spent,
  CAST(SUM(customer_lifetime_days) AS DOUBLE) / COUNT(customer_lifetime_days) AS avg_lifetime_days,
  CAST(COUNT(*) FILTER (WHERE days_since_last_order <= 30) AS DOUBLE) * 100.0 / COUNT(*) AS active_last_30_days_pct
FROM prof GROUP BY 1 ORDER BY avg_total_spent DESC, segment
"""


# --------------------------------------------------- subscription_impact

def subscription_impact(food_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Subscribers against non-subscribers (and unknown membership) on
    completed orders: customers, orders per customer, order value, delivery
    fee and revenue."""
    cur = orders_now(food_orders, ["customer_id", "status", "total", "delivery_fee"])
    per_customer = (
        completed(cur)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            dec_sum(_total0()).alias("total_dec"),
            dec_sum(F.coalesce(F.col("delivery_fee"), _zero())).alias("fee_dec"),
        )
    )
    cust = customers_once(customers, ["customer_id", "has_dashpass"])
    agg = per_customer.join(cust, "customer_id").groupBy("has_dashpass").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("n").alias("order_count"),
        F.sum("total_dec").alias("total_dec"),
        F.sum("fee_dec").alias("fee_dec"),
    )
    return present(agg.select(
        "has_dashpass",
        "customer_count",
        "order_count",
        ratio(F.col("order_count"), F.col("customer_count")).alias("orders_per_customer"),
        ratio(F.col("total_dec"), F.col("order_count")).alias("avg_order_value"),
        ratio(F.col("fee_dec"), F.col("order_count")).alias("avg_delivery_fee"),
        F.col("total_dec").cast("double").alias("total_revenue"),
    ), F.desc_nulls_last("has_dashpass"))


SUBSCRIPTION_IMPACT_SQL = f"""
WITH {SQL_CURRENT_ORDERS}, cust AS (SELECT DISTINCT customer_id, has_dashpass FROM customers)
SELECT c.has_dashpass, COUNT(DISTINCT o.customer_id) AS customer_count, COUNT(*) AS order_count,
  CAST(COUNT(*) AS DOUBLE) / COUNT(DISTINCT o.customer_id) AS orders_per_customer,
  {sql_sum('COALESCE(o.total, 0.0)')} / COUNT(*) AS avg_order_value,
  {sql_sum('COALESCE(o.delivery_fee, 0.0)')} / COUNT(*) AS avg_delivery_fee,
  {sql_sum('COALESCE(o.total, 0.0)')} AS total_revenue
FROM cur o JOIN cust c ON o.customer_id = c.customer_id
WHERE o.status = 'Completed' GROUP BY c.has_dashpass
"""


# ---------------------------------------------------- driver_performance

def vehicle_performance(deliveries: DataFrame, drivers: DataFrame, rating_mean: F.Column) -> DataFrame:
    """Per vehicle type of the drivers of ``deliveries`` (distinct rows with
    ``delay_us``): drivers, deliveries, deliveries per driver, mean duration,
    mean rating (nulls filled with ``rating_mean``) and late percentage."""
    per_driver = deliveries.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("n"),
        dec_sum("delivery_duration_minutes").alias("dur_dec"),
        dec_sum(filled("customer_rating", rating_mean)).alias("rating_dec"),
        F.count_if(late_flag(F.col("delay_us"))).alias("late_n"),
    )
    joined = per_driver.join(drivers.select("driver_id", "vehicle_type"), "driver_id")
    agg = joined.groupBy(or_unknown("vehicle_type").alias("vehicle_type")).agg(
        F.count(F.lit(1)).alias("driver_count"),
        F.sum("n").alias("delivery_count"),
        F.sum("dur_dec").alias("dur_dec"),
        F.sum("rating_dec").alias("rating_dec"),
        F.sum("late_n").alias("late_n"),
    )
    return agg.select(
        "vehicle_type",
        "driver_count",
        "delivery_count",
        ratio(F.col("delivery_count"), F.col("driver_count")).alias("deliveries_per_driver"),
        ratio(F.col("dur_dec"), F.col("delivery_count")).alias("avg_delivery_time"),
        ratio(F.col("rating_dec"), F.col("delivery_count")).alias("avg_rating"),
        F.try_divide(F.col("late_n").cast("double") * 100.0, F.col("delivery_count")).alias("late_percentage"),
    )


def driver_performance(deliveries: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per vehicle type: drivers, deliveries, deliveries per driver, mean
    duration, mean rating and late percentage; fastest first."""
    dlv = deliveries_once(deliveries)
    return present(vehicle_performance(dlv, drivers, mean_rating(dlv)), "avg_delivery_time", "vehicle_type")


def _sql_vehicle_measures() -> str:
    return f"""COUNT(DISTINCT d.driver_id) AS driver_count, COUNT(*) AS delivery_count,
  CAST(COUNT(*) AS DOUBLE) / COUNT(DISTINCT d.driver_id) AS deliveries_per_driver,
  {sql_sum('d.delivery_duration_minutes')} / COUNT(*) AS avg_delivery_time,
  {sql_sum('COALESCE(d.customer_rating, (SELECT m FROM mr))')} / COUNT(*) AS avg_rating,
  CAST(COUNT(*) FILTER (WHERE d.delay_us > 300000000) AS DOUBLE) * 100.0 / COUNT(*) AS late_percentage"""


DRIVER_PERFORMANCE_SQL = f"""
WITH {SQL_DISTINCT_DELIVERIES}, {SQL_MEAN_RATING}
SELECT COALESCE(v.vehicle_type, 'Unknown') AS vehicle_type, {_sql_vehicle_measures()}
FROM dlv d JOIN drivers v ON d.driver_id = v.driver_id
GROUP BY 1 ORDER BY avg_delivery_time, vehicle_type
"""


# ------------------------------------------------------ popular_cuisines

def cuisine_leaders(orders: DataFrame, restaurants: DataFrame, limit: int | None = None) -> DataFrame:
    """Per cuisine of ``orders``' restaurants: orders, revenue, mean order
    value and restaurants with orders; busiest first, ties by cuisine."""
    per_restaurant = orders.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("n"),
        dec_sum(_total0()).alias("total_dec"),
    )
    joined = per_restaurant.join(restaurants.select("restaurant_id", "cuisine"), "restaurant_id")
    agg = joined.groupBy(or_unknown("cuisine").alias("cuisine")).agg(
        F.sum("n").alias("order_count"),
        F.sum("total_dec").alias("total_dec"),
        F.count(F.lit(1)).alias("restaurant_count"),
    )
    out = agg.select(
        "cuisine",
        "order_count",
        F.col("total_dec").cast("double").alias("total_revenue"),
        ratio(F.col("total_dec"), F.col("order_count")).alias("avg_order_value"),
        "restaurant_count",
    )
    if limit:
        return out.orderBy(F.desc("order_count"), "cuisine").limit(limit)
    return present(out, F.desc("order_count"), "cuisine")


def popular_cuisines(food_orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Completed orders, revenue, mean order value and restaurant count per
    cuisine, busiest first."""
    cur = orders_now(food_orders, ["restaurant_id", "status", "total"])
    return cuisine_leaders(completed(cur), restaurants)


def _popular_cuisines_sql(where: str, limit: str) -> str:
    return f"""
WITH {SQL_CURRENT_ORDERS}
SELECT COALESCE(r.cuisine, 'Unknown') AS cuisine, COUNT(*) AS order_count,
  {sql_sum('COALESCE(o.total, 0.0)')} AS total_revenue,
  {sql_sum('COALESCE(o.total, 0.0)')} / COUNT(*) AS avg_order_value,
  COUNT(DISTINCT r.restaurant_id) AS restaurant_count
FROM cur o JOIN restaurants r ON o.restaurant_id = r.restaurant_id
WHERE o.status = 'Completed' {where}
GROUP BY 1 ORDER BY order_count DESC, cuisine {limit}
"""


POPULAR_CUISINES_SQL = _popular_cuisines_sql("", "")


# --------------------------------------------------------- weekly_trends

def weekday_orders(orders: DataFrame) -> DataFrame:
    """Per stored day_of_week label (null is Unknown): order_count,
    avg_order_value, total_revenue; Monday to Sunday, other labels first."""
    agg = orders.groupBy(or_unknown("day_of_week").alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("order_count"),
        dec_sum(_total0()).alias("total_dec"),
    )
    return present(agg.select(
        "day_of_week",
        "order_count",
        ratio(F.col("total_dec"), F.col("order_count")).alias("avg_order_value"),
        F.col("total_dec").cast("double").alias("total_revenue"),
    ), domain_rank("day_of_week", WEEKDAYS), "day_of_week")


def weekly_trends(food_orders: DataFrame) -> DataFrame:
    """Completed orders, mean order value and revenue per weekday label."""
    cur = orders_now(food_orders, ["day_of_week", "status", "total"])
    return weekday_orders(completed(cur))


def _sql_weekday_rank(col: str) -> str:
    cases = " ".join(f"WHEN '{d}' THEN {i + 1}" for i, d in enumerate(WEEKDAYS))
    return f"CASE {col} {cases} ELSE 0 END"


WEEKLY_TRENDS_SQL = f"""
WITH {SQL_CURRENT_ORDERS}
SELECT COALESCE(day_of_week, 'Unknown') AS day_of_week, COUNT(*) AS order_count,
  {sql_sum('COALESCE(total, 0.0)')} / COUNT(*) AS avg_order_value,
  {sql_sum('COALESCE(total, 0.0)')} AS total_revenue
FROM cur WHERE status = 'Completed' GROUP BY 1
ORDER BY {_sql_weekday_rank('COALESCE(day_of_week, \'Unknown\')')}, day_of_week
"""


# ------------------------------------------------------- delivery_issues

def issue_summary(deliveries: DataFrame, rating_mean: F.Column) -> DataFrame:
    """Per exact issue text of ``deliveries`` (distinct rows with
    ``delay_us``) that report one: count, mean rating (nulls filled with
    ``rating_mean``) and mean delay; commonest first."""
    agg = deliveries.where(F.col("issue_reported").isNotNull()).groupBy("issue_reported").agg(
        F.count(F.lit(1)).alias("issue_count"),
        dec_sum(filled("customer_rating", rating_mean)).alias("rating_dec"),
        micros_sum("delay_us").alias("delay_sum"),
        F.count("delay_us").alias("delay_n"),
    )
    return present(agg.select(
        "issue_reported",
        "issue_count",
        ratio(F.col("rating_dec"), F.col("issue_count")).alias("avg_rating"),
        (ratio(F.col("delay_sum"), F.col("delay_n")) / 60_000_000.0).alias("avg_delay"),
    ), F.desc("issue_count"), "issue_reported")


def delivery_issues(deliveries: DataFrame) -> DataFrame:
    """Count of deliveries per reported issue, with mean rating and delay."""
    dlv = deliveries_once(deliveries)
    return issue_summary(dlv, mean_rating(dlv))


def _sql_issue_measures() -> str:
    return f"""COUNT(*) AS issue_count,
  {sql_sum('COALESCE(d.customer_rating, (SELECT m FROM mr))')} / COUNT(*) AS avg_rating,
  CAST(SUM(d.delay_us) AS DOUBLE) / COUNT(d.delay_us) / 60000000.0 AS avg_delay"""


DELIVERY_ISSUES_SQL = f"""
WITH {SQL_DISTINCT_DELIVERIES}, {SQL_MEAN_RATING}
SELECT d.issue_reported, {_sql_issue_measures()}
FROM dlv d WHERE d.issue_reported IS NOT NULL
GROUP BY 1 ORDER BY issue_count DESC, issue_reported
"""


# ---------------------------------------------------- customer_frequency

def customer_frequency(customers: DataFrame, food_orders: DataFrame) -> DataFrame:
    """Customers grouped by order-count bucket with mean order value and
    mean spend; customers without orders fall in ``20+ orders``."""
    cust = customers_once(customers, ["customer_id"])
    cur = orders_now(food_orders, ["customer_id", "order_date", "total"])
    prof = customer_rollup_columns(cust, cur)
    agg = prof.groupBy(frequency_bucket("order_count").alias("order_count_bucket")).agg(
        F.count(F.lit(1)).alias("customer_count"),
        dec_sum("avg_order_value").alias("aov_dec"),
        F.sum("spent_dec").alias("spent_dec"),
    )
    return present(agg.select(
        "order_count_bucket",
        "customer_count",
        ratio(F.col("aov_dec"), F.col("customer_count")).alias("avg_order_value"),
        ratio(F.col("spent_dec"), F.col("customer_count")).alias("avg_total_spent"),
    ), domain_rank("order_count_bucket", FREQUENCY_BUCKETS))


CUSTOMER_FREQUENCY_SQL = f"""
WITH {_sql_customer_profiles()},
b AS (SELECT *, CASE WHEN order_count = 1 THEN '1 order' WHEN order_count BETWEEN 2 AND 5 THEN '2-5 orders'
  WHEN order_count BETWEEN 6 AND 10 THEN '6-10 orders' WHEN order_count BETWEEN 11 AND 20 THEN '11-20 orders'
  ELSE '20+ orders' END AS order_count_bucket,
  COALESCE(CAST(spent_dec AS DOUBLE) / NULLIF(order_count, 0), 0.0) AS aov FROM prof)
SELECT order_count_bucket, COUNT(*) AS customer_count,
  {sql_sum('aov')} / COUNT(*) AS avg_order_value,
  CAST(SUM(spent_dec) AS DOUBLE) / COUNT(*) AS avg_total_spent
FROM b GROUP BY 1
"""


#: Report names in suite order.
REPORT_NAMES = (
    "peak_hours",
    "delivery_time_by_area",
    "popular_restaurants",
    "customer_retention",
    "subscription_impact",
    "driver_performance",
    "popular_cuisines",
    "weekly_trends",
    "delivery_issues",
    "customer_frequency",
)


def report_suite(tables, as_of: dt.datetime = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """All ten reports by name over one set of table frames.

    ``tables`` maps raw table names to DataFrames (for instance
    :class:`forkline.sources.tables.Tables`); every report reads the same
    frames, so they all see one snapshot.  The ten plans are built in
    parallel threads: building a plan is mostly analysis on the JVM side,
    which the session serves concurrently.
    """
    from concurrent.futures import ThreadPoolExecutor

    t = {name: tables[name] for name in ("food_orders", "deliveries", "restaurants", "customers", "drivers")}
    builders = {
        "peak_hours": lambda: peak_hours(t["food_orders"]),
        "delivery_time_by_area": lambda: delivery_time_by_area(t["deliveries"], t["food_orders"], t["restaurants"]),
        "popular_restaurants": lambda: popular_restaurants(t["food_orders"], t["restaurants"]),
        "customer_retention": lambda: customer_retention(t["customers"], t["food_orders"], as_of),
        "subscription_impact": lambda: subscription_impact(t["food_orders"], t["customers"]),
        "driver_performance": lambda: driver_performance(t["deliveries"], t["drivers"]),
        "popular_cuisines": lambda: popular_cuisines(t["food_orders"], t["restaurants"]),
        "weekly_trends": lambda: weekly_trends(t["food_orders"]),
        "delivery_issues": lambda: delivery_issues(t["deliveries"]),
        "customer_frequency": lambda: customer_frequency(t["customers"], t["food_orders"]),
    }
    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        futures = {name: pool.submit(build) for name, build in builders.items()}
        return {name: futures[name].result() for name in REPORT_NAMES}


# ------------------------------------------------------- area-hour heatmap

def area_hour_heatmap(food_orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Completed orders and revenue per restaurant area and hour of day: the
    peak-hours picture split by area, to staff drivers where and when demand
    peaks.  Orders are counted per restaurant and hour first, so the busiest
    restaurant adds one row per hour to the join, not its orders."""
    cur = orders_now(food_orders, ["restaurant_id", "order_date", "status", "total"])
    per_restaurant = completed(cur).groupBy("restaurant_id", F.hour("order_date").alias("order_hour")).agg(
        F.count(F.lit(1)).alias("n"),
        dec_sum(_total0()).alias("total_dec"),
    )
    joined = per_restaurant.join(restaurants.select("restaurant_id", "area"), "restaurant_id")
    agg = joined.groupBy(or_unknown("area").alias("area"), "order_hour").agg(
        F.sum("n").alias("order_count"),
        F.sum("total_dec").alias("total_dec"),
    )
    return present(
        agg.select(
            "area",
            "order_hour",
            "order_count",
            F.col("total_dec").cast("double").alias("total_revenue"),
        ),
        "area",
        "order_hour",
    )


AREA_HOUR_HEATMAP_SQL = f"""
WITH {SQL_CURRENT_ORDERS}
SELECT COALESCE(r.area, 'Unknown') AS area, CAST(hour(o.order_date) AS INTEGER) AS order_hour, COUNT(*) AS order_count,
  {sql_sum('COALESCE(o.total, 0.0)')} AS total_revenue
FROM cur o JOIN restaurants r ON o.restaurant_id = r.restaurant_id
WHERE o.status = 'Completed' GROUP BY 1, 2 ORDER BY area, order_hour
"""


# ------------------------------------------------------ segment membership mix

def segment_dashpass_mix(customers: DataFrame, food_orders: DataFrame) -> DataFrame:
    """Per customer segment and subscription flag: customers, customers with
    completed orders, completed orders and revenue; the retention and
    subscription views in one table, to see which segments the programme
    reaches.  Orders are reduced to one row per customer before the join."""
    cur = orders_now(food_orders, ["customer_id", "status", "total"])
    per_customer = (
        completed(cur)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"), dec_sum(_total0()).alias("total_dec"))
    )
    cust = customers_once(customers, ["customer_id", "segment", "has_dashpass"])
    joined = cust.join(per_customer, "customer_id", "left")
    agg = joined.groupBy(or_unknown("segment").alias("segment"), "has_dashpass").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.count("n").alias("ordering_customers"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("completed_orders"),
        F.coalesce(F.sum("total_dec"), F.lit(0).cast("decimal(38,6)")).cast("double").alias("revenue"),
    )
    return present(agg, "segment", F.desc_nulls_last("has_dashpass"))


SEGMENT_DASHPASS_MIX_SQL = f"""
WITH {SQL_CURRENT_ORDERS},
cust AS (SELECT DISTINCT customer_id, segment, has_dashpass FROM customers),
pc AS (SELECT customer_id, COUNT(*) AS n, SUM(CAST(COALESCE(total, 0.0) AS DECIMAL(28,12))) AS t
  FROM cur WHERE status = 'Completed' AND customer_id IS NOT NULL GROUP BY customer_id)
SELECT COALESCE(c.segment, 'Unknown') AS segment, c.has_dashpass, COUNT(*) AS customer_count,
  COUNT(pc.n) AS ordering_customers, CAST(COALESCE(SUM(pc.n), 0) AS BIGINT) AS completed_orders,
  CAST(COALESCE(SUM(pc.t), 0) AS DOUBLE) AS revenue
FROM cust c LEFT JOIN pc ON c.customer_id = pc.customer_id
GROUP BY 1, 2 ORDER BY segment, has_dashpass DESC NULLS LAST
"""
