"""Cleaning and enrichment results, one per rule, and the wide fact tables.

These expose each step of the curation job on its own so that it can be
checked and reused: zero, mean and Unknown imputation, calendar parts,
delivery lateness, restaurant and customer rollups, recency, the order and
delivery fact table, enriched basket lines and restaurant menus.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.operators import cleaning
from forkline.operators.enrichment import (
    DEFAULT_AS_OF,
    customer_recency as add_recency,
    customer_rollup_columns,
    delivery_lateness as add_lateness,
    order_calendar_parts as add_calendar,
    restaurant_rollup as add_restaurant_rollup,
)
from forkline.operators.versions import distinct_on_key
from forkline.plans.common import (
    customers_once,
    SQL_CURRENT_ORDERS,
    SQL_DISTINCT_DELIVERIES,
    SQL_MEAN_TIP,
    mean_tip,
    orders_now,
    sql_sum,
)
from forkline.schemas import ORDERS


def impute_zero(food_orders: DataFrame) -> DataFrame:
    """Every order row with missing subtotal, delivery fee and total as 0."""
    rows = food_orders.select("order_id", "updated_at", "subtotal", "delivery_fee", "total")
    return cleaning.impute_zero(rows)


IMPUTE_ZERO_SQL = """
SELECT order_id, updated_at, COALESCE(subtotal, 0.0) AS subtotal, COALESCE(delivery_fee, 0.0) AS delivery_fee,
  COALESCE(total, 0.0) AS total FROM food_orders
"""


def impute_mean(deliveries: DataFrame, food_orders: DataFrame) -> DataFrame:
    """Filled customer ratings of distinct deliveries and filled tips of
    current orders, as (source, row_id, value) rows."""
    dlv = distinct_on_key(deliveries, "delivery_id", ["delivery_id", "customer_rating"])
    ratings = cleaning.impute_mean(dlv, ["customer_rating"]).select(
        F.lit("deliveries").alias("source"), F.col("delivery_id").alias("row_id"), F.col("customer_rating").alias("value")
    )
    cur = orders_now(food_orders, ["tip"])
    tips = cleaning.impute_mean(cur, ["tip"]).select(
        F.lit("food_orders").alias("source"), F.col("order_id").alias("row_id"), F.col("tip").alias("value")
    )
    return ratings.unionByName(tips)


IMPUTE_MEAN_SQL = f"""
WITH {SQL_CURRENT_ORDERS}, {SQL_MEAN_TIP},
dr AS (SELECT DISTINCT delivery_id, customer_rating FROM deliveries),
mr AS (SELECT {sql_sum('customer_rating')} / COUNT(customer_rating) AS m FROM dr)
SELECT 'deliveries' AS source, delivery_id AS row_id, COALESCE(customer_rating, (SELECT m FROM mr)) AS value FROM dr
UNION ALL
SELECT 'food_orders', order_id, COALESCE(tip, (SELECT m FROM mt)) FROM cur
"""


UNKNOWN_FILLED_RESTAURANT_COLUMNS = ["restaurant_id", "name", "cuisine", "price_range", "address", "area"]


def impute_unknown(restaurants: DataFrame) -> DataFrame:
    """Restaurant text columns with null shown as ``Unknown``."""
    rows = restaurants.select(*UNKNOWN_FILLED_RESTAURANT_COLUMNS)
    return cleaning.impute_unknown(rows, UNKNOWN_FILLED_RESTAURANT_COLUMNS)


IMPUTE_UNKNOWN_SQL = "SELECT " + ", ".join(
    f"COALESCE({c}, 'Unknown') AS {c}" for c in UNKNOWN_FILLED_RESTAURANT_COLUMNS
) + " FROM restaurants"


def order_calendar_parts(food_orders: DataFrame) -> DataFrame:
    """Year, month, day, hour, minute and weekend flag of every order row."""
    rows = add_calendar(food_orders.select("order_id", "updated_at", "order_date"))
    return rows.drop("order_date")


ORDER_CALENDAR_PARTS_SQL = """
SELECT order_id, updated_at, CAST(year(order_date) AS INTEGER) AS order_year,
  CAST(month(order_date) AS INTEGER) AS order_month, CAST(day(order_date) AS INTEGER) AS order_day,
  CAST(hour(order_date) AS INTEGER) AS order_hour, CAST(minute(order_date) AS INTEGER) AS order_minute,
  COALESCE(isodow(order_date) >= 6, FALSE) AS is_weekend FROM food_orders
"""


def delivery_lateness(deliveries: DataFrame) -> DataFrame:
    """Signed delay in minutes and late flag of every delivery row."""
    return add_lateness(deliveries.select("delivery_id", "estimated_delivery_time", "actual_delivery_time")).select(
        "delivery_id", "delivery_delay_minutes", "is_late"
    )


DELIVERY_LATENESS_SQL = """
SELECT delivery_id, date_diff('microsecond', estimated_delivery_time, actual_delivery_time) / 60000000.0
  AS delivery_delay_minutes,
  COALESCE(date_diff('microsecond', estimated_delivery_time, actual_delivery_time) > 300000000, FALSE) AS is_late
FROM deliveries
"""


def restaurant_rollup(restaurants: DataFrame, food_orders: DataFrame) -> DataFrame:
    """Per restaurant: order count, mean order value, mean tip and total tips
    over its current orders of every status (zeros without orders)."""
    cur = orders_now(food_orders, ["restaurant_id", "total", "tip"])
    rolled = add_restaurant_rollup(restaurants.select("restaurant_id"), cur, mean_tip(cur))
    return rolled.select("restaurant_id", "order_count", "avg_order_value", "avg_tip", "total_tips")


RESTAURANT_ROLLUP_SQL = f"""
WITH {SQL_CURRENT_ORDERS}, {SQL_MEAN_TIP},
s AS (SELECT restaurant_id, COUNT(*) AS n, SUM(CAST(COALESCE(total, 0.0) AS DECIMAL(28,12))) AS t,
  SUM(CAST(COALESCE(tip, (SELECT m FROM mt)) AS DECIMAL(28,12))) AS tp FROM cur GROUP BY restaurant_id)
SELECT r.restaurant_id, COALESCE(s.n, 0) AS order_count,
  COALESCE(CAST(s.t AS DOUBLE) / s.n, 0.0) AS avg_order_value,
  COALESCE(CAST(s.tp AS DOUBLE) / s.n, 0.0) AS avg_tip, COALESCE(CAST(s.tp AS DOUBLE), 0.0) AS total_tips
FROM restaurants r LEFT JOIN s ON r.restaurant_id = s.restaurant_id
"""


def _customer_rollup(customers: DataFrame, food_orders: DataFrame) -> DataFrame:
    cust = customers_once(customers, ["customer_id"])
    cur = orders_now(food_orders, ["customer_id", "order_date", "total"])
    return customer_rollup_columns(cust, cur)


def customer_rollup(customers: DataFrame, food_orders: DataFrame) -> DataFrame:
    """Per distinct customer: order count, total and mean spend, first and
    last order time over current orders of every status."""
    return _customer_rollup(customers, food_orders).select(
        "customer_id", "order_count", "total_spent", "avg_order_value", "first_order_date", "last_order_date"
    )


_SQL_CUSTOMER_STATS = f"""{SQL_CURRENT_ORDERS},
s AS (SELECT customer_id, COUNT(*) AS n, SUM(CAST(COALESCE(total, 0.0) AS DECIMAL(28,12))) AS t,
  MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date
  FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id),
c AS (SELECT DISTINCT customer_id FROM customers)"""

CUSTOMER_ROLLUP_SQL = f"""
WITH {_SQL_CUSTOMER_STATS}
SELECT c.customer_id, COALESCE(s.n, 0) AS order_count, COALESCE(CAST(s.t AS DOUBLE), 0.0) AS total_spent,
  COALESCE(CAST(s.t AS DOUBLE) / s.n, 0.0) AS avg_order_value, s.first_order_date, s.last_order_date
FROM c LEFT JOIN s ON c.customer_id = s.customer_id
"""


def customer_recency(customers: DataFrame, food_orders: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per distinct customer: whole days since the last order at ``as_of``
    and whole days between first and last order (null without orders)."""
    return add_recency(_customer_rollup(customers, food_orders), as_of).select(
        "customer_id", "days_since_last_order", "customer_lifetime_days"
    )


CUSTOMER_RECENCY_SQL = f"""
WITH {_SQL_CUSTOMER_STATS}
SELECT c.customer_id,
  CAST(floor(date_diff('microsecond', s.last_order_date, TIMESTAMP '2024-01-01 00:00:00') / 86400000000.0) AS BIGINT)
    AS days_since_last_order,
  CAST(floor(date_diff('microsecond', s.first_order_date, s.last_order_date) / 86400000000.0) AS BIGINT)
    AS customer_lifetime_days
FROM c LEFT JOIN s ON c.customer_id = s.customer_id
"""


def order_delivery_facts(food_orders: DataFrame, deliveries: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Each current order with its restaurant's area and cuisine and each of
    its deliveries (one row per delivery; one row with null delivery columns
    when it has none)."""
    cur = orders_now(food_orders, ["restaurant_id", "status", "order_date", "total"])
    dlv = add_lateness(
        distinct_on_key(
            deliveries,
            "delivery_id",
            ["delivery_id", "order_id", "estimated_delivery_time", "actual_delivery_time", "delivery_duration_minutes"],
            cluster_by="order_id",
        )
    )
    facts = cur.join(dlv, "order_id", "left").join(
        restaurants.select("restaurant_id", "area", "cuisine"), "restaurant_id", "left"
    )
    return facts.select(
        "order_id",
        "delivery_id",
        "restaurant_id",
        "area",
        "cuisine",
        "status",
        "order_date",
        F.coalesce(F.col("total"), F.lit(0.0)).alias("total"),
        "delivery_duration_minutes",
        "delivery_delay_minutes",
        F.when(F.col("delivery_id").isNotNull(), F.col("is_late")).alias("is_late"),
    )


ORDER_DELIVERY_FACTS_SQL = f"""
WITH {SQL_CURRENT_ORDERS}, {SQL_DISTINCT_DELIVERIES}
SELECT o.order_id, d.delivery_id, o.restaurant_id, r.area, r.cuisine, o.status, o.order_date,
  COALESCE(o.total, 0.0) AS total, d.delivery_duration_minutes, d.delay_us / 60000000.0 AS delivery_delay_minutes,
  CASE WHEN d.delivery_id IS NOT NULL THEN COALESCE(d.delay_us > 300000000, FALSE) END AS is_late
FROM cur o LEFT JOIN dlv d ON o.order_id = d.order_id LEFT JOIN restaurants r ON o.restaurant_id = r.restaurant_id
"""


def order_lines_enriched(order_items: DataFrame, menu_items: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Distinct basket lines with their menu item and restaurant attributes
    (null when the item or restaurant is unknown).

    Menu items are joined to restaurants first (two catalogues), so the
    large line table takes part in a single join, on item_id.
    """
    lines = order_items.select("order_item_id", "order_id", "item_id", "quantity", "price").distinct()
    menu = menu_items.select(
        "item_id",
        F.col("name").alias("item_name"),
        "category",
        F.col("price").alias("menu_price"),
        "restaurant_id",
    ).join(
        restaurants.select("restaurant_id", F.col("name").alias("restaurant_name"), "cuisine"),
        "restaurant_id",
        "left",
    )
    return lines.join(menu, "item_id", "left").select(
        "order_item_id", "order_id", "item_id", "quantity", "price", "item_name", "category", "menu_price",
        "restaurant_id", "restaurant_name", "cuisine",
    )


ORDER_LINES_ENRICHED_SQL = """
WITH l AS (SELECT DISTINCT order_item_id, order_id, item_id, quantity, price FROM order_items)
SELECT l.order_item_id, l.order_id, l.item_id, l.quantity, l.price, m.name AS item_name, m.category,
  m.price AS menu_price, m.restaurant_id, r.name AS restaurant_name, r.cuisine
FROM l LEFT JOIN menu_items m ON l.item_id = m.item_id LEFT JOIN restaurants r ON m.restaurant_id = r.restaurant_id
"""


def restaurant_menu_lists(menu_items: DataFrame) -> DataFrame:
    """Per restaurant_id of the menu (known or not): its distinct item ids,
    sorted, and their number.  A menu is a bounded catalogue list."""
    return menu_items.groupBy("restaurant_id").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        F.count_distinct("item_id").alias("item_count"),
    )


RESTAURANT_MENU_LISTS_SQL = """
SELECT restaurant_id, list_sort(list(DISTINCT item_id)) AS item_ids, COUNT(DISTINCT item_id) AS item_count
FROM menu_items GROUP BY restaurant_id
"""


def conform_schemas(food_orders: DataFrame) -> DataFrame:
    """The order feed cast to the declared orders schema."""
    return cleaning.conform(food_orders, ORDERS)


CONFORM_SCHEMAS_SQL = "SELECT " + ", ".join(f.name for f in ORDERS.fields) + " FROM food_orders"

