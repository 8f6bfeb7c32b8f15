"""Audits of recorded order values against the marketplace rules: basket
subtotals, delivery fees, tax and totals, meal periods and delivery
estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.functions.labels import meal_period
from forkline.operators import rules
from forkline.operators.versions import distinct_on_key
from forkline.plans.common import SQL_CURRENT_ORDERS, orders_now, sql_sum


def basket_subtotal(order_items: DataFrame, food_orders: DataFrame) -> DataFrame:
    """Per current order: line count and sum of line prices of its distinct
    basket lines beside the recorded subtotal, and whether they agree."""
    cur = orders_now(food_orders, ["subtotal"])
    baskets = rules.basket_totals(order_items)
    j = cur.join(baskets, "order_id", "left")
    items = F.coalesce(F.col("items_subtotal"), F.lit(0.0))
    return j.select(
        "order_id",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        items.alias("items_subtotal"),
        F.col("subtotal").alias("recorded_subtotal"),
        rules.matches(items, F.col("subtotal")).alias("matches"),
    )


BASKET_SUBTOTAL_SQL = f"""
WITH {SQL_CURRENT_ORDERS},
l AS (SELECT DISTINCT order_item_id, order_id, price FROM order_items),
b AS (SELECT order_id, COUNT(*) AS line_count, {sql_sum('COALESCE(price, 0.0)')} AS items_subtotal FROM l GROUP BY order_id)
SELECT o.order_id, COALESCE(b.line_count, 0) AS line_count, COALESCE(b.items_subtotal, 0.0) AS items_subtotal,
  o.subtotal AS recorded_subtotal, abs(COALESCE(b.items_subtotal, 0.0) - o.subtotal) < 0.005 AS matches
FROM cur o LEFT JOIN b ON o.order_id = b.order_id
"""


def delivery_fee_schedule(food_orders: DataFrame, customers: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per current order: the fee the schedule asks for beside the recorded
    delivery fee, and whether they agree."""
    cur = orders_now(food_orders, ["customer_id", "restaurant_id", "delivery_fee"])
    cust = customers.select(
        "customer_id", F.col("has_dashpass").alias("c_member"), F.col("area").alias("c_area"), F.lit(True).alias("c_known")
    ).distinct()
    rest = restaurants.select(
        "restaurant_id",
        F.col("is_dashpass").alias("r_member"),
        "price_range",
        F.col("area").alias("r_area"),
        F.lit(True).alias("r_known"),
    )
    j = cur.join(cust, "customer_id", "left").join(rest, "restaurant_id", "left")
    fee = rules.expected_delivery_fee(
        F.coalesce(F.col("c_known"), F.lit(False)),
        F.coalesce(F.col("r_known"), F.lit(False)),
        F.col("c_member"),
        F.col("r_member"),
        F.col("price_range"),
        F.col("c_area"),
        F.col("r_area"),
    )
    return j.select(
        "order_id",
        fee.alias("expected_fee"),
        F.col("delivery_fee").alias("recorded_fee"),
        rules.matches(fee, F.col("delivery_fee")).alias("matches"),
    )


DELIVERY_FEE_SCHEDULE_SQL = f"""
WITH {SQL_CURRENT_ORDERS},
c AS (SELECT DISTINCT customer_id, has_dashpass, area FROM customers),
f AS (SELECT o.order_id, o.delivery_fee,
  CASE WHEN c.customer_id IS NULL OR r.restaurant_id IS NULL THEN NULL
       WHEN c.area IS NULL OR r.area IS NULL THEN NULL
       WHEN COALESCE(c.has_dashpass, FALSE) AND COALESCE(r.is_dashpass, FALSE) THEN 0.0
       ELSE (CASE r.price_range WHEN '$' THEN 2.99 WHEN '$$' THEN 3.99 WHEN '$$$' THEN 4.99 WHEN '$$$$' THEN 5.99 END)::DOUBLE
            + CASE WHEN c.area <> r.area THEN 2.0 ELSE 0.0 END END AS expected_fee
  FROM cur o LEFT JOIN c ON o.customer_id = c.customer_id LEFT JOIN restaurants r ON o.restaurant_id = r.restaurant_id)
SELECT order_id, expected_fee, delivery_fee AS recorded_fee, abs(expected_fee - delivery_fee) < 0.005 AS matches FROM f
"""


def order_total_check(food_orders: DataFrame) -> DataFrame:
    """Per current order: tax and total recomputed from their parts, whether
    the recorded total agrees, and whether the promotion follows the rule."""
    cur = orders_now(food_orders, ["subtotal", "delivery_fee", "tip", "promo_discount", "total"])
    sub = F.col("subtotal")
    tax = rules.expected_tax(sub)
    total = rules.expected_total(sub, tax, F.col("delivery_fee"), F.col("tip"), F.col("promo_discount"))
    promo = F.col("promo_discount")
    promo_ok = (promo == 0) | rules.matches(promo, rules.max_promotion(sub))
    return cur.select(
        "order_id",
        tax.alias("expected_tax"),
        total.alias("expected_total"),
        rules.matches(total, F.col("total")).alias("total_matches"),
        promo_ok.alias("promo_ok"),
    )


def _sql_r2(x: str) -> str:
    return f"(sign({x}) * floor(abs({x}) * 100.0 + 0.5) / 100.0 + 0.0)"


ORDER_TOTAL_CHECK_SQL = f"""
WITH {SQL_CURRENT_ORDERS},
t AS (SELECT *, {_sql_r2('subtotal * 0.08')} AS expected_tax, {_sql_r2('least(10.0, subtotal * 0.2)')} AS max_promo FROM cur),
u AS (SELECT *, CASE WHEN subtotal + expected_tax + delivery_fee + tip - promo_discount IS NULL THEN NULL
  ELSE greatest(0.0, subtotal + expected_tax + delivery_fee + tip - promo_discount) END AS expected_total FROM t)
SELECT order_id, expected_tax, expected_total, abs(expected_total - total) < 0.005 AS total_matches,
  (promo_discount = 0) OR (abs(promo_discount - max_promo) < 0.005) AS promo_ok FROM u
"""


def meal_period_labels(food_orders: DataFrame) -> DataFrame:
    """Per current order: meal period from the hour of placement beside the
    recorded meal_time, and whether they agree (null when none recorded)."""
    cur = orders_now(food_orders, ["order_date", "meal_time"])
    period = meal_period(F.hour("order_date"))
    return cur.select(
        "order_id",
        period.alias("meal_period"),
        F.col("meal_time").alias("recorded"),
        (F.col("meal_time") == period).alias("label_matches"),
    )


MEAL_PERIOD_LABELS_SQL = f"""
WITH {SQL_CURRENT_ORDERS},
p AS (SELECT order_id, meal_time, CASE WHEN hour(order_date) BETWEEN 6 AND 10 THEN 'Breakfast'
  WHEN hour(order_date) BETWEEN 11 AND 14 THEN 'Lunch' WHEN hour(order_date) BETWEEN 15 AND 16 THEN 'Afternoon'
  WHEN hour(order_date) BETWEEN 17 AND 21 THEN 'Dinner' ELSE 'Late Night' END AS meal_period FROM cur)
SELECT order_id, meal_period, meal_time AS recorded, meal_time = meal_period AS label_matches FROM p
"""


def delivery_eta(deliveries: DataFrame, food_orders: DataFrame, weather: float = 1.0) -> DataFrame:
    """Per distinct delivery of a known order: the estimate the rule gives
    and the gap, in minutes, from it to the recorded estimate."""
    dlv = distinct_on_key(deliveries, "delivery_id", ["delivery_id", "order_id", "estimated_delivery_time"], cluster_by="order_id")
    cur = orders_now(food_orders, ["order_date"])
    j = dlv.join(cur, "order_id")
    eta = rules.expected_eta(F.col("order_date"), weather)
    return j.select(
        "delivery_id",
        eta.alias("expected_eta"),
        rules.minutes_gap(eta, F.col("estimated_delivery_time")).alias("eta_gap_minutes"),
    )


DELIVERY_ETA_SQL = f"""
WITH {SQL_CURRENT_ORDERS},
d AS (SELECT DISTINCT delivery_id, order_id, estimated_delivery_time FROM deliveries),
j AS (SELECT d.delivery_id, d.estimated_delivery_time, o.order_date,
  CAST(floor(30.0 * (CASE WHEN (hour(o.order_date) IN (12, 13) AND isodow(o.order_date) <= 5)
      OR hour(o.order_date) IN (18, 19) THEN 1.3 ELSE 1.0 END)::DOUBLE
    * (CASE WHEN isodow(o.order_date) >= 6 THEN 1.2 ELSE 1.0 END)::DOUBLE * 1.0) AS INTEGER) AS m
  FROM d JOIN cur o ON d.order_id = o.order_id)
SELECT delivery_id, order_date + to_minutes(m) AS expected_eta,
  date_diff('microsecond', order_date + to_minutes(m), estimated_delivery_time) / 60000000.0 AS eta_gap_minutes FROM j
"""
