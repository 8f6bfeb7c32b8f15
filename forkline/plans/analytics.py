"""Approximate metrics, recommendations and driver assignment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkline.functions.labels import month_label, or_unknown
from forkline.operators import matching, sketches
from forkline.operators.versions import completed, distinct_on_key
from forkline.plans.common import SQL_CURRENT_ORDERS, orders_now, present
from forkline.session import shared_dir


def approx_monthly_active_customers(food_orders: DataFrame) -> DataFrame:
    """Estimated distinct customers with completed orders per month."""
    cur = completed(orders_now(food_orders, ["customer_id", "order_date", "status"]))
    monthly = (
        cur.where(F.col("customer_id").isNotNull())
        .groupBy(month_label("order_date").alias("month"))
        .agg(sketches.approx_distinct("customer_id").alias("active_customers"))
    )
    return present(monthly, "month")


def delivery_time_quantiles(deliveries: DataFrame, food_orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per restaurant area: exact delivery count and approximate median and
    90th percentile of delivery duration."""
    dlv = distinct_on_key(
        deliveries, "delivery_id", ["delivery_id", "order_id", "delivery_duration_minutes"], cluster_by="order_id"
    )
    cur = orders_now(food_orders, ["restaurant_id"])
    j = dlv.join(cur, "order_id").join(restaurants.select("restaurant_id", "area"), "restaurant_id")
    q = sketches.approx_quantiles("delivery_duration_minutes", [0.5, 0.9])
    per_area = (
        j.groupBy(or_unknown("area").alias("area"))
        .agg(F.count(F.lit(1)).alias("delivery_count"), q.alias("q"))
        .select("area", "delivery_count", F.col("q")[0].alias("p50_minutes"), F.col("q")[1].alias("p90_minutes"))
    )
    return present(per_area, "area")


def restaurant_affinity_topk(customers: DataFrame, restaurants: DataFrame, k: int = 5) -> DataFrame:
    """Every customer's k best restaurants by affinity score."""
    return matching.restaurant_affinity_topk(customers, restaurants, k)


def weighted_driver_assignment(food_orders: DataFrame, drivers: DataFrame, seed: int = 0) -> DataFrame:
    """One driver per completed order, drawn by weekly-delivery weight."""
    cur = completed(orders_now(food_orders, ["status"]))
    return matching.weighted_assignment(cur, "order_id", drivers, seed)


RESTAURANT_AFFINITY_TOPK_SQL = """
WITH c AS (SELECT DISTINCT customer_id, area, COALESCE(has_dashpass, FALSE) AS m FROM customers),
r AS (SELECT restaurant_id, area, COALESCE(is_dashpass, FALSE) AS m, rating FROM restaurants WHERE rating IS NOT NULL),
s AS (SELECT c.customer_id, r.restaurant_id,
  (CASE WHEN COALESCE(c.area = r.area, FALSE) THEN rating / 5.0 * 2.0 * 3.0 ELSE rating / 5.0 * 2.0 END)
    * (CASE WHEN c.m AND r.m THEN 1.5 ELSE 1.0 END) AS score FROM c CROSS JOIN r),
k AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, restaurant_id) AS rank FROM s)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, restaurant_id, score FROM k WHERE rank <= 5
"""


# ----------------------------------------------------------------- models

def delivery_examples(
    deliveries: DataFrame, food_orders: DataFrame, restaurants: DataFrame, drivers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Distinct deliveries with their current order and the attributes
    known at placement."""
    dlv = distinct_on_key(
        deliveries,
        "delivery_id",
        ["delivery_id", "order_id", "driver_id", "delivery_duration_minutes"],
        cluster_by="order_id",
    )
    cur = orders_now(
        food_orders, ["customer_id", "restaurant_id", "order_date", "day_of_week", "meal_time", "items_count", "subtotal"]
    )
    rest = restaurants.select(
        "restaurant_id", F.col("area").alias("r_area"), "price_range", "avg_prep_time_min"
    )
    cust = customers.select("customer_id", F.col("area").alias("c_area")).distinct()
    drv = drivers.select("driver_id", "vehicle_type")
    return (
        dlv.join(cur, "order_id")
        .join(rest, "restaurant_id", "left")
        .join(cust, "customer_id", "left")
        .join(drv, "driver_id", "left")
    )


def delivery_time_model(
    deliveries: DataFrame, food_orders: DataFrame, restaurants: DataFrame, drivers: DataFrame, customers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Train on orders placed before November 2023 and score every delivery.
    Returns (predictions, held-out metrics)."""
    from forkline.operators import models

    shared_dir(deliveries.sparkSession)
    # Training reads the examples many times; stored, their joins run once.
    examples = delivery_examples(deliveries, food_orders, restaurants, drivers, customers).checkpoint()
    model, metrics = models.fit_duration_model(examples)
    return models.score_durations(model, examples), metrics


def churn_model(
    customers: DataFrame,
    food_orders: DataFrame,
    observe_at: dt.datetime = dt.datetime(2023, 10, 1),
    score_at: dt.datetime = dt.datetime(2024, 1, 1),
) -> tuple[DataFrame, DataFrame]:
    """Churn probability of every customer with orders, as of ``score_at``,
    from a model trained on what was known at ``observe_at``, whose outcome
    has been seen since.  Returns (scores, held-out metrics)."""
    from pyspark.ml.functions import vector_to_array

    from forkline.operators import models

    feed = food_orders.select("order_id", "customer_id", "order_date", "status", "total", "updated_at")
    model, metrics = models.fit_churn_model(customers, feed, observe_at)
    feats = models.churn_features(customers, models.orders_known_at(feed, score_at), score_at)
    scored = model.transform(feats)
    return (
        scored.select(
            "customer_id",
            vector_to_array(F.col("probability"))[1].alias("churn_probability"),
            (F.col("prediction") == 1.0).alias("predicted_churn"),
        ),
        metrics,
    )


# --------------------------------------------------------------- cohorts

def cohort_retention(food_orders: DataFrame) -> DataFrame:
    """Per month of customers' first order and month since: how many order again.

    Orders shrink to one row per customer and month before anything else, so a
    customer with very many orders costs no more than one with few."""
    months = F.year("order_date") * 12 + F.month("order_date") - 1
    active = orders_now(food_orders, ["customer_id", "order_date"]).where("customer_id is not null").groupBy(
        "customer_id", months.alias("month")
    ).agg(F.lit(1).alias("one"))
    first = active.withColumn("first", F.min("month").over(Window.partitionBy("customer_id")))
    counts = first.groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(
        F.count("*").alias("active_customers")
    )
    # One row per pair of months: small whatever the number of orders.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("first"))
    label = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return counts.withColumn("cohort_size", size).select(
        label.alias("cohort_month"), F.col("months_since").cast("int").alias("months_since"), "cohort_size",
        "active_customers", (F.col("active_customers") * 100.0 / F.col("cohort_size")).alias("retention_pct"),
    )


COHORT_RETENTION_SQL = f"""
WITH {SQL_CURRENT_ORDERS},
m AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month FROM cur WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, MIN(month) AS first FROM m GROUP BY 1),
n AS (SELECT first, COUNT(*) AS cohort_size FROM f GROUP BY 1)
SELECT strftime(first, '%Y-%m') AS cohort_month, CAST(date_diff('month', first, month) AS INT) AS months_since,
  cohort_size, COUNT(*) AS active_customers, COUNT(*) * 100.0 / cohort_size AS retention_pct
FROM m JOIN f USING (customer_id) JOIN n USING (first) GROUP BY first, month, cohort_size
"""
