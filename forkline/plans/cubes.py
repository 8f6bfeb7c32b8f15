"""Figures with all their subtotals, for drilling up and down in a BI tool."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.functions.labels import month_label, or_unknown
from forkline.functions.measures import dec
from forkline.operators.versions import completed
from forkline.plans.common import SQL_CURRENT_ORDERS, orders_now, sql_sum


def revenue_cube(food_orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Completed orders, customers and revenue by area, cuisine and month.

    A null in one of the three columns marks a subtotal over all its values; a
    value missing in the data is reported as ``Unknown``.  Customers are
    counted anew in every subtotal.
    """
    orders = completed(orders_now(food_orders, ["customer_id", "restaurant_id", "order_date", "status", "total"]))
    per_restaurant = orders.groupBy("restaurant_id", month_label("order_date").alias("month"), "customer_id").agg(
        F.count("*").alias("orders"), F.sum(dec(F.coalesce("total", F.lit(0.0)))).alias("revenue")
    )
    places = restaurants.select("restaurant_id", or_unknown("area").alias("area"), or_unknown("cuisine").alias("cuisine"))
    # Customers' orders are summed before the cube copies each row eight times.
    per_customer = per_restaurant.join(places, "restaurant_id").groupBy("area", "cuisine", "month", "customer_id").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )
    return per_customer.cube("area", "cuisine", "month").agg(
        F.sum("orders").alias("order_count"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("revenue").cast("double").alias("revenue"),
    ).where("order_count is not null")  # a cube over no rows still has a grand total


REVENUE_CUBE_SQL = f"""
WITH {SQL_CURRENT_ORDERS},
o AS (SELECT COALESCE(r.area, 'Unknown') AS area, COALESCE(r.cuisine, 'Unknown') AS cuisine,
  strftime(c.order_date, '%Y-%m') AS month, c.customer_id, c.total
  FROM cur c JOIN restaurants r ON c.restaurant_id = r.restaurant_id WHERE c.status = 'Completed')
SELECT area, cuisine, month, COUNT(*) AS order_count, COUNT(DISTINCT customer_id) AS customers,
  {sql_sum("COALESCE(total, 0.0)")} AS revenue
FROM o GROUP BY CUBE (area, cuisine, month)
"""
