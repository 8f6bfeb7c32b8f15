"""Which menu items are ordered together.

A basket is the set of items of one completed order.  Pairs are made inside
each basket, so lines are never joined with lines, and an item that stands in a
large share of all baskets only adds to sums that are combined before they are
shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkline.operators.versions import completed
from forkline.plans.common import SQL_CURRENT_ORDERS, orders_now


def items_bought_together(order_items: DataFrame, food_orders: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Every ordered pair of different items that share a basket.

    ``orders_together`` counts the baskets holding both, ``share_pct`` relates
    them to all baskets holding ``item_id``.  Items missing from the menu are
    left out.  Quantities and repeated lines do not matter.
    """
    done = completed(orders_now(food_orders, ["status"])).select("order_id")
    baskets = (
        order_items.where("item_id is not null")
        .groupBy("order_id").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
        .join(done, "order_id", "left_semi")
    )
    # Each item is paired with itself and those after it; the pair with itself
    # counts the item's baskets.
    firsts = baskets.select("items", F.posexplode("items").alias("at", "a"))
    pairs = firsts.select("a", F.explode(F.expr("slice(items, at + 1, size(items))")).alias("b"))
    counted = pairs.groupBy("a", "b").agg(F.count("*").alias("orders_together"))
    both_ways = F.when(F.col("a") == F.col("b"), F.array(F.struct("a", "b"))).otherwise(
        F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    )
    directed = counted.select(F.inline(both_ways).alias("item_id", "other_item_id"), "orders_together")
    menu = menu_items.select("item_id").distinct()
    known = directed.join(menu, "item_id", "left_semi").join(
        menu.withColumnRenamed("item_id", "other_item_id"), "other_item_id", "left_semi"
    )
    alone = F.max(F.when(F.col("item_id") == F.col("other_item_id"), F.col("orders_together")))
    return (
        known.withColumn("baskets", alone.over(Window.partitionBy("item_id")))
        .where("item_id != other_item_id")
        .select(
            "item_id", "other_item_id", "orders_together",
            (F.col("orders_together") * 100.0 / F.col("baskets")).alias("share_pct"),
        )
    )


ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH {SQL_CURRENT_ORDERS},
b AS (SELECT DISTINCT l.order_id, l.item_id FROM order_items l JOIN cur o ON l.order_id = o.order_id
  JOIN menu_items m ON l.item_id = m.item_id WHERE o.status = 'Completed'),
n AS (SELECT item_id, COUNT(*) AS baskets FROM b GROUP BY 1)
SELECT x.item_id, y.item_id AS other_item_id, COUNT(*) AS orders_together, COUNT(*) * 100.0 / ANY_VALUE(n.baskets) AS share_pct
FROM b x JOIN b y ON x.order_id = y.order_id AND x.item_id <> y.item_id JOIN n ON x.item_id = n.item_id
GROUP BY 1, 2
"""
