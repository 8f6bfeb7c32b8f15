"""Sales as they were known at earlier times.

The order feed is a change log.  Stored with the span of time in which each
version was current, it answers what any report would have shown back then.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkline.functions.labels import month_label
from forkline.functions.measures import dec
from forkline.operators.enrichment import ts_literal
from forkline.plans.common import sql_sum

#: The first of each month from February 2023 to February 2024.
MONTH_STARTS = tuple(dt.datetime(2023 + m // 12, m % 12 + 1, 1) for m in range(1, 14))


def order_versions(food_orders: DataFrame) -> DataFrame:
    """Every order version once, with ``valid_from`` and ``valid_to``.

    A version is current after ``valid_from`` (when it was recorded) and until
    ``valid_to``, when the next was; the latest has no ``valid_to``.
    """
    rows = food_orders.dropDuplicates(["order_id", "updated_at"])
    following = F.lead("updated_at").over(Window.partitionBy("order_id").orderBy("updated_at"))
    return rows.withColumns({"valid_from": F.col("updated_at"), "valid_to": following})


def known_at(versions: DataFrame, moment: dt.datetime | str) -> DataFrame:
    """The versions that were current at ``moment``, from rows recorded strictly before it."""
    at = ts_literal(moment)
    current = (F.col("valid_from") < at) & (F.col("valid_to").isNull() | (F.col("valid_to") >= at))
    return versions.where(current).drop("valid_from", "valid_to")


def monthly_sales_as_of(versions: DataFrame, moments: Sequence[dt.datetime] = MONTH_STARTS) -> DataFrame:
    """Orders and revenue per order month as known at each of ``moments``.

    Each version is added at the first moment that knows it and taken away at
    the first that knows its successor.  Work therefore grows with the versions
    only, however many moments are asked for.
    """
    times = F.array(*[ts_literal(t) for t in sorted(set(moments))])

    def first_after(column: str):
        return F.try_element_at(F.filter(times, lambda t: t > F.col(column)), F.lit(1))

    done = (F.col("status") == "Completed").cast("bigint")
    sold = F.when(F.col("status") == "Completed", dec(F.coalesce("total", F.lit(0.0)))).otherwise(F.lit(0).cast("decimal(28,12)"))
    figures = [F.lit(1).cast("bigint").alias("orders"), F.coalesce(done, F.lit(0)).alias("completed"), sold.alias("revenue")]
    month = month_label("order_date").alias("order_month")
    rows = versions.select(month, first_after("valid_from").alias("added"), first_after("valid_to").alias("removed"), *figures)
    signed = rows.select("order_month", F.inline(F.array(
        F.struct(F.col("added").alias("known_at"), "orders", "completed", "revenue"),
        F.struct(F.col("removed").alias("known_at"), *[(-F.col(c)).alias(c) for c in ("orders", "completed", "revenue")]),
    )))
    totals = [F.sum(c).alias(c) for c in ("orders", "completed", "revenue")]
    changes = signed.where("known_at is not null").groupBy("order_month", "known_at").agg(*totals)
    # One row per month and moment from here on.
    grid = changes.select("order_month").distinct().select("order_month", F.explode(times).alias("known_at"))
    so_far = Window.partitionBy("order_month").orderBy("known_at")
    sums = grid.join(changes, ["order_month", "known_at"], "left").select(
        "known_at", "order_month", *[F.sum(c).over(so_far).alias(c) for c in ("orders", "completed", "revenue")]
    )
    return sums.where("orders > 0").select(
        "known_at", "order_month", F.col("orders").alias("order_count"), F.col("completed").alias("completed_orders"),
        F.col("revenue").cast("double").alias("revenue"),
    )


ORDERS_AS_OF_SQL = f"""
WITH k AS (SELECT UNNEST(generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2024-02-01', INTERVAL 1 MONTH)) AS known_at),
v AS (SELECT k.known_at, f.* FROM k JOIN food_orders f ON f.updated_at < k.known_at
  QUALIFY row_number() OVER (PARTITION BY k.known_at, f.order_id ORDER BY f.updated_at DESC) = 1)
SELECT known_at, strftime(order_date, '%Y-%m') AS order_month, COUNT(*) AS order_count,
  COUNT(*) FILTER (WHERE status = 'Completed') AS completed_orders,
  COALESCE({sql_sum("CASE WHEN status = 'Completed' THEN COALESCE(total, 0.0) END")}, 0) AS revenue
FROM v GROUP BY 1, 2
"""
