"""Customer groups by what customers do, beside the segment stored for them."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.functions.labels import or_unknown
from forkline.functions.measures import floor_days_between
from forkline.operators.enrichment import DEFAULT_AS_OF, ts_literal
from forkline.plans.common import customers_once, orders_now

MEASURES = ("frequency", "value", "recency")


def ordering_behaviour(food_orders: DataFrame, customers: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Orders, mean order value and days since the last order of every customer
    with orders of any status, beside the stored segment."""
    orders = orders_now(food_orders, ["customer_id", "order_date", "total"]).where("customer_id is not null")
    figures = orders.groupBy("customer_id").agg(
        F.count("*").alias("order_count"), F.avg(F.coalesce("total", F.lit(0.0))).alias("avg_order_value"),
        floor_days_between(F.max("order_date"), ts_literal(as_of)).cast("long").alias("days_since_last_order"),
    )
    stored = customers_once(customers, ["customer_id", "segment"])
    return figures.join(stored, "customer_id", "left").withColumn("segment", or_unknown("segment"))


def standard_measures(behaviour: DataFrame) -> DataFrame:
    """``behaviour`` with its three measures, each with mean 0 and standard deviation 1.

    Orders and order value count by their logarithm, as a few customers order far more than most.
    A measure that is equal for all customers is 0.
    """
    raw = behaviour.withColumns({
        "frequency": F.log("order_count"), "value": F.log1p("avg_order_value"),
        "recency": F.col("days_since_last_order").cast("double"),
    })
    spread = raw.agg(*[f(m).alias(f"{f.__name__}_{m}") for m in MEASURES for f in (F.avg, F.stddev_pop)]).first()

    def scaled(m: str):
        mean, deviation = spread[f"avg_{m}"], spread[f"stddev_pop_{m}"]
        return (F.col(m) - F.lit(mean)) / F.lit(deviation) if deviation else F.lit(0.0)

    return raw.withColumns({m: scaled(m) for m in MEASURES})


def behaviour_segments(
    food_orders: DataFrame, customers: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, groups: int = 5, starts: int = 4
) -> DataFrame:
    """Customers in ``groups`` groups of like ordering, numbered from the most frequent.

    k-means from several random starts; the closest grouping is kept.  With fewer
    different customers than groups, there are fewer groups.
    """
    measured = standard_measures(ordering_behaviour(food_orders, customers, as_of)).checkpoint()
    # So few different customers are groups of their own.
    if measured.select(*MEASURES).distinct().limit(groups + 1).count() <= groups:
        grouped = measured.withColumn("prediction", F.xxhash64(*MEASURES))
    else:
        grouped = _closest_groups(measured, groups, starts)
    means = grouped.groupBy("prediction").agg(F.avg("order_count").alias("mean")).collect()
    order = [r.prediction for r in sorted(means, key=lambda r: (-r.mean, r.prediction))]
    number = F.array_position(F.lit(order).cast("array<long>"), F.col("prediction").cast("long")).cast("int")
    return grouped.select(
        "customer_id", "segment", number.alias("behaviour_group"), "order_count", "avg_order_value", "days_since_last_order"
    )


def _closest_groups(measured: DataFrame, groups: int, starts: int) -> DataFrame:
    points = VectorAssembler(inputCols=list(MEASURES), outputCol="features").transform(measured).persist()
    try:
        models = [KMeans(k=groups, seed=seed, maxIter=100, tol=1e-5).fit(points) for seed in range(1, starts + 1)]
        # An empty group would leave fewer groups than asked for.
        best = min(models, key=lambda m: (-sum(n > 0 for n in m.summary.clusterSizes), m.summary.trainingCost))
        return best.transform(points)
    finally:
        points.unpersist()
