"""Ranking and assignment across customers, restaurants and drivers.

* Affinity top-k: every customer's k best restaurants by a score built from
  the restaurant's rating, a shared area and a shared subscription.  The
  score depends on the customer only through their (area, subscriber)
  profile, so the ranking is computed once per profile, from a candidate set
  whose size depends on k and not on the number of restaurants, and then
  joined to the customers.  No customer-restaurant pairs are formed.
* Weighted assignment: each order draws one driver with probability
  proportional to the driver's weekly deliveries.  Drivers are laid out on
  an integer line by cumulative weight; a seeded hash of the order id picks
  a point; bins of fixed width turn the interval lookup into an equi-join.
  The same seed gives the same draw whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Affinity score factors: rating scale, same-area and both-subscriber boosts.
RATING_SCALE = 5.0
RATING_WEIGHT = 2.0
SAME_AREA_BOOST = 3.0
SUBSCRIBER_BOOST = 1.5


def _same_area(a: Column, b: Column) -> Column:
    return F.coalesce(a.isNotNull() & b.isNotNull() & (a == b), F.lit(False))


def affinity_score(rating: Column, same_area: Column, both_members: Column) -> Column:
    """rating / 5 x 2, x 3 in the same area, x 1.5 when both subscribe."""
    s = rating / RATING_SCALE * RATING_WEIGHT
    s = F.when(same_area, s * SAME_AREA_BOOST).otherwise(s)
    return F.when(both_members, s * SUBSCRIBER_BOOST).otherwise(s)


def restaurant_affinity_topk(customers: DataFrame, restaurants: DataFrame, k: int = 5) -> DataFrame:
    """customer_id, rank (1..k), restaurant_id, score: each distinct
    customer's k best-scored restaurants with a rating, ties by id."""
    r = restaurants.where(F.col("rating").isNotNull()).select(
        "restaurant_id",
        F.col("area").alias("r_area"),
        F.coalesce(F.col("is_dashpass"), F.lit(False)).alias("r_member"),
        "rating",
    )
    by_rating = [F.desc("rating"), F.asc("restaurant_id")]
    # Best k per (area, subscription): every restaurant that can enter any
    # profile's top k is among them.
    per_area = r.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("r_area", "r_member").orderBy(*by_rating))
    ).where(F.col("_rn") <= k).drop("_rn")
    # Best 2k per subscription class across areas: once one area's (at most
    # k) rows are skipped, at least k remain for the other-area candidates.
    other = per_area.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("r_member").orderBy(*by_rating))
    ).where(F.col("_rn") <= 2 * k).drop("_rn")
    other_list = other.select(
        F.collect_list(F.struct("restaurant_id", "r_area", "r_member", "rating")).alias("c")
    ).scalar()

    profiles = customers.select(
        F.col("area").alias("p_area"), F.coalesce(F.col("has_dashpass"), F.lit(False)).alias("p_member")
    ).distinct()

    same = profiles.join(per_area, profiles.p_area == per_area.r_area).select(
        "p_area", "p_member", "restaurant_id", "rating", F.lit(True).alias("same"), "r_member"
    )
    elsewhere = profiles.select("p_area", "p_member", F.explode(other_list).alias("c")).where(
        ~_same_area(F.col("c.r_area"), F.col("p_area"))
    ).select(
        "p_area",
        "p_member",
        F.col("c.restaurant_id").alias("restaurant_id"),
        F.col("c.rating").alias("rating"),
        F.lit(False).alias("same"),
        F.col("c.r_member").alias("r_member"),
    )
    cands = same.unionByName(elsewhere).withColumn(
        "score", affinity_score(F.col("rating"), F.col("same"), F.col("p_member") & F.col("r_member"))
    )
    ranked = cands.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("p_area", "p_member").orderBy(F.desc("score"), F.asc("restaurant_id"))
        ),
    ).where(F.col("rank") <= k)

    cust = customers.select(
        "customer_id", "area", F.coalesce(F.col("has_dashpass"), F.lit(False)).alias("member")
    ).distinct()
    joined = cust.join(
        ranked, cust.area.eqNullSafe(ranked.p_area) & (cust.member == ranked.p_member)
    )
    return joined.select("customer_id", F.col("rank").cast("int").alias("rank"), "restaurant_id", "score")


def driver_intervals(drivers: DataFrame, weight: str = "avg_deliveries_per_week", buckets: int = 64) -> DataFrame:
    """Drivers with positive weight laid end to end on an integer line:
    driver_id, start, end (end exclusive), in a fixed order.

    Running sums are taken within hash buckets of driver ids and shifted by
    the bucket offsets, so no window ever holds all drivers in one task.
    """
    d = drivers.where(F.col(weight) > 0).select(
        "driver_id",
        F.col(weight).cast("bigint").alias("w"),
        F.pmod(F.xxhash64("driver_id"), F.lit(buckets)).alias("bucket"),
    )
    totals = d.groupBy("bucket").agg(F.sum("w").alias("bucket_w"))
    offsets = totals.select(
        "bucket",
        (F.sum("bucket_w").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)) - F.col("bucket_w"))
        .alias("offset"),
    )
    within = d.withColumn(
        "before",
        F.sum("w").over(
            Window.partitionBy("bucket").orderBy("driver_id").rowsBetween(Window.unboundedPreceding, 0)
        )
        - F.col("w"),
    )
    placed = within.join(offsets, "bucket")
    start = F.col("offset") + F.col("before")
    return placed.select("driver_id", start.alias("start"), (start + F.col("w")).alias("end"))


def weighted_assignment(
    items: DataFrame,
    key: str,
    drivers: DataFrame,
    seed: int = 0,
    weight: str = "avg_deliveries_per_week",
) -> DataFrame:
    """(key, driver_id): for each row of ``items`` one driver drawn with
    replacement, with probability weight / total weight."""
    lines = driver_intervals(drivers, weight)
    stats = lines.select(F.struct(F.max("end").alias("total"), F.count(F.lit(1)).alias("n")).alias("s")).scalar()
    total, n = stats.getField("total"), stats.getField("n")
    width = F.greatest(F.lit(1), F.ceil(total / F.greatest(n, F.lit(1)))).cast("bigint")

    bins = lines.select(
        "driver_id",
        "start",
        "end",
        F.explode(F.sequence(F.floor(F.col("start") / width), F.floor((F.col("end") - 1) / width))).alias("bin"),
    )
    draws = items.select(key).withColumn("point", F.pmod(F.xxhash64(F.lit(seed), F.col(key)), total))
    draws = draws.withColumn("bin", F.floor(F.col("point") / width))
    hit = draws.join(bins, "bin").where((F.col("start") <= F.col("point")) & (F.col("point") < F.col("end")))
    return hit.select(key, "driver_id")
