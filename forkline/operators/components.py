"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.session import shared_dir


def _min_neighbour(edges: DataFrame) -> DataFrame:
    """``edges`` (u, v) with the smallest neighbour of u, u included.

    The minimum is pre-aggregated and joined back, so that a node with very
    many neighbours is split over tasks.
    """
    least = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
    return edges.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of an edge; root is the component's smallest node.

    ``edges`` has two columns a and b of one type that can be ordered.  Large-star
    and small-star steps alternate: neighbours are linked to the smallest node in
    sight until only stars remain, which takes few steps even for long chains.
    Each step is checkpointed in the shared folder.
    """
    shared_dir(edges.sparkSession)
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v")
    links = links.distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        links = _min_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        found = _min_neighbour(links)
        links = (
            found.select(F.col("v").alias("u"), F.col("low").alias("v"))
            .unionByName(found.select("u", F.col("low").alias("v")))
            .where("u != v").distinct().checkpoint()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
