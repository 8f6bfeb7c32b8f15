"""Approximate nearest neighbours by cross-polytope hashing.

A few rounds of random sign flips and a fast Hadamard transform rotate every
vector; its hash is the signed axis it then lies closest to.  Each table has its
own rotation.  A query probes the axes it lies closest to in every table and is
compared exactly, in double precision, with all vectors hashed there.  Common
axes are cut into blocks of bounded size that are compared apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkline.session import shared_dir

#: Most indexed vectors and most queries compared in one block.
BLOCK, QUERY_BLOCK = 16_384, 2_048


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of every row, scaled to keep lengths."""
    n, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(n, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return rows / np.sqrt(width)


class CrossPolytope:
    """``tables`` random rotations; a hash is axis * 2, plus 1 if negative."""

    def __init__(self, dimensions: int, tables: int, seed: int = 17):
        self.width = 1 << (dimensions - 1).bit_length()
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], size=(tables, 3, self.width))

    def buckets(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """The ``probes`` closest buckets of every vector, by table."""
        padded = np.pad(vectors, ((0, 0), (0, self.width - vectors.shape[1])))
        found = []
        for table, flips in enumerate(self.signs):
            rotated = padded
            for flip in flips:
                rotated = hadamard(rotated * flip)
            closeness = np.stack([rotated, -rotated], axis=2).reshape(len(rotated), -1)
            closest = np.argsort(-closeness, axis=1, kind="stable")[:, :probes]
            found.append(closest + table * 2 * self.width)
        return np.concatenate(found, axis=1)


def _matrix(vectors: pd.Series, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), dtype=kind).reshape(len(vectors), -1).astype(np.float64)


def _best(found_ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((found_ids, -scores))[:k]


def _comparer(kind: str, k: int):
    """Exact comparison of one block of queries with one of indexed vectors."""

    def compare(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(index) and len(queries):
            ids, vectors = index["vec_id"].to_numpy(), _matrix(index["vector"], kind)
            asked = _matrix(queries["vector"], kind)
            for first in range(0, len(queries), 128):
                rough = asked[first : first + 128] @ vectors.T
                for number, row in enumerate(rough, first):
                    query = queries["vec_id"].iat[number]
                    row[ids == query] = -np.inf
                    kth = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                    # Rough products may differ in the last digits: keep near ties.
                    near = np.flatnonzero((row > -np.inf) & (row >= kth - 1e-9 * max(1.0, abs(row.max()))))
                    scores = (vectors[near] * asked[number]).sum(axis=1)
                    best = _best(ids[near], scores, k)
                    out.append((np.full(len(best), query), ids[near][best], scores[best]))
        columns = [np.concatenate(x) for x in zip(*out)] if out else [[], [], []]
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns))).astype(
            {"query_id": "int64", "vec_id": "int64", "score": "float64"}
        )

    return compare


def _route(rows: DataFrame, kind: str, buckets, own: dict[int, int], other: dict[int, int], queries: bool) -> DataFrame:
    """Copies of the vectors for every block that compares them.

    A bucket's vectors are dealt over ``own`` blocks, each met by all ``other``
    blocks of the opposite side.
    """

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            ids, places, blocks = batch["vec_id"].to_numpy(), [], []
            spread = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
            for row, found in enumerate(buckets(_matrix(batch["vector"], kind), queries)):
                for bucket in found.tolist():
                    mine = int(spread[row]) % own.get(bucket, 1)
                    for met in range(other.get(bucket, 0)):
                        places.append(row)
                        blocks.append(f"{bucket}/{met}/{mine}" if queries else f"{bucket}/{mine}/{met}")
            yield pd.DataFrame({"block": blocks, "vec_id": ids[places], "vector": batch["vector"].to_numpy()[places]})

    return rows.mapInPandas(route, "block string, vec_id long, vector binary")


def _compare_blocks(index: DataFrame, queries: DataFrame, kind: str, k: int, buckets) -> DataFrame:
    """The k nearest of every query among the vectors that share a bucket."""

    def count(rows: DataFrame, asked: bool, block: int) -> dict[int, int]:
        def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    found, n = np.unique(buckets(_matrix(batch["vector"], kind), asked), return_counts=True)
                    yield pd.DataFrame({"bucket": found, "n": n})

        # One row per bucket: tables x signed axes.
        counts = rows.mapInPandas(sizes, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
        return {bucket: -(-n // block) for bucket, n in counts}

    index_blocks, query_blocks = count(index, False, BLOCK), count(queries, True, QUERY_BLOCK)
    left = _route(index, kind, buckets, index_blocks, query_blocks, False).groupBy("block")
    right = _route(queries, kind, buckets, query_blocks, index_blocks, True).groupBy("block")
    return left.cogroup(right).applyInPandas(_comparer(kind, k), "query_id long, vec_id long, score double")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: str,
    k: int = 20,
    tables: int = 10,
    probes: int = 16,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest vectors found for every row where ``is_query`` holds.

    Nearest means the largest inner product; the hashing expects vectors of
    about equal length.  Returns query_id, rank (from 1; ties: smaller id),
    vec_id and score.  Vectors that are null, zero, of another dimension than most or
    hold null or non-finite numbers take no part, nor do null ids.  An id never
    finds itself, and a repeated id is found once.  A query that its probes leave
    short of ``k`` is compared with every vector.
    """
    shared_dir(vectors.sparkSession)
    value = F.col(f"`{vector_col}`")
    kind = "<f4" if vectors.schema[vector_col].dataType.elementType.typeName() == "float" else "<f8"
    rows = vectors.select(
        F.col(f"`{id_col}`").cast("long").alias("vec_id"), value.alias("embedding"), F.expr(is_query).alias("asks")
    ).where(
        "vec_id is not null and embedding is not null and exists(embedding, x -> x <> 0) and "
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    dimensions = rows.agg(F.mode(F.size("embedding"), True)).first()[0]
    if dimensions is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = [(np.asarray(x, dtype=kind) + 0).tobytes() for x in batch["embedding"]]
            yield pd.DataFrame({"vec_id": batch["vec_id"], "vector": packed, "asks": batch["asks"]})

    rows = rows.where(F.size("embedding") == dimensions)
    rows = rows.mapInPandas(pack, "vec_id long, vector binary, asks boolean").checkpoint()
    queries = rows.where("asks").select("vec_id", "vector")
    # Of equal vectors only the k + 1 smallest ids can be among the nearest.
    equal = Window.partitionBy("vector").orderBy("vec_id")
    index = rows.select("vec_id", "vector").withColumn("place", F.dense_rank().over(equal))
    index = index.where(F.col("place") <= k + 1).drop("place").distinct().checkpoint()

    hashing = CrossPolytope(dimensions, tables)
    found = _compare_blocks(index, queries, kind, k, lambda x, asked: hashing.buckets(x, probes if asked else 1))
    ranked = _ranked(found, k).checkpoint()
    wanted = min(k, index.select("vec_id").distinct().count() - 1)
    enough = ranked.groupBy("query_id").count().where(F.col("count") >= wanted)
    short = queries.join(enough, F.col("vec_id") == F.col("query_id"), "left_anti").checkpoint()
    if short.take(1):
        everything = _compare_blocks(index, short, kind, k, lambda x, asked: np.zeros((len(x), 1), dtype=np.int64))
        ranked = ranked.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(
            _ranked(everything, k)
        )
    return ranked.select("query_id", "rank", "vec_id", "score")
