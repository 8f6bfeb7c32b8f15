"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints are 64 bits wide.  Two within ``max_bits`` of each other agree on
at least one of ``max_bits`` + 1 blocks of bits, and on one of as many blocks of
the rest; that routes every distinct fingerprint to a few small shards.  Each
shard is a BK-tree, whose children hang at their Hamming distance from the
parent, so a search follows only edges within the radius.  Shards of common
bits are cut into trees of bounded size, each searched by the whole shard.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.llm.worker_memory import releases_memory
from forkline.operators.components import connected_components
from forkline.session import shared_dir

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SEED = 42
#: Most fingerprints in one tree.
TREE_SIZE = 4096


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of the lower-cased word shingles; zero without words."""
    words = WORD.findall((text or "").encode().lower())
    if not words:
        return 0
    if len(words) > shingle:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    else:
        shingles = [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes), bitorder="little").view("<u8")[0])


class BKTree:
    """Distinct fingerprints, children keyed by distance to their parent."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.children: dict[int, list[tuple[int, int]]] = {}
        waiting = [np.arange(len(values))]
        while waiting:
            root, rest = waiting[-1][0], waiting.pop()[1:]
            distance = np.bitwise_count(values[rest] ^ values[root])
            self.children[root] = []
            for edge in np.unique(distance).tolist():
                below = rest[distance == edge]
                self.children[root].append((edge, below[0]))
                waiting.append(below)

    def search(self, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """(tree position, positions of the queries within ``radius``)."""
        waiting = [(0, np.arange(len(queries)))]
        while waiting:
            node, alive = waiting.pop()
            distance = np.bitwise_count(queries[alive] ^ self.values[node]).astype(np.int16)
            near = alive[distance <= radius]
            if len(near):
                yield node, near
            for edge, child in self.children[node]:
                left = alive[np.abs(distance - edge) <= radius]
                if len(left):
                    waiting.append((child, left))


def forest(tree_values: np.ndarray, queries: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Few links that connect all fingerprints which the search links."""
    values = np.concatenate([tree_values, queries])
    group = np.arange(len(values))
    for node, near in BKTree(tree_values).search(queries, radius):
        linked = np.unique(np.append(group[near + len(tree_values)], group[node]))
        if len(linked) > 1:
            group[np.isin(group, linked)] = linked[0]
    signed = values.view(np.int64)
    moved = np.flatnonzero(signed != signed[group])
    return list(zip(signed[moved].tolist(), signed[group[moved]].tolist()))


def shard_masks(max_bits: int) -> list[int]:
    """Bit masks such that near fingerprints agree under at least one."""
    blocks = np.array_split(np.arange(64), max_bits + 1)
    masks = []
    for block in blocks:
        rest = np.setdiff1d(np.arange(64), block)
        for part in np.array_split(rest, max_bits + 1):
            masks.append(sum(1 << int(bit) for bit in [*block, *part]))
    return masks


def fingerprint_links(prints: DataFrame, max_bits: int, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``print`` within ``max_bits``."""
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in shard_masks(max_bits)]
    keys = F.array(*[
        F.struct(F.lit(number).alias("mask"), F.col("print").bitwiseAND(F.lit(mask)).alias("bits"))
        for number, mask in enumerate(signed)
    ])
    routed = prints.select("print", F.explode(keys).alias("shard")).select("shard.*", "print")
    sizes = routed.groupBy("mask", "bits").agg(F.count("*").alias("size")).where("size > 1")
    part = F.pmod(F.xxhash64("print"), F.ceil(F.col("size") / tree_size)).alias("part")
    trees = routed.join(sizes, ["mask", "bits"]).select("mask", "bits", part, "print")
    trees = trees.groupBy("mask", "bits", "part").agg(F.collect_list("print").alias("values"))
    searching = trees.select("mask", "bits", F.col("part").alias("other"), F.col("values").alias("queries"))
    pairs = trees.join(searching, ["mask", "bits"]).where("part <= other").select("values", "queries")

    @releases_memory
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links: set[tuple[int, int]] = set()
            for values, queries in zip(batch["values"], batch["queries"]):
                links.update(forest(np.asarray(values).view(np.uint64), np.asarray(queries).view(np.uint64), max_bits))
            yield pd.DataFrame(list(links), columns=["a", "b"], dtype="int64")

    return pairs.mapInPandas(search, "a long, b long").distinct()


def first_of_each_group(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One whole row of every group of near-duplicates.

    It is the row with the smallest id; rows without an id come last, and the hash
    of the text decides between rows with equal ids.  Ids need not be unique.
    """

    @releases_memory
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(text, shingle) for text in batch["text"]], dtype=np.uint64)
            yield batch[["_id", "_hash"]].assign(print=prints.view(np.int64))

    shared_dir(docs.sparkSession)
    text = F.col(f"`{text_col}`")
    keyed = docs.withColumns({
        "_id": F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(2**63 - 1)), "_hash": F.xxhash64(text),
    })
    prints = keyed.select("_id", "_hash", text.alias("text")).mapInPandas(read, "_id long, _hash long, print long")
    classes = prints.groupBy("print").agg(F.min(F.struct("_id", "_hash")).alias("first")).checkpoint()
    roots = connected_components(fingerprint_links(classes, max_bits))
    grouped = classes.join(roots, classes["print"] == roots["node"], "left")
    kept = grouped.groupBy(F.coalesce("root", "print")).agg(F.min("first").alias("first")).select("first.*")
    # Equal rows are merged before they are shuffled, so many of them do not meet in one task.
    return keyed.dropDuplicates(["_id", "_hash"]).join(kept, ["_id", "_hash"], "left_semi").select(docs.columns)


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents linked by fingerprints at most ``max_bits`` apart.

    One row per document: its id, fingerprint (16 hex digits) and component_id,
    the smallest id reachable over links, its own included.  Null and empty
    texts have fingerprint zero and are linked like any other.  Documents with
    a null id keep it and join groups, but never name one unless no member has
    an id.  Repeated rows are kept; other columns are ignored.
    """

    @releases_memory
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(text, shingle) for text in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "print": prints.view(np.int64)})

    shared_dir(docs.sparkSession)
    rows = docs.selectExpr(f"cast(`{id_col}` as long) as doc_id", f"`{text_col}` as text")
    prints = rows.mapInPandas(read, "doc_id long, print long").checkpoint()
    classes = prints.groupBy("print").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected_components(fingerprint_links(classes, max_bits))
    grouped = classes.join(roots, classes["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    )
    names = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(names, "root").select("print", "component_id")
    return prints.join(named, "print").select(
        F.col("doc_id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )
