"""Best documents for each text of a query set, by the words they share.

Every document is folded into a sketch: each term's impact goes to the coordinate
its hash names, and a coordinate keeps the largest.  Looking a query's terms up in
the sketch therefore never gives less than the document's true score.  Documents are
rescored exactly in the order of these bounds, until no bound left can reach the
best scores found so far.
"""

from __future__ import annotations

import itertools
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

#: Letters, digits and everything beyond ASCII stay, A-Z as a-z; all else parts terms.
FOLD = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))

#: Coordinates of a sketch, documents sketched at once, and queries searched in one pass over the documents.
COORDINATES = 2048
BLOCK_DOCS = 512
QUERIES_PER_PASS = 500

NO_ID = 2**63 - 1


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


def coordinate(term: bytes) -> int:
    return zlib.crc32(term) % COORDINATES


def impact(times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Saturating weight of a term's occurrences, less in longer documents."""
    return (1_000_000_000 * times) // (1000 * times + 8 * length)


class Queries:
    """One pass's queries: their terms, and each term's place, weight and coordinate."""

    def __init__(self, texts: list[str | None]):
        self.counts = [Counter(terms(text)) for text in texts]
        self.place = {term: i for i, term in enumerate(sorted(set().union(*self.counts)))}
        self.places = [np.array([self.place[t] for t in c], dtype=np.int64) for c in self.counts]
        self.times = [np.array(list(c.values()), dtype=np.int64) for c in self.counts]
        self.coordinates = np.array([coordinate(t) for t in self.place], dtype=np.int64)


def corpus_statistics(texts: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and the documents holding each query term."""
    place = queries.place

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        documents, total, holding = 0, 0, np.zeros(len(place), dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                found = terms(text)
                documents += bool(found)
                total += len(found)
                holding[[place[t] for t in place.keys() & set(found)]] += 1
        held = np.flatnonzero(holding)
        yield pd.DataFrame({"place": np.append(held, [-1, -2]), "n": np.append(holding[held], [documents, total])})

    # As many rows as the queries have terms.
    sums = dict(texts.mapInPandas(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect())
    holding = np.array([sums.get(i, 0) for i in range(len(place))], dtype=np.int64)
    return sums.get(-1, 0), sums.get(-2, 0), holding


class Block:
    """Sketches and exact query-term impacts of a few documents."""

    def __init__(self, texts: pd.Series, place: dict[bytes, int], documents: int, total: int):
        shape = len(texts)
        self.sketch = np.zeros((shape, COORDINATES))
        self.exact = np.zeros((shape, len(place)), dtype=np.int64)
        for row, text in enumerate(texts):
            found = terms(text)
            if not found:
                continue
            length = 100 - 75 + (75 * len(found) * documents) // total
            counted = Counter(found)
            impacts = impact(np.fromiter(counted.values(), np.int64, len(counted)), length)
            np.maximum.at(self.sketch[row], [coordinate(t) for t in counted], impacts)
            asked = [(place[t], i) for t, i in zip(counted, impacts.tolist()) if t in place]
            if asked:
                at, values = zip(*asked)
                self.exact[row, list(at)] = values


def best_documents(
    docs: DataFrame, queries: DataFrame, k: int = 10, query_id: str = "item_id", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The ``k`` documents with the highest score for every query: query id, rank, document id and score.

    ``queries`` has ``query_id`` and ``text``; repeated rows count once, and queries
    that share an id are ranked together, each document by its best score.  Only
    scores above zero count, so a query without terms has no rows, nor has any if
    there are no documents.  Equal scores go by ascending document id, null ids last;
    documents that repeat an id count once.  Other columns are ignored.  Queries are searched
    in passes of bounded size, each over all documents.
    """
    texts = docs.selectExpr(f"cast(`{id_col}` as long) as id", f"`{text_col}` as text")
    asked = queries.select(F.col(f"`{query_id}`").alias("query"), "text").distinct().orderBy("query", "text").toLocalIterator()
    schema = f"query {queries.schema[query_id].dataType.simpleString()}, id long, score long"
    found = docs.sparkSession.createDataFrame([], schema)
    while part := list(itertools.islice(asked, QUERIES_PER_PASS)):
        found = found.unionByName(_search(texts, part, k, schema))
    # Each task has at most k documents a query; only these meet.
    once = found.groupBy("query", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("query").alias(query_id), "rank", F.col("id").alias(id_col), "score"
    )


def _search(texts: DataFrame, part: list[Row], k: int, schema: str) -> DataFrame:
    queries = Queries([row.text for row in part])
    documents, total, holding = corpus_statistics(texts, queries)
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
    # Whole numbers far below 2**53, so sums of doubles are exact.
    lookup = np.zeros((COORDINATES, len(part)))
    for number, (at, times) in enumerate(zip(queries.places, queries.times)):
        np.add.at(lookup[:, number], queries.coordinates[at], weights[at] * times)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = [np.empty(0, dtype=np.int64) for _ in part]
        ids = [np.empty(0, dtype=np.int64) for _ in part]
        for batch in batches:
            for start in range(0, len(batch), BLOCK_DOCS):
                few = batch.iloc[start : start + BLOCK_DOCS]
                own = few["id"].fillna(NO_ID).to_numpy(np.int64)
                block = Block(few["text"], queries.place, documents, total)
                bounds = block.sketch @ lookup
                for number, (at, times) in enumerate(zip(queries.places, queries.times)):
                    order = np.argsort(-bounds[:, number], kind="stable")
                    sorted_bounds = -bounds[order, number]
                    next_one, step = 0, k
                    while True:
                        least = scores[number][k - 1] if len(scores[number]) >= k else 1
                        # Equal bounds are rescored too: a tie may go to a smaller id.
                        last = np.searchsorted(sorted_bounds, -least, side="right")
                        rows = order[next_one : min(last, next_one + step)]
                        if not len(rows):
                            break
                        exact = block.exact[np.ix_(rows, at)] @ (weights[at] * times)
                        all_scores = np.concatenate([scores[number], exact])
                        all_ids = np.concatenate([ids[number], own[rows]])
                        best = np.lexsort((all_ids, -all_scores))
                        _, firsts = np.unique(all_ids[best], return_index=True)
                        best = best[np.sort(firsts)]
                        best = best[all_scores[best] > 0][:k]
                        scores[number], ids[number] = all_scores[best], all_ids[best]
                        next_one, step = next_one + len(rows), 2 * step
        for row, score, own in zip(part, scores, ids):
            known = pd.Series(own, dtype="Int64").mask(own == NO_ID)
            yield pd.DataFrame({"query": pd.Series([row["query"]] * len(own), dtype=object), "id": known, "score": score})

    return texts.mapInPandas(search, schema)
