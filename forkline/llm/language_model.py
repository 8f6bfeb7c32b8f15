"""Score documents with a language model learned from the corpus.

The model predicts a text bit by bit.  For every bit, several predictors look up
how often it was set after their own hashed context: the last few bytes, or all of
the word so far.  A logistic mixer combines them with weights that a gate picks
by how many predictors know their context, and a last table corrects what the
mixer systematically gets wrong.  Contexts reach back to the start of the word with
the punctuation before it, so equal words cost the work once per batch.

Beside it stands a word model with additive smoothing.  Frequent words are
sent to every task: a word is frequent if it makes up one of ``HEAD`` parts of the
corpus, so there are at most that many.  All others are joined.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.session import shared_dir

BYTES = np.arange(256, dtype=np.uint8)
SPACE = np.isin(BYTES, list(b" \t\n\v\f\r"))
#: A unit is punctuation (class 0) and the word after it (class 1), in stretches of
#: at most 16 and 24 bytes; the end of a text is class 2.
UNIT_CLASS = np.array([bytes([b]).isalnum() or b >= 128 for b in range(256)], dtype=np.uint8)
UNIT_CLASS[255] = 2
STRETCH = np.array([16, 24, 1])
#: Texts are cut into units and words in slabs of about this many bytes.
SLAB = 1 << 22
#: Bytes of context by predictor; the last sees the whole unit so far.
ORDERS = (1, 2, 3, 5, None)
HEAD = 1 << 21
#: Slots of a predictor are counted in pieces of this size.
PIECE = 1 << 16
#: Units predicted at once.
BLOCK = 1 << 14
#: Units that a task takes from its partition at once.
GATHERED = 1 << 16
#: Newton steps in which the mixer's weights are learned.
STEPS = 2
MIX = np.uint64(0x9E3779B97F4A7C15)
BASE = 0x5851F42D4C957F2D
END = b"\xff"  # never part of UTF-8


def unit_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the units of texts that begin with a line break and end with END.

    Each unit ends with the first byte of the next.  So every byte, and the end of
    the text, is predicted once, from what its unit holds before it.
    """
    kind = UNIT_CLASS[data]
    runs = np.concatenate([[0], np.flatnonzero(kind[1:] != kind[:-1]) + 1])
    stretch, size = STRETCH[kind[runs]], np.diff(runs, append=len(data))
    starts = [runs[kind[runs] != 1]]
    long = np.flatnonzero(size > stretch)
    while len(long):  # once for every further stretch of the longest run
        runs[long] += stretch[long]
        size[long] -= stretch[long]
        starts.append(runs[long])
        long = long[size[long] > stretch[long]]
    starts = np.sort(np.concatenate(starts))
    inside = np.flatnonzero(data[starts] != END[0])
    return starts[inside], starts[inside + 1] + 1


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of texts that begin with a line break and end with END."""
    gap = SPACE[data] | (data == END[0])
    edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    return edges[::2], edges[1::2]


def number_parts(texts: Iterator[str], spans: Callable, lower: bool = False) -> tuple[list[bytes], list[np.ndarray]]:
    """Distinct parts of the texts, and each text as numbers of such parts.

    Parts are told apart by a 64-bit polynomial hash.
    """
    keys, parts, codes, borders = [np.zeros(0, np.uint64)], [], [], []
    for slab in _slabs(texts, lower):
        whole = b"".join(slab)
        data = np.frombuffer(whole, dtype=np.uint8)
        starts, ends = spans(data)
        own, distinct, first = _alike(data, starts, ends)
        codes.append(own + sum(map(len, keys)))
        keys.append(distinct)
        parts.append((whole, starts[first], ends[first]))
        borders.append(np.searchsorted(starts, np.cumsum([len(text) for text in slab])[:-1]))
    merged, distinct = pd.factorize(np.concatenate(keys))
    found: list[bytes] = []
    at = 0
    for whole, starts, ends in parts:
        # Numbers are given in order of appearance, so new ones exceed all before.
        own = merged[at : at + len(starts)]
        new = own > np.maximum.accumulate(np.concatenate([[len(found) - 1], own[:-1]]))
        found += [whole[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist())]
        at += len(starts)
    return found, [text for own, cuts in zip(codes, borders) for text in np.split(merged[own], cuts)]


def _slabs(texts: Iterator[str], lower: bool) -> Iterator[list[bytes]]:
    slab, size = [], 0
    for text in texts:
        data = b"\n" + text.encode() + END
        slab.append(data.lower() if lower else data)
        size += len(data)
        if size >= SLAB:
            yield slab
            slab, size = [], 0
    if slab:
        yield slab


def _alike(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for every span, equal for equal bytes, with the hash and first span of each number."""
    values = np.random.default_rng(0).integers(0, 2**64, 256, dtype=np.uint64)
    power = np.cumprod(np.full(len(data), BASE, dtype=np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * power)])
    # Bring every span to the power of a text's first byte.
    inverse = np.cumprod(np.full(len(data), pow(BASE, -1, 1 << 64), dtype=np.uint64))
    codes, distinct = pd.factorize((sums[ends] - sums[starts]) * inverse[starts])
    first = np.empty(len(distinct), dtype=np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    return codes, distinct, first


def walk(found: list[bytes], often: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Every byte of the units, once for all units that start alike.

    Yields eight pairs of bits and their slots by predictor, how often they occur (the
    sum of ``often`` over the units), and the numbers of the units with their byte's place.
    """
    alike = np.array(sorted(range(len(found)), key=found.__getitem__), dtype=np.int64)
    for first in range(0, len(alike), BLOCK):
        part = alike[first : first + BLOCK]
        for byte, weight, unit, place in _walk_block([found[n] for n in part], often[part], bits):
            yield byte, weight, part[unit], place


def _walk_block(found: list[bytes], often: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, ...]]:
    sizes = np.array([len(unit) for unit in found])
    order = np.argsort(-sizes, kind="stable")
    starts = (np.cumsum(sizes) - sizes)[order]
    data = np.frombuffer(b"".join(found), dtype=np.uint8)
    recent = data[starts].astype(np.uint64)
    whole = (recent + np.uint64(1)) * MIX
    for place in range(1, int(sizes.max(initial=0))):
        live = int(np.searchsorted(-sizes[order], -place, side="left"))
        value = data[starts[:live] + place].astype(np.uint64)
        recent, before = (recent[:live] << np.uint64(8)) | value, whole[:live]
        whole = ((before ^ (before >> np.uint64(29))) + value + np.uint64(1)) * MIX
        same, distinct = pd.factorize(whole)
        first = np.empty(len(distinct), dtype=np.int64)
        first[same[::-1]] = np.arange(live)[::-1]
        weight = np.bincount(same, weights=often[order[:live]])
        last, value = recent[first] >> np.uint64(8), value[first]
        contexts = [
            before[first] if size is None else ((last & np.uint64((1 << 8 * size) - 1)) + np.uint64(size << 56)) * MIX
            for size in ORDERS
        ]
        yield _bits(value, contexts, bits), weight, order[:live], same


def _bits(value: np.ndarray, contexts: list[np.ndarray], bits: int) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    node = np.ones(len(value), dtype=np.uint64)
    for shift in range(7, -1, -1):
        bit = (value >> np.uint64(shift)) & np.uint64(1)
        inner = node * np.uint64(0xD6E8FEB86659FD93)
        yield bit.view(np.int64), [(((context ^ inner) * MIX) >> np.uint64(64 - bits)).view(np.int64) for context in contexts]
        node = (node << np.uint64(1)) | bit


def mix(weights: np.ndarray, inputs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """How many predictors know their context, and what these weights make of all of them."""
    gate = np.zeros(len(inputs[0]), dtype=np.int64)
    for x in inputs:
        gate += x != 0
    mixed = sum(weight.take(gate) * x for weight, x in zip(np.ascontiguousarray(weights.T), inputs))
    return gate, np.minimum(np.maximum(mixed, -12), 12)


def log_odds(counts: np.ndarray) -> np.ndarray:
    """What a slot says about its next bit, by counts of both values in the last dimension."""
    return np.log((counts[..., 1] + np.float32(0.3)) / (counts[..., 0] + np.float32(0.3)))


def set_aside(counts: np.ndarray) -> np.ndarray:
    """By predictor, slot and bit: what the slot says about a bit that is taken out of its counts."""
    found = np.empty_like(counts)
    for bit in (0, 1):
        others = counts.copy()
        others[..., bit] = np.maximum(others[..., bit] - 1, 0)
        found[..., bit] = log_odds(others)
    return found.reshape(len(counts), -1)


@dataclass
class ContextMixer:
    """Counts by (predictor, slot, bit), and what was tuned on them."""

    counts: np.ndarray
    bits: int

    def __post_init__(self):
        gates = len(ORDERS) + 1
        self.weights = np.full((gates, len(ORDERS)), 0.3)
        self.refined = np.tile(np.linspace(-12, 12, 49), (gates, 1))
        self.inputs = log_odds(self.counts)

    def tune(self, units: DataFrame) -> None:
        """Learn weights, then corrections, from all training units (unit, n)."""
        shared = units.sparkSession.sparkContext.broadcast(set_aside(self.counts))
        bits = self.bits

        def summed(measure: Callable) -> np.ndarray:
            weights = self.weights.astype(np.float32)

            def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                sums = [measure(*known) for part in _gathered(batches) for known in predict_again(shared.value, bits, weights, *part)]
                yield pd.DataFrame({"sums": [np.ravel(sum(sums))] if sums else []})

            rows = units.mapInPandas(add, "sums array<double>").collect()
            return np.sum([row.sums for row in rows], axis=0) if rows else np.zeros(1)

        gates = len(self.weights)
        for _ in range(STEPS):
            sums = np.broadcast_to(summed(slopes), gates * len(ORDERS) * (len(ORDERS) + 1)).reshape(gates, len(ORDERS), -1)
            self.weights += np.linalg.solve(sums[..., 1:] + np.eye(len(ORDERS)) * 10.0, sums[..., :1])[..., 0]
        hits = np.broadcast_to(summed(outcomes), 2 * gates * 49).reshape(2, gates, 49)
        prior = 1 / (1 + np.exp(-self.refined))
        self.refined = np.log((hits[1] + 20 * prior) / (hits[0] + 20 * (1 - prior)))
        shared.destroy()

    def log10(self, found: list[bytes]) -> np.ndarray:
        """log10 probability of every unit, given its first byte."""
        total = np.zeros(len(found))
        self.weights, self.refined = self.weights.astype(np.float32), self.refined.astype(np.float32)
        for byte, _, unit, place in walk(found, total, self.bits):
            cost = 0.0
            for bit, slots in byte:
                gate, mixed = mix(self.weights, [row.take(slot) for row, slot in zip(self.inputs, slots)])
                final = (mixed + self.refined.take(gate * 49 + np.rint(2 * mixed).astype(np.int64) + 24)) * np.float32(0.5)
                cost += np.log1p(np.exp((1 - 2 * bit).astype(np.float32) * final))
            total[unit] -= cost[place]
        return total / np.log(10)


def predict_again(
    aside: np.ndarray, bits: int, weights: np.ndarray, found: list[bytes], often: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Predict every bit of some training units, each taken out of its own counts before.

    Yields bits, how often they occur, and their inputs, gates and mixed predictions.
    """
    for byte, weight, _, _ in walk(found, often, bits):
        for bit, slots in byte:
            inputs = [row.take(2 * slot + bit) for row, slot in zip(aside, slots)]
            yield bit, weight, inputs, *mix(weights, inputs)


def slopes(bit: np.ndarray, weight: np.ndarray, inputs: list[np.ndarray], gate: np.ndarray, mixed: np.ndarray) -> np.ndarray:
    """By gate: how the likelihood rises with every weight, and beside it how that bends."""
    chance = 1 / (1 + np.exp(-mixed.astype(np.float64)))
    rise, bend = weight * (bit - chance), weight * np.maximum(chance * (1 - chance), 1e-4)
    sums = np.zeros((len(ORDERS) + 1, len(ORDERS), len(ORDERS) + 1))
    for g in np.flatnonzero(np.bincount(gate)):
        own = np.flatnonzero(gate == g)
        x = np.array([row.take(own) for row in inputs], dtype=np.float64)
        sums[g] = x @ np.vstack([rise.take(own), x * bend.take(own)]).T
    return sums


def outcomes(bit: np.ndarray, weight: np.ndarray, inputs: list[np.ndarray], gate: np.ndarray, mixed: np.ndarray) -> np.ndarray:
    """How often either bit came, by gate and mixed prediction."""
    gates = len(ORDERS) + 1
    return np.bincount((bit * gates + gate) * 49 + np.rint(2 * mixed).astype(int) + 24, weight, 2 * gates * 49)


def corpus_units(training: DataFrame) -> DataFrame:
    """(unit, n): every distinct unit of the texts and how often it occurs, sorted within partitions."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found, documents = number_parts(batch["text"], unit_spans)
                yield pd.DataFrame({"unit": found, "n": np.bincount(np.concatenate(documents), minlength=len(found))})

    # As many partitions as set: small ones joined together would leave cores idle.
    parts = int(training.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    units = training.select("text").mapInPandas(cut, "unit binary, n long").repartition(parts, "unit")
    return units.groupBy("unit").agg(F.sum("n").alias("n")).sortWithinPartitions("unit")


def _gathered(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Units and how often they occur, at least ``GATHERED`` at once but for the last."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= GATHERED:
            yield _joined(held)
            held, size = [], 0
    if size:
        yield _joined(held)


def _joined(held: list[pd.DataFrame]) -> tuple[list[bytes], np.ndarray]:
    whole = pd.concat(held)
    return whole["unit"].tolist(), whole["n"].to_numpy(np.float64)


def count_contexts(units: DataFrame, bits: int) -> np.ndarray:
    """Bit counts by (predictor, slot) over all training units (unit, n).

    Tasks send compressed pieces of their tables, which are summed in a stream.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((len(ORDERS), 2 << bits), dtype=np.float32)
        for found, often in _gathered(batches):
            for byte, weight, _, _ in walk(found, often, bits):
                for bit, slots in byte:
                    for row, own in zip(counts, slots):
                        np.add.at(row, 2 * own + bit, weight.astype(np.float32))
        pieces = counts.reshape(-1, min(PIECE, 2 << bits))
        used = [n for n, piece in enumerate(pieces) if piece.any()]
        yield pd.DataFrame({"piece": used, "counts": [zlib.compress(pieces[n].tobytes(), 1) for n in used]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(batch["piece"], batch["counts"]):
                values = np.frombuffer(zlib.decompress(counts), dtype=np.float32)
                sums[piece] = sums[piece] + values if piece in sums else values
        yield pd.DataFrame({"piece": list(sums), "counts": [x.tobytes() for x in sums.values()]})

    schema = "piece int, counts binary"
    table = np.zeros((len(ORDERS), 2 << bits), dtype=np.float32).reshape(-1, min(PIECE, 2 << bits))
    for row in units.mapInPandas(count, schema).repartition("piece").mapInPandas(add, schema).collect():
        table[row.piece] = np.frombuffer(row.counts, dtype=np.float32)
    return table.reshape(len(ORDERS), -1, 2)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    bits: int = 20,
) -> DataFrame:
    """log10 probability of every text, learned from those not ``held_out``.

    Returns the id, held_out, n_tokens (words and one end), n_known (tokens seen
    in training), train_tokens, base_score (word model) and score (context
    mixing, whole text and its end).  Counts, the mixer's weights and its corrections
    are learned from all training texts.  ``bits`` is the size of a predictor's table.  Null texts count as empty; a null ``held_out`` as
    false; repeated rows each count and each get a row.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(
        F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    training = rows.where("not held_out")
    # Only A to Z are lowered; in plain ASCII there is nothing else, and lower() is faster.
    lowered = F.when(F.octet_length("text") == F.char_length("text"), F.lower("text")).otherwise(
        F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    )
    words = training.select(F.explode(F.split(lowered, r"[\x20\x09-\x0D]+")).alias("word")).where("word <> ''")
    counts = words.groupBy(F.xxhash64("word").alias("word")).agg(F.count("*").alias("n")).checkpoint()
    ends = training.count()
    distinct, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    total, distinct = total + ends, distinct + (ends > 0)
    scale = total + 0.1 * (distinct + 1)
    frequent = max(1, total / HEAD)
    head = counts.where(F.col("n") >= frequent).orderBy("word").toPandas()  # at most HEAD rows
    head_words, head_counts = head["word"].to_numpy(np.int64), head["n"].to_numpy(np.int64)

    units = corpus_units(training).checkpoint()
    mixer = ContextMixer(count_contexts(units, bits), bits)
    mixer.tune(units)
    del mixer.counts
    shared = docs.sparkSession.sparkContext.broadcast((mixer, head_words, head_counts))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, own_words, own_counts = shared.value
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            if len(batch):
                found, documents = number_parts(batch["text"], unit_spans)
                chances = model.log10(found)
                known, texts = number_parts(batch["text"], word_spans, lower=True)
                hashes = np.array([xxhash.xxh64_intdigest(w, 42) for w in known], dtype=np.uint64).view(np.int64)
                at = np.searchsorted(own_words, hashes)
                at[at == len(own_words)] = 0
                is_head = own_words[at] == hashes if len(own_words) else np.zeros(len(hashes), dtype=bool)
                value = np.where(is_head, np.log10((own_counts[at] + 0.1) / scale) if len(own_words) else 0.0, 0.0)
                yield pd.DataFrame({
                    "row": np.arange(number, number + len(batch)),
                    "doc_id": batch["doc_id"].astype("Int64"), "held_out": batch["held_out"],
                    "n_tokens": [len(t) + 1 for t in texts],
                    "n_head": [int(is_head[t].sum()) for t in texts],
                    "base": [float(value[t].sum()) for t in texts],
                    "score": [float(chances[d].sum()) if len(d) else 0.0 for d in documents],
                    "rare": [hashes[t[~is_head[t]]] for t in texts],
                })
                number += len(batch)

    scored = rows.mapInPandas(
        score,
        "row long, doc_id long, held_out boolean, n_tokens long, n_head long, base double, score double, rare array<long>",
    ).checkpoint()
    rare = scored.select("row", F.explode("rare").alias("word")).join(
        counts.where(F.col("n") < frequent), "word", "left"
    ).groupBy("row").agg(
        F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.1) / scale)).alias("rare_base"), F.count("n").alias("n_rare")
    )
    end = float(np.log10((ends + 0.1) / scale))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("doc_id").alias(id_col), "held_out", "n_tokens",
        (F.col("n_head") + F.coalesce("n_rare", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) + end).alias("base_score"), "score",
    )
