"""Remove long byte strings that already occur earlier in a corpus.

A string of ``length`` bytes counts as repeated if it also starts earlier: in a
document with a smaller id, or earlier in the same one.  Repeats are found by
prefix doubling.  Every position gets a rank for the string of 1, 2, 4, ...
bytes that starts there, each made from the pair of ranks at the last offset.
Ranks are 64-bit hashes of the pair, so they agree over all tasks without a
global sort, and Spark sorts and compares them at three growing lengths, keeping
only what is not yet unique:

1. anchors: in every window of ``length`` bytes, the string of a third of that
   with the smallest rank.  Equal windows have equal anchors, so a window whose
   anchor is unique is unique, and windows that share one are ranked as a block;
2. whole blocks: an equal block earlier settles all its windows at once;
3. single windows, only of blocks that share an anchor with a different block.

What a task finds repeated in its own rows is settled there, so it sends a string
to the others at most once per batch, however many documents hold it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkline.llm.worker_memory import release, releases_memory

MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
BYTE_RANKS = np.random.default_rng(3).integers(0, 2**64, 256, dtype=np.uint64)
#: Bytes ranked at once: bounds memory and leaves 24 bits for a position.
BUFFER, LONGEST = 1 << 18, 1 << 22
PLACE = np.uint64((1 << 24) - 1)
#: Blocks that may share an anchor before they are compared window by window.
CROWD = 1000


def pair_rank(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Rank of a string from the ranks of two parts that cover it."""
    out = first * MIX[0]
    out += second
    out ^= out >> np.uint64(32)
    out *= MIX[1]
    return out


class Ranks:
    """Ranks of all strings of some lengths in a buffer, by prefix doubling."""

    def __init__(self, data: np.ndarray, length: int):
        self.levels = {1: BYTE_RANKS[data]}
        size = 1
        while 2 * size <= length:
            last = self.levels[size]
            self.levels[2 * size] = pair_rank(last[:-size], last[size:])
            size *= 2
        longest = self.levels[size]
        rest = length - size
        self.windows = pair_rank(longest[: len(longest) - rest], longest[rest:])

    def anchors(self, length: int, size: int) -> np.ndarray:
        """For every window, where its ``size``-byte string of least rank starts."""
        least = (self.levels[size] & ~PLACE) | np.arange(len(self.levels[size]), dtype=np.uint64)
        count, reach = length - size + 1, 1
        while 2 * reach <= count:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        rest = count - reach
        return (np.minimum(least[: len(least) - rest], least[rest:]) & PLACE).astype(np.int64)


def anchor_size(length: int) -> int:
    """Largest power of two within a third of ``length``."""
    return 1 << max(0, (length // 3).bit_length() - 1)


def _buffers(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Texts joined to buffers: the bytes, and by part the text's number, the part's
    place in the buffer and in the text, and its size.

    A very long text comes in parts that overlap by all but one byte of a window.
    """
    parts, filled = [], 0
    for number, text in enumerate(texts):
        for start in range(0, max(0, len(text) - length + 1), LONGEST):
            part = text[start : start + LONGEST + length - 1]
            parts.append((number, filled, start, part))
            filled += len(part)
            if filled >= BUFFER:
                yield _joined(parts)
                parts, filled = [], 0
    if parts:
        yield _joined(parts)


def _joined(parts):
    numbers, places, starts, data = zip(*parts)
    sizes = np.array([len(x) for x in data])
    return np.frombuffer(b"".join(data), dtype=np.uint8), np.array(numbers), np.array(places), np.array(starts), sizes


def _windows(parts, length: int):
    """Buffer positions of all windows that lie within one text, with their part."""
    _, _, places, _, sizes = parts
    counts = sizes - length + 1
    part = np.repeat(np.arange(len(sizes)), counts)
    return np.arange(len(part)) - np.repeat(np.cumsum(counts) - counts, counts) + places[part], part


def blocks_of(texts: list[bytes], length: int) -> dict[str, np.ndarray]:
    """Blocks of consecutive windows that share an anchor.

    text: its number; start: first window; more: windows after it; anchor and
    block: ranks of the anchor string and of all bytes that the block covers.
    """
    size, found = anchor_size(length), []
    for parts in _buffers(texts, length):
        data, numbers, places, starts, _ = parts
        ranks = Ranks(data, length)
        at, part = _windows(parts, length)
        anchor = ranks.anchors(length, size)[at]
        first = np.flatnonzero(np.diff(anchor, prepend=-1) | np.diff(part, prepend=-1))
        last = np.append(first[1:], len(at)) - 1
        begin, end, anchor, part = at[first], at[last], anchor[first], part[first]
        shape = ((anchor - begin).astype(np.uint64) << np.uint64(32)) | (end - begin).astype(np.uint64)
        block = pair_rank(pair_rank(ranks.windows[begin], ranks.windows[end]), shape)
        found.append((numbers[part], begin - places[part] + starts[part], end - begin, ranks.levels[size][anchor], block))
    names = ("text", "start", "more", "anchor", "block")
    kinds = (np.int64, np.int64, np.int64, np.uint64, np.uint64)
    return {n: np.concatenate([f[i] for f in found]) if found else np.array([], k)
            for i, (n, k) in enumerate(zip(names, kinds))}


def window_ranks(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, start, rank) of every window of the texts, in order."""
    found = [(np.array([], np.int64), np.array([], np.int64), np.array([], np.uint64))]
    for parts in _buffers(texts, length):
        data, numbers, places, starts, _ = parts
        at, part = _windows(parts, length)
        found.append((numbers[part], at - places[part] + starts[part], Ranks(data, length).windows[at]))
    return tuple(map(np.concatenate, zip(*found)))


def _seen_before(ranks: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which strings have an equal one earlier in these arrays.

    The same place of the same document is not earlier: rows may repeat.
    """
    order = np.lexsort((starts, doc_ids, ranks))
    new = np.ones(len(ranks), dtype=bool)
    new[1:] = ranks[order[1:]] != ranks[order[:-1]]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(ranks)), 0))]
    again = np.zeros(len(ranks), dtype=bool)
    again[order] = (doc_ids[order] != doc_ids[first]) | (starts[order] != starts[first])
    return again


def _anywhere(ranks: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Keys that deal settled rows evenly: they need no more comparison."""
    return pair_rank(ranks, starts.astype(np.uint64))


def _rank_blocks(length: int):
    """Blocks of all texts, those that repeat within the batch already marked."""

    @releases_memory
    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = blocks_of([(text or "").encode() for text in batch["text"]], length)
            ids = batch["doc_id"].to_numpy()[found["text"]].astype(np.int64)
            both = pair_rank(found["anchor"], found["block"])
            again = _seen_before(both, ids, found["start"])
            anchor = np.where(again, _anywhere(both, found["start"]), found["anchor"])
            yield pd.DataFrame({
                "doc_id": ids, "start": found["start"], "more": found["more"],
                "anchor": anchor.view(np.int64), "block": found["block"].view(np.int64), "repeated": again,
            })

    return rank


def _cut_blocks(length: int):
    """Rows that bring the windows of unclear blocks together.

    A block travels whole, to the others with its anchor.  Blocks of a crowded
    anchor travel as single windows instead, each to its equals.
    """

    @releases_memory
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, crowd = [], []
            for doc_id, text, marks in zip(batch["_id"], batch["_unclear_text"], batch["_marks"]):
                if text is not None:
                    data = text.encode()
                    for mark in marks:
                        if not mark["repeated"]:
                            start = mark["start"]
                            row = (mark["anchor"], doc_id, start, data[start : start + mark["more"] + length], False)
                            (crowd if mark["crowded"] else rows).append(row)
            frame = pd.DataFrame(rows, columns=["key", "doc_id", "start", "data", "repeated"])
            if crowd:
                _, ids, starts, data, _ = zip(*crowd)
                block, place, ranks = window_ranks(list(data), length)
                ids, starts = np.array(ids, dtype=np.int64)[block], np.array(starts)[block] + place
                again = _seen_before(ranks, ids, starts)
                keys = np.where(again, _anywhere(ranks, starts), ranks).view(np.int64)
                single = pd.DataFrame({"key": keys, "doc_id": ids, "start": starts, "data": None, "repeated": again})
                frame = pd.concat([frame, single]) if rows else single
            yield frame

    return cut


def _compare_windows(length: int):
    """Spans of repeated windows, from rows in order of key, document and start."""

    @releases_memory
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A key may go on in the next batch: its strings so far, with the first place of each.
        last_key, seen, seen_places = None, np.array([], dtype=np.uint64), np.zeros((0, 2), dtype=np.int64)
        for batch in batches:
            if not len(batch):
                continue
            keys = batch["key"].to_numpy()
            whole = batch["data"].notna().to_numpy()
            row, place, ranks = window_ranks([x or b"" for x in batch["data"]], length)
            alone = np.flatnonzero(~whole)
            row, place = np.append(row, alone), np.append(place, np.zeros(len(alone), np.int64))
            ranks = np.append(ranks, np.zeros(len(alone), np.uint64))
            order = np.lexsort((place, row))
            row, place = row[order], place[order]
            ranks = pair_rank(keys[row].view(np.uint64), ranks[order])
            places = np.column_stack([batch["doc_id"].to_numpy()[row], batch["start"].to_numpy()[row] + place])
            distinct, first, number = np.unique(ranks, return_index=True, return_inverse=True)
            earliest = places[first]
            _, known, before = np.intersect1d(distinct, seen, assume_unique=True, return_indices=True)
            earliest[known] = seen_places[before]
            repeated = (places != earliest[number]).any(axis=1)
            own = keys[row[first]] == keys[-1]
            if keys[-1] == last_key:
                own[known] = False
                seen, seen_places = np.append(seen, distinct[own]), np.concatenate([seen_places, earliest[own]])
            else:
                seen, seen_places = distinct[own], earliest[own]
            last_key = keys[-1]
            repeated |= batch["repeated"].to_numpy()[row]
            row, place = row[repeated], place[repeated]
            first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(place, prepend=-2) != 1))
            last = np.append(first[1:], len(row))[: len(first)] - 1
            begin = batch["start"].to_numpy()[row[first]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].to_numpy()[row[first]],
                "start": begin + place[first], "stop": begin + place[last] + length,
            })

    return compare


def _marked_blocks(rows: DataFrame, length: int) -> DataFrame:
    """(_id, _marks): by document, its repeated blocks and the unclear ones."""
    ranked = rows.mapInPandas(
        _rank_blocks(length), "doc_id long, start long, more long, anchor long, block long, repeated boolean"
    )
    same_anchor = Window.partitionBy("anchor")
    same_block = Window.partitionBy("anchor", "block").orderBy("doc_id", "start")
    settled = (
        ranked.withColumn("place", F.rank().over(same_block))
        .withColumns({
            "least": F.min("block").over(same_anchor), "most": F.max("block").over(same_anchor),
            "crowded": F.count("*").over(same_anchor) > CROWD,
        })
        .withColumn("repeated", F.col("repeated") | (F.col("place") > 1))
        .where("repeated or least <> most")
        .withColumn("anchor", F.when(~F.col("repeated"), F.col("anchor")).otherwise(0))
    )
    mark = F.struct("start", "more", "repeated", "crowded", "anchor")
    return settled.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set(mark).alias("_marks"))


SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())]))


@F.pandas_udf(T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("spans", SPANS)]))
def _remove(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    out = []
    for text, found in zip(texts, spans):
        if text is None:
            out.append((None, None))
            continue
        data, kept, merged, at = text.encode(), [], [], 0
        for start, stop in sorted((span["start"], span["stop"]) for span in found):
            if merged and start <= merged[-1]["stop"]:
                merged[-1]["stop"] = max(stop, merged[-1]["stop"])
            else:
                merged.append({"start": start, "stop": stop})
        for span in merged:
            kept.append(data[at : span["start"]])
            at = span["stop"]
        out.append((b"".join([*kept, data[at:]]), merged))
    release()
    return pd.DataFrame(out, columns=["kept", "spans"])


@F.pandas_udf(T.StringType())
def readable(kept: pd.Series) -> pd.Series:
    """Kept bytes as text, without characters that a cut left in part."""
    return kept.map(lambda data: None if data is None else data.decode(errors="ignore"))


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the bytes left of every text and the spans removed.

    Adds kept (binary) and spans (array of start and stop, in bytes; maximal and
    in order), replacing columns of these names.  All strings are judged on the
    input.  A null text counts as empty.  A document without an id keeps its
    whole text and makes no other text repeated.  Rows that repeat an id are taken
    as copies of one document: they are cut alike, not against each other.
    """
    doc_id, text = F.col(f"`{id_col}`"), F.col(f"`{text_col}`")
    rows = docs.select(doc_id.cast("long").alias("doc_id"), text.alias("text")).where("doc_id is not null")
    marks = _marked_blocks(rows, length)
    # Both joins read all columns of docs, so Spark shuffles the texts once for both.
    marked = docs.join(marks, doc_id == F.col("_id"), "left")
    unclear = F.exists("_marks", lambda mark: ~mark["repeated"])
    # Without nulls, pandas keeps the ids as whole numbers.
    known = marked.withColumns({"_unclear_text": F.when(unclear, text), "_id": F.coalesce("_id", F.lit(0))})
    pieces = known.mapInPandas(
        _cut_blocks(length), "key long, doc_id long, start long, data binary, repeated boolean"
    )
    single = pieces.repartition("key").sortWithinPartitions("key", "doc_id", "start").mapInPandas(
        _compare_windows(length), "doc_id long, start long, stop long"
    )
    single = single.groupBy(F.col("doc_id").alias("_single_id")).agg(
        F.collect_set(F.struct("start", "stop")).alias("_single")
    )
    whole = F.transform(
        F.filter("_marks", lambda mark: mark["repeated"]),
        lambda mark: F.struct(mark["start"].alias("start"), (mark["start"] + mark["more"] + length).alias("stop")),
    )
    none = F.array().cast(SPANS)
    spans = F.concat(F.coalesce(whole, none), F.coalesce("_single", none))
    joined = marked.join(single, doc_id == F.col("_single_id"), "left").withColumn("_spans", spans)
    removed = _remove(F.when(F.size("_spans") > 0, text), F.col("_spans"))
    left = joined.withColumn("_left", removed).withColumns({
        "kept": F.coalesce("_left.kept", F.encode(F.coalesce(text, F.lit("")), "utf-8")),
        "spans": F.coalesce("_left.spans", none),
    })
    return left.drop("_id", "_marks", "_single_id", "_single", "_spans", "_left")
