"""Encode and decode the documents of a corpus with a piece vocabulary.

A text is encoded word by word: of all ways to spell a word with pieces, the one with the
best sum of scores is taken.  Frequent words are encoded once and sent to every task: a
word is frequent if it makes up one of ``HEAD`` parts of all repeated words, so there are
at most that many.  All others are encoded where they stand, which costs less than
moving them, so no text leaves the task that reads it.

Segmentation follows the piece scores (Viterbi).  For a vocabulary trained by
pair merges that is a valid encoding which decodes to the same text, though a tokenizer
that replays the merges may cut some words differently.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.llm.worker_memory import releases_memory
from forkline.session import shared_dir

SPACE = "▁"
#: Where a text is cut into words.
CUT = rf"(?<=[^{SPACE}])(?={SPACE})|(?<=\n)|(?=\n)"
#: The same words, found instead of cut.
WORD = re.compile(rf"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")
HEAD = 1 << 17
#: Longer words are never sent to every task.
LONG_WORD = 64
#: Words spelled, and documents put together, at once.
WORDS, DOCUMENTS = 1 << 16, 1024
END = b"\xff"  # never part of UTF-8


@dataclass(frozen=True)
class Pieces:
    """Piece texts by id, their scores, and the id of byte 0 (-1: no byte pieces)."""

    texts: list[str]
    scores: list[float]
    normal: list[bool]
    first_byte: int

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
        return cls(
            [model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids], [not s for s in special],
            next((i for i in ids if model.is_byte(i)), -1),
        )

    def spelled(self) -> list[bytes]:
        """What every id stands for in a text."""
        found = [text.replace(SPACE, " ").encode() for text in self.texts]
        if self.first_byte >= 0:
            found[self.first_byte : self.first_byte + 256] = [bytes([b]) for b in range(256)]
        return found


class Speller:
    """Finds the best way to spell words with pieces, for many words at once.

    The pieces form a tree of bytes: ``steps`` holds its edges, as node and byte.
    """

    def __init__(self, pieces: Pieces):
        self.first_byte, self.unknown = pieces.first_byte, min(pieces.scores) - 10.0
        edges: dict[int, int] = {}
        ends = {}
        for i, (text, normal) in enumerate(zip(pieces.texts, pieces.normal)):
            if normal:
                node = 0
                for byte in text.encode():
                    node = edges.setdefault(node << 8 | byte, len(edges) + 1)
                ends[node] = i
        self.steps = pd.Index(list(edges), dtype=np.int64)  # the edge at place n leads to node n + 1
        self.ids = np.full(len(edges) + 1, -1, dtype=np.int32)
        self.ids[list(ends)] = list(ends.values())
        self.scores = np.array(pieces.scores)

    def spell(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all words in a row, and how many each word has."""
        found = [self._spell(words[first : first + WORDS]) for first in range(0, len(words), WORDS)]
        ids, sizes = zip(*found) if found else ([np.empty(0, np.int32)], [np.empty(0, np.int64)])
        return np.concatenate(ids), np.concatenate(sizes)

    def _spell(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b"".join([word.encode() + END for word in words]), dtype=np.uint8)
        ends = np.flatnonzero(data == END[0])
        begins = np.append(0, ends[:-1] + 1)
        start, length, ids, scores = self._edges(data)
        # A place is reached once all places before it in its word are, by the longest piece first.
        end = start + length
        place = end - np.repeat(begins, ends - begins + 1)[start]
        widest = int(length.max(initial=0)) + 1
        turn = place * widest - length
        order = np.argsort(turn.astype(np.min_scalar_type(turn.max(initial=0))), kind="stable")  # small numbers sort faster
        start, end, ids, scores, turn = start[order], end[order], ids[order], scores[order], turn[order]
        best = np.full(len(data), -np.inf)
        best[begins] = 0.0
        last = np.zeros(len(data), dtype=np.int64)
        borders = np.flatnonzero(np.diff(turn, prepend=-1, append=-1)).tolist()
        for a, b in zip(borders, borders[1:]):
            score, to = best[start[a:b]] + scores[a:b], end[a:b]
            better = np.flatnonzero(score >= best[to])
            best[to[better]] = score[better]
            last[to[better]] = better + a
        on_path = np.zeros(len(data), dtype=bool)
        at, first = ends[ends > begins], begins[ends > begins]
        while len(at):
            on_path[at] = True
            at = start[last[at]]
            at, first = at[at > first], first[at > first]
        return ids[last[on_path]], np.add.reduceat(on_path, begins, dtype=np.int64)

    def _edges(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, length, id and score of every piece found in the words.

        A character that no piece covers is spelled by its bytes.
        """
        letters = np.flatnonzero((data & 0xC0) != 0x80)
        width = np.diff(letters, append=len(data))
        at = np.flatnonzero(data[letters] != END[0])
        missing = data != END[0]
        node, length, found = np.zeros(len(at), dtype=np.int64), 0, []
        while len(at):
            node = self.steps.get_indexer(node << 8 | data[letters[at] + length]) + 1
            at, node, length = at[node > 0], node[node > 0], length + 1
            ids = self.ids[node]
            whole = ids >= 0
            start = letters[at[whole]]
            found.append((start, np.full(len(start), length), ids[whole], self.scores[ids[whole]]))
            covered = start[width[at[whole]] == length]
            for byte in range(length if len(covered) else 0):
                missing[covered + byte] = False
        spelled = np.flatnonzero(missing)
        score = np.where((data[spelled] & 0xC0) != 0x80, self.unknown, 0.0)
        found.append((spelled, np.ones(len(spelled), np.int64), data[spelled].astype(np.int32) + self.first_byte, score))
        return tuple(np.concatenate(column) for column in zip(*found))


def _parts(chosen: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where the elements of the chosen parts lie, if parts of these sizes stand in a row."""
    size = sizes[chosen]
    return np.repeat((np.cumsum(sizes) - sizes)[chosen] - np.cumsum(size) + size, size) + np.arange(size.sum())


def corpus_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): every distinct word with the spaces before it, over whole texts.

    The first word gets a space of its own, and line breaks, which no piece
    holds, stand alone.
    """
    text = F.translate(F.concat(F.lit(" "), F.col(f"`{text_col}`")), " ", SPACE)
    words = docs.where(F.char_length(F.col(f"`{text_col}`")) > 0).select(F.explode(F.split(text, CUT)).alias("word"))
    return words.where("word <> ''").groupBy("word").agg(F.count("*").alias("n"))


def encode_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """``words`` (word, n) with ids, the pieces of the best path through each word."""
    shared = words.sparkSession.sparkContext.broadcast(Speller(pieces))

    @F.pandas_udf("array<int>")
    def ids(batch: pd.Series) -> pd.Series:
        found, sizes = shared.value.spell(batch.tolist())
        return pd.Series(np.split(found, np.cumsum(sizes)[:-1]) if len(batch) else [], dtype=object)

    return words.select("word", "n", ids("word").alias("ids"))


def decode(ids: Column, pieces: Pieces) -> Column:
    """Text of a sequence of ids, spaces restored."""
    # One constant: as many literals would take the planner minutes.
    texts = F.split(F.lit("\n".join(pieces.texts)), "\n")
    last_byte = pieces.first_byte + 255

    def written(i: Column) -> Column:
        is_byte = i.between(pieces.first_byte, last_byte) & F.lit(pieces.first_byte >= 0)
        byte = F.unhex(F.lpad(F.hex(i - pieces.first_byte), 2, "0"))
        return F.when(is_byte, byte).otherwise(F.encode(F.get(texts, i), "utf-8"))

    whole = F.aggregate(ids, F.lit(b""), lambda text, i: F.concat(text, written(i)))
    return F.translate(F.decode(whole, "utf-8"), SPACE, " ")


def encode_corpus(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """Every distinct word of the corpus: word, n (occurrences), ids and decoded.

    A document's encoding is that of its words in order.  Null and empty texts
    have no words; repeated rows count each; other columns are ignored.
    """
    pieces = Pieces.load(model_file)
    encoded = encode_words(corpus_words(docs, text_col), pieces)
    return encoded.select(F.translate("word", SPACE, " ").alias("word"), "n", "ids", decode(F.col("ids"), pieces).alias("decoded"))


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document as pieces: its id, ids and decoded, the text that these ids spell.

    Null and empty texts have no ids and decode to an empty text; null ids stay;
    repeated rows each give a row; other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    pieces = Pieces.load(model_file)
    repeated = corpus_words(docs, text_col).where((F.col("n") > 1) & (F.char_length("word") <= LONG_WORD)).checkpoint()
    frequent = (repeated.agg(F.sum("n")).first()[0] or 0) / HEAD
    head = encode_words(repeated.where(F.col("n") >= frequent), pieces).toPandas()  # at most HEAD rows
    head_ids = np.concatenate([np.empty(0, np.int32), *head["ids"]]).astype(np.int32)
    known = {word: number for number, word in enumerate(head["word"])}
    shared = docs.sparkSession.sparkContext.broadcast(
        (known, head_ids, head["ids"].map(len).to_numpy(np.int64), Speller(pieces), pieces.spelled())
    )

    @releases_memory
    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, head_ids, head_sizes, speller, written = shared.value
        letters = np.frombuffer(b"".join(written), dtype=np.uint8)
        widths = np.array([len(piece) for piece in written])
        for batch in batches:
            numbers, used, n_words = dict(known), array("i"), [0]
            for text in batch["text"]:
                words = WORD.findall(f" {text}".replace(" ", SPACE)) if (text := text.as_py()) else []
                used.extend([numbers.setdefault(word, len(numbers)) for word in words])
                n_words.append(len(used))
            ids, sizes = speller.spell(list(numbers)[len(known) :])
            ids, sizes = np.concatenate([head_ids, ids]), np.concatenate([head_sizes, sizes])
            for start in range(0, len(batch), DOCUMENTS):
                borders = np.array(n_words[start : start + DOCUMENTS + 1])
                words = np.array(used[borders[0] : borders[-1]], dtype=np.int64)
                own = ids[_parts(words, sizes)]
                ends = np.append(0, np.cumsum(sizes[words]))[borders - borders[0]]
                text = letters[_parts(own, widths)].tobytes()
                cuts = np.append(0, np.cumsum(widths[own]))[ends].tolist()
                yield pa.record_batch([
                    batch["id"].slice(start, DOCUMENTS), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(own)),
                    # Every text was given a space before its first word.
                    pa.array([text[a + 1 : b].decode() for a, b in zip(cuts, cuts[1:])], pa.string()),
                ], [id_col, "ids", "decoded"])

    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(put_together, f"`{id_col}` {id_type}, ids array<int>, decoded string")
