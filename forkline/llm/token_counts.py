"""Number of tokens of every document, without tokenizing it.

Byte-level tokenizers never join characters across the start of a white-space run,
so a text falls into pre-tokens: words with the white space before them, and punctuation.  Most
texts use the same ones over and over.  The tokenizer counts the pieces of each
distinct pre-token once; the counts are joined to how often each document uses
it and summed.  No token ids are kept.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.llm.worker_memory import releases_memory

#: White space as tokenizers of this family see it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word up to white space or punctuation, else all up to white space; no token crosses these borders.
PRE_TOKEN = re.compile(f"[{SPACE}]*(?:[^\\W_]++(?=[!-/:-@\\[-`{{-~{SPACE}]|\\Z)|[^{SPACE}]+)|[{SPACE}]+")

#: Most documents and characters whose pre-tokens are gathered at once.
BLOCK_DOCS = 8192
BLOCK_CHARS = 1 << 25
#: Uses of pre-tokens that a task keeps before it sums them.
MOST_KEPT = 1 << 22


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(path)
    found.no_truncation()
    found.no_padding()
    return found


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in order, in blocks of bounded size; a very long text is a block of its own."""
    for batch in batches:
        size = np.cumsum(batch["n_chars"].to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            before = size[start - 1] if start else 0
            end = int(np.searchsorted(size, before + BLOCK_CHARS, side="right"))
            end = min(max(end, start + 1), start + BLOCK_DOCS)
            yield pa.Table.from_batches([batch.slice(start, end - start)])
            start = end


def _binary(values: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
    """Slices of ``values``, each as the bytes of its numbers."""
    offsets = pa.array(ends * values.itemsize, pa.int32())
    return pa.BinaryArray.from_buffers(pa.binary(), len(ends) - 1, [None, offsets.buffers()[1], pa.py_buffer(values.tobytes())])


def _values(column: pa.BinaryArray, kind: type) -> np.ndarray:
    """All numbers of a column that :func:`_binary` made."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]].view(kind)


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every document: ``id_col``, n_bytes (UTF-8) and n_tokens.

    ``tokenizer_file`` is the JSON file of a byte-level tokenizer, readable on all
    workers.  Counts equal those of encoding whole texts without added special
    tokens; special strings inside a text count as their token.  A null or empty
    text has no tokens; null ids and repeated rows are kept, each with its own
    row; other columns are ignored; an empty table gives no rows.
    """

    @releases_memory
    def distinct_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            found: set[str] = set()
            for text in block["text"]:
                found.update(PRE_TOKEN.findall(text.as_py()))
            yield pa.record_batch([pa.array(list(found), pa.string())], ["pre_token"])

    @releases_memory
    def count_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(tokenizer_file)
        for batch in batches:
            encoded = tokenizer.encode_batch_fast(batch["pre_token"].tolist(), add_special_tokens=False)
            yield batch.assign(pieces=np.fromiter(map(len, encoded), dtype=np.int64, count=len(batch)))

    @releases_memory
    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per block, the documents (by position) that use a pre-token a certain number of times."""
        block_id = TaskContext.get().partitionId() << 32
        for block in _blocks(batches):
            numbers: dict[str, int] = {}
            words, times = array("q"), array("q")
            distinct_words = []
            for text in block["text"]:
                counted = Counter(PRE_TOKEN.findall(text.as_py()))
                words.extend([numbers.setdefault(word, len(numbers)) for word in counted])
                times.extend(counted.values())
                distinct_words.append(len(counted))
            vocabulary = pa.array(list(numbers), pa.string())
            # Neighbours in the alphabet are alike, so the rows compress better.
            alphabet = pc.sort_indices(vocabulary).to_numpy()
            rank = np.empty(len(alphabet), dtype=np.int64)
            rank[alphabet] = np.arange(len(alphabet))
            word, often = rank[np.array(words, dtype=np.int64)], np.array(times, dtype=np.int64)
            order = np.lexsort((word, often))
            users = np.repeat(np.arange(len(block), dtype=np.uint16), distinct_words)[order]
            word, often = word[order], often[order]
            first = np.flatnonzero(np.append(True, (np.diff(word) != 0) | (np.diff(often) != 0))[: len(word)])
            yield pa.record_batch([
                vocabulary.take(pa.array(alphabet[word[first]])), pa.array(np.full(len(first), block_id)),
                pa.array(often[first]), _binary(users, np.append(first, len(word))),
            ], names)
            # The documents themselves travel under the number of their block, so they spread like any pre-token.
            packed = pa.BufferOutputStream()
            with pa.ipc.new_stream(packed, block.select(["id", "n_bytes"]).schema) as stream:
                stream.write_table(block.select(["id", "n_bytes"]))
            documents = pa.array([packed.getvalue().to_pybytes()], pa.binary())
            yield pa.record_batch([pa.array([str(block_id)]), pa.array([block_id]), pa.array([0]), documents], names)
            block_id += 1

    @releases_memory
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tokens per block and document, summed over the pre-tokens at hand."""
        kept: list[np.ndarray] = []
        size = 0

        def summed() -> pa.RecordBatch:
            places, tokens = (np.concatenate(c) if kept else np.empty(0, np.int64) for c in (kept[::2], kept[1::2]))
            kept.clear()
            order = np.argsort(places, kind="stable")
            places = places[order]
            first = np.flatnonzero(np.append(True, np.diff(places) != 0)[: len(places)])
            sums = np.add.reduceat(tokens[order], first) if len(first) else tokens
            blocks, users = places[first] >> 16, (places[first] & 0xFFFF).astype(np.uint16)
            starts = np.flatnonzero(np.append(True, np.diff(blocks) != 0)[: len(blocks)])
            ends = np.append(starts, len(blocks))
            return pa.record_batch([pa.array(known[blocks[starts]]), _binary(users, ends), _binary(sums, ends)], sum_names)

        numbers: dict[int, int] = {}
        for batch in batches:
            documents = batch.filter(pc.equal(batch["times"], 0))
            yield pa.record_batch([documents["block"], documents["users"], pa.nulls(len(documents), pa.binary())], sum_names)
            batch = batch.filter(pc.greater(batch["times"], 0))
            # Blocks are numbered anew within the task, to fit one whole number with the position.
            own = np.array([numbers.setdefault(b, len(numbers)) for b in batch["block"].to_pylist()], dtype=np.int64)
            known = np.array(list(numbers), dtype=np.int64)
            users = _values(batch["users"], np.uint16)
            uses = pc.binary_length(batch["users"]).to_numpy() // 2
            tokens = pc.multiply(batch["times"], batch["pieces"]).to_numpy()
            kept += [np.repeat(own << 16, uses) + users, np.repeat(tokens, uses)]
            size += len(users)
            if size > MOST_KEPT:
                yield summed()
                size = 0
                numbers.clear()
        if kept:
            yield summed()

    def finish(parts: pa.Table) -> pa.Table:
        """The documents of one block with all their tokens."""
        total = documents = None
        for part in sorted(parts.to_pylist(), key=lambda part: part["tokens"] is not None):
            if part["tokens"] is None:
                documents = pa.ipc.open_stream(part["users"]).read_all()
                total = np.zeros(len(documents), dtype=np.int64)
            else:
                total[np.frombuffer(part["users"], np.uint16)] += np.frombuffer(part["tokens"], np.int64)
        return pa.table([documents["id"], documents["n_bytes"], pa.array(total)], [id_col, "n_bytes", "n_tokens"])

    names = ["pre_token", "block", "times", "users"]
    sum_names = ["block", "users", "tokens"]
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(
        F.col(f"`{id_col}`").alias("id"), text.alias("text"), F.char_length(text).cast("long").alias("n_chars"),
        F.octet_length(text).cast("long").alias("n_bytes"),
    )
    pieces = rows.select("text", "n_chars").mapInArrow(distinct_pre_tokens, "pre_token string").distinct().mapInPandas(
        count_pieces, "pre_token string, pieces long"
    )
    used = rows.mapInArrow(frequencies, "pre_token string, block long, times long, users binary")
    # A left join, as a block's own row has no pieces; Spark splits the rows of a pre-token that very many blocks use.
    sums = used.join(pieces, "pre_token", "left").select("block", "times", "users", "pieces").mapInArrow(
        add_up, "block long, users binary, tokens binary"
    )
    id_type = docs.schema[id_col].dataType.simpleString()
    return sums.groupBy("block").applyInArrow(finish, f"`{id_col}` {id_type}, n_bytes long, n_tokens long")
