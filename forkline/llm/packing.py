"""Pack tokenized documents into fixed-length training sequences.

Every Spark task tokenizes its documents and packs them as they come, so
tokens are never shuffled.  A document first fills whole windows; what is
left is placed by the sum-of-squares rule: of all fill levels with an open
window, take the one whose move keeps the sum of squared level counts
smallest.  That keeps the levels diverse, so later documents find a window they
complete exactly.  Windows still open at the end of a task are cut together
into full ones; at most one padded window per task remains.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from forkline.llm.token_counts import SPACE
from forkline.llm.worker_memory import releases_memory

#: How byte-level BPE vocabularies of this family split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONG_SPACE = re.compile(f"[{SPACE}]{{10000,}}")

PACKED_SCHEMA = (
    "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
)


@lru_cache(maxsize=2)
def byte_bpe(rank_file: str):
    """The tokenizer of a rank file; its first free id is the end-of-text mark."""
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)}
    )


def token_ids(encoding, text: str) -> np.ndarray:
    """Ids of a whole text; special strings in it count as their token."""
    try:
        return encoding.encode_to_numpy(text, allowed_special="all")
    except ValueError:
        # The split pattern gives up on very long white space. Its last character belongs to what
        # follows, all before is one piece.
        parts, start = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            parts.append(encoding.encode_to_numpy(text[start : run.start()], allowed_special="all"))
            parts.append(encoding._encode_single_piece(text[run.start() : end]))
            start = end
        return np.concatenate([*parts, encoding.encode_to_numpy(text[start:], allowed_special="all")])


class SequencePacker:
    """Online sum-of-squares packing of token arrays into windows.

    ``add`` and ``close`` return finished windows; a window is a list of
    pieces (doc_id, start, tokens, doc_tokens).
    """

    def __init__(self, window: int):
        self.window = window
        self.levels = np.zeros(window + 1, dtype=np.int64)
        self.open: dict[int, list[list[tuple]]] = {}

    def best_level(self, size: int) -> int:
        """Fill level (0: a new window) to put ``size`` tokens on."""
        room = self.levels[: self.window - size + 1]
        change = np.where(room > 0, 2 * (self.levels[size:] - room + 1), np.iinfo(np.int64).max)
        change[-1] -= 1 if room[-1] else 0  # a completed window leaves the levels
        change[0] = 2 * self.levels[size] + 1
        return len(change) - 1 - int(change[::-1].argmin())  # ties: the fullest

    def add(self, doc_id, tokens: np.ndarray) -> Iterator[list[tuple]]:
        total = len(tokens)
        whole = total - total % self.window
        for start in range(0, whole, self.window):
            yield [(doc_id, start, tokens[start : start + self.window], total)]
        size = total - whole
        if not size:
            return
        level = self.best_level(size)
        target = self.open[level].pop() if level else []
        target.append((doc_id, whole, tokens[whole:].copy(), total))
        if level:
            self.levels[level] -= 1
        if level + size == self.window:
            yield target
        else:
            self.levels[level + size] += 1
            self.open.setdefault(level + size, []).append(target)

    def close(self) -> Iterator[list[tuple]]:
        """Cut the pieces of the open windows into full windows and one last."""
        target, used = [], 0
        for level in sorted(self.open, reverse=True):
            for doc_id, start, tokens, total in (piece for opened in self.open[level] for piece in opened):
                while len(tokens):
                    part = tokens[: self.window - used]
                    target.append((doc_id, start, part, total))
                    used, start, tokens = used + len(part), start + len(part), tokens[len(part) :]
                    if used == self.window:
                        yield target
                        target, used = [], 0
        if target:
            yield target
        self.open = {}


def pack_documents(
    docs: DataFrame,
    rank_file: str,
    window: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Token sequences of at most ``window`` ids from all documents.

    One row per piece: doc_id, start (ids of the document before the piece),
    length, tokens (little-endian unsigned 32-bit ids), doc_tokens (all ids of
    the document, its ``end_id`` included), sequence_id and offset in that
    sequence.  A null or empty text is just its end id; a null document id
    stays null; repeated rows are packed each; other columns are ignored.  An
    empty table gives no rows.  ``rank_file`` must be readable on all workers.
    """

    @releases_memory
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, packer = byte_bpe(rank_file), SequencePacker(window)
        sequence = TaskContext.get().partitionId() << 40

        def written(windows) -> pd.DataFrame:
            nonlocal sequence
            rows = []
            for pieces in windows:
                offset = 0
                for doc_id, start, tokens, total in pieces:
                    rows.append((doc_id, start, len(tokens), tokens.tobytes(), total, sequence, offset))
                    offset += len(tokens)
                sequence += 1
            frame = pd.DataFrame(
                rows, columns=["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
            )
            return frame.astype({"doc_id": "Int64"})

        def finished(batch: pd.DataFrame):
            for doc_id, text in zip(batch["doc_id"].array, batch["text"]):
                ids = token_ids(encoding, text or "")
                yield from packer.add(doc_id, np.append(ids, end_id).astype("<u4"))

        for batch in batches:
            for first in range(0, len(batch), 1000):
                yield written(finished(batch.iloc[first : first + 1000]))
        yield written(packer.close())

    rows = docs.selectExpr(f"cast(`{id_col}` as long) as doc_id", f"`{text_col}` as text")
    return rows.mapInPandas(pack, PACKED_SCHEMA)
