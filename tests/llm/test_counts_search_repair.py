"""Token counts, lexical search and conversation repair, on small rows made up for these tests."""

import math
import os
import re
from collections import Counter

import pytest
from test_corpus_operators import TEXTS, docs, no_docs, prose

from forkline.llm import conversation_repair as repair
from forkline.llm import lexical_search, packing, token_counts, toxicity

SPACED = [
    "a  <|endoftext|> b\n\n x  y \x1c!\x1c z  q", "don't  stop\r\n\r\n  ", "\n", "word" * 9000, "日本語" * 3000,
    "a​ b﻿ c᠎ d  e 　f", "tab\t\tword \t word2 it's 've'",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_equal_the_tokenizer(spark, docs, no_docs, tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    rows = [(r.doc_id, r.text) for r in docs.collect()] + [(100 + i, t) for i, t in enumerate(SPACED)] + [(3, "same"), (3, "same")]
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, block long, pieces string")
    found = sorted(((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(frame, tokenizer_file).collect()))
    assert found == sorted(
        (i or -1, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in rows
    )
    assert token_counts.count_tokens(no_docs, tokenizer_file).count() == 0


def test_blocks_hold_every_row_once(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(token_counts, "BLOCK_CHARS", 10)
    monkeypatch.setattr(token_counts, "BLOCK_DOCS", 3)
    sizes = [0, 0, 0, 0, 25, 1, 4, 5, 1, 30]
    batch = pa.record_batch([pa.array(sizes), pa.array(range(10))], ["n_chars", "row"])
    blocks = [b["row"].to_pylist() for b in token_counts._blocks([batch])]
    assert sum(blocks, []) == list(range(10)) and max(map(len, blocks)) == 3 and [4] in blocks


def test_search_equals_scoring_all_documents(spark, docs, no_docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES_PER_PASS", 3)
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = {i: Counter(term.findall((t or "").translate(fold))) for i, t in enumerate(TEXTS + ["River É", "river_É"])}
    more = spark.createDataFrame([(len(TEXTS), "River É"), (len(TEXTS) + 1, "river_É")], "doc_id long, text string")
    every = docs.where("doc_id is not null").select("doc_id", "text").unionByName(more)
    held = {i: c for i, c in counts.items() if c}
    total = sum(c.total() for c in held.values())
    asked = {1: "RIVER stone, river!", 2: "short É", 3: None, 4: "nothing-known-here", 5: prose(1, 60), 6: "more tail"}
    want = []
    for item, text in asked.items():
        scores = []
        for i, c in held.items():
            m = 25 + 75 * c.total() * len(held) // total
            score = 0
            for t in term.findall((text or "").translate(fold)):
                df = sum(t in other for other in held.values())
                score += math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            scores += [(-score, i)] if score else []
        want += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:4], 1)]
    items = spark.createDataFrame([*asked.items(), (5, asked[5])], "item_id long, text string")
    found = lexical_search.best_documents(every, items, k=4)
    assert sorted((r.item_id, r["rank"], r.doc_id, r.score) for r in found.collect()) == want
    assert lexical_search.best_documents(no_docs, items).count() == 0
    assert lexical_search.best_documents(docs, items.where("false")).count() == 0


def _edits(spark, rows):
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, edit string")
    return repair.repair_conversations(frame)


def test_repairs_of_small_conversations(spark):
    conversations = {
        1: [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello.")],
        2: [("user", "Hi."), ("user", "Hi."), ("assistant", "Hello.")],
        3: [("assistant", "Hello."), ("user", "Hi."), ("assistant", "Yes.")],
        4: [("user", "Hi."), ("assistant", "cut off"), ("user", "  "), ("tool", "42.")],
        5: [(None, None)],
        6: [("user", "Hi.")],
    }
    rows = [(c, t, *m) for c, ms in conversations.items() for t, m in enumerate(ms)]
    edits = _edits(spark, rows)
    found = {r.conversation: (r.audit, r.cost, r.blank, r.duplicate, r.truncated) for r in repair.summarise_repairs(edits).collect()}
    assert found == {
        1: ("KKK", 0, 0, 0, 0), 2: ("KDK", 2, 0, 1, 0), 3: ("DKK", 2, 0, 0, 0), 4: ("KDDR", 5, 1, 0, 1),
        5: ("D", 2, 1, 0, 0), 6: ("D", 2, 0, 0, 0),
    }
    assert [r.new_role for r in edits.where("conversation = 4").collect()] == ["user", None, None, "assistant"]
    assert edits.where("false").count() == repair.summarise_repairs(edits.where("false")).count() == 0


def test_long_conversations_settle_while_they_are_read():
    search, settled, most = repair.Repair(), [], 0
    for turn in range(20_000):
        role = "user" if turn % 2 == 0 else "assistant"
        search.read((turn, "tool" if turn % 7 == 0 else role, "Yes.", None if turn % 11 else "truncated"))
        settled += search.settled()
        open_steps = max(step.depth for _, step in search.survivors.values()) - search.root.depth
        most = max(most, open_steps)
    settled += search.finish()
    assert most < 40 and len([s for s in settled if s.edit != "I"]) == 20_000


def test_packed_ids_equal_the_tokenizer(tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoding = packing.byte_bpe(tokenizer_file.replace(".json", ".tiktoken"))
    long_space = ["a" + " " * 1_000_000 + "b <|endoftext|>", "\n" * 300_000, "é" + "\n" * 1_000_000 + "b" + " " * 20_000]
    for text in [*filter(None, TEXTS), *SPACED, *long_space]:
        assert packing.token_ids(encoding, text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_empty_tables_and_null_texts_pass_the_scores(no_docs, docs):
    grammar = toxicity.Grammar({})
    assert toxicity.score_toxicity(no_docs, grammar).count() == 0
    scored = toxicity.score_toxicity(docs, grammar).collect()  # an existing column named score is replaced
    assert len(scored) == len(TEXTS) + 1 and all(0 <= r.score <= 1 for r in scored)
