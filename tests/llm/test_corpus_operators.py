"""Corpus operators against brute force, on small rows made up for these tests."""

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from forkline.llm import (
    imatch, language_model, license_scan, nearest, packing, repeats, sentence_pieces, simhash, toxicity, url_filter,
)

WORDS = "alpha beta gamma delta river stone cloud paper green small quick brown light sound water".split()


def prose(seed: int, words: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


TEXTS = [
    prose(1, 60), prose(2, 80), prose(1, 60), prose(1, 60) + " more", None, "", "   ", "é" * 130,
    "x" * 300, prose(2, 80)[40:300] + " tail", "Short", prose(3, 3000),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)] + [(None, "no id at all", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def test_near_duplicates_match_all_pairs(docs, no_docs):
    prints = [simhash.fingerprint(text) for text in TEXTS]
    group = list(range(len(prints)))
    for _ in prints:
        for a, x in enumerate(prints):
            for b, y in enumerate(prints):
                if (x ^ y).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert {i: found[i] for i in range(len(TEXTS))} == {i: (prints[i], group[i]) for i in range(len(TEXTS))}
    assert simhash.near_duplicates(no_docs).count() == 0


def test_tree_search_finds_all_within_radius():
    base = np.random.default_rng(5).integers(0, 2**64, 40, dtype=np.uint64)
    values = np.unique(np.concatenate([base, base ^ np.uint64(5), base ^ np.uint64(1 << 40)]))
    found = {(node, int(q)) for node, near in simhash.BKTree(values).search(values, 3) for q in near}
    near = np.bitwise_count(values[:, None] ^ values[None]) <= 3
    assert found == set(zip(*(x.tolist() for x in np.nonzero(near))))


@pytest.mark.parametrize("crowd", [1000, 0])
def test_repeats_match_a_scan_of_all_strings(docs, no_docs, crowd, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    seen, want = set(), {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        want[i] = bytes(c for c, cut in zip(data, gone) if not cut)
    rows = repeats.remove_repeats(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows if r.doc_id is not None} == want
    assert {r.score for r in rows} == {"clash"} and len(rows) == len(TEXTS) + 1
    assert repeats.remove_repeats(no_docs).count() == 0


@pytest.mark.parametrize("crowd", [1000, 0])
@pytest.mark.parametrize("parts", [1, 4])
def test_rows_that_repeat_are_not_cut_against_each_other(spark, crowd, parts, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    one = prose(1, 60)
    other = f"{prose(5, 40)}|{one[50:250]}|{prose(6, 40)}"
    rows = [(1, one), (1, one), (2, other), (2, other), (3, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
    kept = sorted((r.doc_id, bytes(r.kept).decode()) for r in repeats.remove_repeats(docs).collect())
    cut = other.replace(one[50:250], "")
    assert kept == [(1, one), (1, one), (2, cut), (2, cut), (3, "")]


def test_nearest_neighbours_recall_and_odd_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(400, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[200:260] = vectors[0]  # a common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16), (1080, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest.nearest_neighbours(frame, "vec_id % 20 = 0", k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for query in range(0, 400, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(400), -scores)).tolist() if i != query][:10]
        hits += len(set(best) & set(found[query]))
    assert set(found) == set(range(0, 400, 20)) and all(len(x) == 10 for x in found.values())
    assert found[0] == list(range(200, 210)) and hits >= 0.9 * 200
    few = nearest.nearest_neighbours(frame.where("vec_id < 4"), "vec_id = 0", k=10)
    assert few.count() == 3 and nearest.nearest_neighbours(frame.where("false"), "true").count() == 0


def test_url_rules_and_odd_addresses(spark):
    urls = {
        "http://a.com/x": ("com/", "allow"), "HTTPS://Example.COM/en/1?q": ("example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com/en/", "allow"), "http://b.net/fr/": ("net/fr/", "block"),
        "http://notcom/": (None, None), "no address": (None, None), None: (None, None), "http://a.com": (None, None),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in url_filter.filter_urls(pages).collect()}
    for i, (rule, verdict) in enumerate(urls.values()):
        assert rows[i].rule == rule and rows[i].verdict in ({verdict} if verdict else {"allow", "block"})
    assert (rows[1].host, rows[1].path, rows[5].host) == ("example.com", "/en/1", "")
    assert url_filter.filter_urls(pages.where("false")).count() == 0


def test_fingerprints_of_edited_texts(docs, no_docs):
    rows = {r.doc_id: r for r in imatch.edited_fingerprints(docs.where("doc_id is not null")).collect()}
    for i, text in enumerate(TEXTS):
        text, after = text or "", TEXTS[(i + 1) % len(TEXTS)] or ""
        edited = text[: len(text) - len(text) // 4] + after[: len(text) // 4]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
    assert rows[0].fingerprint == rows[2].fingerprint and rows[4].near_next == 1
    assert imatch.edited_fingerprints(no_docs).count() == 0


def test_packing_is_a_round_trip(docs, no_docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = packing.pack_documents(docs, ranks, window=64).orderBy("doc_id", "start").collect()
    encoding, ids, filled = packing.byte_bpe(ranks), {}, Counter()
    for r in rows:
        part = np.frombuffer(r.tokens, "<u4").tolist()
        assert len(ids.setdefault(r.doc_id, [])) == r.start
        ids[r.doc_id] += part
        filled[r.sequence_id] += len(part)
    assert all(ids[i] == [*encoding.encode_ordinary(text or ""), 1] for i, text in enumerate(TEXTS))
    assert max(filled.values()) == 64 and sum(n < 64 for n in filled.values()) <= 3
    assert packing.pack_documents(no_docs, ranks).count() == 0


def test_license_phrases_and_templates(spark):
    texts = [
        "Free: released Under the MIT License, under the mit license.", None, "under the mitlicense",
        "This work is licensed under the GNU General Public License, version 3.", "the general public",
    ]
    rows = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {r.doc_id: r for r in rows.collect()}
    assert (found[0].n_base, found[0].first_word, found[0].last_word, found[0].base_labels) == (2, 2, 6, "mit")
    assert [found[i].labels for i in range(5)] == ["mit", "", "", "gpl-3", ""] and found[1].n_words == 0


def test_every_license_of_a_document_is_found(spark):
    notices = {
        "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted.",
        "all-rights-reserved": "Copyright Example. All rights reserved.",
        "gpl-2": "under the terms of the GNU General Public License as published by the Free Software Foundation; "
                 "either version 2 of the License, or (at your option) any later version.",
        "mpl-2": "This file is subject to the terms of the Mozilla Public License, v. 2.0.",
    }
    texts = [*notices.values(), " ".join(notices.values()), *["all rights of the copyright reserved"] * 20]
    rows = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {r.doc_id: r.labels for r in rows.collect()}
    assert [found[i] for i in range(6)] == [*notices, ",".join(sorted(notices)), ""]


def test_language_model_base_is_exact_and_probabilities_sum_to_one(docs, no_docs):
    rows = language_model.score_documents(docs, F.col("doc_id") % 4 == 0, bits=12).collect()
    words = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for i, t in enumerate([*TEXTS, "no id at all"])}
    counts = Counter(w for i, ws in words.items() if i % 4 or i == len(TEXTS) for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for r in rows:
        own = words[len(TEXTS) if r.doc_id is None else r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own)
        assert r.base_score == pytest.approx(base) and r.train_tokens == total and r.score < 0
        assert (r.n_tokens, r.n_known) == (len(own), sum(counts[w] > 0 for w in own))
    model = language_model.ContextMixer(np.zeros((len(language_model.ORDERS), 1 << 8, 2), np.float32), 8)
    following = model.log10([b" th" + bytes([b]) for b in range(256)]) - model.log10([b" th"])
    assert (10.0**following).sum() == pytest.approx(1, abs=1e-4)
    assert language_model.score_documents(no_docs, F.lit(True), bits=12).count() == 0


def test_language_model_is_tuned_on_every_training_text(spark, monkeypatch):
    # Predictors that know nothing leave one correction, learned from the bits of all texts.
    blank = lambda units, bits: np.zeros((len(language_model.ORDERS), 1 << bits, 2), np.float32)
    monkeypatch.setattr(language_model, "count_contexts", blank)
    texts = {i: prose(i, 5) + "~" * (i % 50) for i in range(300)}
    rows = language_model.score_documents(spark.createDataFrame([*texts.items()], "doc_id long, text string"), F.lit(False), bits=12)
    bits = {i: "".join(f"{b:08b}" for b in text.encode() + b"\xff") for i, text in texts.items()}
    ones, zeros = (sum(b.count(bit) for b in bits.values()) for bit in "10")
    odds = math.log((ones + 10) / (zeros + 10)) / 2
    for r in rows.collect():
        own = bits[r.doc_id]
        cost = own.count("1") * math.log1p(math.exp(-odds)) + own.count("0") * math.log1p(math.exp(odds))
        assert r.score == pytest.approx(-cost / math.log(10), rel=1e-5)


def test_toxicity_reads_clauses_and_learns_stems(spark):
    grammar = toxicity.Grammar()
    score = lambda text: float(grammar.scores(np.array([grammar.channels(text)]))[0])
    assert score("You are an idiot.") > 0.5 > score("He said she called them an idiot.") > score("A calm day.")
    texts = [(i, f"{prose(i, 30)} zorgle{WORDS[i % 15]}" if i % 3 == 0 else prose(i, 30), int(i % 3 == 0)) for i in range(90)]
    rows = spark.createDataFrame([*texts, (999, None, 0)], "doc_id long, text string, toxic int")
    learned = toxicity.learn_grammar(rows.drop("toxic"), rows.select("doc_id", "toxic").where("doc_id % 2 = 0"))
    held = toxicity.score_toxicity(rows, learned).where("doc_id % 2 = 1").collect()
    assert all((r.score >= 0.3) == bool(r.toxic) for r in held)


def test_word_encoding_is_the_best_path_and_decodes(spark, docs, no_docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = sentence_pieces.Pieces.load(model)
    scores = {t: s for t, s, n in zip(pieces.texts, pieces.scores, pieces.normal) if n}
    rows = sentence_pieces.encode_corpus(docs.where("length(text) < 900"), model).collect()
    for r in rows:
        assert r.decoded == r.word
        word = r.word.replace(" ", "▁")
        best = [0.0]
        for end in range(1, len(word) + 1):
            best.append(max((best[a] + scores[word[a:end]] for a in range(end) if word[a:end] in scores), default=-math.inf))
        if math.isfinite(best[-1]):
            assert sum(pieces.scores[i] for i in r.ids) == pytest.approx(best[-1])
    assert sentence_pieces.encode_corpus(no_docs, model).count() == 0


@pytest.mark.parametrize("head", [1 << 17, 8])
def test_documents_decode_to_their_texts(spark, docs, no_docs, head, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "HEAD", head)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    spaced = "  two  spaces,\n\na line break\tand a tab \n"
    rows = docs.where("length(text) < 900 or text is null").select("doc_id", "text")
    rows = rows.union(spark.createDataFrame([(2**60, spaced), (2**60, "stone river")], rows.schema))
    found = sentence_pieces.encode_documents(rows, model).collect()
    assert Counter((r.doc_id, r.decoded) for r in found) == Counter((r.doc_id, r.text or "") for r in rows.collect())
    words = {r.word: r.ids for r in sentence_pieces.encode_corpus(rows, model).collect()}
    assert next(r.ids for r in found if r.decoded == "stone river") == words[" stone"] + words[" river"]
    assert sentence_pieces.encode_documents(no_docs, model).count() == 0


def test_texts_are_encoded_where_they_are_read(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    # Made up for the test: a word of 20,000 letters, and characters that no piece covers.
    texts = ["stoneriver" * 2000, "a \U0001f9ec\u10d0 b", "\n", "", None, "stone \n\n  river "]
    rows = spark.createDataFrame(list(enumerate(texts)), "key int, body string")
    found = sentence_pieces.encode_documents(rows, model, "key", "body")
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r.key: r.decoded for r in found.collect()} == {i: text or "" for i, text in enumerate(texts)}


def test_a_training_bit_is_predicted_without_itself():
    counts = np.array([[[0, 0], [3, 1]]], np.float32)
    aside = language_model.set_aside(counts)
    # Two places for every slot: its next bit is 0, or 1.
    expected = [0, 0, math.log(1.3 / 2.3), math.log(0.3 / 3.3)]
    assert aside[0].tolist() == pytest.approx(expected, abs=1e-6) and counts.tolist() == [[[0, 0], [3, 1]]]
