"""Document fingerprints against a plain computation, on texts made up for these tests."""

import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from forkline.llm import imatch

PUNCTUATION = re.compile(r"[\s!-/:-@\[-`{-~]+")


def texts() -> list[str]:
    """Unrelated texts and 300 copies of one text that differ in a word each."""
    drawn = np.random.default_rng(5)
    plain = [" ".join(f"w{n}" for n in drawn.zipf(1.3, 80) % 3000) for _ in range(300)]
    base = [f"base{n}" for n in range(90)]
    copies = []
    for n in range(300):
        changed = list(base)
        changed[n % 90] = f"W{n % 40}."
        copies.append(" ".join(changed))
    return plain + copies + ["", "  ", "lone", "lone", plain[0]]


def signed(term: int) -> int:
    return term - (term >> 63 << 64)


def subsets(found: list[str]) -> list[dict[int, tuple]]:
    """The sorted terms of every subset, by text."""
    sets = [{xxhash.xxh64_intdigest(w, 42) for w in PUNCTUATION.split(t.lower()) if w} for t in found]
    held = Counter(term for text in set(found) for term in sets[found.index(text)])
    total = len(set(found))
    least, most = max(2, imatch.LEAST_SHARE * total), max(2, imatch.MOST_SHARE * total)
    out = []
    for terms in sets:
        kept = [t for t in terms if least <= held[t] <= most]
        spare = sorted(terms - set(kept), key=lambda t: (held[t] if held[t] > most else 2**62, signed(t)))
        kept += spare[: max(0, imatch.LEAST_TERMS - len(kept))]
        own = {}
        for size in range(imatch.SIZES):
            for term in sorted(kept):
                if (term >> 8) % 4**size == 0:
                    own.setdefault(term % 16 + 16 * size, []).append(term)
        out.append({n: tuple(x) for n, x in own.items()})
    return out


@pytest.fixture(scope="module")
def compared(spark):
    found = texts()
    docs = spark.createDataFrame(list(enumerate(found)), "doc_id long, text string").repartition(5)
    return found, {r.doc_id: r for r in imatch.edited_fingerprints(docs).collect()}


def test_likeness_equals_comparing_the_terms_of_all_subsets(compared):
    found, rows = compared
    own = subsets(found)
    for n, (one, other) in enumerate(zip(own, own[1:])):
        if one and other:
            equal = sum(other.get(subset) == terms for subset, terms in one.items())
            assert rows[n].near_next == pytest.approx(equal / len(one.keys() | other.keys())), n


def test_near_copies_stay_alike_however_many_there_are(compared):
    _, rows = compared
    copies = [rows[n] for n in range(300, 599)]
    assert min(r.near_next for r in copies) > 0.4 and min(r.near_edited for r in copies[:-1]) > 0.2
    assert np.mean([rows[n].near_next for n in range(299)]) < 0.1
    assert rows[602].fingerprint == rows[603].fingerprint and rows[602].near_next == 1
    assert rows[0].fingerprint == rows[604].fingerprint


def test_lexicon_counts_copies_once_without_moving_other_texts(spark, monkeypatch):
    texts = ["shared one"] * 5 + ["shared two", "shared three", "alone"]
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    hashed = spark.range(1).select(F.xxhash64(F.lit("shared"))).first()[0]
    found = imatch.lexicon(docs)
    assert re.search("BroadcastHashJoin.*LeftAnti", found._jdf.queryExecution().executedPlan().toString())
    assert [tuple(r) for r in found.collect()] == [(hashed, 3)]
    monkeypatch.setattr(imatch, "MOST_SENT", 0)
    assert [tuple(r) for r in imatch.lexicon(docs).collect()] == [(hashed, 3)]
