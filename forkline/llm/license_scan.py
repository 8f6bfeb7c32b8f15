"""Find licence statements in documents.

A positional index over short licence templates is looked up with the rarest
words of every template that a document may hold (by document frequency over the
whole corpus), among them one of each mandatory phrase, so that no template hides
another.  Each hit tells where the template would start; that place counts once the
template's mandatory phrases stand there word for word.  Plain phrases are searched for beside it and always reported.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words are runs of ASCII letters and digits and of all other non-ASCII characters.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}

#: Phrase and the label it gives.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Label, statement as licences word it, and the phrases that must stand in it.
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     ["permission is hereby granted free of charge"]),
    ("mit", "released under the mit license", ["mit license"]),
    ("apache-2", "licensed under the apache license version 2 0 the license",
     ["apache license version 2"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     ["redistribution and use in source and binary forms"]),
    ("gpl-3", "this work is licensed under the gnu general public license version 3",
     ["gnu general public license", "version 3"]),
    ("gpl-2", "under the terms of the gnu general public license version 2",
     ["gnu general public license", "version 2"]),
    ("gpl-3", "under the terms of the gnu general public license as published by the free software foundation either version 3",
     ["gnu general public license as published by the free software foundation", "version 3"]),
    ("gpl-2", "under the terms of the gnu general public license as published by the free software foundation either version 2",
     ["gnu general public license as published by the free software foundation", "version 2"]),
    ("lgpl", "under the terms of the gnu lesser general public license", ["gnu lesser general public license"]),
    ("agpl-3", "under the terms of the gnu affero general public license version 3",
     ["gnu affero general public license"]),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", ["mozilla public license"]),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license",
     ["creative commons attribution"]),
    ("cc-by-nc", "licensed under cc by nc 4 0", ["cc by nc"]),
    ("cc-by-sa", "licensed under cc by sa 4 0", ["cc by sa"]),
    ("cc0", "dedicated to the public domain under cc0 1 0 universal", ["cc0"]),
    ("all-rights-reserved", "copyright all rights reserved", ["all rights reserved"]),
]


class TemplateIndex:
    """Positional postings of the template words, with their rarity."""

    def __init__(self, templates: list[tuple[str, str, list[str]]], rarity: dict[str, float] | None = None):
        self.templates = [(label, text.split(), [p.split() for p in phrases]) for label, text, phrases in templates]
        self.postings: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, words, _) in enumerate(self.templates):
            for place, word in enumerate(words):
                self.postings[word].append((number, place))
        self.needed = [frozenset(w for p in phrases for w in p) for _, _, phrases in self.templates]
        self.rarity = rarity or dict.fromkeys(self.postings, 1.0)

    def _rank(self, word: str) -> tuple[float, str]:
        return -self.rarity.get(word, 0.0), word

    def find(self, words: list[str], present: set[str], lookups: int) -> dict[str, float]:
        """Labels whose template is verified, with the matched share of its weight."""
        possible = {n for n, needed in enumerate(self.needed) if needed <= present}
        if not possible:
            return {}
        hits: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number in possible:
            _, template, phrases = self.templates[number]
            rarest = sorted(present.intersection(template), key=self._rank)[:lookups]
            for word in {*rarest, *(min(phrase, key=self._rank) for phrase in phrases)}:
                hits[word] += [(number, at) for other, at in self.postings[word] if other == number]
        starts = {(number, place - at) for place, word in enumerate(words) if word in hits for number, at in hits[word]}
        found: dict[str, float] = {}
        for number, start in starts:
            label, template, phrases = self.templates[number]
            area = words[max(0, start - 2) : start + len(template) + 3]
            if all(next(places(area, phrase), None) is not None for phrase in phrases):
                weights = [self.rarity.get(w, 0.0) + 1e-9 for w in template]
                same = sum(x for i, x in enumerate(weights) if 0 <= start + i < len(words) and words[start + i] == template[i])
                found[label] = max(found.get(label, 0.0), same / sum(weights))
        return found


def places(words: list[str], phrase: list[str]) -> Iterator[int]:
    """Starts of every consecutive occurrence of ``phrase``."""
    at = -1
    while True:
        try:
            at = words.index(phrase[0], at + 1)
        except ValueError:
            return
        if words[at : at + len(phrase)] == phrase:
            yield at


def _words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def word_rarity(docs: DataFrame, vocabulary: set[str], text_col: str = "text") -> dict[str, float]:
    """Inverse document frequency of the given words over all documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, total = Counter(), 0
        for batch in batches:
            total += len(batch)
            for text in batch["text"]:
                seen.update(vocabulary.intersection(_words(text)))
        yield pd.DataFrame([("", total), *seen.items()], columns=["word", "docs"])

    rows = docs.select(F.col(f"`{text_col}`").alias("text")).mapInPandas(count, "word string, docs long")
    counts = dict(rows.groupBy("word").agg(F.sum("docs")).collect())  # one row per template word
    total = counts.pop("", 0)
    return {word: float(np.log((total + 1) / (counts.get(word, 0) + 1))) for word in vocabulary}


def scan_licenses(
    docs: DataFrame,
    templates: list[tuple[str, str, list[str]]] = TEMPLATES,
    phrases: dict[str, str] = PHRASES,
    lookups: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Licence labels of every document, one row each.

    Returns doc_id, n_words, n_base (places where a phrase stands), first_word
    and last_word (smallest and largest such place; null without one),
    base_labels and labels (distinct, sorted, comma-joined; labels adds the
    verified templates) and score (1 for a phrase, else the best matched share
    of a template, 0 without any).  Null and empty texts have no words; a null
    id stays; repeated rows each give a row; other columns are ignored.
    """
    wanted = [(phrase.split(), label) for phrase, label in phrases.items()]
    index = TemplateIndex(templates)
    index.rarity = word_rarity(docs, set(index.postings), text_col)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].array, batch["text"]):
                words = _words(text)
                present = set(words)
                base, labels = [], set()
                for phrase, label in wanted:
                    if present.issuperset(phrase) and (found := list(places(words, phrase))):
                        base += found
                        labels.add(label)
                more = index.find(words, present, lookups)
                rows.append((
                    doc_id, len(words), len(base), min(base, default=None), max(base, default=None),
                    ",".join(sorted(labels)), ",".join(sorted(labels | set(more))),
                    1.0 if base else min(1.0, max(more.values(), default=0.0)),
                ))
            names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
            frame = pd.DataFrame(rows, columns=names)
            yield frame.astype({"doc_id": "Int64", "first_word": "Int64", "last_word": "Int64"})

    return docs.selectExpr(f"cast(`{id_col}` as long) as doc_id", f"`{text_col}` as text").mapInPandas(
        scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double",
    )
