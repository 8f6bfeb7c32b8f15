"""Score documents for toxicity with a weighted clause grammar.

Small transducers recognise insults, threats, their targets, negation and
reported speech.  Composed, they read a clause from left to right and send each
insult or threat to a channel: plain, aimed at someone, negated or reported.
What a channel weighs is learned from labelled documents, as are the insult
stems a language uses beyond the seed list.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.llm.worker_memory import release, releases_memory

# Seed words of the grammar, in English, German, French and Spanish.
INSULTS = """asshole bastard bitch clown cretin disgusting dumb dumbass fool idiot idiots imbecile jerk loser losers
moron morons pathetic retard scum scumbag stupid trash vermin worthless
abschaum arschloch drecksau dummkopf idioten trottel versager wichser
abruti connard connasse crétin débile imbécile minable ordure salaud
basura cabrón escoria estúpido gilipollas idiota inútil patético pendejo""".split()
THREATS = """kill murder hurt shoot stab strangle beat destroy
töten umbringen erschießen tuer frapper égorger matar golpear""".split()
INTENTS = "will gonna going werde werden vais voy".split()
TARGETS = """you your yours youre he she they them him her those these
du dich dir ihr euch tu toi te vous vos eres tú ti usted ustedes""".split()
NEGATIONS = "not no never isnt arent dont nicht kein keine nie pas jamais nunca".split()
REPORTS = """said says wrote called calls quoted quote reported claimed
sagte schrieb nannte dit écrit appelé dijo escribió llamó""".split()

WORD = re.compile(r"[^\W\d_]+")
CLAUSE_END = re.compile(r"[.!?;:\n]+")
CHANNELS = ("plain", "aimed", "negated", "reported", "threat")
#: What a channel weighs before labels are seen: one clear insult reaches 0.5.
PRIOR = np.array([-3.0, 3.0, 3.5, 0.5, 1.0, 4.0])
#: Shortest learned stem; longer forms of it count as the same insult.
STEM = 4


@dataclass
class Grammar:
    """Insult stems with weights, and the weights of the channels."""

    stems: dict[str, float] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=PRIOR.copy)

    def __post_init__(self):
        self.insults = dict.fromkeys(INSULTS, 1.0)
        self.threats = set(THREATS)
        self.heads = {w[:STEM] for w in [*self.stems, *INSULTS, *THREATS]}
        self.longest = max(map(len, self.stems), default=0)
        self.roles = {w: role for role, words in
                      (("i", INTENTS), ("t", TARGETS), ("n", NEGATIONS), ("r", REPORTS)) for w in words}

    def insult(self, word: str) -> float:
        found = self.insults.get(word, 0.0)
        for end in range(STEM, min(len(word), self.longest) + 1):
            found = max(found, self.stems.get(word[:end], 0.0))
        return max(found, self.stems.get(word + "$", 0.0))

    def read_clause(self, words: list[str], channels: list[float]) -> None:
        """Run the composed transducers over one clause."""
        aimed = intent = reported = False
        negated = 0  # words that an earlier negation still reaches
        for word in words:
            role = self.roles.get(word)
            if role == "n":
                negated = 4
            elif role:
                aimed, intent, reported = aimed or role == "t", intent or role == "i", reported or role == "r"
            elif word[:STEM] in self.heads:
                if weight := self.insult(word):
                    channels[3 if reported else 2 if negated else 1 if aimed else 0] += weight
                elif intent and word in self.threats and not negated:
                    channels[3 if reported else 4] += 1.0
            negated = max(0, negated - 1)

    def channels(self, text: str | None) -> list[float]:
        """Matched weight by channel, dampened so that length alone adds little."""
        sums = [0.0] * len(CHANNELS)
        lowered = (text or "").lower()
        heads = self.heads
        if any(word[:STEM] in heads for word in WORD.findall(lowered)):
            for clause in CLAUSE_END.split(lowered):
                self.read_clause(WORD.findall(clause), sums)
        return [math.log2(1 + x) for x in sums]

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + features @ self.weights[1:], -30, 30)))


#: Stems that a task counts before it passes the counts on.
MOST_COUNTED = 100_000


def _labelled(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` labelled texts, drawn by a hash of the id."""
    drawn = (
        labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(limit)
    )
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def _learn_stems(rows: DataFrame, most: int) -> dict[str, float]:
    """Word stems that mark toxic documents far beyond chance.

    A stem counts once for each different word that it starts in a document,
    so a family of insults shows even in few documents; repeated texts count once.
    """

    @releases_memory
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by, docs = (Counter(), Counter()), Counter()

        def counted() -> pd.DataFrame:
            rows = [(stem, by[1][stem], by[0][stem], n) for stem, n in docs.items()]
            for counter in (*by, docs):
                counter.clear()
            return pd.DataFrame(rows, columns=["stem", "toxic", "clean", "docs"])

        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = {w for w in WORD.findall((text or "").lower()) if len(w) >= STEM}
                stems = Counter(w[:n] for w in words for n in range(STEM, min(len(w), 8) + 1))
                stems.update(w + "$" for w in words)
                by[toxic].update(stems)
                docs.update(stems.keys())
                if len(docs) > MOST_COUNTED:
                    yield counted()
        yield counted()

    rows = rows.dropDuplicates(["text"])
    sizes = dict(rows.groupBy("toxic").agg(F.sum(F.length("text"))).collect())
    toxic_text, clean_text = sizes.get(1) or 0, sizes.get(0) or 0
    if not toxic_text or not clean_text:
        return {}
    share = toxic_text / (toxic_text + clean_text)
    counts = rows.mapInPandas(count, "stem string, toxic long, clean long, docs long").groupBy("stem").agg(
        *[F.sum(name).alias(name) for name in ("toxic", "clean", "docs")]
    )
    seen = F.col("toxic") + F.col("clean")
    # Twice the log-likelihood ratio against toxic text at its usual share.
    ratio = 2 * (
        F.col("toxic") * F.log(F.col("toxic") / (seen * share))
        + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (seen * (1 - share)))).otherwise(0.0)
    )
    marked = (
        counts.where("docs > 1").where(F.col("toxic") > 0.95 * seen).withColumn("ratio", ratio)
        .where("ratio > 24").orderBy(F.desc("ratio"), "stem").limit(most).collect()
    )
    kept: dict[str, float] = {}
    for row in sorted(marked, key=lambda r: (len(r.stem), r.stem)):
        if not any(row.stem[:n] in kept for n in range(STEM, len(row.stem))):
            kept[row.stem] = row.toxic / (row.toxic + row.clean)
    return kept


def _fit_channels(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic weights near the prior, by Newton steps."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = PRIOR.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - toxic) + 0.5 * (weights - PRIOR)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(x.shape[1]), gradient)
        weights -= np.clip(step, -2, 2)
    return weights


def learn_grammar(docs: DataFrame, labels: DataFrame, max_labelled: int = 12_000, max_stems: int = 2_000) -> Grammar:
    """Fit the grammar on labelled documents.

    ``labels`` has doc_id and toxic (1 or 0; others are ignored).  At most
    ``max_labelled`` documents are used, drawn by a hash of their id.  Without
    labels of both kinds the seed words and prior weights stay.
    """
    rows = _labelled(docs, labels, max_labelled)
    grammar = Grammar(_learn_stems(rows, max_stems))

    @releases_memory
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            frame = pd.DataFrame([grammar.channels(text) for text in batch["text"]], columns=list(CHANNELS))
            yield frame.assign(toxic=batch["toxic"].to_numpy())

    table = rows.mapInPandas(read, ", ".join(f"{c} double" for c in CHANNELS) + ", toxic int").toPandas()
    if table["toxic"].nunique() == 2:
        grammar.weights = _fit_channels(table[list(CHANNELS)].to_numpy(), table["toxic"].to_numpy())
    return grammar


def score_toxicity(docs: DataFrame, grammar: Grammar, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a toxicity score from 0 to 1 in ``score_col``.

    Whole texts are read; null and empty texts get the score of a text without
    matches.  All columns and repeated rows are kept; an existing column
    named ``score_col`` is replaced.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        features = np.array([grammar.channels(text) for text in texts], dtype=float).reshape(-1, len(CHANNELS))
        release()
        return pd.Series(grammar.scores(features))

    return docs.withColumn(score_col, score(F.col(f"`{text_col}`")))
