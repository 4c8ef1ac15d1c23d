"""Toxicity scores by weak supervision.

Voters are words, word stems (which also catch inflected insults) and patterns:
several words of one stem in a text, masked words, shouting, piled-up marks.
Those that stand out in a bounded sample of labelled texts are kept.  A
generative label model then estimates from the votes alone how often each voter
fires in toxic and in clean texts and how far voters only echo each other.  Its
posteriors, not the labels, are the targets of the linear classifier that
scores texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.ngram_join import shingle_sets
from tripmart.llm.store import Stored
from tripmart.llm.words import binary

_WORD = re.compile(r"\w{3,}")
STEMS = (4, 5, 6)
REPEATS = (2, 3)
PRECISION = 100  # a voter fires this many times as often in toxic texts as in clean ones
PATTERNS = {
    "masked word": re.compile(r"\b\w+[*@#$]+\w+\b"),
    "shouting": re.compile(r"\b[A-Z]{3,}(?:\W+[A-Z]{3,})+\b"),
    "piled-up marks": re.compile(r"[!?]{2,}"),
}


def roots(word: str) -> list[str]:
    """The word itself and its stems, marked by a star."""
    return [word, *(f"{word[:k]}*" for k in STEMS if len(word) >= k)]


def signals(text: str, found: Iterable[str]) -> set[str]:
    """Signals of a text whose different words have the roots ``found``: "abcd*2" stands for two words of the stem "abcd*"."""
    counts = Counter(found)
    out = set(counts)
    out.update(f"{root}{k}" for root, n in counts.items() if n > 1 and root[-1] == "*" for k in REPEATS if n >= k)
    out.update(name for name, pattern in PATTERNS.items() if pattern.search(text))
    return out


def label_posteriors(votes: np.ndarray, counts: np.ndarray, start: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each row of ``votes`` (rows x voters, 0 or 1; ``counts`` texts each) is toxic, without the rows' labels.

    Expectation maximisation over two hidden classes.  ``start`` (voters x 2)
    holds first guesses of how often each voter fires in toxic and in clean
    texts; from then on only the votes count.  A voter that doesn't fire
    abstains; only the silence of all of them is evidence for a clean text.  A
    voter's evidence is divided by one plus its correlations, inside the classes,
    with the others that fire in the same text, so ten voters that always fire
    together count as one.
    """
    silent = votes.sum(axis=1) == 0
    events = np.hstack([votes, silent[:, None]]).astype(float)
    posterior = np.where(silent, 0.02, votes @ (start[:, 0] / start.sum(axis=1)) / np.maximum(votes.sum(axis=1), 1))
    for _ in range(rounds):
        rates, spread = [], 0.0
        for weight in (posterior * counts, (1 - posterior) * counts):
            rate = (weight @ events + 0.05) / (weight.sum() + 1)
            off = events - rate
            spread = spread + (off * weight[:, None]).T @ off
            rates.append(rate)
        scale = np.sqrt(np.maximum(np.diag(spread), 1e-9))
        alike = spread / np.outer(scale, scale)
        echo = np.maximum(events @ np.where(alike > 0.3, alike, 0), 1)
        evidence = (events / echo) @ np.log(rates[0] / rates[1])
        prior = np.clip((posterior @ counts) / counts.sum(), 0.01, 0.99)
        new = 1 / (1 + np.exp(-np.clip(evidence + np.log(prior / (1 - prior)), -30, 30)))
        if np.abs(new - posterior).max() < 1e-4:
            break
        posterior = new
    return posterior


def fit_logistic(rows: np.ndarray, counts: np.ndarray, targets: np.ndarray, ridge: float = 0.05, rounds: int = 25) -> np.ndarray:
    """Weights, the constant last, of a logistic regression on targets from 0 to 1, by Newton's method.

    Each row stands for as many texts as ``counts`` says.
    """
    rows = np.hstack([rows, np.ones((len(rows), 1))])
    weights = np.zeros(rows.shape[1])
    penalty = np.full(len(weights), ridge)
    penalty[-1] = 1e-3
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (counts * (targets - chance)) - penalty * weights
        bend = (rows * (counts * (chance * (1 - chance) + 1e-6))[:, None]).T @ rows + np.diag(penalty)
        weights += np.linalg.solve(bend, slope)
    return weights


@dataclass
class ToxicityModel:
    """Weights by signal; ``found`` remembers which words matter."""

    weights: dict[str, float]
    constant: float
    _roots: set[str] = field(init=False, repr=False)
    _words: dict[str, tuple[str, ...]] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        self._roots = {re.sub(r"\*\d$", "*", name) for name in self.weights}

    def found(self, text: str | None) -> set[str]:
        """Signals of the model that ``text`` holds."""
        if len(self._words) > 300_000:
            self._words.clear()
        held: list[str] = []
        for word in set(_WORD.findall((text or "").lower())):
            hits = self._words.get(word)
            if hits is None:
                hits = self._words[word] = tuple(root for root in roots(word) if root in self._roots)
            held.extend(hits)
        return signals(text or "", held) & self.weights.keys()

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.constant + sum(self.weights[s] for s in self.found(text)), -30, 30))))


def _sample(labelled: DataFrame, text_col: str, label_col: str, per_class: int) -> Stored | None:
    """About ``per_class`` texts of each label, near copies only once: (label, text); none without both labels.

    A text's smallest and largest shingle hash stand for it: near copies
    share at least one of them almost always, other texts hardly ever.
    """
    rows = labelled.select(labelled[text_col].alias("text"), labelled[label_col].cast("int").alias("label")).where(
        "text IS NOT NULL AND label IN (0, 1)"
    )
    counts = dict(rows.groupBy("label").count().collect())
    if len(counts) < 2:
        return None
    share = F.when(F.col("label") == 1, min(1.0, per_class / counts[1])).otherwise(min(1.0, per_class / counts[0]))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = [(s[0], s[-1]) if len(s) else (0, 0) for s in shingle_sets(binary(batch["text"]), 5)]
            table = np.array(ends, np.uint64).reshape(-1, 2).view(np.int64)
            columns = [batch["label"], batch["text"], pa.array(table[:, 0].copy()), pa.array(table[:, 1].copy())]
            yield pa.record_batch(columns, ["label", "text", "low", "high"])

    picked = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))
    marked = picked.mapInArrow(mark, "label int, text string, low long, high long")
    once = marked.groupBy("label", "low").agg(F.min(F.struct("text", "high")).alias("first"))
    return Stored(once.groupBy("label", "first.high").agg(F.min("first.text").alias("text")).select("label", "text"), "labelled")


def _surprise(held: Column, texts: int, overall: Column) -> Column:
    """Log-likelihood ratio of ``held`` hits in ``texts`` texts to the share ``overall``."""
    missed = texts - held
    part = lambda n, p: F.when(n > 0, n * F.log(n / texts / p)).otherwise(0.0)
    return part(held, overall) + part(missed, 1 - overall)


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", per_class: int = 4000) -> ToxicityModel:
    """Fit the model on about ``per_class`` texts of each label (1 toxic, 0 clean), picked by a hash of the text.

    Every signal that stands out becomes a voter; the sample bounds their
    number.  Rows without a text or label are ignored.  Without texts of both
    labels every score is 0.
    """
    stored = _sample(labelled, text_col, label_col, per_class)
    if stored is None:
        return ToxicityModel({}, -30.0)
    sample = stored.df
    sizes = dict(sample.groupBy("label").count().collect())
    n1, n0 = sizes[1], sizes[0]

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                held = signals(text, (root for w in set(_WORD.findall(text.lower())) for root in roots(w)))
                yield pa.record_batch([pa.array(list(held), pa.string()), pa.array([label] * len(held), pa.int32())], ["signal", "label"])

    toxic, clean = (F.count_if(F.col("label") == k) for k in (1, 0))
    seen = sample.mapInArrow(spell, "signal string, label int").groupBy("signal").agg(toxic.alias("t"), clean.alias("c"))
    tried = Stored(seen.where("t >= 3"), "signals")
    overall = (F.col("t") + F.col("c")) / (n1 + n0)
    surprise = _surprise(F.col("t"), n1, overall) + _surprise(F.col("c"), n0, overall)
    # By chance alone about one signal of all that were tried gets this far.
    stands_out = (surprise > float(np.log(max(2, tried.df.count())))) & (F.col("t") / n1 > PRECISION * F.col("c") / n0)
    chosen = tried.df.where(stands_out).orderBy("signal").collect()
    tried.drop()
    if not chosen:
        stored.drop()
        return ToxicityModel({}, -30.0)
    names = [r["signal"] for r in chosen]
    start = np.array([(r["t"] / n1, r["c"] / n0) for r in chosen])
    draft = ToxicityModel(dict.fromkeys(names, 0.0), 0.0)
    place = {name: k for k, name in enumerate(names)}

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = [sorted(place[s] for s in draft.found(t)) for t in batch["text"].to_pylist()]
            yield pa.record_batch([pa.array(votes, pa.list_(pa.int32()))], ["votes"])

    ballots = sample.select("text").mapInArrow(vote, "votes array<int>").groupBy("votes").count().orderBy("votes").collect()
    stored.drop()
    votes = np.zeros((len(ballots), len(names)))
    for row, ballot in enumerate(ballots):
        votes[row, ballot["votes"]] = 1
    counts = np.array([ballot["count"] for ballot in ballots], float)
    weights = fit_logistic(votes, counts, label_posteriors(votes, counts, start))
    return ToxicityModel(dict(zip(names, weights[:-1].tolist())), float(weights[-1]))


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Probability from 0 to 1 that ``text`` is toxic; null and empty texts score as texts without any signal."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return score(text)
