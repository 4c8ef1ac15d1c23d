"""Language identification in two steps: the family first, then the language within it.

Both steps let linear support vector machines decide between two classes at a
time, on hashed byte trigrams.  They are trained on a bounded sample of
labelled texts, and the few weights travel to the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Families of languages by ISO 639-1 code; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "da de en is nl no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "bg cs hr pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk tr uz",
    "semitic": "ar he mt",
    "indic": "bn gu hi mr ne pa ur",
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
BUCKETS = 1 << 12
UNKNOWN = "und"


def features(text: str) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams of the lower-case text, as a unit vector with a constant."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    grams = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)
    counts = np.sqrt(np.bincount((grams ^ (grams >> np.uint32(15))) & np.uint32(BUCKETS - 1), minlength=BUCKETS + 1))
    counts /= max(1.0, np.sqrt(counts @ counts))
    counts[BUCKETS] = 1.0
    return counts


def fit_svm(rows: np.ndarray, signs: np.ndarray, cost: float = 10.0, rounds: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by dual coordinate descent (Hsieh et al., 2008)."""
    weights, duals = np.zeros(rows.shape[1]), np.zeros(len(rows))
    lengths = (rows**2).sum(axis=1) + 0.5 / cost
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for k in order.permutation(len(rows)):
            gradient = signs[k] * (rows[k] @ weights) - 1 + duals[k] * 0.5 / cost
            new = max(0.0, duals[k] - gradient / lengths[k])
            weights += (new - duals[k]) * signs[k] * rows[k]
            duals[k] = new
    return weights


@dataclass(frozen=True)
class Duels:
    """One-versus-one classifiers of some classes: weights[k] decides pairs[k], positive for its first class."""

    classes: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray

    @staticmethod
    def fit(rows: np.ndarray, labels: np.ndarray) -> Duels:
        classes = sorted(set(labels.tolist()))
        pairs = list(combinations(range(len(classes)), 2))
        weights = []
        for a, b in pairs:
            use = (labels == classes[a]) | (labels == classes[b])
            weights.append(fit_svm(rows[use], np.where(labels[use] == classes[a], 1.0, -1.0)))
        return Duels(classes, pairs, np.array(weights).reshape(len(pairs), rows.shape[1]))

    def decide(self, row: np.ndarray) -> tuple[str, float]:
        """The class that wins most duels, ties by margin, and how sure its closest duel is (0.5 to 1)."""
        margins = self.weights @ row
        wins, least = np.zeros(len(self.classes)), np.full(len(self.classes), np.inf)
        for (a, b), margin in zip(self.pairs, margins):
            wins[a if margin >= 0 else b] += 1
            least[a], least[b] = min(least[a], margin), min(least[b], -margin)
        best = int(np.lexsort((-least, -wins))[0])
        return self.classes[best], float(1 / (1 + np.exp(-3 * min(max(least[best], 0.0), 200.0))))


@dataclass(frozen=True)
class LanguageModel:
    families: Duels
    languages: dict[str, Duels]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.families.classes or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        row = features(text)
        family, sure = self.families.decide(row)
        language, surer = self.languages[family].decide(row)
        return language, sure * surer


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 500) -> LanguageModel:
    """Fit the model on about ``per_language`` texts of each language, picked by a hash of the text.

    Rows without a text or label are ignored.  Without any labelled row every
    prediction is ``und``.
    """
    rows = labelled.select(labelled[text_col].alias("text"), labelled[lang_col].alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    shares = {r["lang"]: min(1.0, per_language / r["count"]) for r in rows.groupBy("lang").count().collect()}
    if not shares:
        return LanguageModel(Duels([], [], np.zeros((0, BUCKETS + 1))), {})
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")]
    picked = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))

    def describe(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"lang": part["lang"], "row": [features(t).astype(np.float32).tobytes() for t in part["text"]]})

    sample = picked.mapInPandas(describe, "lang string, row binary").toPandas().sort_values(["lang", "row"])
    vectors = np.stack([np.frombuffer(r, np.float32) for r in sample["row"]]).astype(float)
    languages = sample["lang"].to_numpy(str)
    families = np.array([_FAMILY.get(x, x) for x in languages])
    return LanguageModel(
        Duels.fit(vectors, families),
        {f: Duels.fit(vectors[families == f], languages[families == f]) for f in sorted(set(families.tolist()))},
    )


def language(model: LanguageModel, text: Column) -> Column:
    """Column (lang, score): the predicted language of ``text`` and its score from 0 to 1.

    Null texts and texts without a letter are ``und`` with score 0.
    """

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)
