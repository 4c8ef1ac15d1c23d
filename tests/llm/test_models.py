"""Trained models on invented labelled texts, fingerprints, vector search and license notices."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tripmart.llm import language_id, toxicity
from tripmart.llm.fingerprints import boundaries, containment, fingerprint
from tripmart.llm.license_scan import licenses
from tripmart.llm.successors import with_successors
from tripmart.llm.vector_search import nearest

WORDS = {
    "en": "the and of which house water thinking would with this",
    "de": "der und das welches haus wasser denken würde mit dieses",
    "fr": "le et de lequel maison eau pensée serait avec cette",
    "es": "el y de cual casa agua pensar sería con esta",
}


def test_languages_are_told_apart_on_unseen_texts(spark):
    pick = random.Random(3)
    rows = [(" ".join(pick.choices(WORDS[lang].split(), k=12)), lang, k) for lang in WORDS for k in range(60)]
    rows += [(None, "en", 0), ("12 345", None, 0)]
    docs = spark.createDataFrame(rows, "text string, lang string, k int")
    model = language_id.train(docs.where("k < 30"))
    found = docs.where("k >= 30 OR text IS NULL OR lang IS NULL").select("text", "lang", language_id.language(model, F.col("text")).alias("p")).collect()
    right = [r["p"]["lang"] == r["lang"] for r in found if r["lang"] and r["text"]]
    assert np.mean(right) > 0.97
    assert all(0 <= r["p"]["score"] <= 1 for r in found)
    assert language_id.train(docs.limit(0)).predict("any text") == ("und", 0.0)
    assert model.predict(None)[0] == model.predict("12 345 !")[0] == "und"


def test_toxicity_on_unseen_texts(spark):
    """The insults are invented words; half of them are inflected."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdefghij", k=5))
    insults = ["zorkel", "blimpfa", "quaxton"]
    rows = []
    for k in range(900):
        words = [word() for _ in range(40)]
        if k % 6 == 0:
            words[3:6] = [pick.choice(insults) + pick.choice(["", "en", "ism"]) for _ in range(3)]
        rows.append((" ".join(words), int(k % 6 == 0), k))
    rows += [(None, 1, 0), ("", 0, 0), ("text", None, 0)]
    docs = spark.createDataFrame(rows, "text string, toxic int, k int")
    model = toxicity.train(docs.where("k < 600"))
    found = docs.where("k >= 600").select("toxic", toxicity.toxicity(model, F.col("text")).alias("score")).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["toxic"] == 1) for r in found]) > 0.97
    assert 0 <= model.score(None) == model.score("") < 0.5
    assert toxicity.train(docs.where("toxic = 0")).score("zorkel") < 0.5


def test_toxicity_finds_many_rare_insults(spark):
    """Made-up insults, each in about one of thirty toxic texts; a toxic text copied often makes no voters of its own words."""
    pick = random.Random(8)
    word = lambda: "".join(pick.choices("abcdefghij", k=6))
    insults = ["".join(pick.choices("klmnopqrst", k=7)) for _ in range(100)]
    rows = []
    for k in range(2400):
        words = [word() for _ in range(30)]
        if k % 2:
            words[3:6] = pick.sample(insults, 3)
        rows.append((" ".join(words), k % 2, k))
    copied = [word() for _ in range(60)]
    rows += [(" ".join([*copied, f"copy{k}"]), 1, 0) for k in range(200)]
    docs = spark.createDataFrame(rows, "text string, toxic int, k int").repartition(4)
    model = toxicity.train(docs.where("k < 1800"))
    found = docs.where("k >= 1800").select("toxic", toxicity.toxicity(model, F.col("text")).alias("score")).collect()
    assert np.mean([r["score"] >= 0.5 for r in found if r["toxic"]]) > 0.95
    assert np.mean([r["score"] < 0.5 for r in found if not r["toxic"]]) > 0.99
    assert not set(copied) & model.weights.keys()


def test_label_model_needs_no_labels():
    """Ten voters that echo each other weigh like one, and silence means clean."""
    votes = np.zeros((100, 12))
    votes[:20, :10] = 1
    votes[15:30, 10:] = 1
    found = toxicity.label_posteriors(votes, np.ones(100), np.tile([0.2, 0.001], (12, 1)))
    assert (found[:30] > 0.5).all() and (found[30:] < 0.1).all()


def test_signals_of_words_stems_and_patterns():
    held = toxicity.signals("ABC DEF! b*d!!", [r for w in ("zorken", "zorkel") for r in toxicity.roots(w)])
    assert {"zorken", "zork*", "zork*2", "zorke*2", "masked word", "shouting", "piled-up marks"} <= held
    assert "zork*3" not in held and "zorken2" not in held


def test_fingerprints_survive_shifts():
    pick = random.Random(1)
    text = "".join(pick.choices("abcdefgh ", k=4000))
    assert boundaries(text.encode())[-1] == 4000 and boundaries(b"") == []
    assert containment(fingerprint(text), fingerprint("new start " + text)) > 0.95
    assert containment(fingerprint(text), fingerprint("".join(pick.choices("ijklmnop ", k=4000)))) < 0.05
    assert fingerprint(None) == fingerprint("") == "" and containment("", "") == 1.0 and containment("", fingerprint("abc")) == 0.0


def test_successors_wrap_around(spark):
    for count in (0, 1, 2, 50):
        rows = [(k * 7, f"t{k}" if k % 5 else None) for k in range(count)]
        docs = spark.createDataFrame([*rows, (None, "lost")], "doc_id long, text string").repartition(5)
        found = with_successors(docs, "doc_id", "text", str, lambda i, a, b: (i, a, b), "id long, own string, following string").collect()
        texts = [t or "" for _, t in rows]
        assert sorted(map(tuple, found)) == [(i, t, texts[(k + 1) % count]) for k, ((i, _), t) in enumerate(zip(rows, texts))]


def test_successors_of_ids_that_doubles_round(spark):
    pick = random.Random(4)
    ids = sorted({pick.randrange(-(2**63), 2**63) for _ in range(300)} | {2**63 - 1, 2**63 - 2, -(2**63)})
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string").repartition(3)
    found = with_successors(docs, "doc_id", "text", str, lambda i, a, b: (i, a, b), "id long, own string, following string").collect()
    assert sorted(map(tuple, found)) == [(i, str(i), str(j)) for i, j in zip(ids, ids[1:] + ids[:1])]


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("tripmart.llm.vector_search.BLOCK_VALUES", 2000)
    table = np.random.default_rng(0).integers(-120, 120, (150, 40))
    table[7] = table[9]
    table[20] *= 2**28  # sums beyond what a double holds exactly
    rows = [(k, v.tolist()) for k, v in enumerate(table)] + [(200, None), (201, [1, None]), (202, []), (None, [1] * 40)]
    docs = spark.createDataFrame(rows, "vec_id long, v array<long>")
    found = nearest(docs, "vec_id", "v", F.col("vec_id") % 10 == 0, 4).collect()
    expected = []
    for q in range(0, 150, 10):
        order = sorted((-int(table[q] @ table[k]), k) for k in range(150) if k != q)[:4]
        expected += [(q, rank + 1, k, -s) for rank, (s, k) in enumerate(order)]
    assert sorted(map(tuple, found)) == expected
    assert nearest(docs.limit(0), "vec_id", "v", F.lit(True), 4).collect() == []


def test_license_notices(spark):
    texts = [
        "é intro.\nReleased under the MIT License.",
        "LICENSED under the apache license version 2.0 and more; this work is licensed under the GNU General Public License, version 3.",
        "released under the stars of the night",
        None,
        "",
        "word " * 50_000 + "Licensed under CC BY-NC 4.0",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    found = dict(docs.select("k", licenses(F.col("text"))).collect())
    assert [[n["license"] for n in found[k]] for k in range(6)] == [["MIT"], ["Apache-2.0", "GPL-3.0"], [], [], [], ["CC-BY-NC-4.0"]]
    first = found[0][0]
    assert texts[0][first["start"] : first["stop"]] == "Released under the MIT License" and first["coverage"] == 1.0
