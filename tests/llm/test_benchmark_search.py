"""Benchmark passages, ranked search and whitening against brute force on small invented rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tripmart.llm import jobs
from tripmart.llm.decontamination import contamination
from tripmart.llm.ranked_search import best, ranked
from tripmart.llm.whitening import principal_components, whiten

DOCS = "doc_id long, text string, id long, item string, places int"
ITEMS = "item_id long, text string, wording string, score int"


def terms(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def corpus(seed: int) -> tuple[list[tuple], list[tuple]]:
    """Invented texts that share passages with invented benchmark items, with blanks, nulls and repeats."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choice("abÉ1") for _ in range(pick.randint(1, 3)))
    items = [(k, " ".join(word() for _ in range(pick.randint(11, 30)))) for k in range(12)]
    items += [(12, "Two words"), (13, "one"), (14, None), (15, ""), (16, items[0][1]), (17, "a " * 14), (None, items[1][1]), items[2]]
    docs = []
    for k in range(60):
        words = [word() for _ in range(pick.randint(0, 80))]
        if k % 3 == 0:
            source = terms(items[pick.randrange(12)][1])
            start = pick.randrange(len(source) - 9)
            words[len(words) // 2 : len(words) // 2] = source[start : start + pick.randint(8, 20)]
        docs.append((k * 7 % 60, "; ".join(words).upper() if k % 2 else "\n".join(words)))
    docs += [(100, None), (101, ""), (102, " ,.;"), (103, "TWO-words"), (104, "a " * 40_000), (105, docs[0][1]), (106, docs[0][1])]
    return [(i, t, 1, "x", None) for i, t in docs], [(i, t, "x", None) for i, t in items]


@pytest.mark.parametrize("seed", [1, 2])
def test_contamination_marks_every_occurrence(spark, seed):
    docs, items = corpus(seed)
    docs += [(None, items[0][1], 1, "x", None), docs[0]]
    windows: dict[tuple, set] = {}
    for item, text, *_ in items:
        words = terms(text)
        size = min(10, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[at : at + size]), set()).add(item)
    expected = []
    for doc, text, *_ in docs:
        words, hit, found = terms(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                items_here = windows.get(tuple(words[at : at + size]))
                if items_here:
                    hit.update(range(at, at + size))
                    found |= items_here - {None}
        expected.append((doc, len(words), len(hit), sorted(found)))
    result = contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    found = [(r.id, r.n_words, r.n_hit, sorted(r["items"] or [])) for r in result.collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert sum(1 for row in expected if row[2]) > 15


@pytest.mark.parametrize("seed", [3, 4])
def test_ranked_equals_scoring_every_document(spark, seed):
    docs, items = corpus(seed)
    counted = [(doc, Counter(terms(text))) for doc, text, *_ in docs if terms(text)]
    n, length = len(counted), sum(c.total() for _, c in counted)
    held = Counter(term for _, c in counted for term in c)
    expected = {}
    for item, text, *_ in items:
        scores = Counter()
        for doc, c in counted:
            m = 75 + 25 * c.total() * n // length
            for term in terms(text):
                if term in c:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * held[term] + 1)))
                    scores[doc] += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 12 * m))
        if item is not None:
            order = sorted((-score, doc) for doc, score in scores.items() if score > 0)[:20]
            expected.update({(item, rank): (doc, -score) for rank, (score, doc) in enumerate(order, 1)})
    result = ranked(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    assert {(r["item"], r["rank"]): (r.id, r.score) for r in result.collect()} == expected


def test_sequential_reads_stop_only_when_ranks_and_scores_are_certain():
    pick = np.random.default_rng(5)
    for _ in range(50):
        size = int(pick.integers(1, 2000))
        lists, total = [], np.zeros(size, np.int64)
        for _ in range(int(pick.integers(1, 6))):
            docs = pick.permutation(size)[: int(pick.integers(1, size + 1))]
            scores = np.sort(pick.integers(1, 9, len(docs)))[::-1]
            total[docs] += scores
            lists.append((docs, scores))
        docs, scores = best(lists, size, 5, 0)
        assert (total[docs] == scores).all()
        last = np.sort(total)[::-1][min(5, size) - 1]
        assert set(np.flatnonzero((total >= last) & (total > 0))) <= set(docs)


def test_whitened_vectors_have_unit_covariance(spark):
    pick = np.random.default_rng(6)
    values = (pick.normal(size=(300, 6)) @ pick.normal(size=(6, 6)) * 100).astype(int)
    rows = [(k, v.tolist(), "x", 1) for k, v in enumerate(values)]
    rows += [(900, rows[0][1], "x", 1), (900, rows[0][1], "x", 1), (901, None, "x", 1), (902, [1, None, 2, 3, 4, 5], "x", 1), (903, [], "x", 1), (904, [7], "x", 1)]
    result = whiten(spark.createDataFrame(rows, "vec_id long, whole array<long>, n string, component int"), "vec_id", "whole").collect()
    distinct = np.unique(values, axis=0)
    centred = distinct - distinct.mean(0)
    covariance = centred.T @ centred / len(distinct)
    eigenvalues, axes = np.linalg.eigh(covariance)
    assert len(result) == 4 * 302
    for r in result:
        x = np.array(rows[0][1] if r.id == 900 else rows[r.id][1])
        expected = (x - distinct.mean(0)) @ axes[:, -r.component] / math.sqrt(eigenvalues[-r.component])
        assert abs(r.whitened) == pytest.approx(abs(expected), rel=1e-6, abs=1e-9)
        assert r.explained == pytest.approx(eigenvalues[-r.component] / eigenvalues.sum())
        assert r.deviation == sum((len(distinct) * int(a) - int(s)) ** 2 for a, s in zip(x, distinct.sum(0)))
        assert r.n == len(distinct) and r.identity_error < 1e-9


def test_components_of_singular_matrices():
    line = np.outer([1.0, 2.0, 2.0], [1.0, 2.0, 2.0])
    values, axes = principal_components(line, 4)
    assert values == pytest.approx([9.0])
    assert np.abs(axes[:, 0]) == pytest.approx([1 / 3, 2 / 3, 2 / 3])
    assert len(principal_components(np.zeros((3, 3)), 4)[0]) == 0


def test_empty_tables(spark):
    docs, items = corpus(7)
    no_docs, no_items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    some_docs, some_items = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)
    assert contamination(no_docs, some_items).count() == 0
    assert {r.n_hit for r in contamination(some_docs, no_items).collect()} == {0}
    assert ranked(no_docs, some_items).count() == ranked(some_docs, no_items).count() == 0
    for rows in ([], [(1, None)], [(1, [2, 3]), (2, [2, 3])]):
        assert whiten(spark.createDataFrame(rows, "vec_id long, whole array<long>"), "vec_id", "whole").count() == 0


def test_jobs_return_the_stated_columns(spark, odd_tables):
    hit = jobs.benchmark_contamination(spark, odd_tables)
    assert hit.dtypes == [
        ("doc_id", "bigint"), ("n_words", "bigint"), ("n_hit", "bigint"), ("n_items", "bigint"), ("items_sha256", "string"), ("contaminated", "boolean"),
    ]
    clean = hit.where("n_items = 0").select("items_sha256", "contaminated").distinct().collect()
    assert [tuple(r) for r in clean] == [("e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855", False)]
    assert jobs.benchmark_matches(spark, odd_tables).dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert jobs.whitened_vectors(spark, odd_tables).dtypes == [
        ("vec_id", "bigint"), ("component", "int"), ("n", "bigint"), ("deviation", "bigint"), ("whitened", "double"), ("explained", "double"),
        ("identity_error", "double"),
    ]
