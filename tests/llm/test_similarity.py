"""Shingle joins, passage removal and components against brute force on small invented corpora."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tripmart.llm.components import components
from tripmart.llm.ngram_join import similar_documents
from tripmart.llm.substring_dedup import remove_repeats, without_words

SCHEMA = "doc_id long, text string, id long, document string, cell int"


def corpus(seed: int) -> list[tuple]:
    """Invented texts with exact and near copies, a shared passage, blanks, nulls and repeated rows."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choice("abcdeé") for _ in range(3))
    shared = [word() for _ in range(60)]
    rows = []
    for k in range(40):
        words = [word() for _ in range(pick.randint(1, 150))]
        if k % 4 == 0:
            words[len(words) // 2 : len(words) // 2] = shared
        rows.append((k * 3, " ".join(words)))
        if k % 3 == 0:
            changed = list(words)
            changed[pick.randrange(len(words))] = "CHANGED"
            rows += [(k * 3 + 1, "\n".join(changed)), (k * 3 + 2, " ".join(words).upper())]
    rows += [(500, None), (501, ""), (502, " \t\n"), (503, "one"), (504, "ONE"), (505, "two words"), (None, "no id")]
    rows += [rows[0], (506, "long " * 30_000)]
    return [(i, t, 7, "x", None) for i, t in rows]


def lowered(text: str | None) -> list[str]:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()


def linked(rows: list[tuple], size: int, percent: int) -> dict:
    sets = []
    for i, text, *_ in rows:
        words = lowered(text)
        grams = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
        sets.append((i, grams))
    top = {i: i for i, _ in sets}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if None not in (i, j) and a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                top[high] = low
    return {i: (len(g), find(i)) for i, g in sets}


@pytest.mark.parametrize(("size", "threshold", "percent"), [(3, "0.9", 90), (5, "0.8", 80)])
def test_similar_documents_match_brute_force(spark, size, threshold, percent):
    rows = corpus(size)
    found = similar_documents(spark.createDataFrame(rows, SCHEMA), shingle_words=size, threshold=threshold).collect()
    assert len(found) == len(rows)
    assert {r["id"]: (r["n_shingles"], r["component"]) for r in found} == linked(rows, size, percent)


def test_large_candidate_sets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("tripmart.llm.ngram_join.BLOCK_SHINGLES", 300)
    rows = corpus(1)
    found = similar_documents(spark.createDataFrame(rows, SCHEMA), shingle_words=3, threshold="0.9").collect()
    assert {r["id"]: (r["n_shingles"], r["component"]) for r in found} == linked(rows, 3, 90)


def test_repeated_passages_match_brute_force(spark):
    rows = corpus(2)
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    first: dict[tuple, int] = {}
    expected = {}
    for i, text, *_ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = (text or "").split()
        gone = set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k : k + 50]), i) < i:
                gone.update(range(k, k + 50))
        expected[i] = (" ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone))
    expected[None] = ("no id", 2, 0)
    assert len(found) == len(rows)
    assert {r["document"]["doc_id"]: (r["kept"], r["n_words"], r["n_removed"]) for r in found} == expected
    assert any(n for _, _, n in expected.values())
    assert found[0]["document"]["document"] == "x"


def test_cut_texts_keep_their_layout(spark):
    passage = " ".join(f"w{k}" for k in range(50))
    texts = [passage, f"One:\n\n  first\n{passage}\n\tthen é\n", f"\n{passage}", f"{passage} {passage}\n\nend ", None, " \n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["document"]["doc_id"]: r["kept"] for r in remove_repeats(docs, layout=True).collect()}
    assert found == {0: passage, 1: "One:\n\n  first\nthen é\n", 2: "\n", 3: "end ", 4: "", 5: " \n"}
    places = np.array([0, 2, 4])
    assert without_words(b"a b c", places, places + 1, np.array([False, True, False])) == b"b "


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert similar_documents(nothing).collect() == []
    assert remove_repeats(nothing).collect() == []


def test_components_of_a_long_path_and_a_hub(spark):
    path = [(k, k + 1) for k in range(100, 160)]
    hub = [(999, k) for k in range(1, 50)]
    odd = [(None, 3), (7000, 7000), (1, 999)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(path + hub + odd, "a long, b long")).collect()}
    assert found == {k: 100 for k in range(101, 161)} | {k: 1 for k in (999, *range(2, 50))}
