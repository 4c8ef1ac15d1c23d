"""Stages of the corpus pipeline on rows with missing and repeated ids."""

from __future__ import annotations

from corpus_pipeline import drop_near_copies, drop_repeated_passages


def test_near_copies_with_null_and_repeated_ids(spark, tmp_path):
    one, two, three = (" ".join(f"{name}{k}" for k in range(60)) for name in "abc")
    rows = [(1, one), (1, one), (1, two), (2, one + " more"), (3, three), (3, three), (4, None), (4, None), (None, "x y"), (None, "x y"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = drop_near_copies(spark, docs, str(tmp_path)).collect()
    expected = [(1, one), (1, two), (3, three), (4, None), (None, "x y"), (None, None)]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, expected))


def test_cut_documents_keep_their_layout_and_columns(spark, tmp_path):
    passage = " ".join(f"w{k}" for k in range(50))
    rows = [(1, passage, 9, "a"), (2, passage, 9, "b"), (3, f"One:\n\n  first\n{passage}\n  last", 9, "c"), (4, None, None, "d"), (None, passage, 9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, kept string")
    cut = drop_repeated_passages(spark, docs, str(tmp_path))
    assert cut.columns == docs.columns
    left = "One:\n\n  first\nlast"
    expected = [(1, passage, len(passage), "a"), (3, left, len(left), "c"), (4, None, None, "d"), (None, passage, len(passage), None)]
    assert sorted(map(str, map(tuple, cut.collect()))) == sorted(map(str, expected))
