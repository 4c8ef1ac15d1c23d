"""Packing and segmentation: exact round trips, limits, and brute force on short words."""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import product
from zlib import crc32

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.llm.jobs import piece_segmentations
from tripmart.llm.packing import Limits, pack
from tripmart.llm.segmentation import Segmenter, decoded, encoded, piece_scores, segmented
from tripmart.llm.tokens import encoder

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
PIECES = os.path.join(FOLDER, "piece_bpe_32k.model")
TEXTS = [None, "", " ", "a", "it's  two\n\n spaces\t", "日本語 ▁ 🎉 ².", "<|endoftext|> is text", "word " * 3000, "x" * 5000, "a", "don't 'll '''s"]


@pytest.fixture(scope="module")
def segmenter() -> Segmenter:
    return Segmenter(PIECES)


@pytest.mark.parametrize("control", [True, False])
def test_ids_equal_those_of_the_tokenizer_file(control):
    reference = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    reference.encode_special_tokens = not control
    for text in [*TEXTS[1:], "an end  <|endoftext|>\n <|endoftext|><|endoftext|> and <|endoftext"]:
        assert np.frombuffer(encoder(RANKS, control)(text), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("limits", [Limits(), Limits(tokens=64, segments=2, loss_tokens=40)])
def test_packing_keeps_every_token_within_the_limits(spark, limits):
    rows = [(k, t, "Question?" if k % 2 else None, k) for k, t in enumerate(TEXTS * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, prompt string, start int")
    found = pack(docs, RANKS, prompt_col="prompt", limits=limits).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        documents[r["document"]["doc_id"]].append((r["start"], bytes(r["ids"])))
        prompt = len(encoder(RANKS)("Question?")) // 4 if r["document"]["doc_id"] % 2 else 0
        stop = r["start"] + len(r["ids"]) // 4
        sequences[r["sequence_id"]].append((r["offset"], len(r["ids"]) // 4, stop - max(r["start"], min(prompt, stop))))
    for k, text, prompt, _ in rows:
        ids = encoder(RANKS)(prompt or "") + encoder(RANKS)(text or "") + bytes(4)
        assert b"".join(part for _, part in sorted(documents[k])) == ids
    for parts in sequences.values():
        parts.sort()
        assert [at for at, _, _ in parts] == [sum(n for _, n, _ in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n, _ in parts) <= limits.tokens and len(parts) <= limits.segments
        assert sum(loss for _, _, loss in parts) <= limits.loss_tokens


def test_packing_leaves_little_padding(spark):
    docs = spark.createDataFrame([(k, "some words " * (k % 700)) for k in range(800)], "doc_id long, text string")
    sequences = pack(docs, RANKS).groupBy("sequence_id").agg((F.sum(F.octet_length("ids")) / 4).cast("int").alias("length"))
    lengths = [r["length"] for r in sequences.collect()]
    padding = sum(0 if n & (n - 1) == 0 else 1024 - n for n in lengths)
    assert padding <= 0.01 * sum(lengths)


def test_packing_an_empty_table(spark):
    assert pack(spark.createDataFrame([], "text string"), RANKS).collect() == []


def test_n_best_segmentations_match_brute_force(segmenter):
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    floor = -float(vocabulary.get_piece_size())
    scores = {vocabulary.id_to_piece(k).replace("▁", " "): vocabulary.get_score(k) for k in range(259, vocabulary.get_piece_size())}
    for word in (" hello", " there", " aaaa", "  x"):
        totals = []
        for cuts in product((False, True), repeat=len(word) - 1):
            parts, part = [], word[0]
            for letter, cut in zip(word[1:], cuts):
                parts, part = ([*parts, part], letter) if cut else (parts, part + letter)
            parts.append(part)
            if all(p in scores for p in parts):
                totals.append(sum(max(scores[p], floor) for p in parts))
        assert [s for s, _ in segmenter.stretch(word, 5)] == sorted(totals, reverse=True)[:5]


def test_runners_up_of_a_text_combine_its_words(segmenter):
    text = "hello there hello"
    options = [segmenter.stretch(w, 4) for w in (" hello", " there", " hello")]
    totals = sorted((sum(s for s, _ in mix) for mix in product(*options)), reverse=True)[:4]
    found = segmenter.encode(text, 4)
    assert [s for s, _ in found] == totals
    assert len({ids for _, ids in found}) == 4


def test_segmentations_stay_the_same_when_stretches_are_forgotten(segmenter):
    forgetful = Segmenter(PIECES, limit=4)
    for text in [*TEXTS[1:], "hello there", "hello 日本語 there", *TEXTS[1:]]:
        assert forgetful.encode(text, 3) == segmenter.encode(text, 3)
        assert all(forgetful.decode(ids) == text for _, ids in forgetful.encode(text, 3))


def test_best_of_a_stretch_tells_the_loss_of_the_second_best(segmenter):
    for word in (" hello", " there", " aaaa", "  x", "日本語", "🎉²"):
        loss, score, ids = segmenter.best(word)
        found = segmenter.stretch(word, 2)
        assert (score, np.array(ids, "<u4").tobytes()) == found[0]
        assert loss == (score - found[1][0] if len(found) > 1 else np.inf)


def test_scores_from_texts_keep_known_words_whole(spark):
    plain = [t for t in TEXTS if "▁" not in (t or "")]  # the library takes this character for a space
    texts = [*plain, *["understanding the international relations, and the house near the water."] * 50]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    scores = piece_scores(PIECES, docs, limit=5)
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    counts = np.ones(vocabulary.get_piece_size())
    for text in filter(None, texts):
        np.add.at(counts, vocabulary.encode(text), 1)
    assert np.allclose(np.frombuffer(scores), np.log(counts / counts.sum()))
    best = docs.where("text LIKE 'under%'").select(segmented(PIECES, F.col("text"), scores).alias("best")).first()["best"]
    ids = np.frombuffer(best["ids"], "<u4").tolist()
    assert ids == vocabulary.encode(texts[-1])
    assert vocabulary.id_to_piece(ids[0]) == "▁understanding"
    assert np.isclose(best["score"], np.frombuffer(scores)[ids].sum())


def test_job_returns_the_next_best_segmentations(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", FOLDER)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    known = Segmenter(PIECES, piece_scores(PIECES, docs))
    for r in piece_segmentations(spark, str(tmp_path), 3).collect():
        text = TEXTS[r["doc_id"]]
        if text is None:
            assert r["next_best"] is None
            continue
        expected = known.encode(text, 3)[1:]
        assert [(o["score"], o["ids_crc32"]) for o in r["next_best"]] == [(s, crc32(ids)) for s, ids in expected]
        assert all(o["round_trip"] for o in r["next_best"])


def test_segmentation_round_trip(spark):
    docs = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    both = docs.select("text", encoded(PIECES, F.col("text"), 3).alias("best")).select("text", F.explode_outer("best.ids").alias("ids"))
    for r in both.select("text", decoded(PIECES, F.col("ids")).alias("again")).collect():
        assert r["again"] == r["text"]
    for r in docs.select("text", segmented(PIECES, F.col("text")).alias("best")).collect():
        assert r["best"]["exact"] is (None if r["text"] is None else True)
