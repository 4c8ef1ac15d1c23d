"""Removal of long word passages that repeat across documents, by a compacted de Bruijn graph.

A passage is a window of 50 consecutive words.  Comparing every window of a
corpus would shuffle a row per word, so the graph is sparse: of the 10-word
k-mers in a window only the one with the smallest hash is an edge, and equal
windows always pick the same one.  The windows that pick one occurrence of a
k-mer are consecutive; together they are a path of the graph.

1. Each document turns into its paths, one row for about twenty words.
2. Equal paths meet in an aggregation.  All but those of the first document
   are repeats as a whole: this is where unbranched repeats end.
3. Where a k-mer lies on several different paths the graph branches.  Only
   there the source coordinates are looked up and single windows compared.
4. Each document receives the word spans found and drops those words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.store import Stored
from tripmart.llm.words import binary, first_smallest, slices, span_hashes, split_words, window_hashes


def _paths(window: int, kmer: int):
    """Arrow function: (id, mark, text) to a row for each path of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = binary(batch.column(2))
            for a, b in slices(texts):
                words = split_words(texts[a:b])
                owner = np.repeat(np.arange(b - a), np.diff(words.first))
                starts = np.arange(max(0, len(words.hashes) - window + 1))
                starts = starts[words.first[1:][owner[starts]] - starts >= window]
                kmers = window_hashes(words.hashes, kmer)
                edges = first_smallest(kmers, window - kmer + 1)[starts] if len(starts) else starts
                new = np.flatnonzero(np.diff(edges, prepend=-1))
                begin, count = starts[new], np.diff(new, append=len(starts))
                rows = owner[begin]
                yield pa.record_batch(
                    [
                        *(batch.column(k).slice(a, b - a).take(pa.array(rows)) for k in (0, 1)),
                        pa.array(kmers[edges[new]].view(np.int64)),
                        pa.array(span_hashes(words.hashes, begin, begin + count + window - 1).view(np.int64)),
                        pa.array((begin - words.first[rows]).astype(np.int32)),
                        pa.array(count.astype(np.int32)),
                    ],
                    ["id", "mark", "edge", "path", "at", "windows"],
                )

    return run


def _windows(window: int):
    """Arrow function: (id, mark, text, paths) to a row for each window of the listed paths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = binary(batch.column(2))
            lists = batch.column(3)
            for a, b in slices(texts):
                words = split_words(texts[a:b])
                hashes = window_hashes(words.hashes, window)
                part = lists.slice(a, b - a)
                paths = part.flatten()
                edge, at, count = (paths.field(k).to_numpy() for k in range(3))
                rows = np.repeat(np.arange(b - a), np.diff(part.offsets.to_numpy()))
                which = np.repeat(np.arange(len(at)), count)
                place = at[which] + np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
                source = pa.array(rows[which])
                yield pa.record_batch(
                    [
                        *(batch.column(k).slice(a, b - a).take(source) for k in (0, 1)),
                        pa.array(edge[which]),
                        pa.array(hashes[words.first[rows[which]] + place].view(np.int64)),
                        pa.array(place.astype(np.int32)),
                    ],
                    ["id", "mark", "edge", "hash", "at"],
                )

    return run


def without_words(text: bytes, starts: np.ndarray, ends: np.ndarray, keep: np.ndarray) -> bytes:
    """``text`` without the words not in ``keep`` and the white space after them; all other bytes stay."""
    change = np.flatnonzero(np.diff(keep.astype(np.int8), prepend=1, append=1))
    parts, at = [], 0
    for first, after in zip(change[::2], change[1::2]):
        parts.append(text[at : starts[first]])
        at = starts[after] if after < len(keep) else ends[-1]
    return b"".join([*parts, text[at:]])


def _cut(layout: bool):
    """Arrow function: drop the words in ``spans`` (last column) from ``text`` (the one before)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            document, column, lists = (batch.column(k) for k in range(3))
            texts = binary(column)
            kept_texts, counts = [], []
            for a, b in slices(texts):
                words = split_words(texts[a:b])
                part = lists.slice(a, b - a)
                for row, (low, high) in enumerate(zip(words.first[:-1], words.first[1:])):
                    n, spans = int(high - low), part[row]
                    change = np.zeros(n + 1, np.int32)
                    if spans.is_valid and len(spans.values):
                        np.add.at(change, spans.values.field(0).to_numpy(), 1)
                        np.add.at(change, spans.values.field(1).to_numpy(), -1)
                    keep = np.cumsum(change[:-1]) == 0
                    raw = texts[a + row].as_py()
                    if layout:
                        begin = words.texts[row]
                        kept_texts.append(without_words(raw, words.starts[low:high] - begin, words.ends[low:high] - begin, keep))
                    else:
                        kept_texts.append(b" ".join([w for w, k in zip(raw.split(), keep.tolist()) if k]))
                    counts.append((n, n - int(keep.sum())))
            numbers = np.array(counts, np.int64).reshape(-1, 2)
            yield pa.record_batch(
                [document, pa.array(kept_texts, pa.binary()).cast(pa.string()), pa.array(numbers[:, 0].copy()), pa.array(numbers[:, 1].copy())],
                ["document", "kept", "n_words", "n_removed"],
            )

    return run


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50, kmer: int = 10, layout: bool = False
) -> DataFrame:
    """Drop each word covered by a ``window``-word passage that also starts in a document with a smaller id.

    Returns one row per input row: ``document`` (a struct of all its columns,
    whatever their names), ``kept`` (the words left, joined by one space, or with
    ``layout`` between their own line breaks and blanks), ``n_words`` and
    ``n_removed`` (long).  Words split at ASCII white space and
    count as they stand.  Passages are judged on the input, so the first copy
    always stays whole.  Null texts have no words.  Texts shorter than the
    window, repeats inside one document and rows with a null id keep every word.
    """
    rows = docs.select(
        F.struct(*(docs[c] for c in docs.columns)).alias("document"),
        docs[id_col].cast("long").alias("id"),
        F.xxhash64(docs[text_col]).alias("mark"),
        docs[text_col].alias("text"),
    )
    texts = rows.where("id IS NOT NULL AND text IS NOT NULL").select("id", "mark", "text")
    stored = Stored(
        texts.mapInArrow(_paths(window, kmer), "id long, mark long, edge long, path long, at int, windows int"), "paths"
    )
    paths = stored.df
    firsts = paths.groupBy("edge", "path").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    branches = (
        firsts.groupBy("edge")
        .agg(F.count("*").alias("paths"), F.min("first_id").alias("low"), F.max("last_id").alias("high"))
        .where("high > low")
    )
    known = firsts.join(branches, "edge")
    repeated = Stored(
        paths.join(known, ["edge", "path"]).select(
            "id", "mark", "edge", "at", "windows", (F.col("id") > F.col("first_id")).alias("whole"), (F.col("paths") > 1).alias("branch")
        ).where("whole OR branch"),
        "repeats",
    )
    stored.drop()
    whole = repeated.df.where("whole").select("id", "mark", F.struct("at", (F.col("at") + F.col("windows") + window - 1).alias("stop")).alias("span"))
    listed = repeated.df.where("NOT whole").groupBy("id", "mark").agg(F.collect_list(F.struct("edge", "at", "windows")).alias("paths"))
    windows = Stored(
        texts.join(listed, ["id", "mark"]).mapInArrow(_windows(window), "id long, mark long, edge long, hash long, at int"), "windows"
    ).df
    earlier = windows.groupBy("edge", "hash").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("high > low")
    single = (
        windows.join(earlier, ["edge", "hash"])
        .where("id > low")
        .select("id", "mark", F.struct("at", (F.col("at") + window).alias("stop")).alias("span"))
    )
    spans = whole.union(single).groupBy("id", "mark").agg(F.collect_set("span").alias("spans"))
    schema = T.StructType(
        [rows.schema["document"], T.StructField("kept", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    )
    return rows.join(spans, ["id", "mark"], "left").select("document", "text", "spans").mapInArrow(_cut(layout), schema)
