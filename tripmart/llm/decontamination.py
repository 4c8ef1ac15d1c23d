"""Benchmark passages in a corpus, found by a prefix-filtered set join.

A benchmark item is a series of windows of ten words, and each window is a set
of five-word shingles.  A text holds the window only if it holds all of its
shingles, so a single one is a sufficient prefix to join on: the rarest.

1. One pass over the corpus counts the shingles that the benchmark has.
   Windows with a shingle that no text has can't occur and end here.
2. Each other window is joined by its rarest shingle.  A second pass finds the
   places of these shingles and notes the words around them.
3. The shingle's position in the window says where the window would start in
   the text.  If it fits there, its words are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.sieve import may_hold, sieve
from tripmart.llm.store import Stored
from tripmart.llm.words import Words, binary, slices, split_words, window_hashes


def _wording(words: Words, start: int, stop: int) -> list[bytes]:
    return [words.data[a:b].tobytes() for a, b in zip(words.starts[start:stop], words.ends[start:stop])]


def _windows(window: int, shingle: int):
    """Arrow function: (item, text) to a row for each window of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = binary(batch.column(1))
            for row in range(len(texts)):
                words = split_words(texts[row : row + 1], lower=True, plain=True)
                size = min(window, len(words.hashes))
                if not size:
                    continue
                hashes = window_hashes(words.hashes, min(shingle, size)).view(np.int64)
                starts = range(len(words.hashes) - size + 1)
                all_words = _wording(words, 0, len(words.hashes))
                yield pa.record_batch(
                    [
                        batch.column(0).take(pa.array([row] * len(starts))),
                        pa.array([b" ".join(all_words[at : at + size]).decode() for at in starts]),
                        pa.array([size] * len(starts), pa.int32()),
                        pa.array([hashes[at : at + size - min(shingle, size) + 1] for at in starts], pa.list_(pa.int64())),
                    ],
                    ["item", "wording", "size", "shingles"],
                )

    return run


def _places(words: Words, sizes: list[int], table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and text of each shingle that ``table`` may hold, in order of place."""
    hashes, starts, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for size in sizes:
        found = window_hashes(words.hashes, size)
        at = np.flatnonzero(may_hold(table, found))
        owner = np.searchsorted(words.first, at, "right") - 1
        inside = at + size <= words.first[owner + 1]
        hashes.append(found[at[inside]])
        starts.append(at[inside])
        owners.append(owner[inside])
    at = np.concatenate(starts)
    order = np.argsort(at, kind="stable")
    return np.concatenate(hashes)[order], at[order], np.concatenate(owners)[order]


def _counts(sizes: list[int], table: np.ndarray):
    """Arrow function: (id, text) to how often shingles of the sieve occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = binary(batch.column(1))
            for a, b in slices(texts):
                hashes, _, _ = _places(split_words(texts[a:b], lower=True, plain=True), sizes, table)
                found, count = np.unique(hashes, return_counts=True)
                yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(count.astype(np.int64))], ["shingle", "places"])

    return run


def _candidates(sizes: list[int], table: np.ndarray, window: int):
    """Arrow function: (id, text) to id, number of words and the places of shingles with the words around."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = binary(batch.column(1))
            for a, b in slices(texts):
                words = split_words(texts[a:b], lower=True, plain=True)
                hashes, at, owner = _places(words, sizes, table)
                low = np.maximum(words.first[owner], at - window + 1)
                high = np.minimum(words.first[owner + 1], at + window)
                around = [w for x, y in zip(low, high) for w in _wording(words, x, y)]
                places = pa.StructArray.from_arrays(
                    [
                        pa.array(hashes.view(np.int64)),
                        pa.array((at - words.first[owner]).astype(np.int32)),
                        pa.array((at - low).astype(np.int32)),
                        pa.ListArray.from_arrays(
                            pa.array(np.concatenate(([0], np.cumsum(high - low))).astype(np.int32)),
                            pa.array(around, pa.binary()).cast(pa.string()),
                        ),
                    ],
                    ["shingle", "at", "before", "words"],
                )
                ends = np.cumsum(np.bincount(owner, minlength=b - a))
                yield pa.record_batch(
                    [
                        batch.column(0).slice(a, b - a),
                        pa.array(np.diff(words.first).astype(np.int64)),
                        pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)).astype(np.int32)), places),
                    ],
                    ["id", "n_words", "places"],
                )

    return run


def _rarest(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """The shingle to join each wording on; wordings with a shingle that the corpus lacks are left out."""
    return (
        windows.dropDuplicates(["wording"])
        .select("wording", "size", F.size("shingles").alias("n"), F.posexplode("shingles").alias("offset", "shingle"))
        .join(counts, "shingle")
        .groupBy("wording", "size", "n")
        .agg(F.count("*").alias("known"), F.min(F.struct("places", "shingle", "offset")).alias("rarest"))
        .where("known = n")
        .select("wording", "size", "rarest.shingle", "rarest.offset")
    )


def contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    shingle: int = 5,
) -> DataFrame:
    """Find every occurrence of a ``window``-word passage of ``items`` in ``docs``.

    Returns one row per row of ``docs``: ``id``, ``n_words``, ``n_hit`` (words
    inside an occurrence) and ``items`` (the distinct ids of the items found,
    null if there are none).  Words are runs of letters, digits and non-ASCII
    characters; the case of A-Z doesn't matter.  An item of fewer words is one
    passage.  Null and empty texts have no words and match nothing.  Rows that
    share an id, or have none, are judged each on its own; an item without an
    id marks words but isn't listed.
    """
    passages = Stored(
        items.select(items[item_col].alias("item"), items[item_text_col].alias("text")).mapInArrow(
            _windows(window, shingle),
            T.StructType([T.StructField("item", items.schema[item_col].dataType), *T.StructType.fromDDL("wording string, size int, shingles array<long>")]),
        ),
        "passages",
    ).df
    sizes = [r[0] for r in passages.select(F.least("size", F.lit(shingle))).distinct().collect()]
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    wanted = sieve(passages.select(F.explode("shingles").alias("shingle")).distinct())
    counts = texts.mapInArrow(_counts(sizes, wanted), "shingle long, places long").groupBy("shingle").agg(F.sum("places").alias("places"))
    prefixes = Stored(_rarest(passages, counts), "prefixes").df

    places = "places array<struct<shingle: long, at: int, before: int, words: array<string>>>"
    found = Stored(
        texts.mapInArrow(
            _candidates(sizes, sieve(prefixes.select("shingle").distinct()), window),
            T.StructType([T.StructField("id", docs.schema[id_col].dataType), *T.StructType.fromDDL(f"n_words long, {places}")]),
        ).withColumn("row", F.monotonically_increasing_id()),
        "candidates",
    ).df
    hits = Stored(
        found.select("row", F.inline("places"))
        .join(prefixes, "shingle")
        .withColumn("start", F.col("before") - F.col("offset"))
        .where("start >= 0 AND start + size <= size(words)")
        .where("array_join(slice(words, start + 1, size), ' ') = wording")
        .select("row", (F.col("at") - F.col("offset")).alias("start"), "size", "wording"),
        "hits",
    ).df

    before = Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered = (
        hits.groupBy("row", "start").agg((F.col("start") + F.max("size")).alias("stop"))
        .withColumn("done", F.greatest("start", F.coalesce(F.max("stop").over(before), F.lit(0))))
        .groupBy("row").agg(F.sum(F.greatest(F.lit(0), F.col("stop") - F.col("done"))).alias("n_hit"))
    )
    named = (
        hits.select("row", "wording").distinct()
        .join(passages.select("wording", "item").distinct(), "wording")
        .groupBy("row").agg(F.collect_set("item").alias("items"))
    )
    return (
        found.select("row", "id", "n_words").join(covered, "row", "left").join(named, "row", "left")
        .select("id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), "items")
    )
