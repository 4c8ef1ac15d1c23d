"""Ranked lexical search with sequential reads only (NRA, Fagin et al. 2001).

An index holds the query terms of every document.  Each task sorts its
documents' postings by impact, one list a term, and reads the lists of a query
side by side from the top.  A document's score is at least what was read of it,
and at most that plus the next impact of each list where it was not seen.  When
no unseen document can reach the best ones any more, reading goes on for the
candidates alone, until their places and scores are certain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.sieve import may_hold, sieve
from tripmart.llm.store import Stored
from tripmart.llm.words import binary, slices, split_words

FIRST_READ = 64  # postings of each list in the first read; every further one doubles
SHARD_POSTINGS = 4_000_000
QUERY_TERMS = 1_000_000  # terms of all queries that a task searches for at once


def _terms():
    """Arrow function: (id, text) to a row for each different term of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = binary(batch.column(1))
            for a, b in slices(texts):
                words = split_words(texts[a:b], lower=True, plain=True)
                owner = np.repeat(np.arange(b - a), np.diff(words.first))
                order = np.lexsort((words.hashes, owner))
                owner, hashes = owner[order], words.hashes[order]
                new = np.flatnonzero(np.diff(owner, prepend=-1).astype(bool) | np.diff(hashes, prepend=hashes[:1]).astype(bool))
                yield pa.record_batch(
                    [batch.column(0).slice(a, b - a).take(pa.array(owner[new])), pa.array(hashes[new].view(np.int64)), pa.array(np.diff(new, append=len(hashes)))],
                    ["id", "term", "times"],
                )

    return run


def _index(table: np.ndarray):
    """Arrow function: (id, text) to id, number of terms, and the terms of the sieve with their frequencies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = binary(batch.column(1))
            for a, b in slices(texts):
                words = split_words(texts[a:b], lower=True, plain=True)
                at = np.flatnonzero(may_hold(table, words.hashes))
                owner = np.searchsorted(words.first, at, "right") - 1
                order = np.lexsort((words.hashes[at], owner))
                owner, hashes = owner[order], words.hashes[at[order]]
                new = np.flatnonzero(np.diff(owner, prepend=-1).astype(bool) | np.diff(hashes, prepend=hashes[:1]).astype(bool))
                ends = np.concatenate(([0], np.cumsum(np.bincount(owner[new], minlength=b - a)))).astype(np.int32)
                yield pa.record_batch(
                    [
                        batch.column(0).slice(a, b - a),
                        pa.array(np.diff(words.first).astype(np.int64)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[new].view(np.int64))),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.diff(new, append=len(hashes)))),
                    ],
                    ["id", "length", "terms", "times"],
                )

    return run


def best(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the ``k`` best with at least ``least``, and their exact scores.

    ``lists`` holds per term the documents (numbers under ``size``) and their
    scores for it, highest first.  All documents of the k best are returned,
    with every tie of the last.
    """
    lower = np.zeros(size, np.int64)
    alive = np.ones(size, bool)
    at, step = 0, FIRST_READ
    while True:
        for docs, scores in lists:
            read = docs[at : at + step]
            stays = alive[read]
            lower[read[stays]] += scores[at : at + step][stays]
        at, step = at + step, 2 * step
        following = np.array([scores[at] if at < len(scores) else 0 for _, scores in lists])
        floor = max(1, least, int(np.partition(lower, size - k)[size - k]) if size >= k else 0)
        if following.sum() >= floor:
            continue  # a document not seen so far can still be one of the best
        upper = lower + following.sum()
        for (docs, _), score in zip(lists, following):
            upper[docs[:at]] -= score
        alive &= upper >= floor
        if (upper[alive] == lower[alive]).all():
            return np.flatnonzero(alive), lower[alive]


def _search(queries: dict[int, tuple[np.ndarray, np.ndarray]], documents: int, words: int, k: int):
    """Arrow function: rows of the index to the ``k`` best documents of this task for each query.

    ``queries`` maps a query's number to its terms (ascending) and their weights.
    """
    found = np.unique(np.concatenate([np.zeros(0, np.int64), *(terms for terms, _ in queries.values())]))

    def search(batches: list[pa.RecordBatch], top: dict[int, tuple[np.ndarray, np.ndarray]]) -> None:
        table = pa.Table.from_batches(batches).combine_chunks()
        ids, length = table["id"].to_numpy(), table["length"].to_numpy()
        lists = table["terms"].combine_chunks()
        doc = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
        terms, times = lists.flatten().to_numpy(), table["times"].combine_chunks().flatten().to_numpy()
        weight = 75 + 25 * length * documents // words
        impact = 1_000_000_000 * times // (1000 * times + 12 * weight[doc])
        order = np.lexsort((-impact, terms))
        terms, doc, impact = terms[order], doc[order], impact[order]
        low, high = np.searchsorted(terms, found), np.searchsorted(terms, found, "right")
        for query, (wanted, weights) in queries.items():
            places = np.searchsorted(found, wanted)
            parts = [(doc[low[p] : high[p]], impact[low[p] : high[p]] * w) for p, w in zip(places, weights) if low[p] < high[p] and w]
            if not parts:
                continue
            kept_ids, kept = top.get(query, (np.zeros(0, np.int64), np.zeros(0, np.int64)))
            docs, scores = best(parts, len(ids), k, int(kept[k - 1]) if len(kept) >= k else 0)
            all_ids, all_scores = np.concatenate((kept_ids, ids[docs])), np.concatenate((kept, scores))
            first = np.lexsort((all_ids, -all_scores))[:k]
            top[query] = all_ids[first], all_scores[first]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        waiting, postings = [], 0
        for batch in batches:
            waiting.append(batch)
            postings += len(batch.column(2).flatten())
            if postings >= SHARD_POSTINGS:
                search(waiting, top)
                waiting, postings = [], 0
        if waiting:
            search(waiting, top)
        for query, (ids, scores) in top.items():
            yield pa.record_batch([pa.array([query] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], ["query", "id", "score"])

    return run


def ranked(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    k: int = 20,
) -> DataFrame:
    """The ``k`` documents that match each of ``items`` best: ``item``, ``rank`` from 1, ``id`` and ``score``.

    Terms are runs of letters, digits and non-ASCII characters; the case of A-Z
    doesn't matter.  Rare terms and repeats in a document raise its score, long
    documents lower it (BM25 in whole numbers).  Ties go to the smaller id.
    Documents without a term in common with an item are never returned.  Null
    texts have no terms.  Documents and items with a null id take no part;
    documents that share an id are ranked each on its own.  The distinct texts
    of items that share an id are one query together.
    """
    queries = Stored(
        items.select(items[item_col].cast("long").alias("item"), items[item_text_col].alias("text")).where("item IS NOT NULL").distinct()
        .mapInArrow(_terms(), "item long, term long, times long").groupBy("item", "term").agg(F.sum("times").alias("times")),
        "queries",
    ).df
    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text")).where("id IS NOT NULL")
    index = Stored(
        texts.mapInArrow(_index(sieve(queries.select("term").distinct())), "id long, length long, terms array<long>, times array<long>").where("length > 0"),
        "index",
    ).df
    documents, words = index.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(1))).first()
    held = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("holders"))
    rarity = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("holders") + 1)))
    weighted = Stored(queries.join(held, "term").select("item", "term", (rarity * F.col("times")).alias("weight")), "weights").df

    # Tasks hold all queries of a block, so many queries are searched for in several passes over the index.
    blocks = -(-weighted.count() // QUERY_TERMS) or 1
    found = None
    for block in range(blocks):
        part = weighted.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow().sort_by([("item", "ascending"), ("term", "ascending")])
        item, first = np.unique(part["item"].to_numpy(), return_index=True)
        terms, weights = (np.split(part[name].to_numpy(), first[1:]) for name in ("term", "weight"))
        search = _search(dict(zip(item.tolist(), zip(terms, weights))), documents, words, k)
        rows = index.mapInArrow(search, "item long, id long, score long")
        found = rows if found is None else found.union(rows)
    by_score = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select("item", "rank", "id", "score")
