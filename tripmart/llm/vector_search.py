"""Exact nearest neighbours by inner product, with branch and bound over a columnar layout.

Vectors and queries are dealt into blocks of bounded size, and each pair of
blocks is one task's work.  There the vectors lie dimension by dimension.  A
query adds up one block of dimensions after the other; what the rest can add is
at most the product of the remaining lengths.  Vectors that can't reach the
k-th best any more leave the arrays, so later dimensions touch few of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VALUES = 2_000_000
STEP = 16


def best(ids: np.ndarray, columns: np.ndarray, rest: np.ndarray, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` largest inner products; ``columns`` is dimensions x vectors.

    ``rest[i]`` holds each vector's length over the dimensions from ``i * STEP`` on.
    """
    alive = np.flatnonzero(ids != query_id)
    score = np.zeros(len(alive), columns.dtype)
    for step, at in enumerate(range(0, len(query), STEP)):
        block = columns[at : at + STEP]
        score = score + query[at : at + STEP] @ (block if len(alive) == len(ids) else block[:, alive])
        tail = query[at + STEP :].astype(float)
        if len(alive) > k and len(tail):
            reach = rest[step + 1][alive] * (np.sqrt(tail @ tail) * (1 + 1e-9)) + 1e-6
            least = np.partition(score - reach, len(alive) - k)[len(alive) - k]
            stays = score + reach >= least
            alive, score = alive[stays], score[stays]
    order = np.lexsort((ids[alive], -score))[:k]
    return ids[alive][order], score[order]


def _search(k: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        asks = table["asks"].to_numpy()
        flat = table["vector"].combine_chunks().flatten().to_numpy()
        values = flat.reshape(len(ids), -1)
        largest = float(np.abs(values.astype(float)).max(initial=0))
        if largest**2 * max(1, values.shape[1]) < 2**52:  # then every sum is a whole number that a double holds exactly
            values = values.astype(float)
        columns = np.ascontiguousarray(values[~asks].T)
        squares = np.cumsum((columns.astype(float) ** 2)[::-1], axis=0)[::-1]
        rest = [np.sqrt(squares[at]) for at in range(0, len(columns), STEP)]
        found = [(q, *best(ids[~asks], columns, rest, q, v, k)) for q, v in zip(ids[asks].tolist(), values[asks])] if columns.size else []
        return pa.table(
            {
                "query_id": pa.array(np.repeat(np.array([f[0] for f in found], np.int64), [len(f[1]) for f in found])),
                "id": pa.array(np.concatenate([np.zeros(0, np.int64), *(f[1] for f in found)])),
                "score": pa.array(np.concatenate([np.zeros(0, np.int64), *(f[2].astype(np.int64) for f in found)])),
            }
        )

    return run


def nearest(vectors: DataFrame, id_col: str, vector_col: str, is_query: Column, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query among ``vectors``.

    ``vector_col`` holds arrays of whole numbers.  Returns ``query_id``,
    ``rank`` from 1, ``id`` and ``score``.  Every row but the query's own id is
    a candidate; ties go to the smaller id.  Rows with a null id, vector or
    component take no part; vectors of different lengths never meet.
    """
    rows = (
        vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].cast("array<long>").alias("vector"), is_query.alias("asks"))
        .where("id IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)")
        .withColumn("size", F.size("vector"))
    )
    total, asked, longest = rows.agg(F.count("*"), F.count_if("asks"), F.coalesce(F.max("size"), F.lit(1))).first()
    most = max(1, BLOCK_VALUES // longest)
    across, down = -(-total // most) or 1, -(-asked // most) or 1
    dealt = F.xxhash64("id")

    def grid(own: int, other: int, names: tuple[str, str]) -> list[Column]:
        return [F.pmod(dealt, F.lit(own)).cast("int").alias(names[0]), F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(names[1])]

    order = ["i", "j", "size", "id", "vector", "asks"]
    candidates = rows.select("id", "vector", "size", F.lit(False).alias("asks"), *grid(across, down, ("i", "j"))).select(order)
    queries = rows.where("asks").select("id", "vector", "size", "asks", *grid(down, across, ("j", "i"))).select(order)
    found = candidates.union(queries).groupBy("i", "j", "size").applyInArrow(_search(k), "query_id long, id long, score long")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
