"""Frequent combinations of values, found in bounded memory (Misra and Gries, 1982).

Each task keeps a fixed number of counters.  When more combinations turn up, all
counters fall by the same amount and the smallest go.  What a task misses of a
combination is at most its rows over its counters, and these errors add up to the
same share of all rows.  So the sums of the tasks' counters are as good as one
summary of the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def counted(keys: np.ndarray, counts: np.ndarray, counters: int) -> tuple[np.ndarray, np.ndarray]:
    """Add up the counts of equal rows of ``keys`` and keep at most ``counters`` of them."""
    order = np.lexsort(keys.T)
    keys, counts = keys[order], counts[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]).any(1)
    keys, counts = keys[new], np.add.reduceat(counts, np.flatnonzero(new)) if len(keys) else counts
    if len(keys) > counters:
        counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
        keys, counts = keys[counts > 0], counts[counts > 0]
    return keys, counts


def _summary(width: int, counters: int):
    """Arrow function: rows of ``width`` integers to the task's counters, one row each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros((0, width), np.int64), np.zeros(0, np.int64)
        for batch in batches:
            rows = np.column_stack([c.to_numpy() for c in batch.columns])
            keys, counts = np.concatenate((keys, rows)), np.concatenate((counts, np.ones(len(rows), np.int64)))
            if len(keys) > 4 * counters:
                keys, counts = counted(keys, counts, counters)
        keys, counts = counted(keys, counts, counters)
        yield pa.record_batch([*(pa.array(k.copy()) for k in keys.T), pa.array(counts)], [*(f"k{k}" for k in range(width)), "n"])

    return run


def frequent_combinations(df: DataFrame, columns: list[str], share: float, name: str = "n_estimate") -> DataFrame:
    """Combinations of integer ``columns`` that hold more than ``share`` of the rows, with their estimated number.

    Every such combination is found.  One with half of ``share`` or less never
    is; those in between may be.  Estimates are too low by at most a quarter of
    ``share``.  Rows with a null in ``columns`` don't count.  A task holds
    four counters for each combination that could pass ``share``, however many
    different ones there are.
    """
    rows = df.select(*(F.col(c).cast("bigint").alias(c) for c in columns)).dropna()
    fields = ", ".join(f"k{k} long" for k in range(len(columns)))
    summaries = rows.mapInArrow(_summary(len(columns), round(4 / share)), f"{fields}, n long")
    keys = [F.col(f"k{k}").alias(c) for k, c in enumerate(columns)]
    return summaries.groupBy(*keys).agg(F.sum("n").alias(name)).where(F.col(name) > rows.count() * share / 2)
