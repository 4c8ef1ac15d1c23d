"""Whitening of embeddings: principal components scaled to unit variance.

The tasks add up the scatter matrix of the distinct vectors around their mean.
Only this matrix, as large as the square of the vectors' length, reaches the
driver.  A pivoted Cholesky factorisation turns it into a triangular factor, and
rotations make that factor's columns orthogonal: their squared lengths are then
the eigenvalues and their directions the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.store import Stored

# Variances under this share of the largest can't be told from rounding.
SMALLEST_SHARE = 1e-12


def triangular_factor(matrix: np.ndarray) -> np.ndarray:
    """F with F @ F.T equal to a positive semidefinite ``matrix``; rows in pivot order are lower triangular.

    The largest remaining variance is the next pivot, so the factor has as many
    columns as the matrix has rank.
    """
    rest = matrix.astype(float)
    columns = []
    for _ in range(len(rest)):
        pivot = int(np.argmax(rest.diagonal()))
        if rest[pivot, pivot] <= np.finfo(float).eps * len(rest) * matrix.diagonal().max():
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest = rest - np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0
        columns.append(column)
    return np.array(columns).reshape(-1, len(rest)).T


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; every pair meets once a sweep.

    The pairs of one step have no column in common, so they turn together.
    """
    columns = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    seats = np.arange(columns.shape[1])
    half = len(seats) // 2
    for _ in range(sweeps):
        largest = 0.0
        for _ in range(max(1, len(seats) - 1)):
            left, right = seats[:half], seats[half:][::-1]
            a, b = columns[:, left], columns[:, right]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            turn = np.abs(ab) > 1e-16 * np.sqrt(aa * bb)
            largest = max(largest, float((np.abs(ab[turn]) / np.sqrt(aa * bb)[turn]).max(initial=0)))
            angle = np.where(turn, 0.5 * np.arctan2(np.where(aa < bb, -2, 2) * ab, np.abs(aa - bb)), 0)
            cos, sin = np.cos(angle), np.sin(angle)
            columns[:, left], columns[:, right] = cos * a + sin * b, cos * b - sin * a
            seats = np.concatenate((seats[:1], np.roll(seats[1:], 1)))
        if largest < 1e-15:
            break
    return columns


def principal_components(scatter: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest eigenvalues of ``scatter`` that are over zero, and their unit vectors as columns."""
    columns = orthogonal_columns(triangular_factor(scatter))
    values = (columns**2).sum(0)
    order = np.argsort(-values, kind="stable")[:most]
    order = order[values[order] > SMALLEST_SHARE * values.max(initial=0)]
    return values[order], columns[:, order] / np.sqrt(values[order])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of the matrices that ``measure`` makes of the tasks' vectors."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = measure(_matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(list(total))], ["line", "cells"])

    def added(parts: pa.Table) -> pa.Table:
        return pa.table({"line": parts["line"][:1], "cells": pa.array([_matrix(parts["cells"].combine_chunks()).sum(0)])})

    schema = f"line int, cells array<{kind}>"
    lines = vectors.mapInArrow(partial, schema).groupBy("line").applyInArrow(added, schema).toArrow().sort_by("line")
    return _matrix(lines["cells"].combine_chunks())


def _projected(count: int, sums: np.ndarray, components: np.ndarray, deviations: np.ndarray):
    """Arrow function: (id, vector) to id, exact squared distance from the mean and the whitened vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            values = _matrix(batch.column(1))
            farthest = count * int(np.abs(values).max()) + int(np.abs(sums).max())
            if farthest**2 * len(sums) < 1 << 63:
                squares = ((count * values - sums) ** 2).sum(1)
            else:
                squares = ((count * values.astype(object) - sums) ** 2).sum(1)
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array([Decimal(int(s)) for s in squares], pa.decimal128(38, 0)),
                    pa.array(list((values - sums / count) @ components / deviations)),
                ],
                ["id", "deviation", "whitened"],
            )

    return run


def whiten(vectors: DataFrame, id_col: str, vector_col: str, components: int = 4) -> DataFrame:
    """Project ``vectors`` on their principal components, each scaled to unit variance.

    ``vector_col`` holds arrays of whole numbers (quantised embeddings).  Mean
    and components are fitted to the distinct vectors, so copies carry no
    weight.  Returns for each row and component (from 1, by falling variance):
    ``id``, ``component``, ``n`` (distinct vectors), ``deviation`` (squared
    length of n times the vector less the sum of all, exact), ``whitened``,
    ``explained`` (share of the variance) and ``identity_error`` (largest
    difference between the whitened vectors' covariance and the identity).
    Components without variance are left out, so equal vectors alone give no
    rows.  Null and empty vectors, those with a null and those of another
    length than most (the longer at a tie) take no part.
    """
    usable = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].cast("array<long>").alias("vector")).where(
        "size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)"
    )
    schema = "id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    common = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = usable.where(F.size("vector") == common["size"])
    fitted = Stored(rows.select("vector").distinct(), "vectors").df
    count = fitted.count()
    sums = _total(fitted, lambda x: x.sum(0, keepdims=True), "long")[0]
    mean = sums / count
    scatter = _total(fitted, lambda x: (x - mean).T @ (x - mean), "double")
    values, axes = principal_components(scatter, components)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)

    project = _projected(count, sums, axes, np.sqrt(values / count))
    columns = "id long, deviation decimal(38,0), whitened array<double>"
    white = fitted.select(F.lit(None).cast("long").alias("id"), "vector").mapInArrow(project, columns)
    pairs = [(a, b) for a in range(len(values)) for b in range(a + 1)]
    found = white.agg(*(F.covar_pop(F.col("whitened")[a], F.col("whitened")[b]) for a, b in pairs)).first()
    error = max(abs(value - (a == b)) for (a, b), value in zip(pairs, found))
    explained = F.array(*(F.lit(float(v / scatter.trace())) for v in values))
    return rows.mapInArrow(project, columns).select(
        "id", F.lit(count).cast("long").alias("n"), "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
        explained[F.col("place")].alias("explained"), F.lit(float(error)).alias("identity_error"),
    )
