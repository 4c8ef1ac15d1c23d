"""Data tests: each returns the rows that fail it and passes when there are none.

``quality_report`` grades a list of tests as pass, warn or error in one
table, and ``enforce`` stops a build when an error-severity test fails.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


class DataTestError(RuntimeError):
    """Raised when a data test of severity 'error' returns rows."""


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value of ``column`` occurring more than once, with its count ``n``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_relationships(df: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Every row whose non-NULL ``column`` matches no ``parent_column`` of ``parent``."""
    keys = parent.select(F.col(parent_column).alias("_parent_key")).distinct()
    return df.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )


def check_accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """One row per distinct non-NULL value outside ``values``, with its row count ``n_rows``."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


@dataclass(frozen=True)
class DataTest:
    """One declared test of a model column."""

    test_name: str
    model: str
    column_name: str
    severity: str
    failures: DataFrame


def quality_report(tests: list[DataTest]) -> DataFrame:
    """One row per test: its failing-row count and status ('pass' or its severity)."""
    parts = [
        t.failures.agg(F.count(F.lit(1)).alias("n_failures")).select(
            F.lit(t.test_name).alias("test_name"),
            F.lit(t.model).alias("model"),
            F.lit(t.column_name).alias("column_name"),
            F.lit(t.severity).alias("severity"),
            F.col("n_failures"),
        )
        for t in tests
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.withColumn(
        "status", F.when(F.col("n_failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
    )


def log_errors(report: DataFrame) -> list[str]:
    """Log each failed error-severity test of ``report`` as an error; returns their descriptions."""
    failed = report.where(F.col("status") == "error").collect()
    found = [f"{r.test_name}({r.model}.{r.column_name})={r.n_failures}" for r in failed]
    for test in found:
        log.error("data test failed: %s", test)
    return found


def enforce(report: DataFrame) -> DataFrame:
    """Raise ``DataTestError`` if any error-severity test failed; else return the report."""
    failed = log_errors(report)
    if failed:
        raise DataTestError(f"error-severity data tests failed: {', '.join(failed)}")
    return report
