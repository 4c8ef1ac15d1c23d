"""The data-test functions on hand-built rows, NULLs included."""

from __future__ import annotations

import pytest

from tripmart.operators.quality import (
    DataTest,
    check_accepted_values,
    check_not_null,
    check_relationships,
    check_unique,
    enforce,
    quality_report,
)


def _df(spark):
    rows = [("a", 1, 7), ("a", 2, 999), ("b", None, None), (None, 7, 8), (None, 7, 0), ("c", 0, 264)]
    return spark.createDataFrame(rows, "k string, payment bigint, zone bigint")


def test_unique_ignores_nulls_and_counts_repeats(spark):
    assert [tuple(r) for r in check_unique(_df(spark), "k").collect()] == [("a", 2)]


def test_not_null_returns_every_null_row(spark):
    assert check_not_null(_df(spark), "k").count() == 2


def test_relationships_flag_only_non_null_orphans(spark):
    parent = spark.createDataFrame([(7,), (8,), (264,)], "locationid bigint")
    got = sorted(r.zone for r in check_relationships(_df(spark), "zone", parent, "locationid").collect())
    assert got == [0, 999]


def test_accepted_values_one_row_per_bad_value(spark):
    got = sorted(tuple(r) for r in check_accepted_values(_df(spark), "payment", [1, 2, 3, 4, 5, 6]).collect())
    assert got == [(0, 1), (7, 2)]


def test_report_grades_and_enforce_stops_only_on_errors(spark):
    df = _df(spark)
    report = quality_report(
        [
            DataTest("unique", "m", "k", "warn", check_unique(df, "k")),
            DataTest("not_null", "m", "payment", "error", check_not_null(df.where("payment is not null"), "payment")),
        ]
    )
    assert {r.test_name: r.status for r in report.collect()} == {"unique": "warn", "not_null": "pass"}
    assert enforce(report) is report
    failing = quality_report([DataTest("not_null", "m", "k", "error", check_not_null(df, "k"))])
    with pytest.raises(Exception, match="not_null"):
        enforce(failing)
