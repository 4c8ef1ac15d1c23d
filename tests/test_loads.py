"""Warehouse tables that take each delivered file once, whatever is delivered or interrupted."""

from __future__ import annotations

import pytest

from tripmart.sinks import loads
from tripmart.workspace import fresh_database

SCHEMA = "x double, y double, source_file string"
NAN = float("nan")


def _load(spark, table, files: dict[str, list[tuple]]):
    rows = spark.createDataFrame([(*row, name) for name, held in files.items() for row in held], SCHEMA)
    names = spark.createDataFrame([(name,) for name in files], "source_file string")
    return sorted(r.source_file for r in loads.load_files(rows, names, table).collect())


def _stored(spark, table):
    return sorted((r.source_file, repr(r.x), repr(r.y)) for r in spark.table(table).collect())


def test_equal_files_add_nothing_and_changed_ones_replace_their_rows(spark):
    table = f"{fresh_database(spark)}.trips"
    first = {"a": [(1.0, None), (1.0, None), (NAN, 2.0)], "b": [(3.0, 4.0)], "c": [(5.0, 5.0)]}
    assert _load(spark, table, first) == ["a", "b", "c"]
    before = _stored(spark, table)
    assert len(before) == 5
    assert _load(spark, table, {"a": [(NAN, 2.0), (1.0, None), (1.0, None)], "b": [(3.0, 4.0)]}) == []
    assert _stored(spark, table) == before

    assert _load(spark, table, {"a": [(1.0, None), (NAN, 2.0)]}) == ["a"]  # one of two equal rows is gone
    assert _load(spark, table, {"b": [(4.0, 3.0)], "c": []}) == ["b", "c"]
    assert _stored(spark, table) == [("a", "1.0", "None"), ("a", "nan", "2.0"), ("b", "4.0", "3.0")]
    assert _load(spark, table, {"b": [(3.0, 4.0)]}) == ["b"]  # an earlier content comes back
    report = {r.source_file: (r.n_loads, r.n_rows) for r in loads.load_report(spark, table).collect()}
    assert report == {"a": (2, 2), "b": (3, 1), "c": (2, 0)}


def test_a_value_that_moves_to_another_column_is_a_change(spark):
    table = f"{fresh_database(spark)}.trips"
    _load(spark, table, {"a": [(1.0, None)]})
    assert _load(spark, table, {"a": [(None, 1.0)]}) == ["a"]


def test_a_stop_between_rows_and_ledger_leaves_nothing_visible(spark, monkeypatch):
    table = f"{fresh_database(spark)}.trips"
    _load(spark, table, {"a": [(1.0, 1.0)]})

    def stop(*_):
        raise RuntimeError("made-up stop")

    with monkeypatch.context() as patched:
        patched.setattr(loads, "record_loads", stop)
        with pytest.raises(RuntimeError, match="made-up stop"):
            _load(spark, table, {"a": [(2.0, 2.0)], "b": [(3.0, 3.0)]})
    assert _stored(spark, table) == [("a", "1.0", "1.0")]
    assert _load(spark, table, {"a": [(2.0, 2.0)], "b": [(3.0, 3.0)]}) == ["a", "b"]
    assert _stored(spark, table) == [("a", "2.0", "2.0"), ("b", "3.0", "3.0")]
