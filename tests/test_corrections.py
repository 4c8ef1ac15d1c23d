"""New columns, corrected months and the stream of staged trips, on a few made-up rows."""

from __future__ import annotations

import datetime as dt
import logging

import pytest

from tests.rows import green, green_row, zones
from tripmart.plans import models
from tripmart.plans.restatement import changed_months, restate_revenue
from tripmart.sinks.tables import replace_table
from tripmart.sources.new_columns import read_all_columns
from tripmart.streaming import staged_trips
from tripmart.tasks import warehouse
from tripmart.workspace import fresh_database, fresh_folder

HEADER = "VendorID,tpep_pickup_datetime"
JUNE = "green_tripdata_2019-06.csv.gz"


def test_new_columns_take_the_narrowest_type_over_all_files(spark):
    files = {
        "yellow_tripdata_2019-01.csv": [HEADER, "1,2019-01-01 00:00:00", "2,"],
        "yellow_tripdata_2019-02.csv": [f"Fee,{HEADER},seen, NOTE ,code", "3,1,,2019-02-01 10:00:00,a,", ",2,,,5,", "x,bad,,,,7", "1,2"],
        "yellow_tripdata_2019-03.csv": [f"{HEADER},fee,code", "1,,2.5,"],
    }
    lines = [(name, number, line) for name, held in files.items() for number, line in enumerate(held, 1)]
    rows, types = read_all_columns(spark.createDataFrame(lines, "source_file string, line_number bigint, line string"), "yellow")
    assert types == {"code": "string", "fee": "double", "note": "string", "seen": "timestamp_ntz"}
    found = sorted((r.source_file[-6:-4], r.line_number, r.VendorID, r.fee, r.note, r.seen, r.code) for r in rows.collect())
    assert found == [
        ("01", 2, 1, None, None, None, None),
        ("01", 3, 2, None, None, None, None),
        ("02", 2, 1, 3.0, "a", dt.datetime(2019, 2, 1, 10), None),
        ("02", 3, 2, None, "5", None, None),
        ("03", 2, 1, 2.5, None, None, None),
    ]


def test_a_correction_changes_only_the_months_it_touches(spark):
    at = lambda month, day: dt.datetime(2019, month, day, 8)
    kept = [
        green_row(lpep_pickup_datetime=at(5, 3), total_amount=5.0),
        green_row(lpep_pickup_datetime=at(6, 3), total_amount=7.0, source_file=JUNE),
        green_row(lpep_pickup_datetime=at(7, 3), PULocationID=8, total_amount=9.0, source_file=JUNE),
    ]
    removed = [
        green_row(lpep_pickup_datetime=at(6, 3), PULocationID=8, total_amount=1.0, source_file=JUNE),  # the same trip as one kept
        green_row(lpep_pickup_datetime=at(4, 3), total_amount=2.0, source_file=JUNE),  # the only trip of its month
    ]
    before, after = green(spark, kept + removed), green(spark, kept)
    months = changed_months(before, after, "lpep_pickup_datetime")
    assert months == [dt.datetime(2019, 4, 1), dt.datetime(2019, 6, 1)]
    assert changed_months(after, after.repartition(3), "lpep_pickup_datetime") == []

    def mart_of(rows):
        return models.monthly_zone_revenue(models.service_facts(models.stage_trips(rows, "green"), "Green", models.dim_zones(zones(spark))))

    mart = f"{fresh_database(spark)}.mart"
    replace_table(mart_of(before), mart)
    found = [tuple(r) for r in restate_revenue(mart, {"green": after}, zones(spark), months).collect()]
    assert found == [("Gull Harbour", dt.datetime(2019, 4, 1), "Green", 1, 0, 2, 0)]
    assert sorted(map(str, spark.table(mart).collect())) == sorted(map(str, mart_of(after).collect()))
    assert restate_revenue(mart, {"green": after}, zones(spark), months).count() == 0


def test_streamed_trips_are_published_once_even_if_a_batch_runs_twice(spark, monkeypatch):
    root = f"{fresh_folder(spark, 'staged')}/green"
    early, far = dt.datetime(2019, 1, 5), dt.datetime(2088, 1, 1)
    first = [green_row(lpep_pickup_datetime=early, fare_amount=1.0), green_row(lpep_pickup_datetime=early, fare_amount=2.0), green_row(VendorID=None)]
    second = [green_row(lpep_pickup_datetime=early, fare_amount=3.0), green_row(lpep_pickup_datetime=far), green_row(lpep_pickup_datetime=far)]
    staged_trips.publish_batch(green(spark, first), 0, "green", root)
    published = spark.read.parquet(f"{root}/published").collect()

    write = staged_trips._write

    def stop_before_side_table(rows, path, partition_by):
        if path.endswith("aside"):
            raise RuntimeError("made-up stop")
        write(rows, path, partition_by)

    with monkeypatch.context() as patched:
        patched.setattr(staged_trips, "_write", stop_before_side_table)
        with pytest.raises(RuntimeError, match="made-up stop"):
            staged_trips.publish_batch(green(spark, second), 1, "green", root)
    for _ in range(2):
        staged_trips.publish_batch(green(spark, second[::-1]), 1, "green", root)

    now = spark.read.parquet(f"{root}/published").collect()
    assert len(now) == 2 and published[0] in now
    aside = staged_trips.side_records(spark, root.rpartition("/")[0], "green").collect()
    assert sorted(r.reason for r in aside) == ["no_vendor", "repeated", "repeated", "repeated"]


def test_streamed_records_are_shuffled_once_more_after_the_decision(spark, monkeypatch):
    shuffles = []
    monkeypatch.setattr(staged_trips, "_write", lambda rows, *_: shuffles.append(rows._jdf.queryExecution().executedPlan().toString().count("Exchange")))
    staged_trips.publish_batch(green(spark, [green_row(), green_row(VendorID=None)]), 0, "green", fresh_folder(spark, "staged"))
    assert shuffles == [1, 1]


def test_failed_data_tests_are_logged_as_errors(spark, odd_tables, caplog):
    with caplog.at_level(logging.ERROR, "tripmart.operators.quality"):
        report = warehouse.data_test_report(spark, odd_tables)
    assert report.count() == 11
    assert [r.levelname for r in caplog.records] == ["ERROR"] * report.where("status = 'error'").count() != []
