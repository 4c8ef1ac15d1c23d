"""Tie rules of the top-k questions and the accuracy of the distinct-count estimates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.rows import green, green_row, zones
from tripmart.plans import questions
from tripmart.sources.tables import FHV, read_table

T = dt.datetime


def test_longest_trip_day_breaks_ties_early_and_ignores_null_days(spark):
    rows = [
        green_row(lpep_pickup_datetime=T(2019, 1, 3, 5), trip_distance=9.0),
        green_row(lpep_pickup_datetime=T(2019, 1, 2, 23, 59, 59), trip_distance=9.0),
        green_row(lpep_pickup_datetime=T(2019, 1, 1, 1), trip_distance=None),
    ]
    (row,) = questions.longest_trip_day(green(spark, rows), "lpep_pickup_datetime").collect()
    assert (row.pickup_date, row.max_distance) == (dt.date(2019, 1, 2), 9.0)


def test_top_tip_destination_merges_shared_names_and_breaks_ties_by_name(spark):
    rows = [
        green_row(PULocationID=7, DOLocationID=8, tip_amount=5.0),
        green_row(PULocationID=7, DOLocationID=9, tip_amount=6.0),
        green_row(PULocationID=7, DOLocationID=264, tip_amount=6.0),
        green_row(PULocationID=7, DOLocationID=999, tip_amount=50.0),
        green_row(PULocationID=8, DOLocationID=7, tip_amount=80.0),
    ]
    (row,) = questions.top_tip_destination(green(spark, rows), zones(spark), "Gull Harbour").collect()
    assert tuple(row) == ("Gull Harbour", "Linden Park", 6.0)
    assert questions.top_tip_destination(green(spark, rows), zones(spark), "Nowhere").count() == 0


def test_day_filter_is_half_open_and_pushed_to_the_scan(spark, small_tables):
    rows = [green_row(lpep_pickup_datetime=t) for t in (T(2019, 1, 15), T(2019, 1, 15, 23, 59, 59), T(2019, 1, 16))]
    assert questions.trips_on_day(green(spark, rows), "lpep_pickup_datetime", dt.date(2019, 1, 15)).first()[0] == 2
    stored = read_table(spark, small_tables, "green_tripdata")
    plan = questions.trips_on_day(stored, "lpep_pickup_datetime", dt.date(2019, 1, 15))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(lpep_pickup_datetime" in plan


def test_distinct_base_estimates_within_five_percent(spark, data_root):
    fhv = read_table(spark, f"{data_root}/sf0.01", FHV)
    exact = questions.count_distinct(fhv, "Affiliated_base_number", "n").first()[0]
    estimate = questions.approx_distinct(fhv, "Affiliated_base_number").first()[0]
    assert abs(estimate - exact) <= 0.05 * exact
    per_month_exact = {
        r.m: r.n for r in fhv.groupBy(F.trunc("pickup_datetime", "month").alias("m")).agg(F.count_distinct("Affiliated_base_number").alias("n")).collect()
    }
    for r in questions.approx_distinct_per_month(fhv, "Affiliated_base_number", "pickup_datetime").collect():
        exact_n = per_month_exact[r.pickup_month.date()]
        assert abs(r.n_bases_estimate - exact_n) <= 0.05 * exact_n


def test_duration_percentiles_are_within_the_sketch_rank_error(spark, data_root):
    import math

    fhv = read_table(spark, f"{data_root}/sf0.01", FHV)
    got = {(r.base, r.pickup_month): r for r in questions.trip_durations(fhv).collect()}
    timed = fhv.where("dropOff_datetime is not null and dropOff_datetime >= pickup_datetime").select(
        "dispatching_base_num",
        F.trunc("pickup_datetime", "month").alias("m"),
        (F.timestamp_diff("SECOND", F.col("pickup_datetime"), F.col("dropOff_datetime")) / 60.0).alias("minutes"),
    )
    groups = {}
    for r in timed.collect():
        groups.setdefault((r.dispatching_base_num, r.m), []).append(r.minutes)
    assert len(groups) == len(got)
    for (base, month), values in groups.items():
        values.sort()
        row = got[(base, dt.datetime.combine(month, dt.time()))]
        assert row.n_trips == len(values)
        for q, value in ((0.5, row.median_minutes), (0.95, row.p95_minutes)):
            slack = max(1, math.ceil(len(values) / questions.DURATION_ACCURACY))
            target = max(0, math.ceil(q * len(values)) - 1)
            lo, hi = values[max(0, target - slack)], values[min(len(values) - 1, target + slack)]
            assert lo <= value <= hi


def test_durations_ignore_the_session_time_zone(spark):
    rows = [("B1", dt.datetime(2019, 3, 10, 1, 30), dt.datetime(2019, 3, 10, 3, 30))]
    df = spark.createDataFrame(rows, "dispatching_base_num string, pickup_datetime timestamp_ntz, dropOff_datetime timestamp_ntz")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        (row,) = questions.trip_durations(df).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.median_minutes == 120.0


def test_day_window_ignores_the_session_time_zone(spark):
    # A window shifted by the New York offset would count only the 14th's evening pickup.
    rows = [green_row(lpep_pickup_datetime=t) for t in (T(2019, 1, 15, 20, 0), T(2019, 1, 15, 21, 0), T(2019, 1, 14, 20, 0))]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        n = questions.trips_on_day(green(spark, rows), "lpep_pickup_datetime", dt.date(2019, 1, 15)).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert n == 2


def test_late_rows_tolerate_a_file_name_without_a_valid_month(spark):
    rows = [
        ("green_tripdata_2019-02.csv.gz", T(2019, 1, 31, 23)),
        ("green_tripdata_2019-13.csv.gz", T(2019, 1, 1)),  # made-up name with an impossible month
        ("manual_upload.csv", T(2019, 1, 1)),  # made-up name without a month
    ]
    df = spark.createDataFrame(rows, "source_file string, pickup timestamp_ntz")
    got = {r.source_file: (r.n_rows, r.n_before_month, r.n_after_month) for r in questions.late_rows(df).collect()}
    assert got == {
        "green_tripdata_2019-02.csv.gz": (1, 1, 0),
        "green_tripdata_2019-13.csv.gz": (1, 0, 0),
        "manual_upload.csv": (1, 0, 0),
    }
