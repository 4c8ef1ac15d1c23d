"""Streams land rows in several deliveries with restarts; the final result equals the batch result."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.rows import green, green_row, zones
from tripmart.plans import models
from tripmart.sources.urls import LINES_SCHEMA
from tripmart.streaming import csv_to_lake, fhv_daily, zone_revenue
from tripmart.workspace import fresh_folder, local_path

T = dt.datetime


def _land(df, landing: str, name: str) -> None:
    folder = local_path(landing)
    os.makedirs(folder, exist_ok=True)
    pq.write_table(df.toArrow(), os.path.join(folder, f"{name}.parquet"), coerce_timestamps="us")


def _run(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


FHV_SCHEMA = (
    "dispatching_base_num string, pickup_datetime timestamp_ntz, dropOff_datetime timestamp_ntz, "
    "PUlocationID double, DOlocationID double, SR_Flag double, Affiliated_base_number string, source_file string"
)


def test_daily_counts_survive_restart_and_count_late_rows(spark):
    base = fresh_folder(spark, "fhv-stream")
    landing, out, checkpoint = f"{base}/landing", f"{base}/out", f"{base}/checkpoint"
    deliveries = [
        [("B1", T(2019, 1, 1, 1), None, 1.0, 2.0, None, "B1", "f1"), ("B1", T(2019, 1, 1, 2), None, None, None, None, None, "f1")],
        [("B2", T(2019, 1, 2, 1), None, 1.0, 2.0, None, "B2", "f2")],
        [("B3", T(2008, 5, 1, 1), None, 1.0, 2.0, None, "B3", "f3"), ("B1", T(2019, 1, 1, 3), None, 1.0, 2.0, None, "B1", "f3")],
    ]
    everything = []
    for i, rows in enumerate(deliveries):
        everything += rows
        _land(spark.createDataFrame(rows, FHV_SCHEMA), landing, f"d{i}")
        _run(fhv_daily.start(spark, landing, FHV_SCHEMA, out, checkpoint))
    _run(fhv_daily.start(spark, landing, FHV_SCHEMA, out, checkpoint))
    expected = fhv_daily.daily_counts(spark.createDataFrame(everything, FHV_SCHEMA))
    assert _sorted(fhv_daily.current_counts(spark, out)) == _sorted(expected)


def test_streamed_mart_equals_batch_mart_with_late_and_colliding_rows(spark):
    base = fresh_folder(spark, "mart-stream")
    landing, root, checkpoint = f"{base}/landing", f"{base}/out", f"{base}/checkpoint"
    z = models.dim_zones(zones(spark))
    deliveries = [
        [green_row(), green_row(VendorID=1, lpep_pickup_datetime=T(2019, 2, 3))],
        [green_row(total_amount=99.0, lpep_dropoff_datetime=T(2019, 1, 15, 1, 5))],  # same key as the first row
        [green_row(VendorID=1, lpep_pickup_datetime=T(2019, 1, 20), DOLocationID=9, congestion_surcharge=2.5)],  # late
    ]
    everything = []
    for i, rows in enumerate(deliveries):
        everything += rows
        df = green(spark, rows)
        _land(df, landing, f"d{i}")
        _run(zone_revenue.start(spark, "green", landing, df.schema, z, root, checkpoint))
    streamed = zone_revenue.current_mart(spark, root, ["green"])
    batch = models.monthly_zone_revenue(models.service_facts(models.stage_trips(green(spark, everything), "green"), "Green", z))
    assert streamed.columns == batch.columns
    assert _sorted(streamed) == _sorted(batch)
    january = streamed.where(F.month("revenue_month") == 1).agg(F.sum("total_monthly_trips")).first()[0]
    assert january == 2


def test_csv_stream_quarantines_bad_lines_and_resumes(spark):
    base = fresh_folder(spark, "csv-stream")
    landing, out, bad, checkpoint = (f"{base}/{k}" for k in ("landing", "lake", "bad", "checkpoint"))
    # Made-up delivered files with deliberately broken lines.
    header = "dispatching_base_num,pickup_datetime,dropOff_datetime,PUlocationID,DOlocationID,SR_Flag,Affiliated_base_number"
    files = {
        "d/fhv/fhv_tripdata_2019-01.csv.gz": [header, "B1,2019-01-01 00:00:00,,1,2,,B1", "B2,2019-02-30 00:00:00,,1,2,,B2", header],
        "d/fhv/fhv_tripdata_2019-02.csv.gz": [header, "B3,2019-02-01 00:00:00,,,,,", "B4,2019-02-02 00:00:00"],
    }
    for i, (name, lines) in enumerate(files.items()):
        rows = [(name, n + 1, line) for n, line in enumerate(lines)]
        _land(spark.createDataFrame(rows, LINES_SCHEMA), landing, f"f{i}")
        _run(csv_to_lake.start(spark, landing, out, bad, checkpoint))
    _run(csv_to_lake.start(spark, landing, out, bad, checkpoint))
    report = {(r.service, r.year, r.month): (r.n_rows, r.n_bad) for r in csv_to_lake.ingest_report(spark, out, bad).collect()}
    assert report == {("fhv", 2019, 1): (1, 2), ("fhv", 2019, 2): (1, 1)}
    quarantined = sorted((r.source_file[-10:-7], r.line_number) for r in spark.read.parquet(bad).collect())
    assert quarantined == [("-01", 3), ("-01", 4), ("-02", 3)]


def test_a_bucket_emptied_by_a_new_survivor_is_replaced(spark):
    base = fresh_folder(spark, "mart-empty")
    landing, root, checkpoint = f"{base}/landing", f"{base}/out", f"{base}/checkpoint"
    z = models.dim_zones(zones(spark))
    first = [green_row(DOLocationID=8, lpep_dropoff_datetime=T(2019, 1, 15, 2, 0))]
    # Same key, ranked first by its earlier dropoff, and ending in an Unknown zone.
    second = [green_row(DOLocationID=264, lpep_dropoff_datetime=T(2019, 1, 15, 1, 10))]
    for i, rows in enumerate((first, second)):
        df = green(spark, rows)
        _land(df, landing, f"d{i}")
        _run(zone_revenue.start(spark, "green", landing, df.schema, z, root, checkpoint))
    assert zone_revenue.current_mart(spark, root, ["green"]).count() == 0


def test_many_buckets_give_the_same_mart(spark):
    base = fresh_folder(spark, "mart-buckets")
    landing, root, checkpoint = f"{base}/landing", f"{base}/out", f"{base}/checkpoint"
    z = models.dim_zones(zones(spark))
    rows = [green_row(VendorID=v, lpep_pickup_datetime=T(2019, m, d, 8), DOLocationID=8 + (d % 2)) for v in (1, 2) for m in (1, 2) for d in (1, 2, 3)]
    rows.append(green_row(total_amount=1.0, lpep_dropoff_datetime=T(2019, 1, 15, 1, 3)))
    for i, part in enumerate((rows[:5], rows[5:])):
        df = green(spark, part)
        _land(df, landing, f"d{i}")
        _run(zone_revenue.start(spark, "green", landing, df.schema, z, root, checkpoint, buckets=8))
    batch = models.monthly_zone_revenue(models.service_facts(models.stage_trips(green(spark, rows), "green"), "Green", z))
    assert _sorted(zone_revenue.current_mart(spark, root, ["green"])) == _sorted(batch)
    assert zone_revenue.buckets_for(1) == 1
    assert zone_revenue.buckets_for(64 * 1024**3) == 32
    assert zone_revenue.buckets_for(100 * 1024**4) == 51_200
