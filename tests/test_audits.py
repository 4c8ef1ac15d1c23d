"""Audits of trips and loads, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.rows import green, green_row, zones
from tripmart.plans import audits, models
from tripmart.tasks import audits as jobs
from tripmart.tasks.warehouse import build_fact_fhv_trips, build_fact_trips, monthly_zone_revenue

T = dt.datetime
JANUARY, FEBRUARY = "green_tripdata_2019-01.csv.gz", "green_tripdata_2019-02.csv.gz"
NO_DETAILS = dict.fromkeys(audits.DETAIL_COLUMNS)


def _timed(df):
    return df.select(
        F.lit("green").alias("service"), "source_file", "VendorID", F.col("lpep_pickup_datetime").alias("pickup"),
        F.col("lpep_dropoff_datetime").alias("dropoff"), *audits.DETAIL_COLUMNS,
    )


def test_vendors_are_ranked_by_faulty_records(spark):
    rows = [
        green_row(),
        green_row(source_file=FEBRUARY),  # collides with the first one from another file
        green_row(VendorID=None, **NO_DETAILS),
        green_row(VendorID=None, **NO_DETAILS),  # without a vendor nothing collides
        green_row(VendorID=1, lpep_dropoff_datetime=T(2019, 1, 1)),
        green_row(VendorID=1, lpep_pickup_datetime=T(2019, 1, 16), lpep_dropoff_datetime=None),
        green_row(VendorID=4),
    ]
    found = audits.vendor_record_quality(_timed(green(spark, rows)))
    assert {(r[0], r[1]): tuple(r)[2:] for r in found.collect()} == {
        (JANUARY, 2): (1, 0.0, 1.0, 0.0, 1.0, 3),
        (FEBRUARY, 2): (1, 0.0, 1.0, 0.0, 1.0, 3),
        (JANUARY, None): (2, 1.0, 0.0, 0.0, 1.0, 3),
        (JANUARY, 1): (2, 0.0, 0.0, 0.5, 0.5, 2),
        (JANUARY, 4): (1, 0.0, 0.0, 0.0, 0.0, 1),
    }


def test_fare_rules_allow_refunds_and_count_each_record_once(spark):
    refund = {c: -v for c, v in dict(fare_amount=12.75, extra=0.5, mta_tax=0.5, tip_amount=1.0, improvement_surcharge=0.3, total_amount=15.05).items()}
    rows = [
        green_row(),
        green_row(**refund),
        green_row(extra=0.7, total_amount=15.25),
        green_row(payment_type=2),
        green_row(mta_tax=0.25, improvement_surcharge=0.0),  # its total is off as well
        green_row(congestion_surcharge=2.5, total_amount=17.55, payment_type=None),
    ]
    found = audits.fare_rule_audit(green(spark, rows)).collect()
    assert [tuple(r) for r in found] == [(JANUARY, 6, 1, 1, 1, 1, 1, 3)]


def test_lost_revenue_is_split_by_reason(spark):
    rows = [
        green_row(),
        green_row(total_amount=99.0),
        green_row(VendorID=None, total_amount=1.0),
        green_row(lpep_pickup_datetime=T(2019, 1, 2), DOLocationID=264, total_amount=2.0),
        green_row(lpep_pickup_datetime=T(2019, 1, 3), PULocationID=None, total_amount=4.0),
        green_row(VendorID=None, lpep_pickup_datetime=T(2019, 3, 3), total_amount=8.0),
    ]
    raw = green(spark, rows)
    found = audits.revenue_outcomes(raw, models.stage_trips(raw, "green"), zones(spark), "lpep_pickup_datetime")
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {
        T(2019, 1, 1): (5, 1, 1, 2, 1, *map(Decimal, ("121.05", "1", "99", "6", "15.05"))),
        T(2019, 3, 1): (1, 1, 0, 0, 0, *map(Decimal, ("8", "8", "0", "0", "0"))),
    }


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_reconciled_revenue_is_that_of_the_mart(spark, data_root, tables):
    found = jobs.revenue_reconciliation(spark, f"{data_root}/{tables}").collect()
    mart = monthly_zone_revenue(spark, f"{data_root}/{tables}").groupBy("service_type", "revenue_month").agg(
        F.sum("total_monthly_trips"), F.sum("revenue_monthly_total_amount")
    )
    assert {(r[0], r[1]): (r.n_in_mart, r.amount_in_mart) for r in found if r.n_in_mart} == {
        (r[0], r[1]): (r[2], r[3]) for r in mart.collect()
    }
    for r in found:
        assert r.n_delivered == r.n_no_vendor + r.n_repeated + r.n_unknown_zone + r.n_in_mart
        assert r.n_repeated >= 0


def test_market_shares_count_every_fact(spark, small_tables):
    found = jobs.zone_market_shares(spark, small_tables).collect()
    taxi, fhv = build_fact_trips(spark, small_tables).count(), build_fact_fhv_trips(spark, small_tables).count()
    assert sum(r.n_yellow + r.n_green for r in found) == taxi
    assert sum(r.n_for_hire for r in found) == fhv


def test_market_shares_join_zones_of_one_name(spark):
    schema = "pickup_zone string, pickup_datetime timestamp_ntz"
    taxi = spark.createDataFrame(
        [("Linden Park", T(2019, 1, 5), "Green"), ("Linden Park", T(2019, 1, 6), "Yellow"), ("Gull Harbour", T(2019, 1, 6), "Yellow")],
        f"{schema}, service_type string",
    )
    fhv = spark.createDataFrame([("Linden Park", T(2019, 1, 31, 23)), ("Linden Park", T(2019, 1, 1)), ("Linden Park", T(2019, 2, 1))], schema)
    found = audits.zone_market_shares(taxi, fhv)
    assert {(r[0], r[1].month): tuple(r)[2:] for r in found.collect()} == {
        ("Linden Park", 1): (1, 1, 2, 0.5),
        ("Linden Park", 2): (0, 0, 1, 1.0),
        ("Gull Harbour", 1): (1, 0, 0, 0.0),
    }
