"""Staging, facts and the revenue mart on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.rows import green, green_row, yellow, yellow_row, zones
from tripmart.functions import key_time_text, round_to_integer, surrogate_key
from tripmart.operators.quality import DataTestError
from tripmart.plans import models, warehouse
from tripmart.workspace import fresh_database


def test_trip_key_text_and_hash(spark):
    df = spark.createDataFrame([(1, dt.datetime(2019, 1, 15, 1, 2, 3))], "v bigint, t timestamp_ntz")
    row = df.select(surrogate_key("v", key_time_text("t")).alias("k")).first()
    assert row.k == "134d5d0cfe3030cadb7b9faea0a59b23"


def test_key_and_month_ignore_session_time_zone(spark):
    df = spark.createDataFrame([(1, dt.datetime(2019, 3, 10, 2, 30))], "VendorID bigint, t timestamp_ntz")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = df.select(key_time_text("t").alias("k"), models.month_start("t").alias("m")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert ny.k == "2019-03-10 02:30:00+00"
    assert ny.m == dt.datetime(2019, 3, 1)


def test_integer_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (2.5,), (-2.5,), (None,)], "x double")
    got = [r[0] for r in df.select(round_to_integer("x")).collect()]
    assert got == [1, None, 3, -3, None]


def test_one_whole_row_survives_however_partitioned(spark):
    rows = [
        green_row(lpep_dropoff_datetime=dt.datetime(2019, 1, 15, 1, 30), total_amount=20.0),
        green_row(lpep_dropoff_datetime=dt.datetime(2019, 1, 15, 1, 10), total_amount=30.0),
        green_row(lpep_dropoff_datetime=dt.datetime(2019, 1, 15, 1, 10), total_amount=25.0),
        green_row(VendorID=None),
    ]
    results = set()
    for parts in (1, 3, 7):
        staged = models.stage_trips(green(spark, rows).repartition(parts), "green")
        results.add(tuple(tuple(r) for r in staged.collect()))
    assert len(results) == 1
    (only,) = results
    assert len(only) == 1
    assert only[0][17] == Decimal("25.000000000")


def test_staging_casts_decodes_and_marks_yellow_street_hail(spark):
    rows = [
        yellow_row(payment_type=7, fare_amount=12.75),
        yellow_row(VendorID=2, payment_type=None),
        yellow_row(VendorID=4, payment_type=0),
    ]
    staged = models.stage_trips(yellow(spark, rows), "yellow").orderBy("vendorid").collect()
    assert [r.payment_type_description for r in staged] == [None, None, None]
    assert staged[0].fare_amount == Decimal("12.750000000")
    assert {r.trip_type for r in staged} == {1}


def test_facts_drop_null_unknown_and_orphan_zones_and_mart_laws(spark):
    g = [
        green_row(),
        green_row(VendorID=1, PULocationID=None),
        green_row(VendorID=1, lpep_pickup_datetime=dt.datetime(2019, 1, 2), DOLocationID=264),
        green_row(VendorID=1, lpep_pickup_datetime=dt.datetime(2019, 1, 3), DOLocationID=999),
        green_row(VendorID=1, lpep_pickup_datetime=dt.datetime(2019, 1, 4), DOLocationID=9, congestion_surcharge=None),
    ]
    y = [yellow_row(), yellow_row(VendorID=2, PULocationID=9)]
    z = models.dim_zones(zones(spark))
    facts = models.fact_trips(models.stage_trips(green(spark, g), "green"), models.stage_trips(yellow(spark, y), "yellow"), z)
    assert facts.count() == 4
    green_keys = {r.tripid for r in facts.where("service_type = 'Green'").collect()}
    assert len(green_keys) == 2
    same_time = facts.where("service_type = 'Yellow' and vendorid = 2").first().tripid
    assert same_time in green_keys
    mart = models.monthly_zone_revenue(facts)
    assert mart.agg(F.sum("total_monthly_trips")).first()[0] == facts.count()
    assert mart.where(F.col("revenue_monthly_total_amount").isNull()).count() == 0
    green_row_out = mart.where("service_type = 'Green'").first()
    assert green_row_out.revenue_monthly_congestion_surcharge is None
    linden = mart.where("revenue_zone = 'Linden Park'").count()
    assert linden == 1


def test_fact_joins_are_broadcast_and_models_use_no_python(spark, tmp_path):
    zones(spark).write.parquet(str(tmp_path / "zones"))  # a stored table's size is known when the plan is made
    z = models.dim_zones(spark.read.parquet(str(tmp_path / "zones")))
    facts = models.fact_trips(
        models.stage_trips(green(spark, [green_row()]), "green"),
        models.stage_trips(yellow(spark, [yellow_row()]), "yellow"),
        z,
    )
    plan = models.monthly_zone_revenue(facts)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2
    assert "Python" not in plan


def test_zone_rename_is_literal_and_case_sensitive(spark):
    lookup = spark.createDataFrame(
        [(1, "A", "x", "Boro Zone"), (2, "B", "y", "boro zone"), (3, "C", "z", "Boro Boro")],
        "locationid bigint, borough string, zone string, service_zone string",
    )
    got = [r.service_zone for r in models.dim_zones(lookup).orderBy("locationid").collect()]
    assert got == ["Green Zone", "boro zone", "Green Green"]


def test_build_fails_on_error_severity_failures(spark):
    g = [green_row(DOLocationID=999)]
    fhv = spark.createDataFrame(
        [("B00001", dt.datetime(2019, 1, 1), None, 7.0, 8.0, None, "B00001", "fhv_tripdata_2019-01.csv.gz")],
        "dispatching_base_num string, pickup_datetime timestamp_ntz, dropOff_datetime timestamp_ntz, "
        "PUlocationID double, DOlocationID double, SR_Flag double, Affiliated_base_number string, source_file string",
    )
    with pytest.raises(DataTestError, match="stg_green_tripdata.dropoff_locationid"):
        warehouse.build(green(spark, g), yellow(spark, [yellow_row()]), fhv, zones(spark), fresh_database(spark))
    built = warehouse.build(
        green(spark, g), yellow(spark, [yellow_row()]), fhv, zones(spark), fresh_database(spark), raise_on_error=False
    )
    statuses = {(r.model, r.column_name, r.test_name): r.status for r in built.quality.collect()}
    assert statuses[("stg_green_tripdata", "dropoff_locationid", "relationships")] == "error"
    assert statuses[("stg_yellow_tripdata", "tripid", "unique")] == "pass"


def test_dedup_limits_each_key_before_the_shuffle_and_survives_a_hot_key(spark):
    hot = [green_row(total_amount=float(i)) for i in range(3000)]
    cold = [green_row(VendorID=1, lpep_pickup_datetime=dt.datetime(2019, 1, 1, 0, 0, i)) for i in range(50)]
    staged = models.stage_trips(green(spark, hot + cold).repartition(8), "green")
    plan = staged._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan.split("Exchange hashpartitioning")[1]
    assert "WindowGroupLimit" in before_shuffle
    rows = staged.collect()
    assert len(rows) == 51
    assert min(r.total_amount for r in rows if r.vendorid == 2) == Decimal("0E-9")


def test_one_pass_report_counts_equal_the_check_functions(spark, odd_tables):
    from tripmart.operators.quality import quality_report
    from tripmart.sources.tables import GREEN, YELLOW, ZONES, read_table

    green_staged = models.stage_trips(read_table(spark, odd_tables, GREEN), "green")
    yellow_staged = models.stage_trips(read_table(spark, odd_tables, YELLOW), "yellow")
    lookup = read_table(spark, odd_tables, ZONES)
    mart = models.monthly_zone_revenue(models.fact_trips(green_staged, yellow_staged, models.dim_zones(lookup)))
    fast = {tuple(r)[:3]: tuple(r)[3:] for r in warehouse.project_quality_report(green_staged, yellow_staged, lookup, mart).collect()}
    plain = {tuple(r)[:3]: tuple(r)[3:] for r in quality_report(warehouse.project_tests(green_staged, yellow_staged, lookup, mart)).collect()}
    assert fast == plain and len(fast) == 11
