"""Small hand-built trip tables for tests (all values are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripmart.schemas import GREEN_COLUMNS, YELLOW_COLUMNS, ddl

T = dt.datetime


def green_row(**values):
    base = {name: None for name, _ in GREEN_COLUMNS}
    base.update(
        VendorID=2, lpep_pickup_datetime=T(2019, 1, 15, 1, 2, 3), lpep_dropoff_datetime=T(2019, 1, 15, 1, 20),
        store_and_fwd_flag="N", RatecodeID=1, PULocationID=7, DOLocationID=8, passenger_count=1,
        trip_distance=1.5, fare_amount=12.75, extra=0.5, mta_tax=0.5, tip_amount=1.0, tolls_amount=0.0,
        improvement_surcharge=0.3, total_amount=15.05, payment_type=1, trip_type=1,
    )
    base.update(values)
    return tuple(base[name] for name, _ in GREEN_COLUMNS) + (base.get("source_file", "green_tripdata_2019-01.csv.gz"),)


def green(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, ddl(GREEN_COLUMNS) + ", source_file string")


def yellow_row(**values):
    base = {name: None for name, _ in YELLOW_COLUMNS}
    base.update(
        VendorID=1, tpep_pickup_datetime=T(2019, 1, 15, 1, 2, 3), tpep_dropoff_datetime=T(2019, 1, 15, 1, 30),
        passenger_count=1, trip_distance=2.0, RatecodeID=1, store_and_fwd_flag="N", PULocationID=7,
        DOLocationID=8, payment_type=2, fare_amount=10.0, extra=0.0, mta_tax=0.5, tip_amount=0.0,
        tolls_amount=0.0, improvement_surcharge=0.3, total_amount=10.8,
    )
    base.update(values)
    return tuple(base[name] for name, _ in YELLOW_COLUMNS) + (base.get("source_file", "yellow_tripdata_2019-01.csv.gz"),)


def yellow(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, ddl(YELLOW_COLUMNS) + ", source_file string")


def zones(spark: SparkSession) -> DataFrame:
    rows = [
        (7, "Northbank", "Gull Harbour", "Yellow Zone"),
        (8, "Northbank", "Linden Park", "Boro Zone"),
        (9, "Southmere", "Linden Park", "Boro Zone"),
        (264, "Unknown", "NV", "N/A"),
        (265, "Unknown", "NA", "N/A"),
    ]
    return spark.createDataFrame(rows, "locationid bigint, borough string, zone string, service_zone string")
