"""Stored Parquet tables of trip records, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.workspace import table_path

YELLOW = "yellow_tripdata"
GREEN = "green_tripdata"
FHV = "fhv_tripdata"
ZONES = "taxi_zone_lookup"
CSV_LINES = "trip_csv_lines"
BACKFILL_REQUESTS = "backfill_requests"

# Stored table of each service.
SERVICE_TABLES = {"yellow": YELLOW, "green": GREEN, "fhv": FHV}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read stored table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))
