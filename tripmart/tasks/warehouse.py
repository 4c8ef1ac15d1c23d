"""Jobs that build the star schema models from the stored trip tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.cleaning import clean_fhv
from tripmart.operators.quality import (
    check_accepted_values,
    check_not_null,
    check_relationships,
    check_unique,
    log_errors,
)
from tripmart.plans import models, quality_history, warehouse
from tripmart.schemas import SERVICE_COLUMNS
from tripmart.sinks import lake
from tripmart.sinks.tables import publish_view, replace_table
from tripmart.sources import csv_lines
from tripmart.sources.tables import CSV_LINES, FHV, GREEN, YELLOW, ZONES, read_table
from tripmart.workspace import fresh_database, fresh_folder

# Rows kept by a trial run of staging.
TRIAL_ROWS = 100


def _staged(spark: SparkSession, tables_dir: str, service: str, row_cap: int | None = None) -> DataFrame:
    table = {"green": GREEN, "yellow": YELLOW}[service]
    return models.stage_trips(read_table(spark, tables_dir, table), service, row_cap)


def stg_green_tripdata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged green trips, published as the view ``stg_green_tripdata``."""
    return publish_view(_staged(spark, tables_dir, "green"), "stg_green_tripdata")


def stg_yellow_tripdata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged yellow trips, published as the view ``stg_yellow_tripdata``."""
    return publish_view(_staged(spark, tables_dir, "yellow"), "stg_yellow_tripdata")


def stg_fhv_tripdata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged for-hire trips, published as the view ``stg_fhv_tripdata``."""
    staged = models.stage_fhv_trips(read_table(spark, tables_dir, FHV))
    return publish_view(staged, "stg_fhv_tripdata")


def trial_green_staging(spark: SparkSession, tables_dir: str, trial: bool = True) -> DataFrame:
    """Green staging for a quick trial build: the first 100 rows by trip key.

    With ``trial`` off the whole model is returned.
    """
    return _staged(spark, tables_dir, "green", TRIAL_ROWS if trial else None)


def dim_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone dimension, stored as a table."""
    database = fresh_database(spark)
    return replace_table(models.dim_zones(read_table(spark, tables_dir, ZONES)), f"{database}.dim_zones")


def _zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.dim_zones(read_table(spark, tables_dir, ZONES))


def build_fact_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green and yellow trips between known zones (not stored)."""
    return models.fact_trips(
        _staged(spark, tables_dir, "green"), _staged(spark, tables_dir, "yellow"), _zones(spark, tables_dir)
    )


def build_fact_fhv_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For-hire trips between known zones (not stored)."""
    staged = models.stage_fhv_trips(read_table(spark, tables_dir, FHV))
    return models.fact_fhv_trips(staged, _zones(spark, tables_dir))


def fact_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip fact, stored as a table."""
    database = fresh_database(spark)
    return replace_table(build_fact_trips(spark, tables_dir), f"{database}.fact_trips")


def fact_fhv_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The for-hire trip fact, stored as a table."""
    database = fresh_database(spark)
    return replace_table(build_fact_fhv_trips(spark, tables_dir), f"{database}.fact_fhv_trips")


def dim_monthly_zone_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly zone revenue mart, stored as a table."""
    database = fresh_database(spark)
    mart = models.monthly_zone_revenue(build_fact_trips(spark, tables_dir))
    return replace_table(mart, f"{database}.dim_monthly_zone_revenue")


def monthly_zone_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly zone revenue mart as a lazy DataFrame (not stored)."""
    return models.monthly_zone_revenue(build_fact_trips(spark, tables_dir))


def build_warehouse(spark: SparkSession, tables_dir: str, raise_on_error: bool = True) -> DataFrame:
    """Build every model into a new database, run the data tests, return the mart.

    With ``raise_on_error`` a failing error-severity test fails the build
    after the tables are written.
    """
    built = warehouse.build(
        read_table(spark, tables_dir, GREEN),
        read_table(spark, tables_dir, YELLOW),
        read_table(spark, tables_dir, FHV),
        read_table(spark, tables_dir, ZONES),
        fresh_database(spark),
        raise_on_error=raise_on_error,
    )
    return built.dim_monthly_zone_revenue


def build_warehouse_report_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build every model and run the data tests, recording failures instead of raising.

    The graded tests are stored beside the models as ``data_test_results``;
    the mart is returned.
    """
    return build_warehouse(spark, tables_dir, raise_on_error=False)


def _both_staged(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return _staged(spark, tables_dir, "green"), _staged(spark, tables_dir, "yellow")


def unique_trip_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged trip keys that occur more than once, per model."""
    green, yellow = _both_staged(spark, tables_dir)
    rows = warehouse.failing_rows_by_model(lambda df: check_unique(df, "tripid"), green, yellow)
    return rows.select("model", "tripid", "n")


def missing_trip_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged trips whose key is NULL, per model."""
    green, yellow = _both_staged(spark, tables_dir)
    rows = warehouse.failing_rows_by_model(lambda df: check_not_null(df, "tripid"), green, yellow)
    return rows.select("model", "vendorid", "pickup_datetime")


def orphan_zone_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged trips whose pickup or dropoff id is not in the zone lookup."""
    green, yellow = _both_staged(spark, tables_dir)
    lookup = read_table(spark, tables_dir, ZONES)
    parts = []
    for column in ("pickup_locationid", "dropoff_locationid"):
        rows = warehouse.failing_rows_by_model(
            lambda df, c=column: check_relationships(df, c, lookup, "locationid"), green, yellow
        )
        parts.append(
            rows.select(
                "model", F.lit(column).alias("column_name"), "tripid", F.col(column).alias("locationid")
            )
        )
    return parts[0].unionByName(parts[1])


def unaccepted_payment_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment type codes outside 1-6 in staged trips, with their row counts."""
    green, yellow = _both_staged(spark, tables_dir)
    rows = warehouse.failing_rows_by_model(
        lambda df: check_accepted_values(df, "payment_type", warehouse.ACCEPTED_PAYMENT_TYPES),
        green,
        yellow,
    )
    return rows.select("model", "payment_type", "n_rows")


def data_test_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The project's eleven data tests graded as pass, warn or error; errors are logged as such."""
    database = fresh_database(spark)
    green, yellow = (
        warehouse.publish_staged(_staged(spark, tables_dir, service), f"stg_{service}_tripdata", database)
        for service in ("green", "yellow")
    )
    lookup = read_table(spark, tables_dir, ZONES)
    mart = models.monthly_zone_revenue(models.fact_trips(green, yellow, models.dim_zones(lookup)))
    report = replace_table(
        warehouse.project_quality_report(green, yellow, lookup, mart), f"{database}.data_test_results"
    )
    log_errors(report)
    return report


def data_test_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Result of every data test after each month's taxi files, each month testing only what it adds.

    What later months need is kept at ``root``.  Errors are logged as such, and
    later months are still tested.
    """
    root = root or fresh_folder(spark, "tested-trips")
    trips = {"green": read_table(spark, tables_dir, GREEN), "yellow": read_table(spark, tables_dir, YELLOW)}
    lookup = read_table(spark, tables_dir, ZONES)
    arrived = F.expr("year * 100 + month").alias("month")
    files = [lake.with_file_month(rows.select("source_file").distinct()).select(arrived) for rows in trips.values()]
    months = sorted(r.month for r in files[0].union(files[1]).distinct().collect())
    for month in months:
        name = f"_tripdata_{month // 100:04d}-{month % 100:02d}"
        delivered = {service: rows.where(F.col("source_file").contains(name)) for service, rows in trips.items()}
        quality_history.add_month(delivered, lookup, root, month)
    results = replace_table(quality_history.results_by_month(spark, root, months), f"{fresh_database(spark)}.data_test_history")
    log_errors(results)
    return results


def files_to_revenue_mart(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Take the delivered CSV files of all services through the lake and the star schema to the revenue mart.

    Good lines replace their file's month in the lake under ``root``, so a rerun
    gives the same mart.  Data tests are stored beside the models.
    """
    root = root or fresh_folder(spark, "lake")
    lines = read_table(spark, tables_dir, CSV_LINES)
    trips = {}
    for service in SERVICE_COLUMNS:
        rows = csv_lines.read_service(lines, service).drop("line_number")
        if service == "fhv":
            rows = clean_fhv(rows)
        months = lake.with_file_month(rows, service)
        lake.write_months(months, f"{root}/{service}")
        trips[service] = lake.read_lake(spark, f"{root}/{service}", months.schema).select(*rows.columns)
    built = warehouse.build(
        trips["green"],
        trips["yellow"],
        trips["fhv"],
        read_table(spark, tables_dir, ZONES),
        fresh_database(spark),
        raise_on_error=False,
    )
    return built.dim_monthly_zone_revenue
