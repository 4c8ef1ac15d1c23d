"""Builds the whole star schema and runs its declared data tests.

Staging models are published as views; the zone dimension, both facts and
the revenue mart are stored as tables that each run replaces.  The staged taxi
trips are stored as well, since the facts and the tests read them several
times: deduplication runs once per build, and a lost executor costs no more
than its running tasks.  The five tests of a staged model share two passes over
its rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import PAYMENT_TYPE_DESCRIPTIONS
from tripmart.operators.quality import (
    DataTest,
    check_accepted_values,
    check_not_null,
    check_relationships,
    check_unique,
    enforce,
    log_errors,
)
from tripmart.plans import models
from tripmart.sinks.tables import publish_view, replace_table

ACCEPTED_PAYMENT_TYPES = sorted(PAYMENT_TYPE_DESCRIPTIONS)


def staging_tests(model: str, staged: DataFrame, lookup: DataFrame, dropoff_severity: str) -> list[DataTest]:
    """The five tests declared on a staged green or yellow model."""
    return [
        DataTest("unique", model, "tripid", "warn", check_unique(staged, "tripid")),
        DataTest("not_null", model, "tripid", "warn", check_not_null(staged, "tripid")),
        DataTest(
            "relationships", model, "pickup_locationid", "warn",
            check_relationships(staged, "pickup_locationid", lookup, "locationid"),
        ),
        DataTest(
            "relationships", model, "dropoff_locationid", dropoff_severity,
            check_relationships(staged, "dropoff_locationid", lookup, "locationid"),
        ),
        DataTest(
            "accepted_values", model, "payment_type", "warn",
            check_accepted_values(staged, "payment_type", ACCEPTED_PAYMENT_TYPES),
        ),
    ]


def project_tests(green: DataFrame, yellow: DataFrame, lookup: DataFrame, mart: DataFrame) -> list[DataTest]:
    """The project's eleven data tests, with their severities."""
    return (
        staging_tests("stg_green_tripdata", green, lookup, "error")
        + staging_tests("stg_yellow_tripdata", yellow, lookup, "warn")
        + [
            DataTest(
                "not_null", "dim_monthly_zone_revenue", "revenue_monthly_total_amount", "error",
                check_not_null(mart, "revenue_monthly_total_amount"),
            )
        ]
    )


def staging_test_counts(
    model: str, staged: DataFrame, lookup: DataFrame, dropoff_severity: str
) -> DataFrame:
    """Failure counts of a staged model's five tests in two passes over its rows.

    ``not_null``, both ``relationships`` tests and ``accepted_values`` share
    one aggregation (the zone ids are broadcast and joined to both ends);
    ``unique`` needs its own grouping by trip key.  The counts equal the
    row counts of the matching check functions.
    """
    ids = lookup.select(F.col("locationid").alias("_zone")).distinct()
    flagged = staged.join(
        ids.select(F.col("_zone").alias("_pickup_zone")), F.col("pickup_locationid") == F.col("_pickup_zone"), "left"
    ).join(
        ids.select(F.col("_zone").alias("_dropoff_zone")), F.col("dropoff_locationid") == F.col("_dropoff_zone"), "left"
    )
    payment = F.col("payment_type")
    bad_payment = F.when(payment.isNotNull() & ~payment.isin(ACCEPTED_PAYMENT_TYPES), payment)
    counts = flagged.agg(
        F.count_if(F.col("tripid").isNull()).alias("not_null"),
        F.count_if(F.col("pickup_locationid").isNotNull() & F.col("_pickup_zone").isNull()).alias("pickup"),
        F.count_if(F.col("dropoff_locationid").isNotNull() & F.col("_dropoff_zone").isNull()).alias("dropoff"),
        F.count_distinct(bad_payment).alias("accepted"),
    )
    rows = [
        ("not_null", "tripid", "warn", "not_null"),
        ("relationships", "pickup_locationid", "warn", "pickup"),
        ("relationships", "dropoff_locationid", dropoff_severity, "dropoff"),
        ("accepted_values", "payment_type", "warn", "accepted"),
    ]
    one_pass = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(test).alias("test_name"),
                        F.lit(model).alias("model"),
                        F.lit(column).alias("column_name"),
                        F.lit(severity).alias("severity"),
                        F.col(count).alias("n_failures"),
                    )
                    for test, column, severity, count in rows
                ]
            )
        ).alias("t")
    ).select("t.*")
    unique = check_unique(staged, "tripid").agg(F.count(F.lit(1)).alias("n_failures")).select(
        F.lit("unique").alias("test_name"),
        F.lit(model).alias("model"),
        F.lit("tripid").alias("column_name"),
        F.lit("warn").alias("severity"),
        "n_failures",
    )
    return unique.unionByName(one_pass)


def project_quality_report(green: DataFrame, yellow: DataFrame, lookup: DataFrame, mart: DataFrame) -> DataFrame:
    """The eleven data tests graded as pass, warn or error, computed in five passes."""
    mart_test = check_not_null(mart, "revenue_monthly_total_amount").agg(
        F.count(F.lit(1)).alias("n_failures")
    ).select(
        F.lit("not_null").alias("test_name"),
        F.lit("dim_monthly_zone_revenue").alias("model"),
        F.lit("revenue_monthly_total_amount").alias("column_name"),
        F.lit("error").alias("severity"),
        "n_failures",
    )
    report = (
        staging_test_counts("stg_green_tripdata", green, lookup, "error")
        .unionByName(staging_test_counts("stg_yellow_tripdata", yellow, lookup, "warn"))
        .unionByName(mart_test)
    )
    return report.withColumn(
        "status", F.when(F.col("n_failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
    )


def publish_staged(staged: DataFrame, name: str, database: str) -> DataFrame:
    """Store a staged model in ``database`` and publish it as the view ``name``."""
    return publish_view(replace_table(staged, f"{database}.{name}"), name)


@dataclass
class Warehouse:
    """Handles to the built models and the graded data tests."""

    stg_green_tripdata: DataFrame
    stg_yellow_tripdata: DataFrame
    stg_fhv_tripdata: DataFrame
    dim_zones: DataFrame
    fact_trips: DataFrame
    fact_fhv_trips: DataFrame
    dim_monthly_zone_revenue: DataFrame
    quality: DataFrame


def build(
    green_raw: DataFrame,
    yellow_raw: DataFrame,
    fhv_raw: DataFrame,
    lookup: DataFrame,
    database: str,
    raise_on_error: bool = True,
) -> Warehouse:
    """Build every model into ``database``, then run the data tests.

    Staging is published as views, the other models are written as tables
    (each fully rebuilt).  With ``raise_on_error`` an error-severity test
    failure raises ``DataTestError`` after the tables are written, the way a
    build followed by its tests fails; otherwise it is logged as an error.
    """
    green = publish_staged(models.stage_trips(green_raw, "green"), "stg_green_tripdata", database)
    yellow = publish_staged(models.stage_trips(yellow_raw, "yellow"), "stg_yellow_tripdata", database)
    fhv = publish_view(models.stage_fhv_trips(fhv_raw), "stg_fhv_tripdata")
    zones = replace_table(models.dim_zones(lookup), f"{database}.dim_zones")
    facts = replace_table(models.fact_trips(green, yellow, zones), f"{database}.fact_trips")
    fhv_facts = replace_table(models.fact_fhv_trips(fhv, zones), f"{database}.fact_fhv_trips")
    mart = replace_table(models.monthly_zone_revenue(facts), f"{database}.dim_monthly_zone_revenue")
    report = replace_table(project_quality_report(green, yellow, lookup, mart), f"{database}.data_test_results")
    enforce(report) if raise_on_error else log_errors(report)
    return Warehouse(green, yellow, fhv, zones, facts, fhv_facts, mart, report)


def failing_rows_by_model(check, green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Apply ``check`` to both staged models and tag each failing row with its model."""
    return check(green).withColumn("model", F.lit("stg_green_tripdata")).unionByName(
        check(yellow).withColumn("model", F.lit("stg_yellow_tripdata"))
    )
