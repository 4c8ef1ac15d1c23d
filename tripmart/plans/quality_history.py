"""The data tests over a growing warehouse, where each month tests only what it adds.

A month's trips are staged against the keys of earlier months, and a narrow row
of each new trip is stored: its key and what the tests look at.  Every test's
count then follows from the month in which each failure began, or ended, so no
month's trips are read a second time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions import month_start
from tripmart.operators.zones import known_zones
from tripmart.plans.models import dim_zones, stage_trips
from tripmart.plans.warehouse import ACCEPTED_PAYMENT_TYPES
from tripmart.schemas import TIME_COLUMNS
from tripmart.streaming.zone_revenue import month_id
from tripmart.workspace import path_exists

GREEN_MODEL, YELLOW_MODEL, MART = "stg_green_tripdata", "stg_yellow_tripdata", "dim_monthly_zone_revenue"
MODELS = {"green": GREEN_MODEL, "yellow": YELLOW_MODEL}
KEY = ["model", "vendorid", "pickup_datetime"]
TEST = ["test_name", "model", "column_name"]

# The tests of each staged model, and the one of the mart.
STAGED_TESTS = [
    ("unique", "tripid"),
    ("not_null", "tripid"),
    ("relationships", "pickup_locationid"),
    ("relationships", "dropoff_locationid"),
    ("accepted_values", "payment_type"),
]
MART_TEST = ("not_null", MART, "revenue_monthly_total_amount")


def _tested(staged: DataFrame, model: str, lookup: DataFrame) -> DataFrame:
    """Key of each staged trip and what the tests need to know of it."""
    named = known_zones(dim_zones(lookup)).select("locationid", F.col("zone").alias("known"))
    places = lookup.select("locationid").distinct().join(named, "locationid", "left").dropDuplicates(["locationid"])
    ends = [
        places.select(F.col("locationid").alias(f"{end}_id"), F.col("known").alias(f"{end}_zone")) for end in ("pickup", "dropoff")
    ]
    placed = staged.join(ends[0], F.col("pickup_locationid") == F.col("pickup_id"), "left").join(
        ends[1], F.col("dropoff_locationid") == F.col("dropoff_id"), "left"
    )
    payment = F.col("payment_type")
    return placed.select(
        F.lit(model).alias("model"),
        "tripid",
        "vendorid",
        "pickup_datetime",
        *((F.col(f"{end}_locationid").isNotNull() & F.col(f"{end}_id").isNull()).alias(f"{end}_orphan") for end in ("pickup", "dropoff")),
        F.when(~payment.isin(ACCEPTED_PAYMENT_TYPES), payment).alias("bad_payment"),
        F.when(F.col("dropoff_zone").isNotNull(), F.col("pickup_zone")).alias("revenue_zone"),
        F.col("total_amount").isNotNull().alias("has_total"),
    )


def add_month(trips: dict[str, DataFrame], lookup: DataFrame, root: str, month: int) -> None:
    """Add the trips that the files of ``month`` (yyyymm) bring to the store at ``root``.

    ``trips`` maps a service to the raw rows of its file.  Only keys of the
    pickup months that the file holds are looked up.  Adding a month again
    replaces what it added.
    """
    spark = lookup.sparkSession
    new = reduce(DataFrame.union, (_tested(stage_trips(rows, service), MODELS[service], lookup) for service, rows in trips.items()))
    if path_exists(spark, root):
        picked_up = reduce(DataFrame.union, (rows.select(month_id(TIME_COLUMNS[service][0])) for service, rows in trips.items()))
        months = [r[0] for r in picked_up.distinct().collect()]
        earlier = spark.read.parquet(root).where(F.col("pickup_month").isin(months) & (F.col("arrived") < month))
        new = new.join(earlier.select(*KEY), KEY, "left_anti")
    (
        new.withColumns({"pickup_month": month_id("pickup_datetime"), "arrived": F.lit(month)})
        .hint("rebalance", "pickup_month", "arrived")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("pickup_month", "arrived")
        .parquet(root)
    )


def _changes(store: DataFrame) -> DataFrame:
    """By how much each test's failures change with each month's arrival."""
    row_tests = [
        ("not_null", "tripid", F.col("tripid").isNull()),
        ("relationships", "pickup_locationid", F.col("pickup_orphan")),
        ("relationships", "dropoff_locationid", F.col("dropoff_orphan")),
    ]
    rows = [
        store.where(fails).select(F.lit(test).alias("test_name"), "model", F.lit(column).alias("column_name"), "arrived", F.lit(1).alias("change"))
        for test, column, fails in row_tests
    ]
    # A payment code fails once, when it first occurs; a trip key when it occurs the second time.
    codes = store.where("bad_payment IS NOT NULL").groupBy("model", "bad_payment").agg(F.min("arrived").alias("arrived"))
    keys = store.where("tripid IS NOT NULL").groupBy("model", "tripid").agg(F.sort_array(F.collect_list("arrived")).alias("seen")).where("size(seen) > 1")
    # A sum of the mart is missing until the first amount arrives.
    sums = store.where("revenue_zone IS NOT NULL").groupBy("model", "revenue_zone", month_start("pickup_datetime").alias("month")).agg(
        F.min("arrived").alias("first"), F.min(F.when(F.col("has_total"), F.col("arrived"))).alias("filled")
    ).where("filled IS NULL OR filled > first")
    test, model, column = map(F.lit, MART_TEST)
    return reduce(
        DataFrame.union,
        [
            *rows,
            codes.select(F.lit("accepted_values"), "model", F.lit("payment_type"), "arrived", F.lit(1)),
            keys.select(F.lit("unique"), "model", F.lit("tripid"), F.col("seen")[1], F.lit(1)),
            sums.select(test, model, column, "first", F.lit(1)),
            sums.where("filled IS NOT NULL").select(test, model, column, "filled", F.lit(-1)),
        ],
    )


def results_by_month(spark: SparkSession, root: str, months: list[int]) -> DataFrame:
    """Result of every test after each of ``months`` (yyyymm), over all trips that had arrived by then."""
    tests = [(test, model, column) for model in MODELS.values() for test, column in STAGED_TESTS] + [MART_TEST]
    unchanged = spark.createDataFrame([(*test, month, 0) for test in tests for month in months], "test_name string, model string, column_name string, arrived int, change int")
    steps = _changes(spark.read.parquet(root)).union(unchanged).groupBy(*TEST, "arrived").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy(*TEST).orderBy("arrived")
    strict = (F.col("model") == MART) | ((F.col("model") == GREEN_MODEL) & (F.col("column_name") == "dropoff_locationid"))
    severity = F.when(strict, "error").otherwise("warn")
    counted = steps.withColumn("n_failures", F.sum("change").over(so_far))
    return counted.select(
        F.expr("arrived div 100").cast("int").alias("year"),
        (F.col("arrived") % 100).cast("int").alias("month"),
        *TEST,
        severity.alias("severity"),
        "n_failures",
        F.when(F.col("n_failures") == 0, "pass").otherwise(severity).alias("status"),
    )
