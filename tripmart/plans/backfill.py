"""Resuming monthly lake loads from the log of requested runs.

A requested month is a valid month (1-12) listed by a lake-loading run; it
is finished when any such run of that service and year lists it as done.
Months that the lake lacks are loaded, whatever the log says of them, so a
rerun after a stop leaves every requested month in the lake exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import file_month, file_service, file_year
from tripmart.sinks import lake

# Flows whose runs load months into the lake.
LAKE_FLOWS = ["web_to_lake", "fhv_web_to_lake"]
KEYS = ["service", "year", "month"]


def month_status(requests: DataFrame, flows: list[str] = LAKE_FLOWS) -> DataFrame:
    """One row per requested (service, year, month) with ``was_pending``."""
    runs = requests.where(F.col("flow_name").isin(flows))
    requested = (
        runs.select("service", "year", F.explode("months").alias("month"))
        .where(F.col("month").between(1, 12))
        .distinct()
    )
    finished = (
        runs.where(F.col("months_done").isNotNull())
        .select("service", "year", F.explode("months_done").alias("month"))
        .distinct()
        .withColumn("finished", F.lit(True))
    )
    return requested.join(finished, KEYS, "left").select(*KEYS, F.col("finished").isNull().alias("was_pending"))


def with_file_keys(rows: DataFrame) -> DataFrame:
    """Add the service, year and month named by each row's delivering file."""
    return rows.withColumns(
        {
            "service": file_service("source_file"),
            "year": file_year("source_file").cast("bigint"),
            "month": file_month("source_file").cast("bigint"),
        }
    )


def load_missing(status: DataFrame, trips: dict[str, DataFrame], root: str) -> None:
    """Write the requested months that the lake under ``root``/<service> doesn't hold yet; the others stay as they are."""
    for service, rows in trips.items():
        keyed = with_file_keys(rows).where(F.col("service") == service)
        folder = f"{root}/{service}"
        lake.write_months(keyed.limit(0), folder)  # so that a new lake can be read
        stored = lake.read_lake(rows.sparkSession, folder, keyed.schema).select("year", "month").distinct().collect()
        held = [r["year"] * 100 + r["month"] for r in stored]
        missing = status.where((F.col("service") == service) & ~(F.col("year") * 100 + F.col("month")).isin(held))
        lake.write_months(keyed.join(missing.select(*KEYS), KEYS, "left_semi"), folder)


def report(status: DataFrame, trips: dict[str, DataFrame]) -> DataFrame:
    """Every requested month with ``was_pending`` and the rows its delivered file holds."""
    counts = None
    for service, rows in trips.items():
        keyed = with_file_keys(rows).where(F.col("service") == service)
        part = keyed.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_rows"))
        counts = part if counts is None else counts.unionByName(part)
    return status.join(counts, KEYS, "left").select(
        *KEYS, "was_pending", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )
