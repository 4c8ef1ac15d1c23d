"""Jobs auditing the stored trip tables and the loads made from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.plans import audits, models
from tripmart.schemas import TIME_COLUMNS
from tripmart.sources.tables import GREEN, SERVICE_TABLES, YELLOW, ZONES, read_table
from tripmart.tasks.warehouse import build_fact_fhv_trips, build_fact_trips

TAXI_TABLES = {"green": GREEN, "yellow": YELLOW}


def vendor_record_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxi vendors and delivered files ranked by the share of faulty records."""
    parts = []
    for service, table in TAXI_TABLES.items():
        pickup, dropoff = TIME_COLUMNS[service]
        parts.append(
            read_table(spark, tables_dir, table).select(
                F.lit(service).alias("service"),
                "source_file",
                "VendorID",
                F.col(pickup).alias("pickup"),
                F.col(dropoff).alias("dropoff"),
                *audits.DETAIL_COLUMNS,
            )
        )
    return audits.vendor_record_quality(parts[0].unionByName(parts[1]))


def fare_rule_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of each delivered taxi file that break a fare rule."""
    columns = ["source_file", "payment_type", "total_amount", *audits.TOTAL_PARTS]
    parts = [read_table(spark, tables_dir, table).select(*columns) for table in TAXI_TABLES.values()]
    return audits.fare_rule_audit(parts[0].unionByName(parts[1]))


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered taxi trips and revenue per month: what reached the revenue mart and what was lost where."""
    zones = read_table(spark, tables_dir, ZONES)
    parts = []
    for service, table in TAXI_TABLES.items():
        raw = read_table(spark, tables_dir, table)
        split = audits.revenue_outcomes(raw, models.stage_trips(raw, service), zones, TIME_COLUMNS[service][0])
        parts.append(split.select(F.lit(service.capitalize()).alias("service_type"), "*"))
    return parts[0].unionByName(parts[1])


def zone_market_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow, green and for-hire trips per pickup zone and month."""
    return audits.zone_market_shares(build_fact_trips(spark, tables_dir), build_fact_fhv_trips(spark, tables_dir))


def warehouse_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake months that the warehouse lacks or holds more than once, by the log of loads."""
    files = [
        read_table(spark, tables_dir, table).groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"))
        for table in SERVICE_TABLES.values()
    ]
    return audits.warehouse_load_audit(read_table(spark, tables_dir, "backfill_requests"), reduce(DataFrame.unionByName, files))
