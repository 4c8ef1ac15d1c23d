"""Jobs answering analytical questions about the stored trip tables."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.plans import models, questions
from tripmart.schemas import GREEN_COLUMNS, TIME_COLUMNS
from tripmart.sinks.tables import external_table
from tripmart.sources.tables import FHV, GREEN, YELLOW, ZONES, read_table
from tripmart.tasks.warehouse import build_fact_fhv_trips, build_fact_trips
from tripmart.workspace import fresh_database, table_path

log = logging.getLogger(__name__)

# Defaults of the questions: the day of the pickup count, the day and passenger
# counts of the passenger question, the pickup zone of the tip question and the
# years of the fact count.
PICKUP_DAY = dt.date(2019, 1, 15)
PASSENGER_DAY = dt.date(2019, 1, 1)
PASSENGER_COUNTS = [2, 3]
TIP_PICKUP_ZONE = "Gull Harbour"
FACT_YEARS = [2019, 2020]

GREEN_PICKUP = TIME_COLUMNS["green"][0]


def _green(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, GREEN)


def _fhv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FHV)


def trip_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of raw green trip records."""
    return questions.count_rows(_green(spark, tables_dir))


def trips_on_day(spark: SparkSession, tables_dir: str, day: dt.date = PICKUP_DAY) -> DataFrame:
    """Green trips picked up on ``day``."""
    return questions.trips_on_day(_green(spark, tables_dir), GREEN_PICKUP, day)


def longest_trip_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pickup day of the longest single green trip."""
    return questions.longest_trip_day(_green(spark, tables_dir), GREEN_PICKUP)


def trips_by_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green trips on the passenger day carrying two and three passengers."""
    return questions.trips_by_passengers(_green(spark, tables_dir), GREEN_PICKUP, PASSENGER_DAY, PASSENGER_COUNTS)


def trips_with_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green trips with the zone names at both ends, Unknown zones kept."""
    trips = _green(spark, tables_dir).select(*[name for name, _ in GREEN_COLUMNS])
    return questions.trips_with_zones(trips, read_table(spark, tables_dir, ZONES))


def top_tip_destination(spark: SparkSession, tables_dir: str, pickup_zone: str = TIP_PICKUP_ZONE) -> DataFrame:
    """The dropoff zone with the largest single tip on green trips from ``pickup_zone``."""
    return questions.top_tip_destination(_green(spark, tables_dir), read_table(spark, tables_dir, ZONES), pickup_zone)


def fhv_external(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The for-hire files registered as an external table in a new database."""
    database = fresh_database(spark)
    return external_table(spark, f"{database}.fhv_tripdata_external", table_path(tables_dir, FHV))


def fhv_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For-hire trip records counted through the external table."""
    return questions.count_rows(fhv_external(spark, tables_dir))


def fhv_bases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct affiliated base numbers, NULL included."""
    return questions.distinct_values(_fhv(spark, tables_dir), "Affiliated_base_number")


def fhv_missing_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For-hire trips with neither a pickup nor a dropoff location."""
    return questions.both_locations_missing(_fhv(spark, tables_dir), "PUlocationID", "DOlocationID")


def fhv_distinct_base_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct affiliated base numbers."""
    return questions.count_distinct(_fhv(spark, tables_dir), "Affiliated_base_number", "n_bases")


def approx_distinct_bases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct affiliated base numbers."""
    return questions.approx_distinct(_fhv(spark, tables_dir), "Affiliated_base_number")


def approx_monthly_distinct_bases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct affiliated base numbers per pickup month."""
    return questions.approx_distinct_per_month(_fhv(spark, tables_dir), "Affiliated_base_number", "pickup_datetime")


def fact_count_by_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip facts picked up in 2019 or 2020."""
    return questions.count_in_years(build_fact_trips(spark, tables_dir), FACT_YEARS)


def service_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip facts per service and their percentage."""
    return questions.service_share(build_fact_trips(spark, tables_dir))


def stg_fhv_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of staged for-hire trips."""
    return questions.count_rows(models.stage_fhv_trips(_fhv(spark, tables_dir)))


def fact_fhv_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of for-hire trips between known zones."""
    return questions.count_rows(build_fact_fhv_trips(spark, tables_dir))


def fhv_busiest_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month with the most for-hire trips between known zones."""
    return questions.busiest_month(build_fact_fhv_trips(spark, tables_dir))


def late_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file of every service: pickups outside the file's month."""
    parts = []
    for service, table in (("yellow", YELLOW), ("green", GREEN), ("fhv", FHV)):
        pickup = TIME_COLUMNS[service][0]
        parts.append(read_table(spark, tables_dir, table).select("source_file", F.col(pickup).alias("pickup")))
    return questions.late_rows(parts[0].unionByName(parts[1]).unionByName(parts[2]))


def duplicate_trip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated and colliding taxi records per service, before staging."""
    parts = []
    for service, table in (("green", GREEN), ("yellow", YELLOW)):
        profile = questions.duplicate_profile(read_table(spark, tables_dir, table), TIME_COLUMNS[service][0])
        parts.append(profile.select(F.lit(service).alias("service"), "*"))
    return parts[0].unionByName(parts[1])


def clean_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and zero passenger counts per yellow file, before and after cleaning."""
    from tripmart.operators.cleaning import passenger_audit

    return passenger_audit(read_table(spark, tables_dir, YELLOW))


def batch_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and column types of each delivered green batch; shows a preview."""
    green = _green(spark, tables_dir)
    questions.batch_preview(green).show(truncate=False)
    return questions.batch_profile(green)


def trip_time_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file of every service: reversed, over-a-day and dropoff-less trips."""
    parts = []
    for service, table in (("yellow", YELLOW), ("green", GREEN), ("fhv", FHV)):
        pickup, dropoff = TIME_COLUMNS[service]
        parts.append(
            read_table(spark, tables_dir, table).select(
                "source_file", F.col(pickup).alias("pickup"), F.col(dropoff).alias("dropoff")
            )
        )
    return questions.trip_time_anomalies(parts[0].unionByName(parts[1]).unionByName(parts[2]))


def zone_pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue per month and zone pair, from the trip fact."""
    return questions.zone_pair_flows(build_fact_trips(spark, tables_dir))


def fhv_base_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For-hire trips per dispatching base and pickup month, with the base's monthly share."""
    return questions.base_monthly_activity(_fhv(spark, tables_dir))


def zone_revenue_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly zone revenue beside the previous month's, from the revenue mart."""
    return questions.month_over_month(models.monthly_zone_revenue(build_fact_trips(spark, tables_dir)))


def late_row_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per taxi service and pickup month: how many trips and how much revenue arrived in later files."""
    parts = []
    for service, table in (("green", GREEN), ("yellow", YELLOW)):
        pickup = TIME_COLUMNS[service][0]
        parts.append(
            read_table(spark, tables_dir, table).select(
                F.lit(service).alias("service"), "source_file", F.col(pickup).alias("pickup"), "total_amount"
            )
        )
    return questions.late_arrivals(parts[0].unionByName(parts[1]))


def zone_dispatch_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct dispatching bases serving each pickup zone per month, between known zones."""
    return questions.zone_dispatch_coverage(build_fact_fhv_trips(spark, tables_dir))


def fhv_trip_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 95th-percentile for-hire trip minutes per dispatching base and pickup month."""
    return questions.trip_durations(_fhv(spark, tables_dir))


def monthly_payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue per service, month and payment type, from the trip fact."""
    return questions.payment_mix(build_fact_trips(spark, tables_dir))
