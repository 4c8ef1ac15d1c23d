"""Analytical questions over trips, as DataFrame functions.

Day filters are written as half-open ranges on the raw timestamp so the
predicate reaches the Parquet scan; top-k answers use an ordered limit
(a per-task top-k and a tiny final merge, never a global sort).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import file_month, file_year, is_missing, month_start
from tripmart.operators.zones import join_zones


def day_range(column: str, day: dt.date):
    """Predicate: ``column`` falls on calendar day ``day`` (wall clock).

    The bounds are zone-less timestamps built from text, so neither the
    session nor the Python process time zone can shift them.
    """
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    return (F.col(column) >= F.lit(start.isoformat(" ")).cast("timestamp_ntz")) & (
        F.col(column) < F.lit(end.isoformat(" ")).cast("timestamp_ntz")
    )


def count_rows(df: DataFrame, name: str = "n_trips") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def trips_on_day(trips: DataFrame, pickup: str, day: dt.date) -> DataFrame:
    """Number of trips picked up on ``day``."""
    return count_rows(trips.where(day_range(pickup, day)))


def longest_trip_day(trips: DataFrame, pickup: str) -> DataFrame:
    """The pickup day with the longest single trip; ties go to the earliest day."""
    per_day = trips.groupBy(F.to_date(pickup).alias("pickup_date")).agg(
        F.max("trip_distance").alias("max_distance")
    )
    return per_day.orderBy(F.col("max_distance").desc_nulls_last(), F.col("pickup_date").asc()).limit(1)


def trips_by_passengers(trips: DataFrame, pickup: str, day: dt.date, counts: list[int]) -> DataFrame:
    """Trips on ``day`` per passenger count in ``counts`` (absent counts have no row)."""
    return (
        trips.where(day_range(pickup, day) & F.col("passenger_count").isin(counts))
        .groupBy("passenger_count")
        .agg(F.count(F.lit(1)).alias("n_trips"))
    )


def trips_with_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips with the zone names at both ends; NULL and orphan ids drop out."""
    return join_zones(trips, zones, "PULocationID", "DOLocationID", {"zone": "zone"})


def top_tip_destination(trips: DataFrame, zones: DataFrame, pickup_zone: str) -> DataFrame:
    """For trips from zone name ``pickup_zone``: the dropoff zone name with the largest tip."""
    joined = trips_with_zones(trips, zones).where(F.col("pickup_zone") == pickup_zone)
    per_pair = joined.groupBy("pickup_zone", "dropoff_zone").agg(F.max("tip_amount").alias("max_tip"))
    return per_pair.orderBy(F.col("max_tip").desc_nulls_last(), F.col("dropoff_zone").asc()).limit(1)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Each distinct value of ``column`` once, NULL included."""
    return df.select(column).distinct()


def count_distinct(df: DataFrame, column: str, name: str) -> DataFrame:
    """Exact number of distinct non-NULL values of ``column``."""
    return df.agg(F.count_distinct(column).alias(name))


def both_locations_missing(df: DataFrame, pickup: str, dropoff: str) -> DataFrame:
    """Number of rows with neither location (NULL or NaN)."""
    return count_rows(df.where(is_missing(pickup) & is_missing(dropoff)))


def count_in_years(facts: DataFrame, years: list[int]) -> DataFrame:
    """Number of facts picked up in one of ``years``."""
    return count_rows(facts.where(F.year("pickup_datetime").isin(years)))


def service_share(facts: DataFrame) -> DataFrame:
    """Trips per service and their percentage of all trips."""
    per_service = facts.groupBy("service_type").agg(F.count(F.lit(1)).alias("n_trips"))
    everything = Window.partitionBy()
    return per_service.withColumn(
        "pct", F.col("n_trips") * F.lit(100.0) / F.sum("n_trips").over(everything)
    )


def busiest_month(df: DataFrame, pickup: str = "pickup_datetime") -> DataFrame:
    """The pickup month with the most rows; ties go to the earliest month."""
    per_month = df.groupBy(month_start(pickup).alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("n_trips")
    )
    return per_month.orderBy(F.col("n_trips").desc(), F.col("pickup_month").asc()).limit(1)


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-NULL values of ``column``."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias("n_bases_estimate"))


def approx_distinct_per_month(df: DataFrame, column: str, pickup: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL ``column`` values per pickup month."""
    return df.groupBy(month_start(pickup).alias("pickup_month")).agg(
        F.approx_count_distinct(column, rsd).cast("double").alias("n_bases_estimate")
    )


def late_rows(pickups: DataFrame) -> DataFrame:
    """Per delivered file: pickups before and after the file's month, and the pickup range.

    ``pickups`` has columns ``source_file`` and ``pickup``.
    """
    start = F.try_make_timestamp_ntz(
        file_year("source_file"), file_month("source_file"), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )
    with_bounds = pickups.withColumns(
        {"_start": start, "_next": F.try_make_timestamp_ntz(
            F.year(F.add_months(start, 1)), F.month(F.add_months(start, 1)), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
        )}
    )
    return with_bounds.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("pickup") < F.col("_start")).alias("n_before_month"),
        F.count_if(F.col("pickup") >= F.col("_next")).alias("n_after_month"),
        F.min("pickup").alias("min_pickup"),
        F.max("pickup").alias("max_pickup"),
    )


def duplicate_profile(trips: DataFrame, pickup: str) -> DataFrame:
    """Repeated and colliding records of one service, as one row.

    Rows are first grouped whole (copies combine map-side), then by
    (vendor, pickup); both steps pre-aggregate before they shuffle, so a key
    held by a large share of the rows never lands whole on one task.
    """
    whole = trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = whole.groupBy("VendorID", pickup).agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    vendor = F.col("VendorID").isNotNull()
    return per_key.agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.sum("_distinct").cast("bigint").alias("n_distinct_rows"),
        F.coalesce(F.sum(F.when(~vendor, F.col("_rows"))), F.lit(0)).cast("bigint").alias("n_no_vendor"),
        F.count_if(vendor).alias("n_keys"),
        F.coalesce(F.sum(F.when(vendor, F.col("_rows") - 1)), F.lit(0)).cast("bigint").alias("n_dropped"),
    )


def batch_profile(df: DataFrame, batch: str = "source_file") -> DataFrame:
    """Per batch: row count and the table's column types as 'name:type,...'."""
    types = ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields if f.name != batch)
    return df.groupBy(batch).agg(F.count(F.lit(1)).alias("n_rows")).withColumn("column_types", F.lit(types))


def batch_preview(df: DataFrame, rows: int = 2, batch: str = "source_file") -> DataFrame:
    """The first ``rows`` rows of each batch, for a quick look."""
    order = [c for c in df.columns if c != batch]
    w = Window.partitionBy(batch).orderBy(*order)
    return df.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= rows).drop("_n")


def trip_time_anomalies(trips: DataFrame) -> DataFrame:
    """Per delivered file: trips ending before they start, lasting over a day, or missing a dropoff.

    ``trips`` has columns ``source_file``, ``pickup`` and ``dropoff``.
    """
    pickup, dropoff = F.col("pickup"), F.col("dropoff")
    return trips.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(dropoff < pickup).alias("n_reversed"),
        F.count_if(dropoff > pickup + F.expr("INTERVAL 1 DAY")).alias("n_over_day"),
        F.count_if(dropoff.isNull()).alias("n_no_dropoff"),
    )


def zone_pair_flows(facts: DataFrame) -> DataFrame:
    """Trips and revenue per service, month and (pickup zone, dropoff zone) name pair."""
    return facts.groupBy(
        "service_type",
        month_start("pickup_datetime").alias("pickup_month"),
        "pickup_zone",
        "dropoff_zone",
    ).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum("total_amount").alias("total_amount"),
    )


def base_monthly_activity(
    trips: DataFrame, base: str = "dispatching_base_num", pickup: str = "pickup_datetime"
) -> DataFrame:
    """Trips per base and pickup month, and the base's percentage of that month's trips.

    The share divides by a per-month total taken over the already aggregated
    rows (one per base), so no raw rows are gathered per month.
    """
    per_base = trips.groupBy(F.col(base).alias("base"), month_start(pickup).alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("n_trips")
    )
    month = Window.partitionBy("pickup_month")
    return per_base.withColumn("pct_of_month", F.col("n_trips") * F.lit(100.0) / F.sum("n_trips").over(month))


def month_over_month(mart: DataFrame) -> DataFrame:
    """Each zone and service's monthly total revenue beside the previous calendar month's.

    The previous value is NULL when the zone had no revenue row in the
    month just before.  Windows run over the mart's few rows per zone.
    """
    series = Window.partitionBy("revenue_zone", "service_type").orderBy("revenue_month")
    previous_month = F.lag("revenue_month").over(series)
    previous_total = F.lag("revenue_monthly_total_amount").over(series)
    adjacent = previous_month == F.add_months(F.col("revenue_month"), -1).cast("timestamp_ntz")
    return mart.select(
        "revenue_zone",
        "service_type",
        "revenue_month",
        "revenue_monthly_total_amount",
        F.when(adjacent, previous_total).alias("previous_month_total_amount"),
    ).withColumn("change", F.col("revenue_monthly_total_amount") - F.col("previous_month_total_amount"))


def late_arrivals(trips: DataFrame) -> DataFrame:
    """Per service and pickup month: trips and revenue delivered in a later month's file.

    ``trips`` has ``service``, ``source_file``, ``pickup`` and ``total_amount``.
    """
    pickup_month = month_start("pickup")
    file_start = F.try_make_timestamp_ntz(
        file_year("source_file"), file_month("source_file"), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )
    late = file_start > pickup_month
    return trips.groupBy("service", pickup_month.alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count_if(late).alias("n_late"),
        F.sum("total_amount").alias("total_amount"),
        F.coalesce(F.sum(F.when(late, F.col("total_amount"))), F.lit(0.0)).alias("late_total_amount"),
    )



def zone_dispatch_coverage(fhv_facts: DataFrame) -> DataFrame:
    """Per pickup zone and month: trips and the number of distinct dispatching bases serving it."""
    return fhv_facts.groupBy(
        "pickup_zone", month_start("pickup_datetime").alias("pickup_month")
    ).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count_distinct("dispatching_base_num").alias("n_bases"),
    )


# Rank accuracy of the duration percentiles: the returned value's rank is
# within n / DURATION_ACCURACY of the exact rank.
DURATION_ACCURACY = 10_000


def trip_durations(
    trips: DataFrame,
    base: str = "dispatching_base_num",
    pickup: str = "pickup_datetime",
    dropoff: str = "dropOff_datetime",
) -> DataFrame:
    """Per base and pickup month: timed trips, and their median and 95th-percentile minutes.

    Durations are wall-clock differences, independent of any time zone.
    Percentiles come from a bounded-memory quantile sketch merged across
    tasks, so a base holding a third of all trips never gathers its rows in
    one place.  Trips without a dropoff or ending before they start are left
    out.
    """
    minutes = F.timestamp_diff("SECOND", F.col(pickup), F.col(dropoff)) / 60.0
    timed = trips.where(F.col(dropoff).isNotNull() & (F.col(dropoff) >= F.col(pickup))).withColumn("_minutes", minutes)
    return timed.groupBy(F.col(base).alias("base"), month_start(pickup).alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.percentile_approx("_minutes", 0.5, DURATION_ACCURACY).alias("median_minutes"),
        F.percentile_approx("_minutes", 0.95, DURATION_ACCURACY).alias("p95_minutes"),
    )


def payment_mix(facts: DataFrame) -> DataFrame:
    """Per service, pickup month and payment type description: trips and total revenue."""
    return facts.groupBy(
        "service_type", month_start("pickup_datetime").alias("pickup_month"), "payment_type_description"
    ).agg(F.count(F.lit(1)).alias("n_trips"), F.sum("total_amount").alias("total_amount"))
