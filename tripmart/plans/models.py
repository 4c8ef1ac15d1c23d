"""The star schema: staging views, zone dimension, trip facts and revenue mart.

Each model is a function of DataFrames, so a chain of models is one Catalyst
plan: staging shuffles once per service to deduplicate, the zone dimension is
broadcast into both facts, and the mart aggregates with a map-side partial
aggregate before its only shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import (
    key_time_text,
    month_start,
    payment_type_description,
    round_to_integer,
    surrogate_key,
    to_money,
)
from tripmart.operators.dedup import first_per_key
from tripmart.operators.zones import join_zones, known_zones
from tripmart.schemas import MONEY_COLUMNS, TIME_COLUMNS

# Column order of a staged green or yellow trip.
STAGED_TRIP_COLUMNS = [
    "tripid",
    "vendorid",
    "ratecodeid",
    "pickup_locationid",
    "dropoff_locationid",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "payment_type",
    "payment_type_description",
    "congestion_surcharge",
]

# Order in which rows sharing a vendor and pickup time are ranked; the first survives.
DEDUP_ORDER = [
    "dropoff",
    "PULocationID",
    "DOLocationID",
    "total_amount",
    "passenger_count",
    "trip_distance",
    "payment_type",
    "fare_amount",
    "extra",
    "tip_amount",
    "tolls_amount",
    "congestion_surcharge",
    "RatecodeID",
]

# Column order of the trip fact.
FACT_TRIP_COLUMNS = [
    "tripid",
    "vendorid",
    "service_type",
    "ratecodeid",
    "pickup_locationid",
    "pickup_borough",
    "pickup_zone",
    "dropoff_locationid",
    "dropoff_borough",
    "dropoff_zone",
] + STAGED_TRIP_COLUMNS[STAGED_TRIP_COLUMNS.index("pickup_datetime"):]

# Column order of the for-hire trip fact.
FACT_FHV_COLUMNS = [
    "tripid",
    "dispatching_base_num",
    "affiliated_base_num",
    "pickup_locationid",
    "pickup_borough",
    "pickup_zone",
    "dropoff_locationid",
    "dropoff_borough",
    "dropoff_zone",
    "pickup_datetime",
    "dropoff_datetime",
    "SR_Flag",
]


def stage_trips(raw: DataFrame, service: str, row_cap: int | None = None) -> DataFrame:
    """Stage raw green or yellow trips.

    Drops rows without a vendor, keeps one whole row per vendor and pickup
    time, adds ``tripid`` (MD5 of vendor and pickup text), casts money and
    distance to exact decimals and decodes the payment type.  Yellow files
    carry no trip type, which is street hail (1).  ``row_cap`` turns on the
    trial mode that keeps only the first rows by ``tripid``.
    """
    trips = _common_columns(raw, service).where(F.col("VendorID").isNotNull())
    rest = [c for c in trips.columns if c not in DEDUP_ORDER + ["VendorID", "pickup"]]
    staged = _staged_columns(first_per_key(trips, ["VendorID", "pickup"], DEDUP_ORDER + sorted(rest)))
    if row_cap is not None:
        staged = staged.orderBy("tripid").limit(row_cap)
    return staged


def stage_distinct_trips(raw: DataFrame, service: str) -> DataFrame:
    """Stage raw trips that are known to have a vendor and a vendor and pickup time of their own, row by row."""
    return _staged_columns(_common_columns(raw, service))


def _common_columns(raw: DataFrame, service: str) -> DataFrame:
    """Raw trips of either service with the same names for their times, and a trip type."""
    pickup, dropoff = TIME_COLUMNS[service]
    trips = raw.withColumnsRenamed({pickup: "pickup", dropoff: "dropoff"})
    return trips if "trip_type" in trips.columns else trips.withColumn("trip_type", F.lit(1).cast("bigint"))


def _staged_columns(trips: DataFrame) -> DataFrame:
    return trips.select(
        surrogate_key(F.col("VendorID"), key_time_text("pickup")).alias("tripid"),
        F.col("VendorID").cast("bigint").alias("vendorid"),
        F.col("RatecodeID").cast("bigint").alias("ratecodeid"),
        F.col("PULocationID").cast("bigint").alias("pickup_locationid"),
        F.col("DOLocationID").cast("bigint").alias("dropoff_locationid"),
        F.col("pickup").alias("pickup_datetime"),
        F.col("dropoff").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        F.col("passenger_count").cast("bigint"),
        to_money("trip_distance").alias("trip_distance"),
        F.col("trip_type").cast("bigint"),
        *[to_money(c).alias(c) for c in MONEY_COLUMNS if c != "congestion_surcharge"],
        F.col("payment_type").cast("bigint"),
        payment_type_description("payment_type").alias("payment_type_description"),
        to_money("congestion_surcharge").alias("congestion_surcharge"),
    )


def stage_fhv_trips(raw: DataFrame, row_cap: int | None = None) -> DataFrame:
    """Stage raw for-hire trips: key, round ids, keep every row (no dedup)."""
    staged = raw.select(
        surrogate_key(F.col("dispatching_base_num"), key_time_text("pickup_datetime")).alias(
            "tripid"
        ),
        F.col("dispatching_base_num").cast("string"),
        round_to_integer("PUlocationID").alias("pickup_locationid"),
        round_to_integer("DOlocationID").alias("dropoff_locationid"),
        F.col("Affiliated_base_number").cast("string").alias("affiliated_base_num"),
        F.col("pickup_datetime"),
        F.col("dropOff_datetime").alias("dropoff_datetime"),
        F.col("SR_Flag"),
    )
    if row_cap is not None:
        staged = staged.orderBy("tripid", "pickup_locationid", "dropoff_locationid").limit(row_cap)
    return staged


def dim_zones(lookup: DataFrame) -> DataFrame:
    """The zone dimension: the Boro service zone is renamed Green; all rows kept."""
    return lookup.select(
        F.col("locationid").cast("bigint"),
        "borough",
        "zone",
        F.replace(F.col("service_zone"), F.lit("Boro"), F.lit("Green")).alias("service_zone"),
    )


def fact_trips(green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Stack staged green and yellow trips and add borough and zone at both ends.

    Only trips whose pickup and dropoff ids are both zones of a known borough
    are kept.
    """
    stacked = green.withColumn("service_type", F.lit("Green")).unionByName(
        yellow.withColumn("service_type", F.lit("Yellow"))
    )
    joined = join_zones(
        stacked,
        known_zones(zones),
        "pickup_locationid",
        "dropoff_locationid",
        {"borough": "borough", "zone": "zone"},
    )
    return joined.select(*FACT_TRIP_COLUMNS)


def service_facts(staged: DataFrame, service_type: str, zones: DataFrame) -> DataFrame:
    """Trip facts of one service: staged trips tagged ``service_type`` between known zones."""
    joined = join_zones(
        staged.withColumn("service_type", F.lit(service_type)),
        known_zones(zones),
        "pickup_locationid",
        "dropoff_locationid",
        {"borough": "borough", "zone": "zone"},
    )
    return joined.select(*FACT_TRIP_COLUMNS)


def fact_fhv_trips(fhv: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged for-hire trips between zones of known boroughs, with both zones."""
    joined = join_zones(
        fhv,
        known_zones(zones),
        "pickup_locationid",
        "dropoff_locationid",
        {"borough": "borough", "zone": "zone"},
    )
    return joined.select(*FACT_FHV_COLUMNS)


def average(column: str) -> Column:
    """Mean as double, from the exact sum and the count, so that combined partial sums give the same value."""
    return F.sum(column).cast("double") / F.nullif(F.count(column), F.lit(0))


def monthly_zone_revenue(facts: DataFrame) -> DataFrame:
    """Monthly revenue per pickup zone name and service.

    Eight money sums, the trip count and the average passenger count and
    distance.  Zones that share a name form one group.
    """
    sums = {
        "fare_amount": "revenue_monthly_fare",
        "extra": "revenue_monthly_extra",
        "mta_tax": "revenue_monthly_mta_tax",
        "tip_amount": "revenue_monthly_tip_amount",
        "tolls_amount": "revenue_monthly_tolls_amount",
        "improvement_surcharge": "revenue_monthly_improvement_surcharge",
        "total_amount": "revenue_monthly_total_amount",
        "congestion_surcharge": "revenue_monthly_congestion_surcharge",
    }
    return facts.groupBy(
        F.col("pickup_zone").alias("revenue_zone"),
        month_start("pickup_datetime").alias("revenue_month"),
        F.col("service_type"),
    ).agg(
        *[F.sum(src).alias(dst) for src, dst in sums.items()],
        F.count(F.lit(1)).alias("total_monthly_trips"),
        average("passenger_count").alias("avg_montly_passenger_count"),
        average("trip_distance").alias("avg_montly_trip_distance"),
    )
