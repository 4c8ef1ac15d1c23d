"""Audits of the trip data: source cleanliness, fare rules, lost revenue and warehouse loads.

Every audit groups before it shuffles, so a crowded file, zone or pickup
second reaches the next step as a few counted rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import month_start, to_money
from tripmart.operators.zones import known_zones

# Columns that a record without details lacks altogether.
DETAIL_COLUMNS = ["RatecodeID", "store_and_fwd_flag", "passenger_count", "payment_type", "congestion_surcharge"]

# Amounts in dollars that each charge may have; refunds have them with a minus sign.
ALLOWED_CHARGES = {"extra": [0.0, 0.5, 1.0], "mta_tax": [0.0, 0.5], "improvement_surcharge": [0.3]}
TOTAL_PARTS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
]
CASH = 2
HALF_A_CENT = 0.005

# What becomes of a delivered taxi record on its way to the revenue mart.
OUTCOMES = ["no_vendor", "repeated", "unknown_zone", "in_mart"]


def vendor_record_quality(trips: DataFrame) -> DataFrame:
    """Per delivered file and vendor: the shares of faulty records, ranked by cleanliness.

    ``trips`` has ``service``, ``source_file``, ``VendorID``, ``pickup``,
    ``dropoff`` and the detail columns.  A record is detail-less when all
    detail columns are NULL, colliding when its vendor has another record of
    the same pickup time in any file of the service, and reversed when it
    ends before it starts.  The ranking orders one row per file and vendor.
    """
    detailless = reduce(Column.__and__, [F.col(c).isNull() for c in DETAIL_COLUMNS])
    is_reversed = F.coalesce(F.col("dropoff") < F.col("pickup"), F.lit(False))
    seconds = trips.groupBy("service", "source_file", "VendorID", "pickup").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(detailless).alias("n_detailless"),
        F.count_if(is_reversed).alias("n_reversed"),
        F.count_if(detailless | is_reversed).alias("n_faulty"),
    )
    same_key = F.sum("n").over(Window.partitionBy("service", "VendorID", "pickup"))
    flagged = seconds.withColumn("colliding", F.col("VendorID").isNotNull() & (same_key > 1))
    n = F.sum("n")
    shares = flagged.groupBy("source_file", "VendorID").agg(
        n.alias("n_rows"),
        (F.sum("n_detailless") / n).alias("detailless_share"),
        (F.sum(F.when(F.col("colliding"), F.col("n")).otherwise(0)) / n).alias("colliding_share"),
        (F.sum("n_reversed") / n).alias("reversed_share"),
        (F.sum(F.when(F.col("colliding"), F.col("n")).otherwise(F.col("n_faulty"))) / n).alias("faulty_share"),
    )
    return shares.withColumn("cleanliness_rank", F.rank().over(Window.orderBy("faulty_share")).cast("bigint"))


def fare_rule_audit(trips: DataFrame) -> DataFrame:
    """Per delivered file: the records whose money columns break each fare rule, and any of them."""

    def differs(amount: Column, other: Column | float) -> Column:
        return F.abs(amount - other) >= HALF_A_CENT

    broken = {
        f"n_bad_{charge}": reduce(Column.__and__, [differs(F.abs(charge), amount) for amount in allowed])
        for charge, allowed in ALLOWED_CHARGES.items()
    }
    broken["n_cash_tip"] = F.coalesce((F.col("payment_type") == CASH) & differs(F.col("tip_amount"), 0.0), F.lit(False))
    total = reduce(Column.__add__, [F.coalesce(part, F.lit(0.0)) for part in TOTAL_PARTS])
    broken["n_bad_total"] = differs(F.col("total_amount"), total)
    return trips.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(rule).alias(name) for name, rule in broken.items()],
        F.count_if(reduce(Column.__or__, broken.values())).alias("n_any"),
    )


def revenue_outcomes(raw: DataFrame, staged: DataFrame, zones: DataFrame, pickup: str) -> DataFrame:
    """Per pickup month of one service: delivered records and revenue, split by what became of them.

    ``staged`` is the staging of ``raw``.  What staging dropped beyond the
    records without a vendor were repeats, so their count and their exact
    revenue follow by subtraction, and the records are deduplicated once.
    """
    amount = to_money("total_amount")
    no_vendor = F.col("VendorID").isNull()
    delivered = raw.groupBy(month_start(pickup).alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("n_delivered"),
        F.count_if(no_vendor).alias("n_no_vendor"),
        F.sum(amount).alias("amount_delivered"),
        F.sum(F.when(no_vendor, amount)).alias("amount_no_vendor"),
    )
    known = known_zones(zones).select("locationid")
    for end in ("pickup", "dropoff"):
        zone = known.select(F.col("locationid").alias(f"_{end}"))
        staged = staged.join(zone, F.col(f"{end}_locationid") == F.col(f"_{end}"), "left")
    in_mart = F.col("_pickup").isNotNull() & F.col("_dropoff").isNotNull()
    kept = staged.groupBy(month_start("pickup_datetime").alias("pickup_month")).agg(
        F.count_if(~in_mart).alias("n_unknown_zone"),
        F.count_if(in_mart).alias("n_in_mart"),
        F.sum(F.when(~in_mart, F.col("total_amount"))).alias("amount_unknown_zone"),
        F.sum(F.when(in_mart, F.col("total_amount"))).alias("amount_in_mart"),
    )
    both = delivered.join(kept, "pickup_month", "left")

    def known_or_zero(name: str) -> Column:
        return F.coalesce(name, F.lit(0))

    columns = []
    for measure, kind in (("n", "bigint"), ("amount", "decimal(38,9)")):
        values = {name: known_or_zero(f"{measure}_{name}") for name in ["delivered", *OUTCOMES] if name != "repeated"}
        values["repeated"] = values["delivered"] - values["no_vendor"] - values["unknown_zone"] - values["in_mart"]
        columns += [values[name].cast(kind).alias(f"{measure}_{name}") for name in ["delivered", *OUTCOMES]]
    return both.select("pickup_month", *columns)


def zone_market_shares(taxi_facts: DataFrame, fhv_facts: DataFrame) -> DataFrame:
    """Per pickup zone name and month: trips of each service and the for-hire share of them."""
    month = month_start("pickup_datetime").alias("pickup_month")
    trips = taxi_facts.select("pickup_zone", month, "service_type").unionByName(
        fhv_facts.select("pickup_zone", month, F.lit("For-hire").alias("service_type"))
    )
    counts = trips.groupBy("pickup_zone", "pickup_month").agg(
        F.count_if(F.col("service_type") == "Yellow").alias("n_yellow"),
        F.count_if(F.col("service_type") == "Green").alias("n_green"),
        F.count_if(F.col("service_type") == "For-hire").alias("n_for_hire"),
    )
    everything = F.col("n_yellow") + F.col("n_green") + F.col("n_for_hire")
    return counts.withColumn("for_hire_share", F.col("n_for_hire") / everything)


def warehouse_load_audit(requests: DataFrame, file_rows: DataFrame, flow: str = "lake_to_table") -> DataFrame:
    """Months that appending loads of ``flow`` missed or repeated, with the rows missing or surplus.

    ``file_rows`` holds ``source_file`` and ``n_rows`` of every delivered file.
    A month counts as loaded once for each time that a run lists it as done.
    """
    keys = ["service", "year", "month"]
    runs = requests.where(F.col("flow_name") == flow)
    wanted = runs.select("service", "year", F.explode("months").alias("month"), F.lit(0).alias("done"))
    done = runs.select("service", "year", F.explode("months_done").alias("month"), F.lit(1).alias("done"))
    loads = (
        wanted.unionByName(done)
        .where(F.col("month").between(1, 12))
        .groupBy(*keys)
        .agg(F.sum("done").alias("n_loads"))
        .withColumn("source_file", F.format_string("%s_tripdata_%04d-%02d.csv.gz", *keys))
    )
    rows = F.coalesce("n_rows", F.lit(0))
    return loads.join(file_rows, "source_file", "left").select(
        *keys,
        "n_loads",
        rows.alias("n_lake_rows"),
        F.when(F.col("n_loads") == 0, rows).otherwise(0).cast("bigint").alias("n_missing_rows"),
        (rows * F.greatest(F.col("n_loads") - 1, F.lit(0))).alias("n_surplus_rows"),
    )
