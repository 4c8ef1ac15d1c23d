"""Declared column sets of the trip files, in delivery order.

The monthly files bind fields to columns by header name, so these lists say
which columns a service has and what type each one is read as.  Integer
columns are ``bigint``, money and distance ``double`` and times
``timestamp_ntz`` (wall-clock values with no zone).
"""

from __future__ import annotations

BIGINT = "bigint"
DOUBLE = "double"
STRING = "string"
TIMESTAMP = "timestamp_ntz"

# Yellow trip files: column name and raw type, in file order.
YELLOW_COLUMNS = [
    ("VendorID", BIGINT),
    ("tpep_pickup_datetime", TIMESTAMP),
    ("tpep_dropoff_datetime", TIMESTAMP),
    ("passenger_count", BIGINT),
    ("trip_distance", DOUBLE),
    ("RatecodeID", BIGINT),
    ("store_and_fwd_flag", STRING),
    ("PULocationID", BIGINT),
    ("DOLocationID", BIGINT),
    ("payment_type", BIGINT),
    ("fare_amount", DOUBLE),
    ("extra", DOUBLE),
    ("mta_tax", DOUBLE),
    ("tip_amount", DOUBLE),
    ("tolls_amount", DOUBLE),
    ("improvement_surcharge", DOUBLE),
    ("total_amount", DOUBLE),
    ("congestion_surcharge", DOUBLE),
]

# Green trip files: column name and raw type, in file order.
GREEN_COLUMNS = [
    ("VendorID", BIGINT),
    ("lpep_pickup_datetime", TIMESTAMP),
    ("lpep_dropoff_datetime", TIMESTAMP),
    ("store_and_fwd_flag", STRING),
    ("RatecodeID", BIGINT),
    ("PULocationID", BIGINT),
    ("DOLocationID", BIGINT),
    ("passenger_count", BIGINT),
    ("trip_distance", DOUBLE),
    ("fare_amount", DOUBLE),
    ("extra", DOUBLE),
    ("mta_tax", DOUBLE),
    ("tip_amount", DOUBLE),
    ("tolls_amount", DOUBLE),
    ("ehail_fee", DOUBLE),
    ("improvement_surcharge", DOUBLE),
    ("total_amount", DOUBLE),
    ("payment_type", BIGINT),
    ("trip_type", BIGINT),
    ("congestion_surcharge", DOUBLE),
]

# For-hire trip files as delivered: location ids may be written as floats.
FHV_COLUMNS = [
    ("dispatching_base_num", STRING),
    ("pickup_datetime", TIMESTAMP),
    ("dropOff_datetime", TIMESTAMP),
    ("PUlocationID", DOUBLE),
    ("DOlocationID", DOUBLE),
    ("SR_Flag", DOUBLE),
    ("Affiliated_base_number", STRING),
]

SERVICE_COLUMNS = {"yellow": YELLOW_COLUMNS, "green": GREEN_COLUMNS, "fhv": FHV_COLUMNS}

# Pickup and dropoff time columns of each service.
TIME_COLUMNS = {
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
    "fhv": ("pickup_datetime", "dropOff_datetime"),
}

# The eight money columns of a taxi trip, summed by the revenue mart.
MONEY_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
]

# Exact decimal type of money and distance in the modelled tables.
MONEY_TYPE = "decimal(38,9)"


def ddl(columns: list[tuple[str, str]]) -> str:
    """A Spark DDL schema string for ``columns``."""
    return ", ".join(f"`{name}` {kind}" for name, kind in columns)
