"""Day-partitioned, base-clustered layout of for-hire trips.

Rows are stored one folder per pickup date and sorted by affiliated base
inside each file, so a date-range filter reads only its days' folders and
Parquet statistics can skip row groups of other bases.  Range partitioning
on (date, base, pickup time, row id) spreads a crowded day, a crowded base
within a day, and even a pile of identical copies over several tasks, so no
single task writes a hot group alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows per output file of the layout.
LAYOUT_FILE_ROWS = 2_000_000


def with_pickup_date(df: DataFrame, pickup: str = "pickup_datetime") -> DataFrame:
    """Add ``pickup_date``, the wall-clock calendar date of the pickup."""
    return df.withColumn("pickup_date", F.to_date(pickup))


def day_clustered(
    df: DataFrame,
    cluster_by: str = "Affiliated_base_number",
    pickup: str = "pickup_datetime",
    tasks: int | None = None,
) -> DataFrame:
    """``df`` with its pickup date, in the order of the layout; to be written partitioned by ``pickup_date``."""
    n = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        with_pickup_date(df, pickup)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .repartitionByRange(n, "pickup_date", cluster_by, pickup, "_row_id")
        .sortWithinPartitions("pickup_date", cluster_by)
        .drop("_row_id")
    )
