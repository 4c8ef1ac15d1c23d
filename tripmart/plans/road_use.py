"""How trips fill the roads: slots that recur every week and vehicles under way at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import round_to_integer
from tripmart.operators.frequent import frequent_combinations
from tripmart.schemas import TIME_COLUMNS

# Share of all trips above which a weekly slot counts as recurring.
RECURRING_SHARE = 1 / 50_000


def recurring_slots(trips: dict[str, DataFrame], share: float = RECURRING_SHARE) -> DataFrame:
    """Most frequent combinations of pickup zone, dropoff zone, weekday (1 Monday) and hour over all services.

    ``trips`` maps a service to its trips.  Trips without a zone at either end
    don't count.
    """
    slots = [
        rows.select(
            round_to_integer(F.col("PULocationID").cast("double")).alias("pickup_locationid"),
            round_to_integer(F.col("DOLocationID").cast("double")).alias("dropoff_locationid"),
            (F.weekday(TIME_COLUMNS[service][0]) + 1).alias("weekday"),
            F.hour(TIME_COLUMNS[service][0]).alias("hour"),
        )
        for service, rows in trips.items()
    ]
    all_slots = reduce(DataFrame.unionByName, slots)
    found = frequent_combinations(all_slots, all_slots.columns, share, "n_trips_estimate")
    return found.withColumns({c: F.col(c).cast("int") for c in ("weekday", "hour")})


def peak_in_progress(trips: DataFrame, pickup: str, dropoff: str) -> DataFrame:
    """Per pickup date: the largest number of trips under way at once, and since when.

    Rows equal in every column are one trip.  Trips that don't end after they
    begin don't count.  Starts and ends are first added up per moment, and the
    trips carried over midnight come from the days' totals, so each date is
    worked out on its own and no task sees more than one date's moments.

    Few rows or moments are equal, so comparing them holds nearly all rows of a
    task.  They are therefore dealt out over all shuffle partitions first, and
    by a fixed number, as adaptive execution would merge them by their much
    smaller compressed size.
    """
    parts = int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = trips.where(F.col(dropoff) > F.col(pickup))
    once = counted.repartition(parts, *counted.columns).dropDuplicates()
    steps = F.array(*(F.struct(F.col(at).alias("moment"), F.lit(by).alias("change")) for at, by in ((pickup, 1), (dropoff, -1))))
    changes = once.select(F.inline(steps)).repartition(parts, "moment")
    moments = changes.groupBy("moment").agg(F.sum("change").alias("change"), F.count_if(F.col("change") == 1).alias("begun"))
    moments = moments.select(F.to_date("moment").alias("trip_date"), "*")
    days = moments.groupBy("trip_date").agg(F.sum("change").alias("change"))
    earlier_days = Window.orderBy("trip_date").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(
        "trip_date",
        F.col("trip_date").cast("timestamp_ntz").alias("moment"),
        F.coalesce(F.sum("change").over(earlier_days), F.lit(0)).alias("change"),
        F.lit(0).alias("begun"),
    )
    # Rows of the same moment count together, so the carried trips join what changes at midnight.
    so_far = Window.partitionBy("trip_date").orderBy("moment").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    under_way = moments.union(carried).repartition(parts, "trip_date").withColumn("under_way", F.sum("change").over(so_far))
    peaks = under_way.groupBy("trip_date").agg(
        F.min(F.struct((-F.col("under_way")).alias("free"), "moment")).alias("peak"), F.sum("begun").alias("begun")
    )
    return peaks.where("begun > 0").select("trip_date", (-F.col("peak.free")).alias("peak_trips"), F.col("peak.moment").alias("peak_at"))
