"""Bring the revenue mart up to date after corrected files, month by month.

A trip's revenue counts in the month of its pickup, and records that compete for
one trip share their pickup time.  So a correction changes only the months in
which a removed or added record was picked up, and only their trips are read
again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import month_start
from tripmart.plans import models
from tripmart.schemas import MONEY_TYPE, TIME_COLUMNS
from tripmart.sinks.loads import row_digests
from tripmart.sinks.tables import replace_table
from tripmart.streaming.zone_revenue import GROUP, SERVICE_TYPES


def changed_months(before: DataFrame, after: DataFrame, pickup: str) -> list[dt.datetime]:
    """Pickup months whose rows differ between two deliveries of the same files, repeats counted.

    Compares one digest a month, so no row is matched with another.
    """

    def digests(rows: DataFrame) -> DataFrame:
        first, second = row_digests(before.columns)
        return rows.groupBy(month_start(pickup).alias("month")).agg(F.count(F.lit(1)).alias("n"), F.sum(first).alias("a"), F.sum(second).alias("b"))

    same = digests(before).intersect(digests(after)).select("month")
    either = before.select(pickup).union(after.select(pickup)).select(month_start(pickup).alias("month")).distinct()
    return sorted(r.month for r in either.join(same, "month", "left_anti").collect() if r.month is not None)


def picked_up_in(months: list[dt.datetime], pickup: str) -> Column:
    """Whether a trip was picked up in one of ``months``, as time ranges that reach the scan."""
    at = F.col(pickup)
    ranges = []
    for month in months:
        following = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        begin, end = (F.lit(time.isoformat(" ")).cast("timestamp_ntz") for time in (month, following))
        ranges.append((at >= begin) & (at < end))
    return reduce(Column.__or__, ranges, F.lit(False))


def restate_revenue(mart: str, trips: dict[str, DataFrame], lookup: DataFrame, months: list[dt.datetime]) -> DataFrame:
    """Work out ``months`` of the table ``mart`` again from the corrected ``trips``; returns what changed.

    ``trips`` maps a service to all its raw trips.  Other months keep their rows.
    The result has a row per zone, month and service whose trips or total
    revenue differ, with both before and after, 0 where the mart has no row.
    """
    spark = lookup.sparkSession
    zones = models.dim_zones(lookup)
    old = spark.table(mart)
    facts = [
        models.service_facts(models.stage_trips(rows.where(picked_up_in(months, TIME_COLUMNS[service][0])), service), SERVICE_TYPES[service], zones)
        for service, rows in trips.items()
    ]
    again = models.monthly_zone_revenue(reduce(DataFrame.unionByName, facts))
    in_months = picked_up_in(months, "revenue_month")
    new = replace_table(old.where(~in_months).unionByName(again), mart)

    def figures(rows: DataFrame, name: str) -> DataFrame:
        return rows.where(in_months).select(
            *GROUP, F.col("total_monthly_trips").alias(f"trips_{name}"), F.col("revenue_monthly_total_amount").cast(MONEY_TYPE).alias(f"revenue_{name}")
        )

    both = figures(old, "before").join(figures(new, "after"), GROUP, "full")
    values = {c: F.coalesce(F.col(c), F.lit(0).cast(kind)) for c, kind in both.dtypes if c not in GROUP}
    compared = both.select(*GROUP, *(values[f"{what}_{when}"].alias(f"{what}_{when}") for what in ("trips", "revenue") for when in ("before", "after")))
    return compared.where("trips_before != trips_after OR revenue_before != revenue_after")
