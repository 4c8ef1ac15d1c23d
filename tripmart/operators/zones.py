"""Attach zone attributes to both ends of a trip."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def known_zones(zones: DataFrame) -> DataFrame:
    """Zones whose borough is known: 'Unknown' and NULL boroughs drop out."""
    return zones.where(F.col("borough") != "Unknown")


def join_zones(
    trips: DataFrame,
    zones: DataFrame,
    pickup_id: str,
    dropoff_id: str,
    attributes: dict[str, str],
) -> DataFrame:
    """Inner-join ``zones`` to the pickup and to the dropoff id of each trip.

    ``attributes`` maps a zone column to an output suffix, e.g.
    ``{"zone": "zone"}`` adds ``pickup_zone`` and ``dropoff_zone``.  Trips whose
    id is NULL or matches no zone drop out; a zone id is unique in ``zones``, so
    no trip is repeated.  Spark broadcasts the zone table when its size allows,
    which keeps the (possibly skewed) trips where they are.
    """
    small = zones.select("locationid", *attributes.keys())
    out = trips
    for end, id_col in (("pickup", pickup_id), ("dropoff", dropoff_id)):
        side = small.select(
            F.col("locationid").alias(f"_{end}_zone_id"),
            *[F.col(src).alias(f"{end}_{dst}") for src, dst in attributes.items()],
        )
        out = out.join(side, out[id_col] == side[f"_{end}_zone_id"], "inner").drop(
            f"_{end}_zone_id"
        )
    return out
