"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.store import Stored


def _lowest(links: DataFrame) -> DataFrame:
    """Per node the smallest node among itself and its neighbours in ``links`` (node, other)."""
    return links.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))


def components(links: DataFrame) -> DataFrame:
    """Give each linked node the smallest node it can reach: rows (node, component).

    ``links`` has two long columns, a and b; order, repeats and self-links
    don't matter, and rows with a null are ignored.  Nodes without a link to
    another are not in the result.  Alternates the two star operations of
    Kiveris et al. (2014): every node's neighbours move to the smallest one
    nearby, so paths shrink by a constant factor each time and a hub's links
    are only ever reduced by map-side aggregation and joins, never gathered.
    """
    a, b = links.columns
    edges = Stored(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .distinct(),
        "links",
    )
    state = None
    while True:
        both = edges.df.union(edges.df.select("other", "node"))
        large = (
            both.join(_lowest(both), "node")
            .where("other > node")
            .select(F.col("other").alias("node"), F.col("low").alias("other"))
            .distinct()
        )
        small = (
            large.join(_lowest(large), "node")
            .select(F.explode(F.array(F.struct("node", "low"), F.struct(F.col("other").alias("node"), "low"))).alias("x"))
            .select("x.node", F.col("x.low").alias("other"))
            .where("node != other")
            .distinct()
        )
        following = Stored(small, "links")
        edges.drop()
        edges = following
        now = edges.df.agg(
            F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)")), F.sum(F.col("other").cast("decimal(38,0)"))
        ).first()
        if now == state:
            return edges.df.select("node", F.col("other").alias("component"))
        state = now
