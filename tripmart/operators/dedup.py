"""Keep one whole row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """Keep one row per distinct ``keys``, the first by ``order`` ascending, NULLs last.

    ``order`` defaults to every non-key column, so the survivor is the same
    whole row however the input is partitioned.  Spark plans ``row_number() = 1``
    with a partial group limit before the shuffle, so each map task sends at
    most one row per key: a key that holds a third of the table costs no more
    shuffle than any other.
    """
    if order is None:
        order = [c for c in df.columns if c not in keys]
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return (
        df.withColumn("_row_in_key", F.row_number().over(window))
        .where(F.col("_row_in_key") == 1)
        .drop("_row_in_key")
    )
