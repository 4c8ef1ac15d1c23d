"""A sieve of 64-bit hashes: tells which of many hashes can be among a given set.

Texts hold far more words than any set of interest, so tasks look their hashes
up in a table of bits and pass on only what may match.  The table never grows
over eight megabytes.  A larger set lets more hashes through that a later join
sorts out; it never loses one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BITS = 1 << 26
BITS_PER_HASH = 64


def sieve(hashes: DataFrame) -> np.ndarray:
    """The table of bits for ``hashes``, a table of one long column."""
    count = hashes.count()
    size = min(MOST_BITS, max(1 << 10, 1 << (BITS_PER_HASH * count).bit_length()))
    place = F.col(hashes.columns[0]).bitwiseAND(F.lit(size - 1))
    cells = (
        hashes.select(place.alias("place"))
        .groupBy(F.expr("cast(place div 64 as int)").alias("cell"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits"))
        .toArrow()
    )
    table = np.zeros(size // 64, np.uint64)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return table


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash (unsigned) can be in the set of ``table``; false for most others."""
    place = hashes & np.uint64(len(table) * 64 - 1)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
