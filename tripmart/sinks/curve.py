"""Tables laid out along a Z-order curve, for filters on any one of several columns.

Sorting by one column helps filters on that column alone.  Here each column is
cut into ranges of about equal row counts, and the bits of the range numbers
are interleaved: rows close on the resulting curve are close in every column.
Files are stretches of the curve, so each covers a small range of each column
and the statistics in its footer let readers skip it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bits of a column's range number (256 ranges), and the relative rank error of their limits.
RANGE_BITS = 8
RANK_ERROR = 0.001

# Fewest files of a table, and the bytes a file should hold beyond that.
FEWEST_FILES = 80
FILE_BYTES = 256 * 1024**2


def files_for(table_bytes: int) -> int:
    """Number of files for a table of ``table_bytes``: large enough to read well, enough of them to skip some."""
    return max(FEWEST_FILES, -(-table_bytes // FILE_BYTES))


def _range_number(value: Column, limits: list, first: int = 0) -> Column:
    """Number of the range that ``value`` falls into, by halving; NULL falls into the last."""
    if not limits:
        return F.lit(first)
    middle = len(limits) // 2
    below = _range_number(value, limits[:middle], first)
    return F.when(value < limits[middle], below).otherwise(_range_number(value, limits[middle + 1 :], first + middle + 1))


def _interleaved(numbers: list[Column]) -> Column:
    """The bits of all ``numbers`` in turn, as one number."""
    position = F.lit(0).cast("bigint")
    for bit in range(RANGE_BITS):
        for place, number in enumerate(numbers):
            single = F.shiftright(number, bit).bitwiseAND(F.lit(1)).cast("bigint")
            position = position.bitwiseOR(F.shiftleft(single, bit * len(numbers) + place))
    return position


def along_curve(df: DataFrame, columns: list[Column], files: int) -> DataFrame:
    """``df`` in up to ``files`` partitions of similar size, each a stretch of the curve over numeric ``columns``.

    The range limits come from quantile sketches over all rows.  The row's
    place in the input breaks ties, so a crowded value, and even a pile of
    equal rows, spreads over several partitions.
    """
    shares = [k / 2**RANGE_BITS for k in range(1, 2**RANGE_BITS)]
    found = df.agg(*(F.percentile_approx(c, shares, round(1 / RANK_ERROR)).alias(f"c{k}") for k, c in enumerate(columns))).first()
    numbers = {f"_range_{k}": _range_number(c, sorted(set(found[k] or []))) for k, c in enumerate(columns)}
    return (
        df.withColumns({**numbers, "_row": F.monotonically_increasing_id()})
        .withColumn("_position", _interleaved([F.col(name) for name in numbers]))
        .repartitionByRange(files, "_position", "_row")
        .drop(*numbers, "_row", "_position")
    )


def files_to_open(table: DataFrame, filters: dict[str, Column]) -> DataFrame:
    """How many data files a filter on one value must open, for every value of each column in ``filters``.

    A file can be skipped when the value lies outside the file's smallest to
    largest.  Returns ``filter_column`` (the name in ``filters``),
    ``filter_value``, ``n_rows``, ``n_files_open`` and ``n_files``.  Files are
    counted where their range begins and ends, so no value is compared with
    every file.
    """
    file = F.col("_metadata.file_path")
    n_files = table.select(file).distinct().count()
    up_to = Window.partitionBy("filter_column").orderBy("value")
    results = None
    for name, column in filters.items():
        held = table.select(file.alias("file"), column.alias("value")).where("value IS NOT NULL").groupBy("file", "value").agg(F.count("*").alias("n_rows"))
        ranges = held.groupBy("file").agg(F.min("value").alias("low"), F.max("value").alias("high"))
        none = F.lit(0)
        events = (
            held.select("value", "n_rows", none.alias("begins"), none.alias("ends"))
            .union(ranges.select("low", none, F.lit(1), none))
            .union(ranges.select("high", none, none, F.lit(1)))
        )
        steps = events.groupBy(F.lit(name).alias("filter_column"), "value").agg(*(F.sum(c).alias(c) for c in ("n_rows", "begins", "ends")))
        part = steps.select(
            "filter_column",
            F.col("value").cast("string").alias("filter_value"),
            "n_rows",
            (F.sum("begins").over(up_to) - F.sum("ends").over(up_to) + F.col("ends")).alias("n_files_open"),
            F.lit(n_files).cast("bigint").alias("n_files"),
        )
        results = part if results is None else results.union(part)
    return results
