"""Delivered CSV files on any Hadoop-compatible file system, as a table of numbered lines.

Spark's CSV reader names columns from the first file's header and binds
fields by position, so it cannot read months whose columns are ordered
differently.  Reading the files as text lines with their file name and line
number instead lets ``csv_lines`` bind every file by its own header.

Line numbers are exact without shuffling the lines or putting a whole file
in one task.  Each input split is read in order by one task, so within a
split the row ids of ``monotonically_increasing_id`` are consecutive.  One
small row per split (its line count and first id) is aggregated, a running
sum over the splits of a file gives each split's first line number, and that
table is joined back to the lines.  A gzip file is one split; a plain file
may be many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F



def read_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Lines of the files at ``paths`` as ``source_file``, ``line_number``, ``line``.

    ``source_file`` is the file's full path.
    """
    text = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_order"),
        F.col("value").alias("line"),
    )
    return number_lines(text)


def number_lines(text: DataFrame) -> DataFrame:
    """Number lines from per-split read order: (``source_file``, ``_block``, ``_order``, ``line``)."""
    per_block = text.groupBy("source_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_order").alias("_first")
    )
    before = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        "source_file",
        "_block",
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    return text.join(offsets, ["source_file", "_block"]).select(
        "source_file",
        (F.col("_offset") + F.col("_order") - F.col("_first") + 1).cast("bigint").alias("line_number"),
        "line",
    )
