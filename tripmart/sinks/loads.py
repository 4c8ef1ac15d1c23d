"""Warehouse tables that take each delivered file exactly once.

A loaded file's rows lie in a partition named after the file and the attempt to
load it.  A ledger table lists the loads that finished, with a digest of each
file's content; the newest entry of a file says which of its partitions counts.
The table's name is a view over both, so rows appear only when their ledger
entry does:

- A load that stops before the entry leaves rows that no reader ever sees; the
  next attempt writes partitions of its own.
- A file delivered again with equal rows has the digest of its newest entry and
  adds nothing.  One with other rows gets a new partition and entry, which
  replace the earlier rows in a single step.

One load at a time may write to a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITIONS = ["source_file", "attempt"]


def _rows_table(table: str) -> str:
    return f"{table}__rows"


def _ledger_table(table: str) -> str:
    return f"{table}__loads"


def row_digests(columns: list[str]) -> list[Column]:
    """Two independent hashes of a whole row; a null differs from a missing neighbour's value."""
    values = [F.col(f"`{c}`") for c in columns]
    values += [v.isNull() for v in values]
    return [F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)") for seed in (1, 2)]


def file_contents(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivered file: ``content``, a digest of its rows in any order, and ``n_rows``.

    ``files`` names every delivered file, so one without rows has a digest too.
    The sums combine map-side: a file that holds a third of all rows shuffles no
    more than any other.
    """
    first, second = row_digests([c for c in rows.columns if c != "source_file"])
    sums = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"), F.sum(first).alias("a"), F.sum(second).alias("b"))
    n_rows = F.coalesce("n_rows", F.lit(0))
    return files.select("source_file").distinct().join(sums, "source_file", "left").select(
        "source_file", F.md5(F.concat_ws(":", n_rows, "a", "b")).alias("content"), n_rows.alias("n_rows")
    )


def current_loads(spark: SparkSession, table: str) -> DataFrame:
    """Newest load of each file: ``source_file`` and ``content``."""
    loads = spark.table(_ledger_table(table))
    return loads.groupBy("source_file").agg(F.max_by("content", "load").alias("content"))


def _create(rows: DataFrame, table: str) -> None:
    """Create the tables and the view where they are missing."""
    spark = rows.sparkSession
    stored, ledger = _rows_table(table), _ledger_table(table)
    if not spark.catalog.tableExists(stored):
        empty = rows.withColumn("attempt", F.lit("")).where("false")
        empty.write.format("parquet").partitionBy(*PARTITIONS).saveAsTable(stored)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {ledger} (load BIGINT, source_file STRING, content STRING, attempt STRING, n_rows BIGINT) USING parquet")
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"r.`{c}`" for c in rows.columns)
        spark.sql(
            f"""CREATE VIEW {table} AS SELECT {columns} FROM {stored} r
            LEFT SEMI JOIN (SELECT source_file, max_by(attempt, load) AS attempt FROM {ledger} GROUP BY source_file) l
            ON r.source_file = l.source_file AND r.attempt = l.attempt"""
        )


def store_rows(rows: DataFrame, changed: DataFrame, table: str) -> str:
    """Write the rows of the ``changed`` files, invisible so far; returns the attempt's name."""
    attempt = uuid.uuid4().hex
    stored = rows.sparkSession.table(_rows_table(table))
    (
        rows.join(F.broadcast(changed.select("source_file")), "source_file")
        .withColumn("attempt", F.lit(attempt))
        .select(*stored.columns)
        .hint("rebalance", *PARTITIONS)
        .write.insertInto(_rows_table(table))
    )
    return attempt


def record_loads(changed: DataFrame, attempt: str, table: str) -> None:
    """Add the ``changed`` files to the ledger as one file, which makes the attempt's rows visible at once."""
    spark = changed.sparkSession
    ledger = _ledger_table(table)
    last = spark.table(ledger).agg(F.coalesce(F.max("load"), F.lit(0))).first()[0]
    entries = changed.select(F.lit(last + 1).cast("bigint"), "source_file", "content", F.lit(attempt), "n_rows")
    entries.coalesce(1).write.insertInto(ledger)


def load_files(rows: DataFrame, files: DataFrame, table: str) -> DataFrame:
    """Bring ``table`` up to date with delivered files; returns those that were loaded.

    ``rows`` holds the files' rows with their ``source_file``; ``files`` names
    every delivered file, since one can have no rows.  Only one line per file
    reaches the driver, as when listing a folder.  Rows of files that are not
    in ``files`` are ignored.
    """
    spark = rows.sparkSession
    _create(rows, table)
    delivered = file_contents(rows, files)
    changed = delivered.join(current_loads(spark, table), ["source_file", "content"], "left_anti").collect()
    listed = spark.createDataFrame(changed, delivered.schema)
    if changed:
        record_loads(listed, store_rows(rows, listed, table), table)
    return listed


def load_report(spark: SparkSession, table: str) -> DataFrame:
    """Per file that was ever loaded: ``n_loads`` and ``n_rows``, its rows in the table now."""
    loads = spark.table(_ledger_table(table)).groupBy("source_file").agg(F.count(F.lit(1)).alias("n_loads"))
    rows = spark.table(table).groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"))
    return loads.join(rows, "source_file", "left").select("source_file", "n_loads", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))
