"""Catalog tables and views.

A table is replaced by writing the new rows to a folder of their own first.
Then the table is pointed to that folder in one catalog change, so readers find
either the old rows or the new ones.  A failed write leaves the old rows in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Rows per file when appending in bounded batches.
APPEND_BATCH_ROWS = 500_000


def _same_layout(spark: SparkSession, table: str, df: DataFrame) -> bool:
    """Whether ``table`` is an unpartitioned table with the columns of ``df``."""
    if spark.catalog.getTable(table).tableType != "MANAGED" or any(c.isPartition for c in spark.catalog.listColumns(table)):
        return False
    return [(f.name, f.dataType) for f in spark.table(table).schema] == [(f.name, f.dataType) for f in df.schema]


def _create_empty(df: DataFrame, table: str, partition_by: list[str]) -> None:
    """Create the managed ``table`` with the columns of ``df``; it has no folder yet."""
    spark = df.sparkSession
    df.where("false").write.format("parquet").partitionBy(*partition_by).saveAsTable(table)
    folder = spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def replace_table(
    df: DataFrame, table: str, partition_by: list[str] | None = None, max_rows_per_file: int = 0
) -> DataFrame:
    """Store ``df`` as the managed table ``table``, replacing any old table of that name.

    For an unpartitioned table with the same columns the switch is one catalog
    change.  The catalog can't change columns or partitions together with the
    folder.  Then the old table steps aside as ``<table>__v_...`` once the new
    rows are stored, and readers find no rows until the new one is registered.
    Old rows stay stored for readers that are still at them; whoever owns the
    table removes them.  ``max_rows_per_file`` of 0 sets no bound.  Returns the
    stored table.
    """
    spark = df.sparkSession
    db, _, name = table.rpartition(".")
    db = db or spark.catalog.currentDatabase()
    table, version = f"{db}.{name}", f"{name}__v_{uuid.uuid4().hex[:12]}"
    folder = f"{spark.catalog.getDatabase(db).locationUri}/{version}_rows"
    df.write.partitionBy(*partition_by or []).option("maxRecordsPerFile", max_rows_per_file).parquet(folder)
    exists = spark.catalog.tableExists(table)
    if exists and (partition_by or not _same_layout(spark, table, df)):
        spark.sql(f"ALTER TABLE {table} RENAME TO {db}.{version}")
        exists = False
    if not exists:
        _create_empty(df, table, partition_by or [])
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {table}")
    return spark.table(table)


def append_table(df: DataFrame, table: str, batch_rows: int = APPEND_BATCH_ROWS) -> DataFrame:
    """Append ``df`` to ``table`` (created if absent), at most ``batch_rows`` rows per file.

    Appending twice stores the rows twice.  Returns the whole table.
    """
    (
        df.write.format("parquet")
        .mode("append")
        .option("maxRecordsPerFile", batch_rows)
        .saveAsTable(table)
    )
    return df.sparkSession.table(table)


def external_table(spark: SparkSession, table: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Define ``table`` over the files at ``path`` in place; nothing is copied.

    Replacing the definition replaces only the catalog entry, never the files.
    """
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} USING {fmt} OPTIONS (path '{path}')")
    return spark.table(table)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a session view named ``name`` and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
