"""Continuous ingest of delivered CSV files into the lake, quarantining bad lines.

Delivered files land as Parquet files of their lines (``source_file``,
``line_number``, ``line``), one landing file per delivered file, so every
micro-batch holds whole files with their headers.  Each batch parses its
files, appends good rows to the lake month named by each file and bad lines
(with file and line number) to the quarantine.  Both writes replace only the
partitions of this batch id (``ingest_batch``), so a batch replayed after a
stop rewrites the same files instead of adding copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions import file_month, file_service, file_year
from tripmart.schemas import SERVICE_COLUMNS
from tripmart.sources import csv_lines
from tripmart.sources.urls import LINES_SCHEMA

# Bytes of landing files taken per micro-batch; every file is taken whole.
BATCH_BYTES = 256 * 1024**3

BATCH_PARTITIONS = ["service", "year", "month", "ingest_batch"]


def _write_batch(rows: DataFrame, root: str) -> None:
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy(*BATCH_PARTITIONS)
        .parquet(root)
    )


def ingest_batch(lines: DataFrame, batch_id: int, lake_root: str, quarantine_root: str) -> None:
    """Parse one batch of whole delivered files into the lake and the quarantine."""
    for service, columns in SERVICE_COLUMNS.items():
        files = csv_lines.files_of(lines, service)
        if files.isEmpty():
            continue
        parsed = csv_lines.parse_lines(files, columns).withColumns(
            {
                "service": file_service("source_file"),
                "year": file_year("source_file"),
                "month": file_month("source_file"),
                "ingest_batch": F.lit(batch_id),
            }
        ).persist()
        names = [c for c, _ in columns]
        good = parsed.where("is_good").select(*names, "source_file", "line_number", *BATCH_PARTITIONS)
        _write_batch(good, f"{lake_root}/{service}")
        _write_batch(
            parsed.where(~F.col("is_good")).select("source_file", "line_number", "line", *BATCH_PARTITIONS),
            quarantine_root,
        )
        parsed.unpersist()
    known = F.col("source_file").rlike(f"(^|/)({'|'.join(SERVICE_COLUMNS)})_tripdata_")
    unknown = lines.where(~known).select(
        "source_file", "line_number", "line",
        F.nullif(file_service("source_file"), F.lit("")).alias("service"),
        file_year("source_file").alias("year"), file_month("source_file").alias("month"), F.lit(batch_id).alias("ingest_batch"),
    )
    _write_batch(unknown, f"{quarantine_root}_unknown")


def start(
    spark: SparkSession,
    landing: str,
    lake_root: str,
    quarantine_root: str,
    checkpoint: str,
    available_now: bool = True,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Start ingesting the landing folder; with ``available_now`` stop once it is drained."""
    stream = (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(landing)
    )
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, lake_root, quarantine_root))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _stored_keys(spark: SparkSession, roots: list[str]) -> DataFrame:
    """Partition keys of every row stored under ``roots``; a root never written adds none."""
    out = spark.createDataFrame([], "service string, year int, month int")
    for root in roots:
        try:
            stored = spark.read.parquet(root)
        except Exception as error:
            if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
                continue
            raise
        keys = stored.select(
            F.col("service").cast("string"), F.col("year").cast("int"), F.col("month").cast("int")
        )
        out = out.unionByName(keys)
    return out


def ingest_report(spark: SparkSession, lake_root: str, quarantine_root: str) -> DataFrame:
    """Per service-month: good rows in the lake and bad lines in the quarantine."""
    keys = ["service", "year", "month"]
    good = _stored_keys(spark, [f"{lake_root}/{service}" for service in SERVICE_COLUMNS])
    good = good.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    bad = _stored_keys(spark, [quarantine_root]).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_bad"))
    return good.join(bad, keys, "full").select(
        *keys,
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_bad", F.lit(0)).cast("bigint").alias("n_bad"),
    )
