"""Staged taxi trips published once as records stream in, and a side table for all other records.

A trip is the first record that arrives for a vendor and pickup time.  Records
can arrive at any delay, so what was published can never be forgotten: the
published trips themselves are the stream's memory.  They are stored by pickup
month, and a batch looks only at the months it has records of, however far off.

A batch's records are stored together with what was decided on them, so a batch
that runs again after a stop decides alike and rewrites its own output.  Published
trips and side records together are always the records received.

Whole records are shuffled twice: to decide on them, and to write each month's
trips together.  They are staged after that, as staged trips are twice as wide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.plans.models import STAGED_TRIP_COLUMNS, stage_distinct_trips
from tripmart.schemas import TIME_COLUMNS
from tripmart.streaming.zone_revenue import BATCH_BYTES, SERVICE_TYPES, month_id
from tripmart.workspace import path_exists

def _published_keys(spark: SparkSession, root: str, months: list[int], batch_id: int) -> DataFrame:
    """Vendor and pickup time of the trips that earlier batches published in ``months``."""
    stored = spark.read.schema("vendorid BIGINT, pickup_datetime TIMESTAMP_NTZ, pickup_month INT, ingest_batch BIGINT").parquet(root)
    earlier = stored.where(F.col("pickup_month").isin(months) & (F.col("ingest_batch") < batch_id))
    return earlier.select(F.col("vendorid").alias("_vendor"), F.col("pickup_datetime").alias("_pickup"))


def _decided(batch: DataFrame, batch_id: int, pickup: str, root: str) -> DataFrame:
    """The batch's records, each with the ``reason`` why it is no new trip (null if it is one).

    They are stored on the first call and read again on later ones.
    """
    spark, folder = batch.sparkSession, f"{root}/received/{batch_id}"
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        same_trip = Window.partitionBy("VendorID", pickup).orderBy("_record")
        records = batch.withColumn("_record", F.monotonically_increasing_id()).withColumn("_turn", F.row_number().over(same_trip))
        repeated = F.col("_turn") > 1
        if batch_id:
            months = [r[0] for r in batch.select(month_id(pickup)).distinct().collect()]
            known = _published_keys(spark, f"{root}/published", months, batch_id)
            records = records.join(known, (F.col("VendorID") == F.col("_vendor")) & (F.col(pickup) == F.col("_pickup")), "left")
            repeated = repeated | F.col("_vendor").isNotNull()
        reason = F.when(F.col("VendorID").isNull(), "no_vendor").when(repeated, "repeated")
        records.select(*batch.columns, reason.alias("reason")).write.mode("overwrite").parquet(folder)
    return spark.read.schema(f"{batch.schema.toDDL()}, reason STRING").parquet(folder)


def _write(rows: DataFrame, root: str, partition_by: list[str]) -> None:
    """Write the batch's part of a table, in place of what an interrupted run of the same batch wrote."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(root)


def publish_batch(batch: DataFrame, batch_id: int, service: str, root: str) -> None:
    """Publish the new trips of one batch of raw records, and put its other records aside with their reason."""
    pickup, this_batch = TIME_COLUMNS[service][0], F.lit(batch_id).cast("bigint")
    records = _decided(batch, batch_id, pickup, root)
    new = records.where("reason IS NULL").drop("reason").withColumn("pickup_month", month_id(pickup)).hint("rebalance", "pickup_month")
    staged = stage_distinct_trips(new, service).withColumns({"pickup_month": month_id("pickup_datetime"), "ingest_batch": this_batch})
    _write(staged, f"{root}/published", ["pickup_month", "ingest_batch"])
    aside = records.where("reason IS NOT NULL").withColumn("ingest_batch", this_batch).hint("rebalance", "reason")
    _write(aside, f"{root}/aside", ["reason", "ingest_batch"])


def start(
    spark: SparkSession,
    service: str,
    landing: str,
    schema: str,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Publish one service's landed records under ``root``/``service``."""
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(landing)
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: publish_batch(df, batch_id, service, f"{root}/{service}"))
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def published_trips(spark: SparkSession, root: str, services: tuple[str, ...] = ("green", "yellow")) -> DataFrame:
    """All trips published so far, with their ``service_type``."""
    parts = [
        spark.read.parquet(f"{root}/{service}/published").select(F.lit(SERVICE_TYPES[service]).alias("service_type"), *STAGED_TRIP_COLUMNS)
        for service in services
    ]
    return reduce(DataFrame.unionByName, parts)


def side_records(spark: SparkSession, root: str, service: str) -> DataFrame:
    """Raw records of ``service`` that are not trips of their own, with their ``reason``: 'no_vendor' or 'repeated'."""
    return spark.read.parquet(f"{root}/{service}/aside").drop("ingest_batch")
