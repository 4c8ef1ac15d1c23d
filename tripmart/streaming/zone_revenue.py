"""The monthly zone revenue mart kept current as taxi trips stream in.

Raw trips are stored by pickup month and by a hash bucket of their
deduplication key (vendor, pickup time), keyed by batch id so a replayed
batch rewrites rather than adds.  For every (month, bucket) a batch touches,
the trips stored there (read from those folders only, never by listing the
whole store) are deduplicated and aggregated again into partial
mart rows (sums and counts) for that bucket; the mart is the sum of the
partials.  Duplicates of a trip share a month and a bucket, so each partial
is exact however late or out of order its rows arrived, and a batch of late
rows re-reads only the buckets it touched rather than whole months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions import month_start
from tripmart.plans import models
from tripmart.schemas import TIME_COLUMNS

# Bytes of landing files taken per micro-batch, key buckets per month by
# default, and the raw bytes a bucket should hold when sized from the data.
BATCH_BYTES = 256 * 1024**3
BUCKETS = 8
BUCKET_TARGET_BYTES = 2 * 1024**3

SERVICE_TYPES = {"green": "Green", "yellow": "Yellow"}

# Mart column of each summed money column.
REVENUE_COLUMNS = {
    "fare_amount": "revenue_monthly_fare",
    "extra": "revenue_monthly_extra",
    "mta_tax": "revenue_monthly_mta_tax",
    "tip_amount": "revenue_monthly_tip_amount",
    "tolls_amount": "revenue_monthly_tolls_amount",
    "improvement_surcharge": "revenue_monthly_improvement_surcharge",
    "total_amount": "revenue_monthly_total_amount",
    "congestion_surcharge": "revenue_monthly_congestion_surcharge",
}
GROUP = ["revenue_zone", "revenue_month", "service_type"]
PARTS = ["month_id", "bucket"]


def buckets_for(month_bytes: int, target: int = BUCKET_TARGET_BYTES) -> int:
    """Key buckets per month so each holds about ``target`` bytes of raw trips (one at least).

    More buckets mean that late rows re-read less, but every micro-batch writes
    one file per touched bucket, so small months want few buckets.  The default
    of ``BUCKETS`` suits months of up to about 16 GB.
    """
    return max(1, -(-month_bytes // target))


def month_id(ts: str):
    """Month of a wall-clock time as the integer yyyymm, a zone-free partition key."""
    return F.year(ts) * 100 + F.month(ts)


def key_bucket(vendor: str, pickup: str, buckets: int = BUCKETS):
    """Bucket of a trip's deduplication key (vendor, pickup time)."""
    return F.pmod(F.xxhash64(F.col(vendor).cast("bigint"), F.col(pickup)), F.lit(buckets)).cast("int")


def partial_mart(facts: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Per (month, bucket) and mart group: money sums, trip count, and sums and counts for the averages."""
    keyed = facts.withColumns(
        {"month_id": month_id("pickup_datetime"), "bucket": key_bucket("vendorid", "pickup_datetime", buckets)}
    )
    return keyed.groupBy(
        *PARTS,
        F.col("pickup_zone").alias("revenue_zone"),
        month_start("pickup_datetime").alias("revenue_month"),
        "service_type",
    ).agg(
        *[F.sum(src).alias(dst) for src, dst in REVENUE_COLUMNS.items()],
        F.count(F.lit(1)).alias("total_monthly_trips"),
        F.sum("passenger_count").alias("_passengers"),
        F.count("passenger_count").alias("_passenger_rows"),
        F.sum("trip_distance").alias("_distance"),
        F.count("trip_distance").alias("_distance_rows"),
    ).withColumn("_marker", F.lit(False))


def _ratio(total: str, count: str):
    """``total / count`` as double; NULL when nothing was counted."""
    return F.col(total).cast("double") / F.nullif(F.col(count), F.lit(0))


def combine_partials(partials: DataFrame) -> DataFrame:
    """The mart from partial rows: sums add up and averages are sums over counts."""
    combined = partials.where(~F.col("_marker")).groupBy(*GROUP).agg(
        *[F.sum(c).alias(c) for c in REVENUE_COLUMNS.values()],
        F.sum("total_monthly_trips").cast("bigint").alias("total_monthly_trips"),
        F.sum("_passengers").alias("_passengers"),
        F.sum("_passenger_rows").alias("_passenger_rows"),
        F.sum("_distance").alias("_distance"),
        F.sum("_distance_rows").alias("_distance_rows"),
    )
    return combined.select(
        *GROUP,
        *REVENUE_COLUMNS.values(),
        "total_monthly_trips",
        _ratio("_passengers", "_passenger_rows").alias("avg_montly_passenger_count"),
        _ratio("_distance", "_distance_rows").alias("avg_montly_trip_distance"),
    )


def update_buckets(
    batch: DataFrame,
    batch_id: int,
    service: str,
    zones: DataFrame,
    raw_root: str,
    partial_root: str,
    buckets: int = BUCKETS,
) -> None:
    """Store one batch of raw trips and recompute the partial mart of every bucket it touched.

    Each touched bucket also gets a marker row, so a bucket whose trips all
    left the mart (a new survivor in an unknown zone) is still replaced.
    """
    spark = batch.sparkSession
    pickup = TIME_COLUMNS[service][0]
    raw = batch.withColumns(
        {
            "month_id": month_id(pickup),
            "bucket": key_bucket("VendorID", pickup, buckets),
            "ingest_batch": F.lit(batch_id),
        }
    )
    (
        raw.hint("rebalance", *PARTS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTS, "ingest_batch")
        .parquet(raw_root)
    )
    touched = [tuple(r) for r in raw.select(*PARTS).distinct().collect()]
    if not touched:
        return
    touched_df = spark.createDataFrame(touched, "month_id int, bucket int")
    folders = [f"{raw_root}/month_id={m}/bucket={b}" for m, b in touched]
    stored = spark.read.option("basePath", raw_root).parquet(*folders).drop(*PARTS, "ingest_batch")
    facts = models.service_facts(models.stage_trips(stored, service), SERVICE_TYPES[service], zones)
    partial = partial_mart(facts, buckets)
    markers = touched_df.select(
        *PARTS, *[F.lit(None).cast(f.dataType).alias(f.name) for f in partial.schema.fields if f.name not in PARTS]
    ).withColumn("_marker", F.lit(True))
    (
        partial.unionByName(markers)
        .hint("rebalance", *PARTS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTS)
        .parquet(partial_root)
    )


def start(
    spark: SparkSession,
    service: str,
    landing: str,
    schema: str,
    zones: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    batch_bytes: int = BATCH_BYTES,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Stream one service's landed trips into the partial mart stored under ``root``."""
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(landing)
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: update_buckets(
            df, bid, service, zones, f"{root}/{service}/raw", f"{root}/{service}/partial", buckets
        )
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_mart(spark: SparkSession, root: str, services: list[str] = ("green", "yellow")) -> DataFrame:
    """The mart as of the last finished micro-batch of every service."""
    parts = [spark.read.parquet(f"{root}/{s}/partial") for s in services]
    partials = parts[0]
    for part in parts[1:]:
        partials = partials.unionByName(part)
    return combine_partials(partials)
