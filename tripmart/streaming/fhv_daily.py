"""For-hire pickups per calendar day, counted as trip records stream in.

A stateful streaming aggregation with no watermark: rows may arrive at any
delay and still count, and the state holds one row per date, which stays
small however much data flows through.  Each micro-batch writes the complete
table of counts to a folder of its own, so a replayed batch writes the same
counts again, and readers find the last finished ones at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# Bytes of landing files taken per micro-batch.
BATCH_BYTES = 256 * 1024**3


def daily_counts(trips: DataFrame, pickup: str = "pickup_datetime") -> DataFrame:
    """Trips per wall-clock pickup date (batch or streaming input)."""
    return trips.groupBy(F.to_date(pickup).alias("pickup_date")).agg(F.count(F.lit(1)).alias("n_trips"))


def start(
    spark: SparkSession,
    landing: str,
    schema: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Count the landed for-hire trips per day into a folder per micro-batch under ``output``."""
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(landing)
    writer = (
        daily_counts(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda df, bid: df.write.mode("overwrite").parquet(f"{output}/batch={bid:012d}"))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_counts(spark: SparkSession, output: str) -> DataFrame:
    """The counts of the last micro-batch that was written to its end."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{output}/batch=*/_SUCCESS")
    finished = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return spark.read.parquet(max(f.getPath().getParent().toString() for f in finished))
