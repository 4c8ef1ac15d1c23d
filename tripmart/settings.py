"""Session settings for running the jobs at cluster scale.

The library never changes a session; pass these to the session builder (or
``spark-submit --conf``).  Shuffle partition counts are sized from the input
so each shuffle partition stays near the adaptive target size and fits in
executor memory, and adaptive execution merges small partitions and splits
skewed ones at run time.
"""

from __future__ import annotations

# Target bytes per shuffle partition after adaptive coalescing, and per file split.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024
MAX_SPLIT_BYTES = 256 * 1024 * 1024


def shuffle_partitions(input_bytes: int, target: int = TARGET_PARTITION_BYTES) -> int:
    """Initial shuffle partitions for ``input_bytes`` of input: about ``target`` bytes each, 200 at least."""
    return max(200, -(-input_bytes // target))


def cluster_settings(input_bytes: int) -> dict[str, str]:
    """Settings for a cluster session reading about ``input_bytes`` of trip data."""
    partitions = str(shuffle_partitions(input_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.files.maxPartitionBytes": str(MAX_SPLIT_BYTES),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
