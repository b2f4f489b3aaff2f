"""SparkSession builders and the recommended Spark configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Tuning only: query results do not depend on these settings.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 encoding has no usable statistics, so time filters cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Older state store versions still contain IP addresses evicted from the latest version.
    "spark.sql.streaming.minBatchesToRetain": "2",
    # A run consists of many short jobs, so planning and codegen overhead is significant.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Use RocksDB on large networks, where twelve hours of viewer state exceeds the executor heap.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Cap total buffer and cache memory per executor, regardless of its partition count.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "500",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("airtally").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def build_local_session(
    num_cores: int, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with partitions small enough to use all ``num_cores`` cores."""
    partition_conf = {
        "spark.sql.shuffle.partitions": str(num_cores),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    }
    return build_session(f"local[{num_cores}]", {**partition_conf, **(conf or {})})
