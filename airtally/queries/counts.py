"""Read-only queries for HLS viewer counts and data quality checks on the landed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airtally.analytics import audit, sketches
from airtally.operators import hls, quality, snapshot
from airtally.schemas import SNAPSHOT_SCHEMA
from airtally.sources.landed import LandedTables


def minute_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct viewers per HLS stream and minute by IP address, by viewer id and by both."""
    return hls.minute_viewers(LandedTables(spark, data_dir).loads)


def current_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct viewers per HLS stream in the 60-second window ending at each tick."""
    landed = LandedTables(spark, data_dir)
    return hls.tick_viewers(landed.loads, landed.ticks)


def approx_minute_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct viewers per minute, for audiences where an exact count is too slow."""
    return sketches.approx_minute_viewers(LandedTables(spark, data_dir).loads)


def fresh_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unexpired HLS metrics and cached videos per tick, assuming no snapshot refresh."""
    landed = LandedTables(spark, data_dir)
    snapshot_df, ticks = landed.snapshot, landed.ticks
    metrics = snapshot.hls_metrics(snapshot_df, ticks).withColumn(
        "used_as", lit("metric")
    )
    videos = snapshot.cached_videos(snapshot_df, ticks).withColumn(
        "used_as", lit("cached_video")
    )
    return metrics.unionByName(videos).select(
        "tick_ts", *SNAPSHOT_SCHEMA.names, "used_as"
    )


def load_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loads that have a null, are duplicated or exceed the relational column size limits."""
    return quality.load_violations(LandedTables(spark, data_dir).loads)


def count_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming counts with nulls, unknown values, a duplicate key or an oversized value."""
    return quality.count_violations(LandedTables(spark, data_dir).incoming_counts)


def history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the stored HLS history and counts recomputed from the log."""
    landed = LandedTables(spark, data_dir)
    return audit.reconcile_history(landed.history, landed.loads)


def late_load_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each minute's undercount due to late-arriving loads, and when its count became final."""
    return audit.late_load_impact(LandedTables(spark, data_dir).loads)


def method_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three HLS counting methods per stream and day, to help choose which to publish."""
    return audit.method_gap(LandedTables(spark, data_dir).history)
