"""Viewer reports and models built from the playlist log."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from airtally.analytics import identity, reach, sessions, sketches
from airtally.jobs.maintenance import update_reach_sketches
from airtally.models import automation, departures, segments
from airtally.queries.studio import create_empty_store
from airtally.sources.landed import LandedTables

TRAIN_BEFORE = datetime(2025, 3, 14, 23, 30, tzinfo=UTC)


def viewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return viewing sessions per stream and viewer, with their start and end times."""
    return sessions.viewer_sessions(LandedTables(spark, data_dir).loads)


def session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, 90th and 99th percentile of session length per stream."""
    return sessions.session_length_quantiles(LandedTables(spark, data_dir).loads)


def peak_current_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact peak concurrent viewers per stream, which per-minute sampling can miss."""
    return sessions.peak_concurrent_viewers(LandedTables(spark, data_dir).loads)


def stream_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count viewer transitions from one stream to another."""
    return sessions.stream_switches(LandedTables(spark, data_dir).loads)


def unique_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct viewers per stream and hour, per stream, per hour and overall."""
    return reach.unique_reach(LandedTables(spark, data_dir).loads)


def viewer_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute viewer arrivals, departures and cumulative reach per stream and minute."""
    return reach.viewer_turnover(LandedTables(spark, data_dir).loads)


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the viewers of each stream who watched at least N minutes, for each N."""
    return reach.retention_curve(LandedTables(spark, data_dir).loads)


def stream_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count viewers shared by each pair of streams, whom summing the streams would double-count."""
    return reach.stream_overlap(LandedTables(spark, data_dir).loads)


def reach_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly viewer sketches, and estimate reach using only the stored sketches."""
    store = create_empty_store(spark)
    update_reach_sketches(store, LandedTables(spark, data_dir).loads)
    return sketches.reach_estimates(store.reach.read())


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses with multiple concurrent viewers, which IP-based counts undercount."""
    return identity.shared_addresses(LandedTables(spark, data_dir).loads)


def heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: IP addresses that send at least 1% of an hour's playlist requests."""
    return identity.heavy_hitter_addresses(LandedTables(spark, data_dir).loads)


def viewer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group viewer ids that are linked by shared IP addresses, such as a household's devices."""
    return identity.viewer_identity_groups(LandedTables(spark, data_dir).loads)


def linked_minute_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count viewers per minute conservatively, treating a shared IP address or id as one viewer."""
    return identity.linked_minute_viewers(LandedTables(spark, data_dir).loads)


def viewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group viewers into five segments by minutes watched, stream count and IP address count."""
    return segments.viewer_segments(LandedTables(spark, data_dir).loads)


def viewer_leave_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Return each viewer's probability of leaving in the next minute, with the observed label."""
    predictions_df = departures.predict_viewer_departures(
        LandedTables(spark, data_dir).loads, train_before
    )
    return predictions_df.dropna(subset="departed")


def automated_client_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each IP address and viewer id deviates from normal player behavior."""
    return automation.automated_client_scores(LandedTables(spark, data_dir).loads)


def human_minute_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count viewers per minute by all three methods, excluding automated clients."""
    loads_df = LandedTables(spark, data_dir).loads
    return automation.human_minute_viewers(
        loads_df, automation.automated_client_scores(loads_df)
    )
