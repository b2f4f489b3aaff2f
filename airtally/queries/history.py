"""Reports and models over the stored history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from airtally.analytics import trends
from airtally.models import calibration, forecast
from airtally.sources.landed import LandedTables

TRAIN_BEFORE = datetime(2025, 3, 12, tzinfo=UTC)


def viewer_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes in which a stream's viewers fell below half of its recent baseline."""
    return trends.viewer_drop_alerts(LandedTables(spark, data_dir).history)


def total_viewers_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total viewers per minute, with a breakdown by source."""
    return trends.total_viewers_by_minute(LandedTables(spark, data_dir).history)


def daily_stream_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily viewer minutes, median, peak and week-over-week change for each series."""
    return trends.daily_stream_summary(LandedTables(spark, data_dir).history)


def top_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten streams by viewer minutes for each source and day."""
    return trends.top_streams(LandedTables(spark, data_dir).history)


def broadcast_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end, peak viewers and viewer minutes of each broadcast."""
    return trends.broadcast_spans(LandedTables(spark, data_dir).history)


def zero_filled_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required series per minute, zero-filled for charts or monitoring backfills."""
    landed = LandedTables(spark, data_dir)
    return trends.zero_filled_history(landed.history, landed.required)


def weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean and peak viewers by source, weekday and hour."""
    return trends.weekly_profile(LandedTables(spark, data_dir).history)


def uid_from_ip_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-stream factor that estimates UID counts from IP address counts."""
    return calibration.fit_uid_from_ip(LandedTables(spark, data_dir).history)


def viewer_forecast(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Return ten-minute forecasts and actual values for the period after the training cutoff."""
    forecasts = forecast.viewer_forecast(
        LandedTables(spark, data_dir).history, train_before
    )
    return forecasts.dropna(subset="actual")
