"""Compute changes to the snapshot of current counts and select its unexpired rows."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, when

from airtally.operators.history import side_by_side
from airtally.operators.readings import Readings
from airtally.plans.intervals import join_trailing_window
from airtally.schemas import SERIES_KEY
from airtally.settings import DEFAULT_SETTINGS


def snapshot_changes(snapshot: DataFrame, readings: Readings) -> DataFrame:
    """Return the planned action for each series: ``keep``, ``insert``, ``update`` or ``delete``.

    A source with a successful run is fully overwritten, even if the run produced no rows. All other
    sources keep their existing rows.
    """
    successful_runs = readings.runs.filter("ok")
    # Safe to broadcast: at most one row for each of the four sources.
    latest_runs = broadcast(
        successful_runs.groupBy("source").agg(F.max("tick_ts").alias("ts"))
    )
    latest_counts = readings.counts.join(latest_runs, ["source", "ts"], "left_semi")
    old_viewers = col("stored_viewers")
    new_viewers = col("new_viewers")
    keep_stored = col("ts").isNull()
    action = (
        when(keep_stored, "keep")
        .when(old_viewers.isNull(), "insert")
        .when(new_viewers.isNull(), "delete")
        .otherwise("update")
    )
    return (
        side_by_side(snapshot, latest_counts, SERIES_KEY)
        .join(latest_runs, "source", "left")
        .select(
            *SERIES_KEY,
            old_viewers.alias("old_viewers"),
            when(keep_stored, old_viewers).otherwise(new_viewers).alias("new_viewers"),
            action.alias("planned"),
        )
    )


def fresh_rows(
    snapshot: DataFrame, ticks: DataFrame, ttl: timedelta = DEFAULT_SETTINGS.ttl
) -> DataFrame:
    """Join each snapshot row to every ``tick_ts`` at which it is less than ``ttl`` old."""
    return join_trailing_window(snapshot, ticks, ttl, include_start=False)


def hls_metrics(
    snapshot: DataFrame,
    ticks: DataFrame,
    method: str = DEFAULT_SETTINGS.hls_method,
    ttl: timedelta = DEFAULT_SETTINGS.ttl,
) -> DataFrame:
    """Return the unexpired HLS rows for the published method at each tick."""
    is_published = (col("source") == "hls") & (col("method") == method)
    return fresh_rows(snapshot.filter(is_published), ticks, ttl)


def cached_videos(
    snapshot: DataFrame, ticks: DataFrame, ttl: timedelta = DEFAULT_SETTINGS.ttl
) -> DataFrame:
    """Return the unexpired YouTube rows at each tick. Their streams are used as the video list."""
    return fresh_rows(snapshot.filter(col("source") == "youtube"), ticks, ttl)
