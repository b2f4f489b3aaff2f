"""Detect RTMP broadcasts that have just started."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from airtally.functions.clock import elapsed_micros, to_micros
from airtally.plans.intervals import join_trailing_window
from airtally.settings import DEFAULT_SETTINGS, Settings


def broadcast_onset(
    history: DataFrame, ticks: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each RTMP stream's first-seen time per tick, and whether that time is recent.

    Only the lookback window is searched. The watched stream has a row at every tick, with nulls
    when it was not seen.
    """
    rtmp_history = history.filter(col("source") == "rtmp").select("ts", "stream")
    windowed = join_trailing_window(
        rtmp_history, ticks, settings.onset_lookback, include_start=False
    )
    if settings.watched_stream is not None:
        watched_ticks = ticks.select(
            "tick_ts", lit(settings.watched_stream).alias("stream")
        )
        windowed = windowed.unionByName(watched_ticks, allowMissingColumns=True)
    return (
        windowed.groupBy("tick_ts", "stream")
        .agg(F.min("ts").alias("first_seen"))
        .withColumn(
            "onset",
            elapsed_micros("first_seen", "tick_ts") < to_micros(settings.onset_recency),
        )
    )


def with_watched_onset(
    ticks: DataFrame, history: DataFrame, settings: Settings
) -> DataFrame:
    """Add the watched stream's ``onset`` to each tick; null if the stream is unset or not seen."""
    watched_history = history.filter(col("stream") == lit(settings.watched_stream))
    onsets = broadcast_onset(watched_history, ticks, settings).select(
        "tick_ts", "onset"
    )
    return ticks.join(onsets, "tick_ts", "left")
