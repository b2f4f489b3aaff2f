"""Time series reports over the viewer count history.

A *series* is identified by source, stream and method. Each report first downsamples a series to
one row per minute, so window partition size is bounded by the time range, not the input row count.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    median,
    row_number,
    sequence,
    timestamp_micros,
    try_divide,
    unix_date,
    unix_micros,
    weekday,
    when,
)

from airtally.functions.aggregates import peak_candidate, time_span
from airtally.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    floor_time,
    to_micros,
    shift_time,
    utc_day,
    utc_hour,
)
from airtally.operators.metrics import YOUTUBE_TOTAL_STREAM
from airtally.plans.groups import repartition_by_row_count, build_series_grid
from airtally.plans.intervals import sessionize_spans
from airtally.schemas import LIVE_METHOD, SERIES_KEY, SOURCES
from airtally.settings import DEFAULT_SETTINGS


def published_rows(
    history: DataFrame, hls_method: str = DEFAULT_SETTINGS.hls_method
) -> DataFrame:
    """Filter to live counts and one HLS method, so rows can be summed without double counting."""
    return history.filter(col("method").isin(hls_method, LIVE_METHOD))


def minute_values(history: DataFrame) -> DataFrame:
    """Return the latest count per series and minute, deduplicating multiple runs in a minute."""
    return _minute_values_by_day(history).drop("utc_day")


def _minute_values_by_day(history: DataFrame) -> DataFrame:
    """Return ``minute_values`` with a ``utc_day`` column, partitioned by series and day."""
    series_day_key = [*SERIES_KEY, "utc_day"]
    return (
        repartition_by_row_count(
            history.withColumn("utc_day", utc_day("ts")),
            history.count(),
            *series_day_key,
        )
        .groupBy(*series_day_key, floor_time("ts", MINUTE).alias("minute_ts"))
        .agg(max_by("viewers", "ts").alias("viewers"))
    )


def viewer_drop_alerts(
    history: DataFrame,
    baseline_minutes: int = 5,
    min_baseline: int = 20,
    threshold_ratio: float = 0.5,
) -> DataFrame:
    """Return the minutes in which a series dropped below ``threshold_ratio`` times its baseline.

    The baseline is the moving average over the preceding ``baseline_minutes``. Zero counts are not
    stored, so a missing minute is treated as a drop to 0 unless the history ends before it.
    """
    published = published_rows(history)
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("minute_ts")
    next_minute = shift_time("minute_ts", MINUTE)
    has_next_minute = lead("minute_ts").over(series_window).eqNullSafe(next_minute)
    baseline_start = shift_time("minute_ts", -(baseline_minutes - 1) * MINUTE)
    candidates = minute_values(published).select(
        *SERIES_KEY,
        next_minute.alias("judged_ts"),
        when(has_next_minute, lead("viewers").over(series_window))
        .otherwise(0)
        .alias("next_viewers"),
        avg("viewers")
        .over(series_window.rowsBetween(1 - baseline_minutes, 0))
        .alias("baseline"),
        (~has_next_minute).alias("vanished"),
        (
            lag("minute_ts", baseline_minutes - 1).over(series_window) == baseline_start
        ).alias("unbroken"),
    )
    return (
        candidates.withColumnsRenamed(
            {"judged_ts": "minute_ts", "next_viewers": "viewers"}
        )
        .filter(col("unbroken") & (col("baseline") >= min_baseline))
        .filter(col("viewers") < col("baseline") * threshold_ratio)
        .filter(col("minute_ts") <= published.select(F.max("ts")).scalar())
        .drop("unbroken")
    )


def total_viewers_by_minute(
    history: DataFrame, hls_method: str = DEFAULT_SETTINGS.hls_method
) -> DataFrame:
    """Return viewers per minute, pivoted to one column per source, plus a ``total`` column."""
    source = col("source")
    viewers = col("viewers")
    published_method = when(source == "hls", hls_method).otherwise(LIVE_METHOD)
    published = history.filter(
        source.isin(*SOURCES) & (col("method") == published_method)
    )
    source_totals = (
        F.sum(when(source == name, viewers).otherwise(0)).alias(name)
        for name in SOURCES
    )
    return (
        minute_values(published)
        .groupBy("minute_ts")
        .agg(*source_totals, F.sum(viewers).alias("total"))
    )


def daily_stream_summary(history: DataFrame) -> DataFrame:
    """Summarize each series by day: viewer-minutes, median, peak and week-over-week change."""
    peak = F.max(peak_candidate(col("viewers"), "minute_ts"))
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(unix_date("utc_day"))
    prev_week_viewer_minutes = F.max("viewer_minutes").over(
        series_window.rangeBetween(-7, -7)
    )
    return (
        _minute_values_by_day(history)
        .groupBy("utc_day", *SERIES_KEY)
        .agg(
            count("*").alias("minutes"),
            F.sum("viewers").alias("viewer_minutes"),
            median("viewers").alias("median_viewers"),
            peak["value"].alias("peak_viewers"),
            peak["at"].alias("peak_minute"),
        )
        .withColumn("week_change", col("viewer_minutes") - prev_week_viewer_minutes)
    )


def top_streams(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top streams by viewer-minutes per day and source, with their share of the total.

    Spark applies the limit on ``place`` before the shuffle, so the ranking never collects all of a
    day's streams in one partition.
    """
    group_key = ["utc_day", "source"]
    stream_totals = (
        minute_values(published_rows(history))
        .groupBy(utc_day("minute_ts").alias("utc_day"), "source", "stream")
        .agg(F.sum("viewers").alias("viewer_minutes"))
    )
    source_totals = stream_totals.groupBy(*group_key).agg(
        F.sum("viewer_minutes").alias("total")
    )
    rank_window = Window.partitionBy(*group_key).orderBy(
        desc("viewer_minutes"), "stream"
    )
    share = try_divide("viewer_minutes", "total").alias("share")
    return (
        stream_totals.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(source_totals, group_key)
        .select(*group_key, "place", "stream", "viewer_minutes", share)
    )


def broadcast_spans(
    history: DataFrame, min_gap: timedelta = DEFAULT_SETTINGS.onset_lookback
) -> DataFrame:
    """Sessionize each series into broadcasts, splitting on gaps of ``min_gap`` or longer."""
    if min_gap < MINUTE:
        raise ValueError("a pause must last at least a minute")
    minute_stats = (
        published_rows(history)
        .groupBy(*SERIES_KEY, floor_time("ts", MINUTE).alias("minute_ts"))
        .agg(
            *time_span(),
            count("*").alias("readings"),
            F.max(peak_candidate(col("viewers"), "ts")).alias("peak"),
            max_by("viewers", "ts").alias("viewers"),
        )
    )
    return (
        sessionize_spans(minute_stats, SERIES_KEY, min_gap - MICROSECOND)
        .groupBy(*SERIES_KEY, "started_at")
        .agg(
            F.max("last_ts").alias("ended_at"),
            F.sum("readings").alias("readings"),
            F.max("peak")["value"].alias("peak_viewers"),
            F.max("peak")["at"].alias("peak_at"),
            F.sum("viewers").alias("viewer_minutes"),
        )
    )


def zero_filled_history(history: DataFrame, required_series: DataFrame) -> DataFrame:
    """Return one row per required series and minute for days with data, filling gaps with 0."""
    minute_of_day = explode(sequence(lit(0), lit(DAY // MINUTE - 1)))
    offset_micros = col("minute").cast("bigint") * to_micros(MINUTE)
    days = history.select(floor_time("ts", DAY).alias("day_ts")).distinct()
    grid = (
        build_series_grid(days, required_series)
        .withColumn("minute", minute_of_day)
        .withColumn(
            "minute_ts", timestamp_micros(unix_micros("day_ts") + offset_micros)
        )
    )
    metric = when(col("source") == "youtube", YOUTUBE_TOTAL_STREAM).otherwise(
        col("stream")
    )
    required_history = (
        published_rows(history)
        .withColumn("metric", metric)
        .join(
            required_series.withColumnRenamed("stream", "metric"),
            ["source", "metric"],
            "left_semi",
        )
    )
    minute_totals = (
        minute_values(required_history)
        .groupBy("minute_ts", "source", metric.alias("stream"))
        .agg(F.sum("viewers").alias("total"))
    )
    join_key = ["minute_ts", "source", "stream"]
    return grid.join(minute_totals, join_key, "left").select(
        *join_key,
        coalesce("total", lit(0)).alias("viewers"),
        isnotnull("total").alias("measured"),
    )


def weekly_profile(history: DataFrame) -> DataFrame:
    """Aggregate viewership by source, weekday and hour.

    Missing minutes within an hour that has data count as 0 in the mean.
    """
    day = utc_day("minute_ts")
    return (
        minute_values(published_rows(history))
        .groupBy("source", "minute_ts")
        .agg(F.sum("viewers").alias("viewers"))
        .groupBy(
            "source",
            (weekday(day) + 1).alias("iso_weekday"),
            utc_hour("minute_ts").alias("utc_hour"),
        )
        .agg(
            count_distinct(day).alias("dates"),
            F.sum("viewers").alias("viewer_minutes"),
            F.max("viewers").alias("peak_viewers"),
        )
        .withColumn(
            "mean_viewers", col("viewer_minutes") / (col("dates") * (HOUR // MINUTE))
        )
    )
