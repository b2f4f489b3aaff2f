"""Unique reach, turnover, retention and audience overlap reports for streams."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from airtally.functions.clock import HOUR, MINUTE, floor_time, shift_time
from airtally.operators.hls import count_viewers, loads_by_minute, valid_loads
from airtally.plans.cooccurrence import count_shared_members
from airtally.plans.staging import checkpointed

_METHOD_COLUMNS = {"ip": "ips", "uid": "uids", "ip+uid": "pairs"}


def unique_reach(loads: DataFrame) -> DataFrame:
    """Return exact distinct viewer counts per stream and hour, per stream, per hour and overall."""
    stream = col("stream")
    hour = col("hour_ts")
    null = lit(None)
    grains = {
        "stream_hour": (stream, hour),
        "stream": (stream, null),
        "hour": (null, hour),
        "all": (null, null),
    }
    grouping_keys = (
        struct(
            lit(grain).alias("grain"),
            stream_col.cast("string").alias("stream"),
            hour_col.cast("timestamp").alias("hour_ts"),
        )
        for grain, (stream_col, hour_col) in grains.items()
    )
    viewers_by_grain = (
        valid_loads(loads)
        .select("stream", floor_time("ts", HOUR).alias("hour_ts"), "ip", "uid")
        .distinct()
        .select(inline(array(*grouping_keys)), "ip", "uid")
    )
    return count_viewers(
        viewers_by_grain, ["grain", "stream", "hour_ts"]
    ).withColumnsRenamed(_METHOD_COLUMNS)


def viewer_turnover(loads: DataFrame) -> DataFrame:
    """Count joined, departed and first-time viewers, plus cumulative reach, per stream and minute.

    Each run of consecutive active minutes is followed by a zero-viewer row that reports all
    remaining viewers as departed.
    """
    prev_minute = shift_time("minute_ts", -MINUTE)
    next_minute = shift_time("minute_ts", MINUTE)
    viewer_window = Window.partitionBy("stream", "uid").orderBy("minute_ts")
    stream_window = Window.partitionBy("stream").orderBy("minute_ts")
    minute_counts = (
        _distinct_viewer_minutes(loads)
        .withColumn("last_present", lag("minute_ts").over(viewer_window))
        .groupBy("stream", "minute_ts")
        .agg(
            count("*").alias("viewers"),
            count_if(col("last_present") == prev_minute).alias("stayed"),
            count_if(isnull("last_present")).alias("first_time"),
        )
    )
    has_prev_minute = lag("minute_ts").over(stream_window) == prev_minute
    window_columns = {
        "before": when(has_prev_minute, lag("viewers").over(stream_window)).otherwise(
            0
        ),
        "goes_on": lead("minute_ts").over(stream_window).eqNullSafe(next_minute),
        "reach": F.sum("first_time").over(stream_window),
    }
    viewers = col("viewers")
    retained = col("stayed")
    is_empty = col("empty")
    return (
        minute_counts.withColumns(window_columns)
        .withColumn("empty", explode(lit([False, True])))
        .filter(~(is_empty & col("goes_on")))
        .select(
            "stream",
            when(is_empty, next_minute).otherwise(col("minute_ts")).alias("minute_ts"),
            when(is_empty, 0).otherwise(viewers).alias("viewers"),
            when(is_empty, 0).otherwise(viewers - retained).alias("joined"),
            when(is_empty, viewers)
            .otherwise(col("before") - retained)
            .alias("departed"),
            when(is_empty, 0).otherwise(col("first_time")).alias("first_time"),
            "reach",
        )
    )


def retention_curve(loads: DataFrame) -> DataFrame:
    """Count the viewers who watched each stream for at least N minutes, for each N.

    The windows run over a stream's watch time histogram rather than over individual viewers.
    """
    histogram = (
        _distinct_viewer_minutes(loads)
        .groupBy("stream", "uid")
        .agg(count("*").alias("watched"))
        .groupBy("stream", "watched")
        .count()
    )
    stream_window = Window.partitionBy("stream")
    watch_time_desc_window = stream_window.orderBy(desc("watched"))
    cumulative_counts = histogram.withColumns(
        {
            "viewers": F.sum("count").over(watch_time_desc_window),
            "everyone": F.sum("count").over(stream_window),
            "next_shorter": lead("watched", default=0).over(watch_time_desc_window),
        }
    )
    return cumulative_counts.select(
        "stream",
        explode(sequence(col("next_shorter") + 1, "watched")).alias("minutes"),
        "viewers",
        (col("viewers") / col("everyone")).alias("share"),
    )


def stream_overlap(loads: DataFrame) -> DataFrame:
    """Return the shared viewer count and Jaccard similarity of each overlapping pair of streams."""
    memberships = checkpointed(valid_loads(loads).select("uid", "stream").distinct())
    audience_sizes = checkpointed(memberships.groupBy("stream").count())
    union_size = col("viewers_a") + col("viewers_b") - col("shared")
    return (
        count_shared_members(memberships, "uid", "stream")
        .toDF("stream_a", "stream_b", "shared")
        .join(audience_sizes.toDF("stream_a", "viewers_a"), "stream_a")
        .join(audience_sizes.toDF("stream_b", "viewers_b"), "stream_b")
        .select("stream_a", "stream_b", "shared", "viewers_a", "viewers_b")
        .withColumn("jaccard", col("shared") / union_size)
    )


def _distinct_viewer_minutes(loads: DataFrame) -> DataFrame:
    return loads_by_minute(loads).select("stream", "uid", "minute_ts").distinct()
