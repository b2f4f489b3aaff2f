"""Extract live videos and viewer counts from decoded YouTube responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, when

from airtally.sources.responses import flatten


def youtube_search_videos(responses: DataFrame) -> DataFrame:
    """Deduplicate video ids per search, keeping the first position. Failed searches get one row."""
    return (
        flatten(responses, "youtube_search")
        .groupBy("tick_ts", "endpoint", col("stream").alias("video"), "error")
        .agg(F.min("pos").alias("pos"))
        .select("tick_ts", "endpoint", "pos", "video", "error")
    )


def youtube_video_viewers(responses: DataFrame) -> DataFrame:
    """Return one row per video lookup. ``viewers`` is null on error or if the video is missing."""
    viewers = when(col("error").isNull(), get("entries", 0)["count"])
    return responses.filter(col("kind") == "youtube_video").select(
        "tick_ts", col("endpoint").alias("video"), viewers.alias("viewers"), "error"
    )


def youtube_counts(lookups: DataFrame) -> DataFrame:
    """Convert lookups with at least one viewer to counts per tick and stream."""
    return lookups.filter(col("viewers") > 0).select(
        "tick_ts", col("video").alias("stream"), "viewers"
    )
