"""Build the monitoring metrics: one value per tick, source and stream."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, max_by

from airtally.plans.groups import build_series_grid
from airtally.schemas import LIVE_METHOD, METRIC_KEY
from airtally.settings import DEFAULT_SETTINGS

# Video ids change over time, so YouTube is published as a single series.
YOUTUBE_TOTAL_STREAM = "live"

# Zabbix sender input format: host, item key with source and stream, and value.
LINE_FORMAT = '"%s" trapper.streams.viewers[%s,%s] %d'


def stream_metrics(
    counts: DataFrame, hls_method: str = DEFAULT_SETTINGS.hls_method
) -> DataFrame:
    """Return one metric per RTMP and Icecast count, and per HLS count for ``hls_method``."""
    is_published = (col("source") != "youtube") & col("method").isin(
        hls_method, LIVE_METHOD
    )
    return counts.filter(is_published).withColumnRenamed("ts", "tick_ts").drop("method")


def youtube_total(counts: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Sum YouTube viewers per tick. If ``runs`` is given, successful ticks without videos get 0."""
    videos = counts.select(col("ts").alias("tick_ts"), "source", "viewers")
    if runs is not None:
        videos = videos.unionByName(
            runs.filter("ok").select("tick_ts", "source", _zero_viewers())
        )
    return (
        videos.filter(col("source") == "youtube")
        .groupBy("tick_ts", "source", lit(YOUTUBE_TOTAL_STREAM).alias("stream"))
        .agg(F.sum("viewers").alias("viewers"))
    )


def merge_metrics(*dfs: DataFrame) -> DataFrame:
    """Merge metrics into one value per tick and series. Later DataFrames take precedence."""
    ranked_dfs = (df.withColumn("rank", lit(rank)) for rank, df in enumerate(dfs))
    merged = reduce(DataFrame.unionByName, ranked_dfs)
    return merged.groupBy(*METRIC_KEY).agg(max_by("viewers", "rank").alias("viewers"))


def fill_required_metrics(
    metrics: DataFrame, required_series: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Zero-fill required series that have no value at a tick, to avoid gaps in monitoring."""
    zeros = build_series_grid(ticks.select("tick_ts"), required_series).select(
        *METRIC_KEY, _zero_viewers()
    )
    return merge_metrics(zeros, metrics)


def metric_lines(metrics: DataFrame, host: str) -> DataFrame:
    """Add a Zabbix sender ``line`` column. Nothing is escaped, as item keys must match exactly."""
    line = format_string(LINE_FORMAT, lit(host), "source", "stream", "viewers")
    return metrics.withColumn("line", line)


def _zero_viewers() -> Column:
    return lit(0).cast("bigint").alias("viewers")
