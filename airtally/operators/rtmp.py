"""Count viewers from the decoded status pages of RTMP edge servers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif, try_sum

from airtally.settings import DEFAULT_SETTINGS
from airtally.sources.responses import BAD_FIELD, flatten


def rtmp_streams(responses: DataFrame) -> DataFrame:
    """Return one row per stream element, including incomplete ones, and one per unparsable page."""
    return _flatten_streams(
        responses.withColumn("error", nullif("error", lit(BAD_FIELD)))
    )


def rtmp_live_streams(
    responses: DataFrame, app: str = DEFAULT_SETTINGS.rtmp_app
) -> DataFrame:
    """Return the streams of the broadcasting application from edges with a valid status page."""
    return _flatten_streams(responses).filter(col("app") == app).drop("error")


def rtmp_edge_viewers(live_streams: DataFrame) -> DataFrame:
    """Count viewers per tick, edge and stream.

    One client of each stream element is its publisher. Elements with no other clients are filtered
    out before summing, so that an element without a publisher cannot contribute a negative count.
    """
    return _sum_viewers(live_streams, "tick_ts", "endpoint", "stream")


def rtmp_counts(
    responses: DataFrame, app: str = DEFAULT_SETTINGS.rtmp_app
) -> DataFrame:
    """Sum viewers per tick and stream across edges with a valid status page; null on overflow."""
    return _sum_viewers(rtmp_live_streams(responses, app), "tick_ts", "stream")


def _sum_viewers(live_streams: DataFrame, *keys: str) -> DataFrame:
    streams_with_viewers = live_streams.filter(col("nclients") > 1)
    return streams_with_viewers.groupBy(*keys).agg(
        try_sum(col("nclients") - 1).alias("viewers")
    )


def _flatten_streams(responses: DataFrame) -> DataFrame:
    return flatten(responses, "rtmp").withColumnsRenamed(
        {"origin": "app", "count": "nclients"}
    )
