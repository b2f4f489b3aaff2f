"""Read-only queries over the landed RTMP, Icecast and YouTube responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airtally.analytics import endpoints
from airtally.jobs.polled import decode_sources, run_youtube_discovery
from airtally.operators import icecast, onset, quality, rtmp, youtube
from airtally.operators.discovery import DiscoveryResult
from airtally.operators.metrics import youtube_total
from airtally.operators.readings import polled_readings
from airtally.plans.groups import with_group_aggregates
from airtally.plans.intervals import trailing_range_filter
from airtally.queries.studio import STUDIO_SETTINGS, only
from airtally.schemas import KINDS
from airtally.sources.landed import LandedTables
from airtally.sources.responses import decode
from airtally.sources.store import LandedStore


def rtmp_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row per stream on each RTMP page (all applications), or one per invalid page."""
    return rtmp.rtmp_streams(_decode_landed_responses(spark, data_dir, "rtmp"))


def rtmp_edge_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge's viewer count and share per RTMP stream and tick."""
    return endpoints.edge_shares(_decode_landed_responses(spark, data_dir, "rtmp"))


def edge_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load balance statistics for the RTMP edges at each tick."""
    return endpoints.edge_balance(_decode_landed_responses(spark, data_dir, "rtmp"))


def icecast_mounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row per mount in each Icecast response, or one per invalid response."""
    return icecast.icecast_mounts(_decode_landed_responses(spark, data_dir, "icecast"))


def youtube_search_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live video IDs from each channel search, or one row per failed search."""
    return youtube.youtube_search_videos(
        _decode_landed_responses(spark, data_dir, "youtube_search")
    )


def youtube_video_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return concurrent viewers per video response, distinguishing missing videos from errors."""
    return youtube.youtube_video_viewers(
        _decode_landed_responses(spark, data_dir, "youtube_video")
    )


def youtube_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-video and total viewers per successful tick, using all landed video responses."""
    counts = polled_readings(
        _decode_landed_responses(spark, data_dir, "youtube_video"), ["youtube"]
    ).counts
    video_counts = counts.select(col("ts").alias("tick_ts"), "stream", "viewers")
    tick_total = F.sum("viewers").alias("tick_total")
    return with_group_aggregates(
        video_counts, ["tick_ts"], tick_total, spread_by=["stream"]
    )


def poll_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid response with its source and error type."""
    return quality.poll_errors(_decode_landed_responses(spark, data_dir, *KINDS))


def endpoint_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each endpoint's consecutive invalid responses into outages with a recovery time."""
    return endpoints.endpoint_outages(_decode_landed_responses(spark, data_dir, *KINDS))


def source_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each polled source's status per tick, to distinguish failures from zero viewers."""
    return endpoints.source_runs(
        _decode_landed_responses(spark, data_dir, *KINDS),
        LandedTables(spark, data_dir).ticks,
    )


def withheld_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partial counts not stored because another endpoint failed at the same tick."""
    return endpoints.partial_counts_at_failed_ticks(
        _decode_landed_responses(spark, data_dir, *KINDS)
    )


def youtube_quota_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily YouTube API quota consumed by searches and video lookups, per tick."""
    return endpoints.youtube_quota_use(LandedTables(spark, data_dir).polls)


def broadcast_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag recently started RTMP streams at each tick, using stored and landed counts."""
    landed = LandedTables(spark, data_dir)
    counts = polled_readings(
        _decode_landed_responses(spark, data_dir, "rtmp"), ["rtmp"]
    ).counts
    recent_history = landed.history.filter(
        trailing_range_filter(landed.ticks, STUDIO_SETTINGS.onset_lookback)
    )
    return onset.broadcast_onset(
        recent_history.unionByName(counts), landed.ticks, STUDIO_SETTINGS
    )


def youtube_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search reason, cache size and total YouTube viewers for each tick."""
    discovery = _run_discovery(LandedTables(spark, data_dir))
    totals = youtube_total(discovery.readings.counts).select("tick_ts", "viewers")
    discovery_log = discovery.log.select(
        "tick_ts", "onset", "cached", "search_reason", "listed", "ok"
    )
    return discovery_log.join(totals, "tick_ts", "left").fillna({"viewers": 0})


def resolve_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each successful tick's videos and whether they came from a search or the cache."""
    discovery = _run_discovery(LandedTables(spark, data_dir))
    searched = (col("search_reason") != "none").alias("searched")
    return discovery.videos.join(discovery.log.select("tick_ts", searched), "tick_ts")


def youtube_unneeded_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the searches and lookups that consumed quota but were not needed at their tick."""
    landed = LandedTables(spark, data_dir)
    return endpoints.unneeded_requests(landed.polls, _run_discovery(landed))


def _run_discovery(landed: LandedTables) -> DiscoveryResult:
    settings = only("rtmp", "youtube")
    responses = decode_sources(landed.polls, settings)
    return run_youtube_discovery(
        LandedStore(landed), responses, landed.ticks, settings, dry_run=True
    )


def _decode_landed_responses(
    spark: SparkSession, data_dir: str, *kinds: str
) -> DataFrame:
    return decode(LandedTables(spark, data_dir).polls, kinds)
