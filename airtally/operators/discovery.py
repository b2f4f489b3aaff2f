"""Track YouTube live videos across ticks with as few search requests as possible.

A search costs about fifty lookups, so most ticks reuse the videos that had viewers at the last
successful tick. Each tick therefore depends on the previous one, but only back to an *anchor*: a
successful tick with a scheduled or forced search, which overwrites the cache.

The timeline is split at the anchors into segments (the ``stretch`` column), and each segment is
replayed once, in parallel on the executors. Videos with identical state throughout a segment are
grouped into one cohort row. The replay outputs only each tick's decision; joins then reconstruct
the video lists.
"""

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnull,
    lit,
    sort_array,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from airtally.functions.clock import to_micros, utc_day, utc_minute
from airtally.operators.readings import Readings, to_history_rows, response_runs
from airtally.operators.snapshot import cached_videos
from airtally.operators.youtube import (
    youtube_counts,
    youtube_search_videos,
    youtube_video_viewers,
)
from airtally.plans.staging import checkpointed
from airtally.schemas import FLAG, LONG, RUNS_SCHEMA, TEXT, schema
from airtally.settings import DEFAULT_SETTINGS, Settings

NOT_LANDED = "not_landed"

# ``origin`` is when a tick's video list was searched for or read from the snapshot, in microseconds.
_LOG_SCHEMA = schema(
    RUNS_SCHEMA, onset=FLAG, cached=LONG, search_reason=TEXT, listed=LONG, origin=LONG
)
# Sentinel key for the segment before the first anchor; the others use their anchor's timestamp.
_INITIAL_TICK = -(2**63)


@dataclass(frozen=True)
class DiscoveryResult:
    """The result of tracking YouTube videos over a range of ticks.

    Attributes:
        readings: The counts per video, and each tick's success or error.
        log: Each tick's run with its onset, cache size, search reason and list length.
        videos: The video list of each successful tick, from either a search or the cache.
    """

    readings: Readings
    log: DataFrame
    videos: DataFrame


def search_reason(
    cache_is_empty: Column, search_every: int = DEFAULT_SETTINGS.search_every
) -> Column:
    """Return why a row with ``tick_ts``, ``forced`` and ``onset`` needs a search, or null."""
    return (
        when(utc_minute("tick_ts") % search_every == 0, "schedule")
        .when(col("forced"), "forced")
        .when(col("onset") & cache_is_empty, "onset")
    )


def track_videos(
    ticks: DataFrame,
    responses: DataFrame,
    snapshot: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DiscoveryResult:
    """Track videos over ``ticks`` (with ``forced`` and ``onset``), starting from ``snapshot``.

    A tick fails if a required response is missing or invalid, and then leaves the cache unchanged.
    ``responses`` must be decoded, and should be checkpointed because they are read several times.
    """
    videos = checkpointed(_video_facts(ticks, responses, snapshot, settings))
    timeline = checkpointed(
        _assign_segments(_tick_facts(ticks, responses, videos, settings))
    )
    log = checkpointed(
        timeline.groupBy("stretch")
        .cogroup(_video_cohorts(videos, timeline).groupBy("cohort_stretch"))
        .applyInArrow(_make_segment_replayer(settings.ttl), _LOG_SCHEMA)
    )
    listed_videos = _listed_videos(videos, log)
    readings = Readings(
        to_history_rows(youtube_counts(listed_videos), "youtube"),
        log.select(*RUNS_SCHEMA.names),
    )
    return DiscoveryResult(
        readings, log.drop("origin"), listed_videos.select("tick_ts", "video")
    )


def _video_facts(
    ticks: DataFrame, responses: DataFrame, snapshot: DataFrame, settings: Settings
) -> DataFrame:
    """Return the lookup result and source flags per tick and video.

    ``found`` marks videos returned by a search, and ``stored`` marks those in the snapshot.
    """
    search_results = youtube_search_videos(responses).where("error IS NULL")
    snapshot_videos = cached_videos(snapshot, ticks, settings.ttl)
    listings = search_results.selectExpr(
        "tick_ts", "video", "'found' AS role"
    ).unionByName(
        snapshot_videos.selectExpr("tick_ts", "stream AS video", "'stored' AS role")
    )
    lookups = youtube_video_viewers(responses).selectExpr("*", "'landed' AS role")
    combined = lookups.unionByName(listings, allowMissingColumns=True)
    role = col("role")
    return combined.groupBy("tick_ts", "video").agg(
        bool_or(role == "found").alias("found"),
        bool_or(role == "stored").alias("stored"),
        F.max("viewers").alias("viewers"),
        when(bool_or(role == "landed"), F.max("error"))
        .otherwise(NOT_LANDED)
        .alias("error"),
    )


def _tick_facts(
    ticks: DataFrame, responses: DataFrame, videos: DataFrame, settings: Settings
) -> DataFrame:
    """Return the attributes of each tick that do not depend on earlier ticks."""
    searches = response_runs(responses.where(col("kind") == "youtube_search"))
    failed_lookup_counts = (
        videos.where("found AND error IS NOT NULL").groupBy("tick_ts").count()
    )
    reason_if_cached = search_reason(lit(False), settings.search_every)
    search_error = when(isnull("ok"), NOT_LANDED).otherwise(col("error"))
    return (
        ticks.join(searches, "tick_ts", "left")
        .join(failed_lookup_counts, "tick_ts", "left")
        .select(
            "tick_ts",
            "onset",
            unix_micros("tick_ts").alias("at"),
            reason_if_cached.alias("reason_if_cached"),
            search_reason(lit(True), settings.search_every).alias("reason_if_empty"),
            col("endpoint").alias("search_endpoint"),
            search_error.alias("search_error"),
            (
                reason_if_cached.isNotNull() & search_error.isNull() & isnull("count")
            ).alias("is_anchor"),
        )
    )


def _assign_segments(ticks: DataFrame) -> DataFrame:
    """Add the segment key ``stretch``. Anchors appear twice, ending one segment and starting the next.

    The previous anchor is looked up within the tick's day, falling back to a per-day aggregate.
    """

    def preceding_rows(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    ticks = ticks.withColumn("day", utc_day("tick_ts"))
    anchor = when(col("is_anchor"), col("at"))
    earlier_day_anchors = (
        ticks.groupBy("day")
        .agg(F.max(anchor).alias("last"))
        .select(
            "day",
            F.max("last")
            .over(preceding_rows(Window.orderBy("day")))
            .alias("on_earlier_day"),
        )
    )
    same_day_anchor = F.max(anchor).over(
        preceding_rows(Window.partitionBy("day").orderBy("at"))
    )
    previous_anchor = coalesce(same_day_anchor, "on_earlier_day", lit(_INITIAL_TICK))
    return (
        ticks.join(earlier_day_anchors, "day")
        .withColumn("stretch", array_compact(array(previous_anchor, anchor)))
        .withColumn("stretch", explode("stretch"))
        .drop("day", "on_earlier_day", "is_anchor")
    )


def _video_cohorts(videos: DataFrame, timeline: DataFrame) -> DataFrame:
    """Group each segment's videos by state history (``course``), with their count and lowest id."""
    has_viewers = (coalesce("viewers", lit(0)) > 0).alias("watched")
    state_history = sort_array(
        collect_list(struct("at", "found", "stored", has_viewers, "error"))
    )
    return (
        videos.join(
            timeline.selectExpr("tick_ts", "at", "stretch AS cohort_stretch"), "tick_ts"
        )
        .groupBy("cohort_stretch", "video")
        .agg(state_history.alias("course"))
        .groupBy("cohort_stretch", "course")
        .agg(F.min("video").alias("video"), count("*").alias("size"))
    )


def _make_segment_replayer(ttl: timedelta) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the function that replays one segment, as a closure so executors need not import it."""
    ttl_micros = to_micros(ttl)
    log_schema = to_arrow_schema(_LOG_SCHEMA)

    def replay_segment(ticks: pa.Table, cohorts: pa.Table) -> pa.Table:
        cohort_sizes = {}
        facts_by_tick = defaultdict(dict)
        for cohort in cohorts.to_pylist():
            cohort_sizes[cohort["video"]] = cohort["size"]
            for fact in cohort["course"]:
                facts_by_tick[fact["at"]][cohort["video"]] = fact

        log = []
        cache = []
        origin = None
        refreshed_at = None
        for tick in ticks.sort_by("at").to_pylist():
            tick_micros, facts = tick["at"], facts_by_tick[tick["at"]]
            if refreshed_at is None:
                cache = [video for video in facts if facts[video]["stored"]]
                origin = tick_micros
            elif tick_micros - refreshed_at >= ttl_micros:
                cache, origin = [], None
            reason = tick["reason_if_cached" if cache else "reason_if_empty"]
            listed_videos = (
                [video for video in facts if facts[video]["found"]] if reason else cache
            )

            if reason and tick["search_error"]:
                listed_count = None
                endpoint = tick["search_endpoint"]
                error = tick["search_error"]
            else:
                errors = {
                    v: facts[v]["error"] if v in facts else NOT_LANDED
                    for v in listed_videos
                }
                endpoint = min(
                    (video for video in listed_videos if errors[video]), default=None
                )
                listed_count = sum(map(cohort_sizes.get, listed_videos))
                error = errors.get(endpoint)
            run = {
                "source": "youtube",
                "ok": not error,
                "endpoint": endpoint,
                "error": error,
            }
            decision = {
                "cached": sum(map(cohort_sizes.get, cache)),
                "search_reason": reason or "none",
            }

            if not error:
                cache = [video for video in listed_videos if facts[video]["watched"]]
                origin = tick_micros if reason else origin
                refreshed_at = tick_micros
            if tick_micros != tick["stretch"]:
                log.append(
                    {
                        **tick,
                        **run,
                        **decision,
                        "listed": listed_count,
                        "origin": origin,
                    }
                )
        return pa.Table.from_pylist(log, log_schema)

    return replay_segment


def _listed_videos(videos: DataFrame, log: DataFrame) -> DataFrame:
    """Return each successful tick's videos: the list at its origin, minus evicted videos.

    A video is evicted after a successful tick at which it had no viewers.
    """
    successful_ticks = log.where("ok AND origin IS NOT NULL").select(
        "tick_ts", "origin", "search_reason"
    )
    in_source_list = when(col("search_reason") == "none", col("stored")).otherwise(
        col("found")
    )
    is_origin_tick = unix_micros("tick_ts") == col("origin")
    has_no_viewers = coalesce("viewers", lit(0)) <= 0
    video_window = Window.partitionBy("origin", "video").orderBy("tick_ts")
    is_evicted = (
        count_if(has_no_viewers).over(
            video_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        > 0
    )
    return (
        videos.join(successful_ticks, "tick_ts")
        .withColumn(
            "is_listed",
            bool_or(is_origin_tick & in_source_list).over(video_window) & ~is_evicted,
        )
        .where("is_listed")
    )
