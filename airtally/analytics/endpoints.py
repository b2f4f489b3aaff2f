"""Health, load balance and quota reports for the polled endpoints.

Functions expect decoded responses unless stated otherwise.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from airtally.functions.clock import HOUR, period_number, utc_day
from airtally.operators.discovery import DiscoveryResult
from airtally.operators.readings import (
    COUNTED_KIND_BY_SOURCE,
    NOT_POLLED,
    polled_readings,
    response_runs,
    usable_counts,
)
from airtally.operators.rtmp import rtmp_edge_viewers, rtmp_live_streams
from airtally.plans.groups import with_share
from airtally.plans.staging import checkpointed
from airtally.schemas import POLL_KEY, POLLED_SOURCES, RUN_KEY
from airtally.settings import DEFAULT_SETTINGS

# YouTube API quota: the cost per request and the daily limit, in quota units.
SEARCH_UNITS = 102
LOOKUP_UNITS = 2
DAILY_QUOTA_UNITS = 10_000


def source_runs(
    responses: DataFrame, ticks: DataFrame, app: str = DEFAULT_SETTINGS.rtmp_app
) -> DataFrame:
    """Return the run state and totals for each tick and polled source.

    The state is ``not_polled``, ``failed``, ``empty`` or ``ok``.
    """
    count_responses = checkpointed(
        responses.filter(col("kind").isin(*COUNTED_KIND_BY_SOURCE.values()))
    )
    response_totals = count_responses.groupBy(*RUN_KEY).agg(
        count("*").alias("responses"), count("error").alias("bad_responses")
    )
    viewer_totals = (
        polled_readings(count_responses, rtmp_app=app)
        .counts.groupBy(col("ts").alias("tick_ts"), "source")
        .agg(count("*").alias("streams"), F.sum("viewers").alias("viewers"))
    )
    state = (
        when(col("responses") == 0, NOT_POLLED)
        .when(col("bad_responses") > 0, "failed")
        .when(col("streams") == 0, "empty")
        .otherwise("ok")
    )
    return (
        ticks.select("tick_ts", explode(lit(list(POLLED_SOURCES))).alias("source"))
        .join(response_totals, list(RUN_KEY), "left")
        .join(viewer_totals, list(RUN_KEY), "left")
        .fillna(0)
        .withColumn("state", state)
    )


def partial_counts_at_failed_ticks(
    responses: DataFrame, app: str = DEFAULT_SETTINGS.rtmp_app
) -> DataFrame:
    """Return the healthy endpoints' counts for failed runs, as a lower bound on missing counts."""
    count_responses = checkpointed(
        responses.filter(col("kind").isin(*COUNTED_KIND_BY_SOURCE.values()))
    )
    return (
        usable_counts(count_responses, rtmp_app=app)
        .withColumnRenamed("ts", "tick_ts")
        .join(response_runs(count_responses).filter("NOT ok"), list(RUN_KEY))
        .select(
            *RUN_KEY,
            "stream",
            "viewers",
            col("endpoint").alias("failed_endpoint"),
            "error",
        )
    )


def edge_shares(
    responses: DataFrame, app: str = DEFAULT_SETTINGS.rtmp_app
) -> DataFrame:
    """Return each healthy edge's viewers per tick and stream, and its share of the stream total."""
    edge_viewers = rtmp_edge_viewers(rtmp_live_streams(responses, app))
    shares = with_share(
        edge_viewers, "viewers", ["tick_ts", "stream"], spread_by=["endpoint"]
    )
    return shares.withColumnRenamed("share", "stream_share")


def edge_balance(
    responses: DataFrame, app: str = DEFAULT_SETTINGS.rtmp_app
) -> DataFrame:
    """Measure load balance across healthy RTMP edges per tick, even when other edges failed."""
    rtmp_responses = responses.filter(col("kind") == "rtmp")
    edge_health = rtmp_responses.select(
        "tick_ts", "endpoint", isnull("error").alias("good")
    )
    edge_viewers = rtmp_edge_viewers(rtmp_live_streams(rtmp_responses, app)).drop(
        "stream"
    )
    is_healthy = col("good")
    load = col("load")
    total_load = F.sum("load")
    busiest_edge = F.min(when(load > 0, struct(-load, "endpoint")))["endpoint"]
    return (
        edge_health.unionByName(edge_viewers, allowMissingColumns=True)
        .groupBy("tick_ts", "endpoint")
        .agg(
            bool_and(is_healthy).alias("good"),
            coalesce(F.sum("viewers"), lit(0)).alias("load"),
        )
        .groupBy("tick_ts")
        .agg(
            count_if(is_healthy).alias("good_edges"),
            count_if(~is_healthy).alias("bad_edges"),
            count_if(is_healthy & (load == 0)).alias("idle_edges"),
            total_load.alias("viewers"),
            busiest_edge.alias("busiest_edge"),
            when(
                total_load > 0, F.max(load) / (total_load / count_if(is_healthy))
            ).alias("imbalance"),
        )
    )


def endpoint_outages(responses: DataFrame) -> DataFrame:
    """Group each endpoint's consecutive failed responses into outages.

    Failures belong to the same outage when they share the same next successful response. That
    response is looked up within the hour, falling back to hourly aggregates for later hours, so an
    endpoint's full history never has to be sorted in a single task.
    """
    endpoint_key = ["kind", "endpoint"]
    hour_key = ["kind", "endpoint", "hour"]
    statuses = checkpointed(responses.select(*POLL_KEY, "error")).withColumns(
        {
            "hour": period_number("tick_ts", HOUR),
            "good_at": when(isnull("error"), col("tick_ts")),
        }
    )
    rest_of_hour_window = Window.partitionBy(*hour_key).orderBy(desc("tick_ts"))
    later_hours_window = (
        Window.partitionBy(*endpoint_key)
        .orderBy(desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_success_after_hour = (
        statuses.groupBy(*hour_key)
        .agg(F.min("good_at").alias("good_at"))
        .select(
            *hour_key, F.min("good_at").over(later_hours_window).alias("good_later")
        )
    )
    return (
        statuses.withColumn("good_soon", F.min("good_at").over(rest_of_hour_window))
        .filter(isnotnull("error"))
        .join(next_success_after_hour, hour_key)
        .groupBy(*endpoint_key, coalesce("good_soon", "good_later").alias("next_good"))
        .agg(
            F.min("tick_ts").alias("first_tick"),
            F.max("tick_ts").alias("last_tick"),
            count("*").alias("bad_responses"),
            min_by("error", "tick_ts").alias("first_error"),
        )
        .withColumn("recovered_at", col("next_good"))
        .drop("next_good")
    )


def youtube_quota_use(
    polls: DataFrame, daily_quota: int = DAILY_QUOTA_UNITS
) -> DataFrame:
    """Return the quota usage per tick and its running total for the UTC day.

    Takes raw responses and never reads the response body.
    """
    searches = count_if(col("kind") == "youtube_search")
    lookups = count_if(col("kind") == "youtube_video")
    day_window = Window.partitionBy(utc_day("tick_ts")).orderBy("tick_ts")
    return (
        _youtube_requests(polls)
        .groupBy("tick_ts")
        .agg(
            searches.alias("searches"),
            lookups.alias("lookups"),
            (searches * SEARCH_UNITS + lookups * LOOKUP_UNITS).alias("units"),
        )
        .withColumn("day_units", F.sum("units").over(day_window))
        .withColumn("over_quota", col("day_units") > daily_quota)
    )


def unneeded_requests(polls: DataFrame, discovery: DiscoveryResult) -> DataFrame:
    """Return unnecessary YouTube requests made at successful ticks, with their quota cost.

    These are searches made when none was due and lookups of videos not in the discovered list.
    """
    is_search = col("kind") == "youtube_search"
    successful_ticks = discovery.log.filter("ok").select("tick_ts", "search_reason")
    expected_lookups = discovery.videos.selectExpr(
        "tick_ts", "'youtube_video' AS kind", "video AS endpoint"
    )
    return (
        _youtube_requests(polls)
        .join(expected_lookups, list(POLL_KEY), "left_anti")
        .join(successful_ticks, "tick_ts")
        .filter(~is_search | (col("search_reason") == "none"))
        .select(
            *POLL_KEY,
            when(is_search, SEARCH_UNITS).otherwise(LOOKUP_UNITS).alias("units"),
        )
    )


def _youtube_requests(polls: DataFrame) -> DataFrame:
    is_youtube = col("kind").isin("youtube_search", "youtube_video")
    return polls.filter(is_youtube).select(*POLL_KEY).distinct()
