"""Data quality reports for HLS viewer counts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    try_divide,
    when,
)

from airtally.functions.clock import MINUTE, shift_time, utc_day
from airtally.operators.history import side_by_side
from airtally.operators.hls import loads_by_minute, minute_viewers
from airtally.plans.staging import checkpointed
from airtally.schemas import HLS_METHODS


def reconcile_history(history: DataFrame, loads: DataFrame) -> DataFrame:
    """Return mismatches between stored and recomputed HLS counts within the log's time range."""
    recount = checkpointed(minute_viewers(loads))
    in_log_range = col("ts").between(
        *(recount.select(agg_fn("ts")).scalar() for agg_fn in (F.min, F.max))
    )
    stored = col("stored_viewers")
    recounted = col("recounted_viewers")
    finding = (
        when(stored.isNull(), "not_stored")
        .when(recounted.isNull(), "not_in_log")
        .when(stored < recounted, "stored_low")
        .otherwise("stored_high")
    )
    hls_history = history.filter((col("source") == "hls") & in_log_range)
    return (
        side_by_side(hls_history, recount, ["ts", "stream", "method"])
        .withColumnRenamed("new_viewers", "recounted_viewers")
        .filter(~stored.eqNullSafe(recounted))
        .withColumn("finding", finding)
    )


def late_load_impact(loads: DataFrame) -> DataFrame:
    """Measure the impact of late-arriving loads per stream and minute.

    Counts the viewers whose loads had landed by the end of the minute, 10 minutes later and
    12 hours later.
    """

    def count_landed_within(delay: timedelta) -> Column:
        return count_if(col("known_at") <= shift_time("minute_ts", MINUTE + delay))

    return (
        loads_by_minute(loads)
        .groupBy("stream", "minute_ts", "uid")
        .agg(F.min("landed_at").alias("known_at"))
        .groupBy("stream", "minute_ts")
        .agg(
            count("*").alias("viewers"),
            count_landed_within(timedelta(0)).alias("known_at_close"),
            count_landed_within(timedelta(minutes=10)).alias("known_after_10m"),
            count_landed_within(timedelta(hours=12)).alias("known_after_12h"),
            F.max("known_at").alias("settled_at"),
        )
    )


def counts_by_method(
    history: DataFrame, methods: Sequence[str] = HLS_METHODS
) -> DataFrame:
    """Pivot HLS counts by method per stream and timestamp, dropping rows missing any method."""
    method = col("method")
    viewers = col("viewers")
    return (
        history.filter((col("source") == "hls") & method.isin(*methods))
        .groupBy("stream", "ts")
        .agg(*(F.max(when(method == name, viewers)).alias(name) for name in methods))
        .dropna()
    )


def method_gap(history: DataFrame) -> DataFrame:
    """Compare the counts by IP address, by viewer ID and by both, per day and stream."""
    ip = col("ip")
    uid = col("uid")
    pair = col("ip+uid")
    return (
        counts_by_method(history)
        .groupBy(utc_day("ts").alias("utc_day"), "stream")
        .agg(
            count("*").alias("readings"),
            F.sum(ip).alias("ip_sum"),
            F.sum(uid).alias("uid_sum"),
            F.sum(pair).alias("pair_sum"),
            count_if(ip < uid).alias("ip_below_uid"),
            count_if(ip > uid).alias("ip_above_uid"),
            F.max(greatest(ip, uid, pair) - least(ip, uid, pair)).alias("max_spread"),
            try_divide(F.sum(ip), F.sum(uid)).alias("ip_per_uid"),
        )
    )
