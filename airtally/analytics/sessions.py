"""Sessionization and other reports based on the order of a viewer's playlist loads.

Viewer IDs can be heavily skewed: for example, all players that send no ID share one. No window in
this module therefore covers all loads for an ID. Each window partition holds either a single
minute of loads or one aggregated row per minute.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    percentile_approx,
    struct,
    when,
)

from airtally.functions.aggregates import peak_candidate, time_span
from airtally.functions.clock import (
    EPOCH,
    MICROSECOND,
    MINUTE,
    SECOND,
    elapsed_micros,
    floor_time,
    to_micros,
    shift_time,
    to_whole_units,
)
from airtally.operators.hls import loads_by_minute, valid_loads
from airtally.plans.groups import with_share
from airtally.plans.intervals import sessionize_spans
from airtally.plans.staging import checkpointed
from airtally.schemas import LOAD_KEY

VIEWER_KEY = ("stream", "uid")

# Inactivity timeout: a viewer is active for this long after a load, so a longer gap ends a session.
SESSION_GAP = MINUTE


def minute_spans(loads: DataFrame) -> DataFrame:
    """Return the first and last load time and the row count per viewer and minute.

    A span is shorter than the session gap, so it never contains a session boundary.
    """
    return (
        loads_by_minute(loads)
        .groupBy(*VIEWER_KEY, "minute_ts")
        .agg(*time_span(), count("*").alias("loads"))
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge a viewer's spans into sessions with ``started_at``, ``ended_at`` and ``loads``."""
    return (
        sessionize_spans(spans, VIEWER_KEY, SESSION_GAP)
        .groupBy(*VIEWER_KEY, "started_at")
        .agg(F.max("last_ts").alias("ended_at"), F.sum("loads").alias("loads"))
    )


def viewer_sessions(loads: DataFrame) -> DataFrame:
    """Return one row per session with its distinct load and IP address counts."""
    viewer_minute_key = [*VIEWER_KEY, "minute_ts"]
    spans_by_address = (
        loads_by_minute(loads.select(*LOAD_KEY).distinct())
        .groupBy(*viewer_minute_key, "ip")
        .agg(*time_span(), count("*").alias("loads"))
    )
    session_starts = sessionize_spans(
        minute_spans(loads), VIEWER_KEY, SESSION_GAP
    ).select(*viewer_minute_key, "started_at")
    return (
        spans_by_address.join(session_starts, viewer_minute_key)
        .groupBy(*VIEWER_KEY, "started_at")
        .agg(
            F.max("last_ts").alias("ended_at"),
            F.sum("loads").alias("loads"),
            count_distinct("ip").alias("addresses"),
        )
    )


def session_length_quantiles(loads: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Return each stream's approximate p50, p90 and p99 session length in whole seconds.

    The relative rank error is at most ``1 / accuracy``. Sketches are merged before the shuffle.
    """
    duration_seconds = to_whole_units(elapsed_micros("started_at", "ended_at"), SECOND)
    quantiles = percentile_approx(duration_seconds, [0.5, 0.9, 0.99], accuracy)
    return (
        merge_spans(minute_spans(loads))
        .groupBy("stream")
        .agg(
            count("*").alias("sessions"),
            quantiles[0].alias("p50_seconds"),
            quantiles[1].alias("p90_seconds"),
            quantiles[2].alias("p99_seconds"),
        )
    )


def peak_concurrent_viewers(loads: DataFrame) -> DataFrame:
    """Return each stream's peak concurrent viewers and its highest per-minute viewer count.

    Sessions are converted to start (+1) and end (-1) events. The running sum is computed within
    each second, then across the seconds of a minute and finally across minutes, so even the spike
    at the start of a broadcast is not sorted in a single window partition.
    """
    deltas = _viewer_deltas(loads).withColumn(
        "peak", peak_candidate(col("change"), "at")
    )
    per_second = _roll_up_periods(
        deltas, floor_time("at", SECOND), present=F.sum("present")
    )
    per_minute = _roll_up_periods(
        per_second, floor_time("at", MINUTE), present=F.sum("present")
    )
    return _roll_up_periods(per_minute, lit(EPOCH), present=F.max("present")).select(
        "stream",
        col("peak.value").alias("peak_viewers"),
        col("peak.at").alias("peak_at"),
        col("present").alias("minute_peak"),
    )


def _roll_up_periods(
    subperiods: DataFrame, period: Column, present: Column
) -> DataFrame:
    """Roll up a stream's subperiods into periods, each with its net ``change`` and ``peak``.

    A peak is relative to the start of its subperiod, so it is offset by the cumulative change of
    the preceding subperiods.
    """
    period_window = Window.partitionBy("stream", "period").orderBy("at")
    preceding_change = F.sum("change").over(period_window) - col("change")
    return (
        subperiods.withColumn("period", period)
        .withColumn(
            "peak", peak_candidate(preceding_change + col("peak.value"), "peak.at")
        )
        .groupBy("stream", col("period").alias("at"))
        .agg(
            F.sum("change").alias("change"),
            F.max("peak").alias("peak"),
            present.alias("present"),
        )
    )


def _viewer_deltas(loads: DataFrame) -> DataFrame:
    """Return the net ``change`` in viewers per stream and timestamp.

    Rows at the start of a minute also hold that minute's viewer count in ``present``.
    """

    def build_event(at: Column, change: int) -> Column:
        return struct(at.alias("at"), lit(change).alias("change"))

    def is_session_boundary(gap: Column) -> Column:
        return gap.isNull() | (gap > to_micros(SESSION_GAP))

    viewer_window = Window.partitionBy(*VIEWER_KEY).orderBy("minute_ts")
    gaps = {
        "gap_before": elapsed_micros(lag("last_ts").over(viewer_window), "first_ts"),
        "gap_after": elapsed_micros("last_ts", lead("first_ts").over(viewer_window)),
    }
    expires_at = shift_time("last_ts", SESSION_GAP + MICROSECOND)
    events = array(
        build_event(col("minute_ts"), change=0),
        when(
            is_session_boundary(col("gap_before")),
            build_event(col("first_ts"), change=1),
        ),
        when(is_session_boundary(col("gap_after")), build_event(expires_at, change=-1)),
    )
    return (
        minute_spans(loads)
        .withColumns(gaps)
        .select("stream", inline(events))
        .filter(isnotnull("at"))
        .groupBy("stream", "at")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") == 0).alias("present"),
        )
    )


def stream_switches(loads: DataFrame) -> DataFrame:
    """Count stream-to-stream switches within the session gap, and the viewers who made them.

    The window is partitioned by viewer and minute. To detect switches across minute boundaries,
    each stream's last load in a minute is copied into the next minute, where it sorts first and
    is used only as the previous row for ``lag``.
    """
    events = valid_loads(loads).select("uid", "ts", "stream").distinct()
    events = events.withColumn("minute_ts", floor_time("ts", MINUTE))
    next_minute = shift_time("minute_ts", MINUTE).alias("minute_ts")
    carryover_events = events.groupBy("uid", "stream", next_minute).agg(
        F.max("ts").alias("ts")
    )
    viewer_minute_window = Window.partitionBy("uid", "minute_ts").orderBy(
        "ts", "stream"
    )
    within_session_gap = elapsed_micros(
        lag("ts").over(viewer_minute_window), "ts"
    ) <= to_micros(SESSION_GAP)
    switches = (
        events.unionByName(carryover_events)
        .select(
            "uid",
            lag("stream").over(viewer_minute_window).alias("from_stream"),
            col("stream").alias("to_stream"),
            (within_session_gap & (col("ts") >= col("minute_ts"))).alias("is_step"),
        )
        .filter(col("is_step") & (col("from_stream") != col("to_stream")))
        .groupBy("from_stream", "to_stream")
        .agg(count("*").alias("switches"), count_distinct("uid").alias("viewers"))
    )
    return with_share(
        checkpointed(switches), "switches", ["from_stream"], spread_by=["to_stream"]
    )
