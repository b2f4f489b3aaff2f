"""Range joins on trailing time windows, and gap-based sessionization of time spans."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    when,
)

from airtally.functions.clock import (
    elapsed_micros,
    to_micros,
    period_number,
    shift_time,
)

# About ten weeks of ticks, or a broadcast of a few megabytes.
MAX_BROADCAST_TICKS = 100_000

_NUM_SALTS = 64


def join_trailing_window(
    df: DataFrame,
    ticks: DataFrame,
    duration: timedelta,
    *,
    include_start: bool,
    broadcast_ticks: int = 0,
) -> DataFrame:
    """Join each row to every ``tick_ts`` whose trailing window of ``duration`` contains its ``ts``.

    A window overlaps two periods of the same duration, so the range join runs as an equi-join on
    the period. To avoid skew, rows are salted by ``ts`` and ``stream``; only ticks are replicated.
    If there are at most ``broadcast_ticks`` ticks, they are broadcast and ``df`` is not shuffled.
    """
    period = period_number("tick_ts", duration)
    tick_periods = ticks.select(
        "tick_ts", explode(array(period - 1, period)).alias("_period")
    )
    all_salts = explode(sequence(lit(0), lit(_NUM_SALTS - 1)))
    row_salt = F.hash("ts", "stream").bitwiseAND(_NUM_SALTS - 1)
    max_age_micros = to_micros(duration) if include_start else to_micros(duration) - 1
    df = df.withColumn("_period", period_number("ts", duration))
    if broadcast_ticks and ticks.count() <= broadcast_ticks:
        joined = df.join(broadcast(tick_periods), "_period")
    else:
        salted = df.withColumn("_salt", row_salt)
        joined = salted.join(
            tick_periods.withColumn("_salt", all_salts), ["_period", "_salt"]
        )
    return joined.filter(
        elapsed_micros("ts", "tick_ts").between(0, max_age_micros)
    ).drop("_period", "_salt")


def trailing_range_filter(ticks: DataFrame, duration: timedelta) -> Column:
    """Return a pushdown-friendly filter on ``ts`` that covers the trailing windows of all ticks."""
    range_start = ticks.select(shift_time(F.min("tick_ts"), -duration)).scalar()
    return col("ts").between(range_start, ticks.select(F.max("tick_ts")).scalar())


def sessionize_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Group each key's ``first_ts`` to ``last_ts`` spans into sessions with gaps up to ``max_gap``.

    Adds ``started_at``, the session start, and ``previous_ts``, the latest end of any earlier span.
    Spans may overlap. Pre-aggregate events to one span per period of at most ``max_gap``, so that
    each window partition holds one row per period regardless of how many events the key has.
    """
    window = Window.partitionBy(*keys).orderBy("first_ts", "last_ts")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_new_session = coalesce(
        elapsed_micros("previous_ts", "first_ts") > to_micros(max_gap), lit(True)
    )
    return spans.withColumn(
        "previous_ts", F.max("last_ts").over(preceding_window)
    ).withColumn(
        "started_at", F.max(when(is_new_session, col("first_ts"))).over(running_window)
    )
