"""Predict the probability that each current viewer has left by the next minute.

A player reloads at a regular interval, so the strongest feature is how overdue its next reload is
at the end of the minute. The model buckets this feature and learns a departure rate per bucket.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    floor,
    isnull,
    lag,
    lead,
    least,
    lit,
    try_divide,
    when,
)

from airtally.analytics.sessions import SESSION_GAP, VIEWER_KEY
from airtally.functions.clock import MINUTE, elapsed_micros, to_micros, shift_time
from airtally.models.piecewise import PiecewiseLinear
from airtally.operators.hls import loads_by_minute
from airtally.plans.staging import checkpointed

_STEPS = 24
_STEPS_PER_RELOAD = 6
# Confidence levels for the reload interval: unknown, estimated from 1-2 reloads, or from more.
_CONFIDENCES = 3


def predict_viewer_departures(loads: DataFrame, train_before: datetime) -> DataFrame:
    """Train on the loads before ``train_before`` and score every viewer and minute from then on.

    ``p_depart`` uses no loads after its minute. ``departed`` is the observed label, and is null in
    the log's latest minute, where it cannot be known yet.
    """
    examples = checkpointed(_build_examples(loads))
    training = examples.filter(col("minute_ts") <= train_before - 2 * MINUTE)
    constants = {"rate": lit(1.0), "weight": lit(1.0)}
    model = PiecewiseLinear.fit(
        training.withColumns({**constants, "target": col("departed").cast("double")}),
        cells=_CONFIDENCES * _STEPS,
        prior={"rate": 0.5},
        strength=2.0,
    )
    has_label = col("minute_ts") < examples.select(F.max("minute_ts")).scalar()
    return (
        examples.filter(col("minute_ts") >= train_before)
        .withColumns(constants)
        .select(
            *VIEWER_KEY,
            "minute_ts",
            when(has_label, col("departed")).alias("departed"),
            model.predict().alias("p_depart"),
        )
    )


def _build_examples(loads: DataFrame) -> DataFrame:
    """Build one example per viewer and minute, aggregating first to bound the window size."""
    viewer_window = Window.partitionBy(*VIEWER_KEY).orderBy("minute_ts")
    is_retained = (
        lead("minute_ts")
        .over(viewer_window)
        .eqNullSafe(shift_time("minute_ts", MINUTE))
    )
    gap = elapsed_micros(lag("last_ts").over(viewer_window), "first_ts")
    return (
        loads_by_minute(loads)
        .groupBy(*VIEWER_KEY, "minute_ts")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count_distinct("ts").alias("loads"),
        )
        .withColumns(
            {"departed": ~is_retained, "gap": when(gap <= to_micros(SESSION_GAP), gap)}
        )
        .select(*VIEWER_KEY, "minute_ts", "departed", _cell().alias("cell"))
    )


def _cell() -> Column:
    """Return the cell index from the confidence level and the idle time in reload intervals."""
    reloads = col("loads") - isnull("gap").cast("int")
    reload_interval = try_divide(
        elapsed_micros("first_ts", "last_ts") + coalesce("gap", lit(0)), reloads
    )
    idle_time = elapsed_micros("last_ts", shift_time("minute_ts", MINUTE))
    step = coalesce(
        idle_time / reload_interval * _STEPS_PER_RELOAD,
        idle_time / to_micros(MINUTE) * _STEPS,
    )
    confidence = when(reloads == 0, 0).when(reloads <= 2, 1).otherwise(2)
    return (confidence * _STEPS + least(floor(step), lit(_STEPS - 1))).cast("int")
