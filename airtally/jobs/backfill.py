"""Catch-up and backfill jobs that process many ticks at once, after downtime or for an archive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airtally.jobs.enabled import for_enabled, measure_enabled
from airtally.jobs.hls import recount_history
from airtally.jobs.maintenance import purge_loads
from airtally.jobs.polled import compute_landed_readings, measure_ticks
from airtally.jobs.saving import append_history, publish, save_each_source, tick_metrics
from airtally.operators.hls import tick_viewers
from airtally.operators.metrics import (
    fill_required_metrics,
    stream_metrics,
    youtube_total,
)
from airtally.operators.readings import Readings, hls_readings
from airtally.plans.staging import checkpointed, collect_timestamp
from airtally.settings import DEFAULT_SETTINGS, Settings
from airtally.sources.store import Store


def catch_up(
    store: Store,
    polls: DataFrame,
    ticks: DataFrame,
    required: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Update the store as if the per-minute job had run at each of ``ticks``; return the metrics.

    Unlike a backfill, this uses the video cache, replaces the snapshot and purges the log. It
    costs one recount and one pass over the responses regardless of how many ticks were missed.

    A table read or write error fails the affected source at all ticks, but no other source. In
    strict mode the first failure is raised after the preceding ticks are stored and published.
    """

    def compute_hls_readings() -> Readings:
        loads = store.loads.read()
        recount_history(store, loads)
        return hls_readings(
            checkpointed(tick_viewers(loads, ticks, settings.window)), ticks
        )

    def compute_polled_readings() -> dict[str, Readings]:
        return measure_ticks(
            store, polls.join(ticks, "tick_ts", "left_semi"), ticks, settings
        )

    readings_by_source = measure_enabled(
        store, ticks, settings, hls=compute_hls_readings, polled=compute_polled_readings
    )
    readings, failure = save_each_source(store, readings_by_source, ticks, settings)
    completed_ticks = (
        ticks.filter(col("tick_ts") < failure.tick_ts) if failure else ticks
    )
    metrics = publish(
        store,
        tick_metrics(readings, required, completed_ticks, settings),
        settings.host,
    )
    if failure:
        raise failure
    # Purge last, because retrying an interrupted run needs the loads of the earliest ticks.
    if latest_tick := collect_timestamp(
        readings.runs.filter("source = 'hls' AND ok"), F.max("tick_ts")
    ):
        purge_loads(store, latest_tick - settings.retention)
    return metrics


def backfill_history(
    store: Store,
    loads: DataFrame,
    polls: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Upsert counts recomputed from ``loads`` into the history and insert missing polled counts.

    The snapshot and the stored log are not modified.
    """

    def backfill_polled() -> None:
        readings = compute_landed_readings(polls, settings)
        append_history(store, readings.counts)
        store.runs.upsert(readings.runs)

    for_enabled(
        store,
        settings,
        hls=partial(recount_history, store, loads),
        polled=backfill_polled,
    )


def backfill_metrics(
    store: Store,
    loads: DataFrame,
    polls: DataFrame,
    ticks: DataFrame,
    required: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Publish and return the metrics for all ``ticks``, overwriting their existing lines."""

    def compute_hls_readings() -> Readings:
        viewers = tick_viewers(loads, ticks, settings.window, [settings.hls_method])
        return hls_readings(checkpointed(viewers), ticks)

    def compute_polled_readings() -> Readings:
        return compute_landed_readings(
            polls.join(ticks, "tick_ts", "left_semi"), settings
        )

    counts = Readings.combined(
        for_enabled(
            store, settings, hls=compute_hls_readings, polled=compute_polled_readings
        )
    ).counts
    metrics = stream_metrics(counts, settings.hls_method).unionByName(
        youtube_total(counts)
    )
    return publish(
        store, fill_required_metrics(metrics, required, ticks), settings.host
    )
