"""The HLS job: recompute the history from the log, purge the log and refresh the snapshot."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from airtally.jobs.maintenance import PURGED_BEFORE, purge_loads
from airtally.jobs.saving import save_readings
from airtally.operators.history import changed_counts
from airtally.operators.hls import current_viewers, minute_viewers
from airtally.operators.readings import Readings
from airtally.plans.staging import checkpointed, run_concurrently, create_local_df
from airtally.schemas import RUNS_SCHEMA
from airtally.settings import DEFAULT_SETTINGS, Settings
from airtally.sources.store import Store, hour_partition_filter


def collect_hls(
    store: Store, as_of: datetime, settings: Settings = DEFAULT_SETTINGS
) -> Readings:
    """Run the full HLS job at ``as_of``. Loads are purged only after they have been counted."""
    readings = count_log(store, as_of, settings)
    run_concurrently(
        store.spark,
        partial(purge_loads, store, as_of - settings.retention),
        partial(save_readings, store, readings),
    )
    return readings


def count_log(
    store: Store, as_of: datetime, settings: Settings = DEFAULT_SETTINGS
) -> Readings:
    """Recompute the history from the stored log and return the current viewer counts."""
    readings, _ = run_concurrently(
        store.spark,
        partial(measure_hls, store, as_of, settings),
        partial(recount_history, store, store.loads.read()),
    )
    return readings


def recount_history(store: Store, loads: DataFrame) -> None:
    """Upsert the per-minute counts of ``loads`` into the history.

    Minutes that start before the last purge cutoff are incomplete in the log, so their stored
    counts can increase but never decrease. Unchanged day partitions are not rewritten.
    """
    history = store.history
    new_counts = checkpointed(minute_viewers(loads))
    stored_counts = history.read(within=history.touched_by(new_counts))
    history.upsert(
        checkpointed(
            changed_counts(stored_counts, new_counts, store.mark(PURGED_BEFORE))
        )
    )


def measure_hls(
    store: Store, as_of: datetime, settings: Settings = DEFAULT_SETTINGS
) -> Readings:
    """Count current viewers, reading only the hour partitions that overlap the trailing window."""
    recent_loads = store.loads.read(
        hour_partition_filter(as_of - settings.window, as_of)
    )
    counts = checkpointed(current_viewers(recent_loads, as_of, settings.window))
    return Readings(
        counts,
        create_local_df(store.spark, [(as_of, "hls", True, None, None)], RUNS_SCHEMA),
    )
