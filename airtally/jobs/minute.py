"""The per-minute job: count all sources, update the store and publish the metrics."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airtally.jobs.enabled import measure_enabled
from airtally.jobs.hls import count_log, measure_hls
from airtally.jobs.maintenance import purge_loads
from airtally.jobs.polled import measure_ticks
from airtally.jobs.saving import publish, save_each_source, tick_metrics
from airtally.operators.readings import Readings
from airtally.plans.staging import create_local_df
from airtally.schemas import TICKS_SCHEMA
from airtally.settings import DEFAULT_SETTINGS, Settings
from airtally.sources.store import Store

log = logging.getLogger(__name__)

STEPS = ("recounted", "purged", "measured", "saved", "published")


@dataclass(frozen=True)
class MinuteRun:
    """The result of one tick: its counts and runs, and the metrics derived from them."""

    readings: Readings
    metrics: DataFrame


def run_minute(
    store: Store,
    polls: DataFrame,
    required: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    force: bool = False,
    dry_run: bool = False,
    after_step: Callable[[str], None] = partial(log.info, "minute run: %s"),
) -> MinuteRun:
    """Process the tick at ``as_of``. A run interrupted at any point can be completed by rerunning.

    An invalid response, or any error while reading, counting or storing a source, fails only that
    source: it keeps its snapshot and publishes 0 for its required series. Strict mode instead raises
    ``SourceFailure`` after the preceding sources are stored, and publishes nothing.

    Args:
        store: The tables to read and update.
        polls: Landed responses; only those for this tick are read.
        required: The series that must be reported even without viewers.
        as_of: The tick timestamp.
        settings: Enabled sources, published HLS method, host and time limits.
        force: Search for videos even if no search is due.
        dry_run: Compute and return the result without writing anything.
        after_step: Called as each of ``STEPS`` completes; raise ``InterruptedError`` to abort.
    """
    as_of = as_of.astimezone(UTC)
    tick_df = create_local_df(store.spark, [(as_of, force)], TICKS_SCHEMA)

    responses = polls.filter(col("tick_ts") == as_of)
    readings_by_source = measure_enabled(
        store,
        tick_df,
        settings,
        hls=partial(_run_hls, store, as_of, settings, dry_run, after_step),
        polled=partial(
            measure_ticks, store, responses, tick_df, settings, dry_run=dry_run
        ),
    )
    after_step("measured")

    if dry_run:
        readings = Readings.combined(readings_by_source.values())
        failure = readings.first_failure() if settings.strict else None
    else:
        readings, failure = save_each_source(
            store, readings_by_source, tick_df, settings
        )
        after_step("saved")
    if failure:
        raise failure

    metrics = tick_metrics(readings, required, tick_df, settings)
    metrics = publish(store, metrics, settings.host, dry_run=dry_run)
    if not dry_run:
        after_step("published")
    return MinuteRun(readings, metrics)


def _run_hls(
    store: Store,
    as_of: datetime,
    settings: Settings,
    dry_run: bool,
    after_step: Callable[[str], None],
) -> Readings:
    """Recompute the history and count current viewers, then purge once the counts are stored."""
    if dry_run:
        return measure_hls(store, as_of, settings)
    readings = count_log(store, as_of, settings)
    after_step("recounted")
    purge_loads(store, as_of - settings.retention)
    after_step("purged")
    return readings
