"""The RTMP, Icecast and YouTube jobs, for one or more ticks."""

import logging
from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from airtally.functions.clock import EPOCH
from airtally.jobs.enabled import isolated
from airtally.jobs.saving import publish, save_readings, tick_metrics
from airtally.operators.discovery import DiscoveryResult, track_videos
from airtally.operators.onset import with_watched_onset
from airtally.operators.readings import (
    COUNTED_KIND_BY_SOURCE,
    Readings,
    SourceFailure,
    polled_readings,
    fail_overflowing_runs,
    with_unpolled_runs,
)
from airtally.plans.staging import (
    background_steps,
    checkpointed,
    run_concurrently,
    collect_timestamp,
    create_local_df,
)
from airtally.schemas import KIND_TO_SOURCE, SNAPSHOT_SCHEMA
from airtally.settings import Settings
from airtally.sources.responses import decode
from airtally.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Past:
    """Readers for the prior state that YouTube discovery depends on.

    Attributes:
        sightings: Returns history rows that include the RTMP counts since a given timestamp.
        videos: Returns the snapshot's YouTube rows.
    """

    sightings: Callable[[datetime], DataFrame]
    videos: Callable[[], DataFrame]

    @classmethod
    def in_store(cls, store: Store) -> "Past":
        """Create readers backed by ``store``."""

        def read_rtmp_history(since: datetime) -> DataFrame:
            return store.history.read(
                col("utc_day") >= since.date(), within=[("rtmp",)]
            )

        return cls(read_rtmp_history, partial(store.snapshot.read_partition, "youtube"))


@dataclass(frozen=True)
class OpeningCache:
    """The snapshot's YouTube rows as they were before ``first_tick``.

    A run overwrites the same rows that it uses as input. Saving a copy before the first write
    lets a retry make the same decisions, wherever the original run was interrupted.
    """

    store: Store
    first_tick: datetime
    rows: DataFrame
    is_kept: bool

    @classmethod
    def load(cls, store: Store, ticks: DataFrame, past: Past) -> "OpeningCache":
        """Load the rows saved by an earlier attempt at ``ticks``, falling back to the snapshot."""
        first_tick = collect_timestamp(ticks, F.min("tick_ts")) or EPOCH
        if store.opening_cache.exists():
            saved_rows = store.opening_cache.read(col("first_tick") == first_tick)
            if not saved_rows.isEmpty():
                return cls(
                    store, first_tick, saved_rows.drop("first_tick"), is_kept=True
                )
        return cls(store, first_tick, past.videos(), is_kept=False)

    def keep(self) -> None:
        """Save the rows, plus an all-null placeholder so that an empty cache is also recorded."""
        if not self.is_kept:
            placeholder = create_local_df(
                self.store.spark, [(None,) * len(SNAPSHOT_SCHEMA)], SNAPSHOT_SCHEMA
            )
            cache_rows = self.rows.unionByName(placeholder).withColumn(
                "first_tick", lit(self.first_tick)
            )
            self.store.opening_cache.overwrite(cache_rows)


@dataclass(frozen=True)
class StrictRunResult:
    """The readings stored by a strict run, and the failure that ended it, if any."""

    readings: Readings
    failure: SourceFailure | None


def decode_sources(polls: DataFrame, settings: Settings) -> DataFrame:
    """Parse the enabled sources' responses and checkpoint them so they are parsed only once."""
    kinds = [
        kind for kind, source in KIND_TO_SOURCE.items() if source in settings.sources
    ]
    return checkpointed(decode(polls, kinds, settings.rtmp_app))


def compute_landed_readings(polls: DataFrame, settings: Settings) -> Readings:
    """Compute readings for the enabled polled sources at every tick that has responses.

    Ticks are independent of each other: the landed video responses are used as the video list.
    """
    count_polls = polls.filter(col("kind").isin(*COUNTED_KIND_BY_SOURCE.values()))
    responses = decode_sources(count_polls, settings)
    return polled_readings(
        responses, settings.polled_sources, settings.rtmp_app
    ).checkpointed()


def run_youtube_discovery(
    store: Store,
    responses: DataFrame,
    ticks: DataFrame,
    settings: Settings,
    *,
    dry_run: bool = False,
    past: Past | None = None,
    rtmp: Readings | None = None,
) -> DiscoveryResult:
    """Discover and track YouTube videos across ``ticks``.

    Onset detection uses both stored and new RTMP counts. New counts come from ``rtmp`` if given,
    otherwise from ``responses``. If the counts cannot be read, discovery continues without onsets.
    """
    past = past or Past.in_store(store)
    cache = OpeningCache.load(store, ticks, past)

    def detect_onsets() -> DataFrame:
        try:
            stored_counts = past.sightings(cache.first_tick - settings.onset_lookback)
            new_counts = (
                rtmp or polled_readings(responses, ["rtmp"], settings.rtmp_app)
            ).counts
            return checkpointed(
                with_watched_onset(
                    ticks, stored_counts.unionByName(new_counts), settings
                )
            )
        except Exception:
            log.exception("the RTMP counts cannot be read, so no onset is known")
            return ticks.withColumn("onset", lit(None).cast("boolean"))

    def discover() -> DiscoveryResult:
        return track_videos(detect_onsets(), responses, cache.rows, settings)

    return (
        discover()
        if dry_run
        else run_concurrently(store.spark, discover, cache.keep)[0]
    )


def measure_ticks(
    store: Store,
    polls: DataFrame,
    ticks: DataFrame,
    settings: Settings,
    *,
    dry_run: bool = False,
    past: Past | None = None,
) -> dict[str, Readings]:
    """Compute each enabled polled source's readings at ``ticks``, using the YouTube video cache.

    Each source is parsed and counted separately, so an error in one does not fail the others.
    """

    def decode_source(source: str) -> DataFrame:
        return decode_sources(polls, replace(settings, sources=(source,)))

    def measure_servers(source: str) -> Readings:
        readings = polled_readings(decode_source(source), [source], settings.rtmp_app)
        return with_unpolled_runs(readings, ticks, [source]).checkpointed()

    def measure_youtube(source: str) -> Readings:
        responses = decode_source(source)
        rtmp = futures["rtmp"].result() if "rtmp" in futures else None
        discovery = run_youtube_discovery(
            store, responses, ticks, settings, dry_run=dry_run, past=past, rtmp=rtmp
        )
        return fail_overflowing_runs(discovery.readings).checkpointed()

    futures: dict[str, Future[Readings]] = {}
    with background_steps(store.spark) as submit:
        for source in settings.polled_sources:
            measure = partial(
                measure_youtube if source == "youtube" else measure_servers, source
            )
            futures[source] = submit(partial(isolated, source, ticks, measure))
    return {source: future.result() for source, future in futures.items()}


def collect_landed(store: Store, polls: DataFrame, settings: Settings) -> Readings:
    """Count the enabled polled sources at every tick that has responses, and store the result."""
    readings = compute_landed_readings(polls, settings)
    save_readings(store, readings)
    return readings


def collect_youtube(
    store: Store, polls: DataFrame, ticks: DataFrame, settings: Settings
) -> Readings:
    """Compute and store YouTube readings. RTMP responses, if enabled, only feed onset detection."""
    responses = decode_sources(polls, settings)
    readings = run_youtube_discovery(
        store, responses, ticks, settings
    ).readings.checkpointed()
    save_readings(store, readings)
    return readings


def collect_fail_fast(
    store: Store, polls: DataFrame, required: DataFrame, settings: Settings
) -> StrictRunResult:
    """Like ``collect_landed``, but stop at the first failure and publish the completed ticks."""
    readings = compute_landed_readings(polls, settings)
    completed_ticks = readings.runs.select("tick_ts").distinct()
    if failure := readings.first_failure():
        log.error("%s", failure)
        readings = readings.until(failure)
        completed_ticks = completed_ticks.filter(col("tick_ts") < failure.tick_ts)
    save_readings(store, readings)
    publish(
        store,
        tick_metrics(readings, required, completed_ticks, settings),
        settings.host,
    )
    return StrictRunResult(readings, failure)
