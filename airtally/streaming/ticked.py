"""Streaming jobs triggered by the ticks of the per-minute job rather than by incoming data.

A snapshot must be cleared when no data arrives, but an idle source triggers no micro-batch, so the
ticks are read as a second stream. Write each tick's file after the rows that it should include.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct
from pyspark.sql.streaming import DataStreamWriter

from airtally.jobs.polled import measure_ticks
from airtally.jobs.saving import replace_snapshot, save_each_source
from airtally.operators.hls import tick_viewers
from airtally.operators.readings import constant_runs, hls_readings
from airtally.plans.staging import checkpointed, run_concurrently, collect_timestamp
from airtally.schemas import LONG, TEXT, TIME, schema
from airtally.settings import DEFAULT_SETTINGS, Settings
from airtally.sources.store import Store, day_partition_columns
from airtally.sources.table import SINGLE_PARTITION_VALUE, Table
from airtally.streaming.arrivals import filter_accepted_loads, foreach_batch_writer

SKIPPED = "skipped"


def tick_snapshots(store: Store) -> Table:
    """Return the table that stores the HLS snapshot as of each tick."""
    return store.table(
        "tick_snapshots",
        schema(tick_ts=TIME, stream=TEXT, method=TEXT, viewers=LONG),
        folders=day_partition_columns("tick_ts"),
        key=["tick_ts", "stream", "method"],
    )


def keep_current_viewers(
    loads: DataFrame,
    ticks: DataFrame,
    store: Store,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataStreamWriter:
    """At each tick, overwrite the HLS snapshot with viewer counts from the loads received by then."""
    snapshots = tick_snapshots(store)

    def process_ticks(loads_df: DataFrame, pending_ticks: DataFrame) -> None:
        counts = checkpointed(
            tick_viewers(loads_df, pending_ticks, settings.window, arrived_only=True)
        )
        readings = hls_readings(counts, pending_ticks)
        run_concurrently(
            store.spark,
            partial(snapshots.insert_new, counts),
            partial(replace_snapshot, store, readings),
            partial(store.runs.upsert, readings.runs),
        )

    def retention_filter(tick: datetime) -> Column:
        return col("ts") > tick - settings.window

    # A load that arrives more than one window late is too old for any tick that could include it.
    accepted_loads = filter_accepted_loads(loads, settings.window)
    buffer_table = store.waiting_loads
    return _build_tick_writer(
        accepted_loads,
        ticks,
        store,
        "current_viewers",
        buffer_table,
        ["hls"],
        process_ticks,
        retention_filter,
    )


def keep_live_counts(
    polls: DataFrame,
    ticks: DataFrame,
    store: Store,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataStreamWriter:
    """At each tick, write the counts and runs of the polled sources. Other responses are ignored."""

    def process_ticks(polls_df: DataFrame, pending_ticks: DataFrame) -> None:
        responses = polls_df.join(pending_ticks, "tick_ts", "left_semi")
        measurements = measure_ticks(store, responses, pending_ticks, settings)
        _, failure = save_each_source(store, measurements, pending_ticks, settings)
        if failure:
            raise failure

    def retention_filter(tick: datetime) -> Column:
        return col("tick_ts") > tick

    buffer_table = store.waiting_polls
    sources = settings.polled_sources
    return _build_tick_writer(
        polls,
        ticks,
        store,
        "live_counts",
        buffer_table,
        sources,
        process_ticks,
        retention_filter,
    )


def _build_tick_writer(
    events: DataFrame,
    ticks: DataFrame,
    store: Store,
    job_name: str,
    buffer_table: Table,
    sources: Sequence[str],
    process_ticks: Callable[[DataFrame, DataFrame], None],
    retention_filter: Callable[[datetime], Column],
) -> DataStreamWriter:
    """Build a writer that calls ``process_ticks`` with the events so far and a batch's new ticks.

    ``process_ticks`` must record the runs for those ticks. Events stay in ``buffer_table`` for as
    long as a later tick may need them. The watermark is advanced before events are evicted, so a
    replayed batch either counts the same events or skips counting. A replay may duplicate a
    buffered event, which does not affect the counts. A tick that arrives after a newer one can no
    longer be counted and is recorded as skipped for each of ``sources``.
    """
    watermark_key = f"{job_name}_done"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_df = (
            batch_df.filter(isnull("tick"))
            .drop("tick")
            .unionByName(buffer_table.read())
        )
        batch_ticks = batch_df.filter(isnotnull("tick")).select("tick.*")
        pending_ticks = checkpointed(
            batch_ticks.groupBy("tick_ts").agg(F.max("forced").alias("forced"))
        )
        if watermark := store.mark(watermark_key):
            late_ticks = pending_ticks.filter(col("tick_ts") <= watermark)
            store.runs.insert_new(
                constant_runs(late_ticks, sources, ok=None, error=SKIPPED)
            )
            pending_ticks = pending_ticks.filter(col("tick_ts") > watermark)
        if latest_tick := collect_timestamp(pending_ticks, F.max("tick_ts")):
            process_ticks(events_df, pending_ticks)
            store.set_mark(watermark_key, watermark := latest_tick)
        if watermark:
            events_df = events_df.filter(retention_filter(watermark))
        if events_df.isEmpty():
            buffer_table.clear(SINGLE_PARTITION_VALUE)
        else:
            with buffer_table.unshuffled() as table:
                table.overwrite(events_df)

    # Put the ticks first in the union so that their directory is listed first and no tick is read
    # before its events.
    tick_rows = ticks.select(struct("tick_ts", "forced").alias("tick"))
    return foreach_batch_writer(
        tick_rows.unionByName(events, allowMissingColumns=True),
        store,
        job_name,
        process_batch,
    )
