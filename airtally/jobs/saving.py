"""Idempotent steps for storing readings and publishing their metrics."""

from collections.abc import Callable, Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_micros

from airtally.functions.clock import from_micros
from airtally.jobs.enabled import isolated
from airtally.operators.metrics import (
    fill_required_metrics,
    metric_lines,
    stream_metrics,
    youtube_total,
)
from airtally.operators.readings import Readings, SourceFailure
from airtally.plans.staging import checkpointed, run_concurrently
from airtally.schemas import SOURCES
from airtally.settings import Settings
from airtally.sources.store import Store


def save_readings(store: Store, readings: Readings) -> None:
    """Append polled counts to the history, replace the snapshot and record the runs."""
    run_concurrently(
        store.spark,
        partial(append_history, store, readings.counts),
        partial(replace_snapshot, store, readings),
        partial(store.runs.upsert, readings.runs),
    )


def save_each_source(
    store: Store,
    readings_by_source: Mapping[str, Readings],
    ticks: DataFrame,
    settings: Settings,
    save_fn: Callable[[str, Readings], None] | None = None,
) -> tuple[Readings, SourceFailure | None]:
    """Store each source's readings separately, record the runs and return the stored readings.

    If a source's history write fails, its snapshot is left unchanged and it is marked as failed at
    all ``ticks``. In strict mode nothing after the first failure is stored, and that failure is also
    returned. If given, ``save_fn`` writes each source to a custom sink instead of ``store``.
    """

    def save_source(source: str, readings: Readings) -> Readings:
        def write() -> Readings:
            if save_fn:
                save_fn(source, readings)
            else:
                append_history(store, readings.counts)
                replace_snapshot(store, readings)
            return readings

        return isolated(source, ticks, write)

    failure = None
    if settings.strict:
        results = []
        failure = Readings.combined(readings_by_source.values()).first_failure()
        for source in sorted(readings_by_source, key=SOURCES.index):
            to_save = (
                readings_by_source[source].until(failure)
                if failure
                else readings_by_source[source]
            )
            results.append(save_source(source, to_save))
            failure = results[-1].first_failure() or failure
    else:
        results = run_concurrently(
            store.spark,
            *(partial(save_source, *item) for item in readings_by_source.items())
        )
    readings = Readings.combined(results)
    store.runs.upsert(readings.runs)
    return readings, failure


def append_history(store: Store, counts: DataFrame) -> None:
    """Insert polled counts whose key is not stored yet. HLS history is stored by minute instead."""
    store.history.insert_new(counts.filter(col("source") != "hls"))


def replace_snapshot(store: Store, readings: Readings) -> None:
    """Overwrite each successful source's snapshot with the rows of its latest successful tick."""
    successful_ticks = readings.runs.filter("ok").select(
        "source", unix_micros("tick_ts").alias("tick")
    )
    count_times = readings.counts.select("source", unix_micros("ts").alias("counted"))
    latest_by_source = (
        successful_ticks.unionByName(count_times, allowMissingColumns=True)
        .groupBy("source")
        .max()
    )
    predicates = []
    for source, tick_micros, count_micros in latest_by_source.collect():
        if tick_micros == count_micros:
            predicates.append(
                (col("source") == source) & (col("ts") == from_micros(tick_micros))
            )
        else:
            store.snapshot.clear(source)
    if predicates:
        store.snapshot.overwrite(readings.counts.filter(reduce(or_, predicates)))


def tick_metrics(
    readings: Readings, required: DataFrame, ticks: DataFrame, settings: Settings
) -> DataFrame:
    """Return the metrics for ``ticks``, filling missing required series with 0."""
    metrics = stream_metrics(readings.counts, settings.hls_method).unionByName(
        youtube_total(readings.counts, readings.runs)
    )
    return fill_required_metrics(
        metrics.join(ticks, "tick_ts", "left_semi"), required, ticks
    )


def publish(
    store: Store, metrics: DataFrame, host: str | None, *, dry_run: bool = False
) -> DataFrame:
    """Write metric lines and return the metrics with them. Without a host, no lines are built."""
    if host is None:
        return metrics
    if dry_run:
        return metric_lines(metrics, host)
    lines = metric_lines(checkpointed(metrics), host)
    store.publish(lines)
    return lines
