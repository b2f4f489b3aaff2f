"""Queries that run the batch jobs on a working copy of the landed tables."""

from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from airtally.jobs import backfill, imports, maintenance, polled, saving
from airtally.jobs.hls import collect_hls
from airtally.jobs.minute import run_minute
from airtally.operators.history import merge_keeping_max, side_by_side
from airtally.operators.hls import expired, minute_viewers
from airtally.operators.readings import Readings
from airtally.operators.snapshot import snapshot_changes
from airtally.plans.staging import checkpointed, collect_timestamp, create_local_df
from airtally.queries.studio import (
    DRY_RUN_AT,
    RUN_AT,
    SCRUB_AT,
    STUDIO_SETTINGS,
    create_empty_store,
    only,
    union_history_and_snapshot,
    create_working_copy,
)
from airtally.schemas import HISTORY_KEY, REQUIRED_SERIES_SCHEMA
from airtally.sources.landed import LandedTables
from airtally.sources.store import LandedStore, Store


def minute_run(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_AT
) -> DataFrame:
    """Run the per-minute job once over all four sources and return the published metrics."""
    landed = LandedTables(spark, data_dir)
    store = create_working_copy(landed, "loads", "history", "snapshot")
    return run_minute(
        store, landed.polls, landed.required, as_of, STUDIO_SETTINGS
    ).metrics


def minute_run_dry(
    spark: SparkSession, data_dir: str, as_of: datetime = DRY_RUN_AT
) -> DataFrame:
    """Return the per-minute job's planned snapshot changes, without writing or publishing."""
    landed = LandedTables(spark, data_dir)
    empty_required = create_local_df(spark, [], REQUIRED_SERIES_SCHEMA)
    result = run_minute(
        LandedStore(landed),
        landed.polls,
        empty_required,
        as_of,
        STUDIO_SETTINGS,
        dry_run=True,
    )
    return snapshot_changes(landed.snapshot, result.readings)


def resume_after_stop(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_AT
) -> DataFrame:
    """Check recovery by interrupting the per-minute job after its purge and rerunning it twice.

    Returns the history and snapshot, which must match those of a single uninterrupted run.
    """

    def interrupt_after_purge(step: str) -> None:
        if step == "purged":
            raise InterruptedError(step)

    def run_job(**kwargs) -> None:
        reopened_store = Store(spark, store.root)
        run_minute(
            reopened_store,
            landed.polls,
            landed.required,
            as_of,
            STUDIO_SETTINGS,
            **kwargs,
        )

    landed = LandedTables(spark, data_dir)
    store = create_working_copy(landed, "loads", "history", "snapshot")
    with suppress(InterruptedError):
        run_job(after_step=interrupt_after_purge)
    run_job()
    run_job()
    return union_history_and_snapshot(store.history.read(), store.snapshot.read())


def catch_up_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the per-minute processing for all ticks in one batch and return the published metrics."""
    landed = LandedTables(spark, data_dir)
    store = create_working_copy(landed, "loads", "history", "snapshot")
    return backfill.catch_up(
        store, landed.polls, landed.ticks, landed.required, STUDIO_SETTINGS
    )


def hls_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the HLS job at the latest tick and return the HLS rows of history and snapshot."""
    landed = LandedTables(spark, data_dir)
    store = create_working_copy(landed, "loads", "history", "snapshot")
    if as_of := collect_timestamp(landed.ticks, F.max("tick_ts")):
        collect_hls(store, as_of, STUDIO_SETTINGS)
    return union_history_and_snapshot(
        store.history.read_partition("hls"), store.snapshot.read_partition("hls")
    )


def rtmp_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return RTMP viewers per stream for all successful ticks."""
    return _collect_landed(LandedTables(spark, data_dir), "rtmp")


def icecast_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return Icecast listeners per stream for all successful ticks."""
    return _collect_landed(LandedTables(spark, data_dir), "icecast")


def youtube_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return viewers per video and tick, using a search or the cached video list."""
    landed = LandedTables(spark, data_dir)
    store = create_working_copy(landed, "history", "snapshot")
    readings = polled.collect_youtube(
        store, landed.polls, landed.ticks, only("rtmp", "youtube")
    )
    return _to_tick_counts(readings).drop("source")


def strict_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect RTMP and Icecast counts until the first failure and flag those also published."""
    landed = LandedTables(spark, data_dir)
    store = create_working_copy(landed, "history", "snapshot")
    result = polled.collect_fail_fast(
        store, landed.polls, landed.required, only("rtmp", "icecast")
    )
    is_published = (
        col("tick_ts") < result.failure.tick_ts if result.failure else lit(True)
    )
    return _to_tick_counts(result.readings).withColumn("published", is_published)


def publish_metric_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the metric lines for each tick, zero-filling missing required series."""
    landed = LandedTables(spark, data_dir)
    return backfill.backfill_metrics(
        create_empty_store(spark),
        landed.loads,
        landed.polls,
        landed.ticks,
        landed.required,
        STUDIO_SETTINGS,
    )


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history from the full playlist load log and all responses, and return it."""
    landed = LandedTables(spark, data_dir)
    store = create_working_copy(landed, "history")
    backfill.backfill_history(store, landed.loads, landed.polls, STUDIO_SETTINGS)
    return store.history.read()


def replace_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each polled source with its latest successful tick and return the full snapshot."""
    landed = LandedTables(spark, data_dir)
    store = create_working_copy(landed, "snapshot")
    saving.replace_snapshot(
        store, polled.compute_landed_readings(landed.polls, STUDIO_SETTINGS)
    )
    return store.snapshot.read()


def purge_loads(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_AT
) -> DataFrame:
    """Delete the loads that are more than 12 hours old at ``as_of``, and return the rest."""
    store = create_working_copy(LandedTables(spark, data_dir), "loads")
    maintenance.purge_loads(store, as_of - STUDIO_SETTINGS.retention)
    return store.loads.read()


def scrub_response_addresses(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SCRUB_AT,
    retention: timedelta = STUDIO_SETTINGS.retention,
) -> DataFrame:
    """Archive the responses, redact IP addresses in expired RTMP pages, and return the archive."""
    store = create_working_copy(LandedTables(spark, data_dir), "polls")
    maintenance.scrub_responses(store, as_of, retention)
    return store.polls.read()


def merge_history_keep_max(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_AT
) -> DataFrame:
    """Upsert counts recomputed from the retained loads into the history, keeping the maximum."""
    landed = LandedTables(spark, data_dir)
    join_keys = ["ts", "stream", "method"]
    store = create_working_copy(landed, "history")
    retained_loads = landed.loads.filter(
        ~expired("ts", as_of - STUDIO_SETTINGS.retention)
    )
    recomputed_counts = checkpointed(minute_viewers(retained_loads))
    store.history.upsert(recomputed_counts, merge_keeping_max)
    return (
        side_by_side(
            landed.history.filter(col("source") == "hls"), recomputed_counts, join_keys
        )
        .withColumnRenamed("new_viewers", "recounted_viewers")
        .join(store.history.read_partition("hls").drop("source"), join_keys)
    )


def store_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write time-sorted history partitioned by source and day; read it back with row numbers."""
    return maintenance.export_history(
        create_empty_store(spark), LandedTables(spark, data_dir).history
    )


def ingest_load_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV dumps into a new playlist load log and return the outcome of each line."""
    return imports.ingest_dumps(
        create_empty_store(spark), LandedTables(spark, data_dir).dump_lines
    )


def import_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid incoming counts and return the history with each row's outcome."""
    landed = LandedTables(spark, data_dir)
    store = create_working_copy(landed, "history")
    imports.import_counts(store, landed.incoming_counts)
    stored_viewers = col("stored_viewers")
    new_viewers = col("new_viewers")
    outcome = when(stored_viewers.isNull(), "inserted").when(
        stored_viewers != new_viewers, "updated"
    )
    return side_by_side(landed.history, store.history.read()).select(
        *HISTORY_KEY,
        new_viewers.alias("viewers"),
        outcome.otherwise("unchanged").alias("outcome"),
    )


def _collect_landed(landed: LandedTables, source: str) -> DataFrame:
    store = create_working_copy(landed, "history", "snapshot")
    return _to_tick_counts(
        polled.collect_landed(store, landed.polls, only(source))
    ).drop("source")


def _to_tick_counts(readings: Readings) -> DataFrame:
    return readings.counts.withColumnRenamed("ts", "tick_ts").drop("method")
