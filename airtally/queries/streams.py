"""Streaming queries that replay the landed tables in batches, restarting the job between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airtally.queries.studio import (
    STUDIO_SETTINGS,
    create_empty_store,
    union_history_and_snapshot,
    create_working_copy,
)
from airtally.schemas import HISTORY_KEY
from airtally.sources.landed import LandedTables
from airtally.streaming.ingest import ingest_loads
from airtally.streaming.minutes import (
    correct_history,
    count_minutes,
    read_running_counts,
)
from airtally.streaming.replay import ReplaySource, replay
from airtally.streaming.sessions import sessions_table, track_sessions
from airtally.streaming.starts import announce_starts, broadcast_starts_table
from airtally.streaming.ticked import (
    keep_current_viewers,
    keep_live_counts,
    tick_snapshots,
)

BATCHES = 3


def stream_ingest_loads(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Ingest playlist loads, dropping nulls and duplicates, and return the resulting log."""
    landed = LandedTables(spark, data_dir)
    store = create_empty_store(spark)
    replay(
        partial(ingest_loads, store=store),
        ReplaySource(landed.loads, "landed_at"),
        batches=batches,
    )
    return store.loads.read()


def stream_minute_viewers(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Count viewers per minute as loads arrive, and return the final counts."""
    landed = LandedTables(spark, data_dir)
    store = create_empty_store(spark)
    replay(
        partial(count_minutes, store=store),
        ReplaySource(landed.loads, "landed_at"),
        batches=batches,
    )
    return read_running_counts(store)


def stream_late_corrections(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Apply late-arriving loads to the history and return the corrected and initial HLS counts."""
    landed = LandedTables(spark, data_dir)
    store = create_working_copy(landed, "history")
    replay(
        partial(correct_history, store=store),
        ReplaySource(landed.loads, "landed_at"),
        batches=batches,
    )
    initial_df = landed.history.filter("source = 'hls'").withColumnRenamed(
        "viewers", "initial_viewers"
    )
    corrected_df = store.history.read_partition("hls")
    return corrected_df.join(initial_df, list(HISTORY_KEY), "left").drop("source")


def stream_current_viewers(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Refresh the HLS snapshot on each tick, and return the snapshots of all ticks."""
    landed = LandedTables(spark, data_dir)
    store = create_empty_store(spark)
    replay_sources = ReplaySource(landed.loads, "landed_at"), ReplaySource(
        landed.ticks, "tick_ts"
    )
    replay(partial(keep_current_viewers, store=store), *replay_sources, batches=batches)
    return tick_snapshots(store).read()


def stream_live_counts(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Store polled counts as responses arrive; return the new history rows and the snapshot."""
    landed = LandedTables(spark, data_dir)
    store = create_working_copy(landed, "history", "snapshot")
    replay_sources = ReplaySource(landed.polls, "tick_ts"), ReplaySource(
        landed.ticks, "tick_ts"
    )
    replay(
        partial(keep_live_counts, store=store, settings=STUDIO_SETTINGS),
        *replay_sources,
        batches=batches
    )
    new_history_df = store.history.read().join(
        landed.history, list(HISTORY_KEY), "left_anti"
    )
    return union_history_and_snapshot(new_history_df, store.snapshot.read())


def stream_viewer_sessions(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Sessionize loads as they arrive, and return all viewing sessions, including open ones."""
    landed = LandedTables(spark, data_dir)
    store = create_empty_store(spark)
    replay(
        partial(track_sessions, store=store),
        ReplaySource(landed.loads, "landed_at"),
        batches=batches,
    )
    return sessions_table(store).read()


def stream_broadcast_starts(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Detect RTMP broadcast starts as counts arrive, and return the start events."""
    landed = LandedTables(spark, data_dir)
    store = create_empty_store(spark)
    replay(
        partial(announce_starts, store=store),
        ReplaySource(landed.history, "ts"),
        batches=batches,
    )
    return broadcast_starts_table(store).read()
