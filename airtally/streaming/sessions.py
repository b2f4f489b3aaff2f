"""Incremental sessionization of loads that may arrive out of order."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from airtally.analytics.sessions import (
    SESSION_GAP,
    VIEWER_KEY,
    merge_spans,
    minute_spans,
)
from airtally.functions.aggregates import time_span
from airtally.functions.clock import HOUR, shift_time
from airtally.plans.staging import cached, collect_timestamp
from airtally.schemas import FLAG, LOAD_KEY, LONG, TEXT, TIME, schema
from airtally.settings import DEFAULT_SETTINGS, Settings
from airtally.sources.store import Store, hour_partition_columns, hour_partition_filter
from airtally.sources.table import Table
from airtally.streaming.arrivals import (
    GRACE_PERIOD,
    filter_accepted_loads,
    foreach_batch_writer,
)

SESSIONS_SCHEMA = schema(
    stream=TEXT, uid=LONG, started_at=TIME, ended_at=TIME, loads=LONG
)


def sessions_table(store: Store) -> Table:
    """Return the table of all sessions, including open ones, partitioned by end hour."""
    return store.table(
        "sessions_by_hour",
        SESSIONS_SCHEMA,
        folders=hour_partition_columns("ended_at"),
        key=[*VIEWER_KEY, "started_at"],
        order=["ended_at"],
    )


def track_sessions(
    loads: DataFrame, store: Store, settings: Settings = DEFAULT_SETTINGS
) -> DataStreamWriter:
    """Add each batch's new loads to their viewers' sessions, extending or merging sessions as needed.

    Only the partitions for a changed session's old and new end hour are rewritten. Changes go to a
    write-ahead log before they are applied, so a retried batch reapplies the same changes.
    """
    sessions = sessions_table(store)
    processed_loads = store.session_loads
    change_log = store.table(
        "session_changes", schema(SESSIONS_SCHEMA, is_new=FLAG, batch_id=LONG)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if (min_landed_at := collect_timestamp(batch_df, F.min("landed_at"))) is None:
            return
        is_current_batch = col("batch_id") == batch_id
        incoming_df = batch_df.select(*LOAD_KEY, lit(batch_id).alias("batch_id"))
        processed_loads.insert_once(incoming_df)
        new_loads_df = processed_loads.read(
            is_current_batch, processed_loads.touched_by(incoming_df)
        )
        if min_ts := collect_timestamp(new_loads_df, F.min("ts")):
            if change_log.read(is_current_batch).isEmpty():
                changes_df = _compute_session_changes(sessions, new_loads_df, min_ts)
                change_log.overwrite(changes_df.withColumn("batch_id", lit(batch_id)))
            _apply_session_changes(sessions, change_log.read())
        processed_loads.delete(
            lit(True),
            among=hour_partition_filter(
                None, min_landed_at - settings.retention - GRACE_PERIOD - HOUR
            ),
        )

    return foreach_batch_writer(
        filter_accepted_loads(loads, settings.retention),
        store,
        "sessions",
        process_batch,
    )


def _compute_session_changes(
    sessions: Table, loads: DataFrame, min_ts: datetime
) -> DataFrame:
    """Return the existing sessions that the new loads may affect, and their replacements (``is_new``)."""
    spans_df = minute_spans(loads)
    viewer_bounds_df = loads.groupBy(*VIEWER_KEY).agg(*time_span())
    affected_df = (
        sessions.read(hour_partition_filter(min_ts - SESSION_GAP, None))
        .filter(col("ended_at") >= min_ts - SESSION_GAP)
        .join(viewer_bounds_df, list(VIEWER_KEY))
        .filter(col("ended_at") >= shift_time("first_ts", -SESSION_GAP))
        .filter(col("started_at") <= shift_time("last_ts", SESSION_GAP))
        .select(*SESSIONS_SCHEMA.names)
    )
    span_cols = [*VIEWER_KEY, "first_ts", "last_ts", "loads"]
    merged_df = merge_spans(
        affected_df.toDF(*span_cols).unionByName(spans_df.select(*span_cols))
    )
    return affected_df.withColumn("is_new", lit(False)).unionByName(
        merged_df.withColumn("is_new", lit(True))
    )


def _apply_session_changes(sessions: Table, changes_df: DataFrame) -> None:
    partitions = sessions.touched_by(changes_df)
    unchanged_df = sessions.read(within=partitions).join(
        changes_df, list(sessions.key), "left_anti"
    )
    with cached(
        unchanged_df.unionByName(
            changes_df.filter("is_new").select(*SESSIONS_SCHEMA.names)
        )
    ) as updated_df:
        empty_partitions = partitions.keys() - sessions.touched_by(updated_df).keys()
        sessions.overwrite(updated_df)
    for partition in empty_partitions:
        sessions.clear(*partition)
