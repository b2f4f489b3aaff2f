"""Store bootstrapping and maintenance: retention, compaction and export."""

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, regexp_replace, when

from airtally.analytics.sketches import hourly_sketches, merge_sketches
from airtally.functions.aggregates import time_span
from airtally.operators.hls import expired
from airtally.plans.staging import checkpointed, run_concurrently
from airtally.schemas import HISTORY_SCHEMA
from airtally.settings import DEFAULT_SETTINGS
from airtally.sources.store import Store, hour_partition_filter
from airtally.sources.table import ROWS_PER_FILE, SINGLE_PARTITION_VALUE

# Purge watermark: the log is complete from this timestamp on; earlier minutes may be partial.
PURGED_BEFORE = "purged_before"

_ADDRESS_PATTERN = r"(?s)<address>.*?(</address>|\z)"


def adopt(store: Store, **tables: DataFrame) -> Store:
    """Bootstrap ``loads``, ``polls``, ``history`` or ``snapshot``; fail if any given table exists.

    The log is by far the largest table and is soon purged, so it is copied without shuffle or sort.
    """

    def copy_table(name: str, df: DataFrame) -> None:
        if name == "loads":
            with store.loads.unshuffled() as loads_table:
                loads_table.append(df)
        else:
            getattr(store, name).append(df)

    if existing := [name for name in tables if getattr(store, name).exists()]:
        raise FileExistsError(f"{store.root} already holds {', '.join(existing)}")
    run_concurrently(
        store.spark, *(partial(copy_table, *item) for item in tables.items())
    )
    return store


def purge_loads(store: Store, cutoff: datetime) -> None:
    """Delete loads older than ``cutoff`` from every table that stores them.

    The watermark is advanced first, so later recounts never treat a purged minute as complete.
    """
    watermark = store.mark(PURGED_BEFORE)
    if watermark is None or watermark < cutoff:
        store.set_mark(PURGED_BEFORE, cutoff)
    partition_filter = hour_partition_filter(None, cutoff)
    store.loads.delete(expired("ts", cutoff), partition_filter)
    store.rejected_loads.delete(expired("landed_at", cutoff), partition_filter)
    store.session_loads.delete(expired("ts", cutoff), partition_filter)
    store.waiting_loads.delete(expired("ts", cutoff), lit(True))


def scrub_responses(
    store: Store,
    as_of: datetime,
    retention: timedelta = DEFAULT_SETTINGS.retention,
    since: datetime | None = None,
) -> None:
    """Redact client addresses from stored RTMP responses older than ``retention``.

    Bodies are edited as text, so malformed ones are redacted too and other content is preserved.
    Only hour partitions with addresses to redact are rewritten; those before ``since`` are not read.
    """
    is_expired = (col("kind") == "rtmp") & (col("tick_ts") < as_of - retention)
    redacted = regexp_replace("body", _ADDRESS_PATTERN, "<address>$1")
    body = when(is_expired, redacted).otherwise(col("body"))
    partition_filter = (col("family") == "rtmp") & hour_partition_filter(
        since, as_of - retention
    )
    store.polls.update("body", body, partition_filter)
    store.waiting_polls.update("body", body, lit(True))


def update_reach_sketches(store: Store, loads: DataFrame) -> None:
    """Merge ``loads`` into the hourly sketches. Run this more often than the log is purged."""
    store.reach.upsert(checkpointed(hourly_sketches(loads)), merge_sketches)


def compact_history(
    store: Store, day: date | None = None, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Compact the small files that appends left in the history, for one ``day`` or all days.

    Already compacted partitions are skipped. Partition overwrites are not atomic, so rows are first
    copied to a staging table, from which the next call restores any lost by an interrupted run.
    """
    history = store.history
    staging = store.table("history_being_compacted", HISTORY_SCHEMA)
    if staging.exists(SINGLE_PARTITION_VALUE):
        history.insert_new(staging.read())
    if partitions := history.fragmented(
        col("utc_day") == day if day else None, rows_per_file
    ):
        staging.overwrite(history.read(within=partitions))
        history.overwrite_compactly(staging.read(), rows_per_file)
    staging.clear(SINGLE_PARTITION_VALUE)


def export_history(store: Store, history: DataFrame) -> DataFrame:
    """Write ``history`` to a new store in time order and read it back with a row number.

    ``seq`` is the row number per source and day. It adds a row's index in its file to the row count
    of the partition's earlier files, which avoids sorting or numbering a whole day in a single task.
    """
    if store.history.exists():
        raise FileExistsError(f"{store.root} already holds history")
    store.history.append(history, in_order=True)

    rows = store.history.scan().select(
        "*", "_metadata.file_path", "_metadata.row_index"
    )
    preceding_files_window = (
        Window.partitionBy("source_key", "utc_day")
        .orderBy("first_ts", "last_ts", "file_path")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = coalesce(F.sum("rows").over(preceding_files_window), lit(0))
    file_offsets = (
        rows.groupBy("source_key", "utc_day", "file_path")
        .agg(*time_span(), count("*").alias("rows"))
        .select("file_path", offset.alias("offset"))
    )
    seq = col("offset") + col("row_index") + 1
    return rows.join(file_offsets, "file_path").select(
        *HISTORY_SCHEMA.names, "utc_day", seq.alias("seq")
    )
