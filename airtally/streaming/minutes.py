"""Exact per-minute HLS counts, updated incrementally for as long as late loads are accepted.

Each batch writes only its own deltas, to the next partition in a ring buffer. Before the buffer
wraps around, the deltas are merged into the settled counts. Each settled count records the last
batch ID that it includes, so no delta is applied twice.
"""

from collections.abc import Iterator
from datetime import timedelta
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when
from pyspark.sql.streaming import DataStreamWriter

from airtally.functions.clock import MINUTE, SECOND, floor_time
from airtally.plans.staging import checkpointed
from airtally.schemas import (
    HISTORY_SCHEMA,
    HISTORY_KEY,
    HLS_IDENTITY_COLUMNS,
    LOAD_KEY,
    LONG,
    schema,
)
from airtally.settings import DEFAULT_SETTINGS, Settings
from airtally.sources.store import Store, hour_partition_columns
from airtally.sources.table import Table
from airtally.streaming.arrivals import (
    GRACE_PERIOD,
    filter_accepted_loads,
    foreach_batch_writer,
)

RING_BATCHES = 40

_COUNTS = schema(HISTORY_SCHEMA, batch_id=LONG)
_ARROW_BATCHES_COMBINED = 50


def read_running_counts(store: Store) -> DataFrame:
    """Return the running counts as history rows. Counts are provisional while a minute is open."""
    return _apply_pending_deltas(
        settled_counts(store).read(), _count_deltas_table(store).read()
    ).drop("batch_id")


def settled_counts(store: Store) -> Table:
    """Return the table of counts as of the last delta merge."""
    return store.table(
        "settled_counts", _COUNTS, folders=hour_partition_columns("ts"), order=["ts"]
    )


def count_minutes(
    loads: DataFrame, store: Store, settings: Settings = DEFAULT_SETTINGS
) -> DataStreamWriter:
    """Add each batch's new viewers to the counts returned by ``read_running_counts``."""
    return _build_count_writer(loads, store, settings, into_history=False)


def correct_history(
    loads: DataFrame, store: Store, settings: Settings = DEFAULT_SETTINGS
) -> DataStreamWriter:
    """Like ``count_minutes``, but also upsert every changed count into the history table."""
    return _build_count_writer(loads, store, settings, into_history=True)


def _build_count_writer(
    loads: DataFrame, store: Store, settings: Settings, *, into_history: bool
) -> DataStreamWriter:
    settled_table = settled_counts(store)
    deltas_table = _count_deltas_table(store)

    def process_batch(new_viewers_df: DataFrame, batch_id: int) -> None:
        deltas_table.overwrite(
            new_viewers_df.groupBy("ts", "stream", "method")
            .agg(count("*").alias("viewers"))
            .withColumns({"source": lit("hls"), "batch_id": lit(batch_id)})
        )
        slot = batch_id % RING_BATCHES
        if into_history:
            batch_deltas_df = deltas_table.read(
                col("batch_id") == batch_id, within=[(slot,)]
            )
            if partitions := settled_table.touched_by(batch_deltas_df):
                input_dfs = (settled_table.read(within=partitions), deltas_table.read())
                changed_dfs = (
                    df.join(batch_deltas_df, list(HISTORY_KEY), "left_semi")
                    for df in input_dfs
                )
                store.history.upsert(
                    checkpointed(_apply_pending_deltas(*changed_dfs).drop("batch_id"))
                )
        if slot == RING_BATCHES - 1:
            pending_df = deltas_table.read(col("batch_id") > batch_id - RING_BATCHES)
            settled_table.overwrite(
                _apply_pending_deltas(
                    settled_table.read(within=settled_table.touched_by(pending_df)),
                    pending_df,
                )
            )

    return foreach_batch_writer(
        _deduplicate_minute_viewers(loads, settings.retention),
        store,
        "minute_gains",
        process_batch,
    )


def _count_deltas_table(store: Store) -> Table:
    return store.table(
        "count_gains", _COUNTS, folders={"slot": col("batch_id") % RING_BATCHES}
    )


def _apply_pending_deltas(settled: DataFrame, deltas_df: DataFrame) -> DataFrame:
    """Return the settled counts plus the deltas from batches that they do not include yet."""
    flagged_df = settled.withColumn("is_settled", lit(True))
    last_settled_batch_id = F.max(
        when(col("is_settled"), col("batch_id")).otherwise(-1)
    )
    return (
        flagged_df.unionByName(deltas_df, allowMissingColumns=True)
        .withColumn(
            "included", last_settled_batch_id.over(Window.partitionBy(*HISTORY_KEY))
        )
        .filter(col("is_settled") | (col("batch_id") > col("included")))
        .groupBy(*HISTORY_KEY)
        .agg(F.sum("viewers").alias("viewers"), F.max("batch_id").alias("batch_id"))
    )


def _deduplicate_minute_viewers(loads: DataFrame, retention: timedelta) -> DataFrame:
    """Emit one row per viewer, minute, stream and method, in the batch where it first appears.

    State is keyed per viewer rather than held as a set per minute, so a hot stream is spread across
    all state partitions. A viewer is new if its key is not in the state, regardless of any clock.
    """

    def identity_column_or_null(name: str) -> Column:
        methods = [
            method
            for method, identity_cols in HLS_IDENTITY_COLUMNS.items()
            if name in identity_cols
        ]
        return when(col("method").isin(methods), col(name)).alias(name)

    minute_loads_df = filter_accepted_loads(loads, retention).withColumn(
        "ts", floor_time("ts", MINUTE)
    )
    return (
        _watermarked_visits(minute_loads_df, retention + GRACE_PERIOD)
        .withColumn("method", explode(lit(list(HLS_IDENTITY_COLUMNS))))
        .select(
            "ts",
            "stream",
            "method",
            identity_column_or_null("ip"),
            identity_column_or_null("uid"),
        )
        .dropDuplicates()
        .select("ts", "stream", "method")
    )


def _watermarked_visits(loads: DataFrame, delay: timedelta) -> DataFrame:
    """Watermark per-minute visits so that their state, including IP addresses, expires after ``delay``.

    Loads timestamped after their arrival are counted but do not advance the watermark. Otherwise,
    a single skewed clock would make every other load look late.
    """
    is_future_dated = col("ts") > col("landed_at")
    valid_ts_df = _deduplicate_before_shuffle(
        loads.filter(~is_future_dated).select(*LOAD_KEY)
    )
    watermarked_df = valid_ts_df.withWatermark("ts", f"{delay // SECOND} seconds")
    return watermarked_df.unionByName(loads.filter(is_future_dated).select(*LOAD_KEY))


def _deduplicate_before_shuffle(visits_df: DataFrame) -> DataFrame:
    """Drop most duplicates map-side, which streaming ``dropDuplicates`` does not do."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _ARROW_BATCHES_COMBINED):
            table = pa.Table.from_batches(chunk)
            distinct = table.group_by(table.column_names, use_threads=False).aggregate(
                []
            )
            yield from distinct.to_batches()

    return visits_df.mapInArrow(deduplicate_batches, visits_df.schema)
