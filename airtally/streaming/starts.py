"""Detect the start of RTMP broadcasts from streaming counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull
from pyspark.sql.streaming import DataStreamWriter

from airtally.functions.aggregates import time_span
from airtally.functions.clock import MICROSECOND, period_number
from airtally.plans.intervals import sessionize_spans
from airtally.plans.staging import checkpointed
from airtally.schemas import TEXT, TIME, schema
from airtally.settings import DEFAULT_SETTINGS, Settings
from airtally.sources.store import Store, day_partition_columns
from airtally.sources.table import Table
from airtally.streaming.arrivals import foreach_batch_writer


def broadcast_starts_table(store: Store) -> Table:
    """Return the table of broadcast starts, each with the time its stream was previously seen."""
    return store.table(
        "broadcast_starts",
        schema(stream=TEXT, started_at=TIME, last_seen=TIME),
        folders=day_partition_columns("started_at"),
        key=["stream", "started_at"],
    )


def announce_starts(
    counts: DataFrame, store: Store, settings: Settings = DEFAULT_SETTINGS
) -> DataStreamWriter:
    """Record a start when a stream first appears, or reappears after a full lookback of inactivity.

    Counts must arrive in timestamp order. The state between batches is one row per stream, spanning
    its first to its latest count. A retried batch falls within that span, so it adds no new starts.
    """
    starts_table = broadcast_starts_table(store)
    state_table = store.table(
        "streams_seen", schema(stream=TEXT, first_ts=TIME, last_ts=TIME)
    )
    lookback = settings.onset_lookback

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        grouped = batch_df.groupBy(
            "stream", period_number("ts", lookback).alias("period")
        )
        spans_df = grouped.agg(*time_span()).unionByName(
            state_table.read(), allowMissingColumns=True
        )
        spans_df = checkpointed(
            sessionize_spans(spans_df, ["stream"], lookback - MICROSECOND)
        )
        is_start = isnull("previous_ts") | (col("previous_ts") < col("started_at"))
        is_current_batch = isnotnull("period")
        new_starts_df = spans_df.filter(is_start & is_current_batch).withColumnRenamed(
            "previous_ts", "last_seen"
        )
        starts_table.insert_new(new_starts_df)
        state_table.overwrite(
            spans_df.groupBy("stream").agg(*time_span("first_ts", "last_ts"))
        )

    rtmp_df = counts.filter(col("source") == "rtmp").select("stream", "ts")
    return foreach_batch_writer(rtmp_df, store, "starts", process_batch)
