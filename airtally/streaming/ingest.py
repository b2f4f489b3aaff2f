"""Streaming ingestion of loads into the playlist log."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit
from pyspark.sql.streaming import DataStreamWriter

from airtally.plans.staging import run_concurrently
from airtally.settings import DEFAULT_SETTINGS, Settings
from airtally.sources.store import Store
from airtally.streaming.arrivals import (
    filter_accepted_loads,
    foreach_batch_writer,
    load_rejection_reason,
)


def ingest_loads(
    loads: DataFrame, store: Store, settings: Settings = DEFAULT_SETTINGS
) -> DataStreamWriter:
    """Deduplicate and store loads, quarantining those with null keys or past the retention period.

    Loads are deduplicated against the log itself. This avoids keeping a second copy of the IP
    addresses, and also detects loads written by a dump import or an interrupted attempt.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejection_cols = {
            "reason": load_rejection_reason(settings.retention),
            "batch_id": lit(batch_id),
        }
        rejected_df = batch_df.withColumns(rejection_cols).filter(isnotnull("reason"))
        run_concurrently(
            store.spark,
            partial(
                store.loads.insert_once,
                filter_accepted_loads(batch_df, settings.retention),
            ),
            partial(store.rejected_loads.overwrite, rejected_df),
        )

    return foreach_batch_writer(loads, store, "ingest", process_batch)
