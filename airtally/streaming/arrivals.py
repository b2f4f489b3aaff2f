"""Shared streaming helpers for file sources, load validation and micro-batch handling."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from airtally.functions.clock import elapsed_micros, to_micros
from airtally.operators.quality import has_null
from airtally.plans.staging import create_local_df
from airtally.schemas import LOAD_KEY
from airtally.sources.store import Store

# Jobs retain state this long beyond the allowed lateness, to handle files that arrive out of order.
GRACE_PERIOD = timedelta(minutes=5)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the Parquet files under ``path`` recursively as a streaming DataFrame."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def load_rejection_reason(max_delay: timedelta) -> Column:
    """Return a column with the reason for rejecting a load, or null if the load is accepted."""
    is_too_late = elapsed_micros("ts", "landed_at") > to_micros(max_delay)
    return when(has_null(*LOAD_KEY), "has_null").when(is_too_late, "too_late")


def filter_accepted_loads(loads_df: DataFrame, max_delay: timedelta) -> DataFrame:
    """Return the loads that have no null key columns and are at most ``max_delay`` late."""
    return loads_df.filter(load_rejection_reason(max_delay).isNull())


def foreach_batch_writer(
    stream_df: DataFrame,
    store: Store,
    job_name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` per micro-batch; set a trigger and ``start`` it.

    A restart may replay the last batch with the same ID, so ``process_batch`` must be idempotent.
    """

    def process_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # A stateful query's session disables AQE, and with it skew handling and file sizing.
        # A union uses the session of its left DataFrame, so this moves the batch to the store's.
        process_batch(
            create_local_df(store.spark, [], batch_df.schema).union(batch_df), batch_id
        )

    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", store.stream_checkpoint(job_name))
        .foreachBatch(process_batch_with_aqe)
    )
