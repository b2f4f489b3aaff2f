"""Studio settings and scratch store helpers shared by the predefined queries."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airtally.jobs.maintenance import adopt
from airtally.plans.staging import new_scratch_path
from airtally.schemas import HISTORY_SCHEMA
from airtally.settings import Settings
from airtally.sources.landed import LandedTables
from airtally.sources.store import Store

STUDIO_SETTINGS = Settings(host="studio", watched_stream="tv-1080")

# Default timestamps for the queries that run a single tick.
RUN_AT = datetime(2025, 3, 14, 22, 57, 2, tzinfo=UTC)
DRY_RUN_AT = datetime(2025, 3, 14, 23, 4, 1, tzinfo=UTC)
SCRUB_AT = datetime(2025, 3, 15, 13, 0, 2, tzinfo=UTC)


def only(*sources: str) -> Settings:
    """Return the studio settings with only ``sources`` enabled."""
    return replace(STUDIO_SETTINGS, sources=sources)


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared scratch directory."""
    return Store(spark, new_scratch_path(spark, "store"))


def create_working_copy(landed: LandedTables, *table_names: str) -> Store:
    """Create a store populated with copies of the named landed tables."""
    return adopt(
        create_empty_store(landed.spark),
        **{name: getattr(landed, name) for name in table_names}
    )


def union_history_and_snapshot(
    history_df: DataFrame, snapshot_df: DataFrame
) -> DataFrame:
    """Union history and snapshot rows, recording each row's source table in ``stored_in``."""
    return history_df.select(
        lit("history").alias("stored_in"), *HISTORY_SCHEMA.names
    ).unionByName(snapshot_df.withColumn("stored_in", lit("snapshot")))
