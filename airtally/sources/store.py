"""Definitions of the tables that the jobs maintain under a common root directory."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, md5, unix_date, when
from pyspark.sql.types import StructType

from airtally import schemas
from airtally.functions.clock import EPOCH, HOUR, utc_day, utc_hour, utc_label
from airtally.plans.staging import collect_timestamp, create_local_df
from airtally.schemas import BYTES, LONG, TEXT, TIME, schema
from airtally.sources.folders import Folder
from airtally.sources.landed import LandedTables
from airtally.sources.table import Table, TableView


def day_partition_columns(ts_col: str) -> dict[str, Column]:
    """Return the partition column for the UTC day of ``ts_col``."""
    return {"utc_day": utc_day(ts_col)}


def hour_partition_columns(ts_col: str) -> dict[str, Column]:
    """Return the UTC day and hour partition columns. Null timestamps map to the epoch partition."""
    partition_ts = coalesce(ts_col, lit(EPOCH))
    return {"utc_day": utc_day(partition_ts), "utc_hour": utc_hour(partition_ts)}


def hour_partition_filter(start: datetime | None, end: datetime | None) -> Column:
    """Return a predicate for the hourly partitions that overlap ``start`` to ``end``, inclusive."""
    epoch_hour = unix_date("utc_day") * 24 + col("utc_hour")
    end_filter = lit(True) if end is None else epoch_hour <= (end - EPOCH) // HOUR
    return (
        end_filter
        if start is None
        else end_filter & (epoch_hour >= (start - EPOCH) // HOUR)
    )


def _source_partition_key() -> Column:
    """Return the source's partition value. Unknown names are hashed, as they may be empty or very long."""
    source = col("source")
    return when(source.isin(*schemas.SOURCES), source).otherwise(md5(source))


class Store:
    """The playlist log, history, snapshot and job state tables of one installation."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def table(self, name: str, table_schema: StructType, **table_options) -> Table:
        """Return the table in subdirectory ``name``, passing ``table_options`` to ``Table``."""
        return Table(self.spark, f"{self.root}/{name}", table_schema, **table_options)

    @cached_property
    def loads(self) -> Table:
        """The playlist log, partitioned by hour so that a purge rewrites a single partition."""
        return self.table(
            "loads",
            schemas.LOADS_SCHEMA,
            folders=hour_partition_columns("ts"),
            key=schemas.LOAD_KEY,
            order=["ts"],
        )

    @cached_property
    def history(self) -> Table:
        """All recorded counts, partitioned by source and day."""
        return self.table(
            "history",
            schemas.HISTORY_SCHEMA,
            folders={
                "source_key": _source_partition_key(),
                **day_partition_columns("ts"),
            },
            key=schemas.HISTORY_KEY,
            order=["ts", "stream"],
        )

    @cached_property
    def snapshot(self) -> Table:
        """The current counts, overwritten one source partition at a time."""
        return self.table(
            "snapshot",
            schemas.SNAPSHOT_SCHEMA,
            folders={"source_key": _source_partition_key()},
            key=schemas.SERIES_KEY,
        )

    @cached_property
    def runs(self) -> Table:
        """Run status (success or error) per tick and source."""
        return self.table(
            "runs",
            schemas.RUNS_SCHEMA,
            folders={"source": col("source"), **day_partition_columns("tick_ts")},
            key=schemas.RUN_KEY,
        )

    @cached_property
    def opening_cache(self) -> Table:
        """The video cache at the start of the latest run, saved to make reruns deterministic."""
        return self.table(
            "opening_cache", schema(schemas.SNAPSHOT_SCHEMA, first_tick=TIME)
        )

    @cached_property
    def reach(self) -> Table:
        """Hourly sketches of each stream's viewers, retained after the log is purged."""
        return self.table(
            "reach",
            schema(stream=TEXT, hour_ts=TIME, sketch=BYTES),
            folders=day_partition_columns("hour_ts"),
            key=["stream", "hour_ts"],
        )

    @cached_property
    def rejected_loads(self) -> Table:
        """Quarantined loads, partitioned by arrival hour so that they can be purged."""
        return self.table(
            "rejected_loads",
            schema(schemas.LOADS_SCHEMA, reason=TEXT, batch_id=LONG),
            folders={
                **hour_partition_columns("landed_at"),
                "batch_id": col("batch_id"),
            },
        )

    @cached_property
    def session_loads(self) -> Table:
        """Loads already counted in sessions, each with the ID of the first batch that contained it."""
        table_schema = schema(ts=TIME, ip=TEXT, uid=LONG, stream=TEXT, batch_id=LONG)
        return self.table(
            "session_loads",
            table_schema,
            folders=hour_partition_columns("ts"),
            key=schemas.LOAD_KEY,
            order=["ts"],
        )

    @cached_property
    def waiting_loads(self) -> Table:
        """Buffered loads that a future tick may still count as current."""
        return self.table("current_viewers_waiting", schemas.LOADS_SCHEMA)

    @cached_property
    def waiting_polls(self) -> Table:
        """Buffered poll responses whose tick is not due yet."""
        return self.table("live_counts_waiting", schemas.POLLS_SCHEMA)

    @cached_property
    def polls(self) -> Table:
        """Archived poll responses by hour. RTMP pages contain IP addresses, so are partitioned separately."""
        family = when(col("kind") == "rtmp", "rtmp").otherwise("other")
        partition_cols = {"family": family, **hour_partition_columns("tick_ts")}
        return self.table(
            "polls",
            schemas.POLLS_SCHEMA,
            folders=partition_cols,
            key=schemas.POLL_KEY,
            order=["tick_ts"],
        )

    @cached_property
    def rejected_lines(self) -> Table:
        """Dump lines that could not be loaded, with their raw text."""
        return self._quarantine("rejected_lines", schemas.DUMP_LINES_SCHEMA)

    @cached_property
    def rejected_counts(self) -> Table:
        """Incoming counts that could not be imported."""
        return self._quarantine("rejected_counts", schemas.INCOMING_COUNTS_SCHEMA)

    def mark(self, name: str) -> datetime | None:
        """Return the timestamp that a job saved under ``name`` for its next run, or None."""
        marker_table = self._marks(name)
        return (
            collect_timestamp(marker_table.read(), F.max("ts"))
            if marker_table.exists()
            else None
        )

    def set_mark(self, name: str, ts: datetime) -> None:
        """Save a timestamp under ``name``."""
        marker_table = self._marks(name)
        marker_table.overwrite(
            create_local_df(self.spark, [(ts,)], marker_table.schema)
        )

    def publish(self, lines_df: DataFrame) -> None:
        """Write ``line`` as UTF-8 text, overwriting one partition per ``tick_ts``."""
        (
            lines_df.select(utc_label("tick_ts").alias("tick"), "line")
            .hint("rebalance", "tick")
            .write.partitionBy("tick")
            .option("partitionOverwriteMode", "dynamic")
            .mode("overwrite")
            .text(f"{self.root}/metrics")
        )

    def published(self) -> DataFrame:
        """Read the published metric lines as ``value``, with the partition column ``tick``."""
        path = f"{self.root}/metrics"
        metrics_schema = schema(value=TEXT, tick=TEXT)
        if not Folder(self.spark, path).exists():
            return create_local_df(self.spark, [], metrics_schema)
        return self.spark.read.schema(metrics_schema).text(path)

    def stream_checkpoint(self, job_name: str) -> str:
        """Return a streaming job's checkpoint location, colocated with the tables that it tracks."""
        return f"{self.root}/streams/{job_name}"

    def _marks(self, name: str) -> Table:
        return self.table(f"marks/{name}", schema(ts=TIME))

    def _quarantine(self, name: str, base_schema: StructType) -> Table:
        return self.table(
            name, schema(base_schema, reason=TEXT), folders={"reason": col("reason")}
        )


class LandedStore(Store):
    """A read-only store backed by landed tables, for dry runs without copying the data."""

    def __init__(self, landed: LandedTables) -> None:
        super().__init__(landed.spark, landed.folder)
        self._landed = landed

    def table(self, name: str, table_schema: StructType, **table_options) -> Table:
        """Return a view of the landed table ``name``, or an empty view if there is none."""
        df = (
            getattr(self._landed, name)
            if name in ("loads", "history", "snapshot")
            else None
        )
        return TableView(
            self.spark, f"{self.root}/{name}", table_schema, rows=df, **table_options
        )

    def publish(self, lines_df: DataFrame) -> None:
        """Raise ``PermissionError``, as the store is read-only."""
        raise PermissionError(f"{self.root} is read-only")
