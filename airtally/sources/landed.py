"""Read the Parquet tables that collectors write to the landing directory, using explicit schemas."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airtally import schemas
from airtally.sources.folders import Folder


@dataclass(frozen=True)
class LandedTables:
    """A landing directory in which each table is a file or subdirectory named ``NAME.parquet``."""

    spark: SparkSession
    folder: str

    @property
    def loads(self) -> DataFrame:
        """One unvalidated row per HLS playlist request."""
        return self._read("playlist_loads", schemas.LOADS_SCHEMA)

    @property
    def polls(self) -> DataFrame:
        """One status response per tick and endpoint."""
        return self._read("status_polls", schemas.POLLS_SCHEMA)

    def polls_around(self, tick_ts: datetime) -> DataFrame:
        """Return a superset of the status responses for ``tick_ts``.

        If the table is partitioned as ``utc_day=.../utc_hour=...``, only one partition is read.
        """
        tick_ts = tick_ts.astimezone(UTC)
        table_path = self._path("status_polls")
        day_path = f"{table_path}/utc_day={tick_ts.date()}"
        for partition_path in (f"{day_path}/utc_hour={tick_ts.hour}", day_path):
            if Folder(self.spark, partition_path).exists():
                return self._scan(partition_path, schemas.POLLS_SCHEMA)
        return self.polls

    @property
    def history(self) -> DataFrame:
        """The time series of viewer counts."""
        return self._read("viewer_history", schemas.HISTORY_SCHEMA)

    @property
    def snapshot(self) -> DataFrame:
        """The current count of every series."""
        return self._read("viewer_snapshot", schemas.SNAPSHOT_SCHEMA)

    @property
    def incoming_counts(self) -> DataFrame:
        """Unvalidated history rows from other installations."""
        return self._read("incoming_counts", schemas.INCOMING_COUNTS_SCHEMA)

    @property
    def dump_lines(self) -> DataFrame:
        """Raw lines from CSV dumps of the playlist log."""
        return self._read("load_dump_lines", schemas.DUMP_LINES_SCHEMA)

    @property
    def ticks(self) -> DataFrame:
        """The times at which the per-minute job runs."""
        return self._read("run_ticks", schemas.TICKS_SCHEMA)

    @property
    def required(self) -> DataFrame:
        """The series that every tick must report."""
        return self._read("required_series", schemas.REQUIRED_SERIES_SCHEMA)

    def _path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self._scan(self._path(table_name), schema)

    def _scan(self, path: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)
