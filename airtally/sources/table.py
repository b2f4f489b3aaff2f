"""A partitioned Parquet table whose files are replaced only through Spark's own writer.

Updates use dynamic partition overwrite: new files are staged and swapped in when the job commits.
A plan may therefore read the partitions that it overwrites, a lost executor leaves the table
unchanged, and no extra copy of the data is left behind. Appends may run concurrently; otherwise a
partition supports one writer at a time.

The insert methods and ``upsert`` evaluate their input more than once, first to find the partitions
to read, so an expensive DataFrame should be cached or checkpointed.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce
from itertools import batched
from math import ceil
from operator import or_
from threading import Lock

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    floor,
    isnull,
    lit,
    struct,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructType

from airtally.functions.clock import MINUTE, floor_time, from_micros
from airtally.plans.groups import repartition_by_row_count, salted_join
from airtally.plans.staging import collect_timestamp, create_local_df, session_settings
from airtally.sources.folders import Folder, TemporaryFolder

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]
# The values of a table's partition columns, or of a prefix of those columns.
PartitionValues = tuple

# At eight bytes per key hash, this limits the broadcast to tens of megabytes.
MAX_BROADCAST_KEYS = 2_000_000

ROWS_PER_FILE = 1_000_000

# Maximum number of time ranges in a scan filter; beyond this, adjacent ranges are merged.
_NUM_TIME_RANGES = 32
# Clearing a partition uses a staging directory shared with its sibling partitions.
_CLEAR_LOCK = Lock()
# A task that writes to more partitions than this falls back to sorting its remaining rows.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

# The partition value for single-partition tables, which are always overwritten in full.
SINGLE_PARTITION_VALUE = "all"
_SINGLE_PARTITION_COLUMN = "part"


def _single_partition_columns() -> dict[str, Column]:
    return {_SINGLE_PARTITION_COLUMN: lit(SINGLE_PARTITION_VALUE)}


@dataclass(frozen=True)
class Table:
    """A Parquet table with ``schema``, stored at ``path``. It reads as empty before the first write.

    Attributes:
        folders: The derived partition columns, which filters may use for partition pruning. They
            depend only on ``key``, are never null and have simple, low-cardinality values, like days.
        key: The columns that uniquely identify a row, for ``insert_new`` and ``upsert``.
        order: The sort columns within each file, so that filters can skip row groups.
        rebalanced: Whether writes shuffle rows to produce evenly sized files.
    """

    spark: SparkSession
    path: str
    schema: StructType
    folders: Mapping[str, Column] = field(default_factory=_single_partition_columns)
    key: Sequence[str] = ()
    order: Sequence[str] = ()
    rebalanced: bool = True

    def exists(self, *partition: object) -> bool:
        """Return whether the directory of the table, or of the given partition, exists."""
        return Folder(self.spark, self._path_of(partition)).exists()

    def scan(self, within: Iterable[PartitionValues] = ((),)) -> DataFrame:
        """Read rows with their partition columns, listing only the partitions in ``within``."""
        paths = [
            self._path_of(partition) for partition in within if self.exists(*partition)
        ]
        return self._reader().parquet(*paths) if paths else self._empty

    def read(
        self, where: Column | None = None, within: Iterable[PartitionValues] = ((),)
    ) -> DataFrame:
        """Read the rows that match ``where``, with the declared schema."""
        df = self.scan(within)
        return (df if where is None else df.filter(where)).select(*self.schema.names)

    def read_partition(self, *partition: object) -> DataFrame:
        """Read one partition, such as a single source in the history table."""
        return self.read(within=[partition])

    def touched_by(self, df: DataFrame) -> dict[PartitionValues, int]:
        """Return the row count of ``df`` for each table partition that it touches."""
        partition_counts = self._laid_out(df).groupBy(*self.folders).count().collect()
        return {row[:-1]: row[-1] for row in partition_counts}

    @contextmanager
    def unshuffled(self) -> Iterator["Table"]:
        """Yield this table configured to write without rebalancing or sorting.

        Use it for large, short-lived data, where evenly sized, sorted files are not worth a shuffle.
        """
        with session_settings(self.spark, _CONCURRENT_WRITERS_CONF):
            yield replace(self, order=(), rebalanced=False)

    def append(self, df: DataFrame, *, in_order: bool = False) -> None:
        """Append ``df`` without deduplicating. With ``in_order``, files cover non-overlapping ranges."""
        # Spark's own append stages the files of all jobs in one directory, which the first job to
        # commit deletes. Use a separate one, with a leading underscore so that readers skip it.
        writer = self._writer(df, self.order if in_order else None)
        with TemporaryFolder(self.spark, self.path, "_append") as staging_dir:
            writer.mode("append").parquet(staging_dir.uri)
            staging_dir.move_files_to(Folder(self.spark, self.path))

    def insert_new(
        self, df: DataFrame, max_broadcast_keys: int = MAX_BROADCAST_KEYS
    ) -> None:
        """Insert the rows whose key is not already in the table.

        A minute of data is small relative to the partitions that it touches, so the scan is limited
        to the time ranges of ``df``. If ``df`` has at most ``max_broadcast_keys`` rows, its key
        hashes are also broadcast to prefilter the existing rows before the shuffle.
        """
        if self.exists():
            row_count, existing_df = self._stored_near(df)
            if not row_count:
                return
            if row_count <= max_broadcast_keys:
                existing_df = self._sieved(existing_df, df)
            df = df.join(existing_df, list(self.key), "left_anti")
        self.append(df)

    def insert_once(
        self, df: DataFrame, max_broadcast_keys: int = MAX_BROADCAST_KEYS
    ) -> None:
        """Deduplicate ``df`` by key and insert new keys, taking the minimum of each non-key column.

        The key must include ``ts``. A single shuffle detects both duplicates and existing keys, and
        its tasks write the files, so a minute's rows that differ only in timestamp stay in one file.
        The oldest rows, up to ``max_broadcast_keys``, prefilter the existing rows of their minutes,
        so a few late rows do not pull whole hours into the shuffle.
        """
        row_count, existing_df = self._stored_near(df)
        if not row_count:
            return
        minute = floor_time("ts", MINUTE).alias("_minute")
        if row_count <= max_broadcast_keys:
            existing_df = self._sieved(existing_df, df)
        elif self.exists():
            running_count = F.sum("count").over(Window.orderBy("_minute"))
            minute_counts_df = (
                df.groupBy(minute)
                .count()
                .withColumn("over", running_count > max_broadcast_keys)
            )
            is_old = col("ts") < collect_timestamp(
                minute_counts_df.filter("over"), F.min("_minute")
            )
            existing_df = existing_df.filter(~is_old).union(
                self._sieved(existing_df.filter(is_old), df.filter(is_old))
            )
        combined_df = df.select(*self.schema.names, minute).unionByName(
            existing_df.select(*self.key, minute, lit(True).alias("_stored")),
            allowMissingColumns=True,
        )
        shuffle_keys = [name for name in self.key if name != "ts"]
        min_aggs = (
            F.min(name).alias(name)
            for name in combined_df.drop(*self.key, "_minute").columns
        )
        grouped = repartition_by_row_count(
            combined_df, row_count, *shuffle_keys, "_minute"
        ).groupBy(*self.key, "_minute")
        replace(self, rebalanced=False).append(
            grouped.agg(*min_aggs).filter(isnull("_stored"))
        )

    def upsert(self, df: DataFrame, merge: MergeFunction | None = None) -> None:
        """Rewrite the partitions that ``df`` touches with ``merge(existing_df, df)``.

        By default, an incoming row replaces the existing row with the same key.
        """
        if self.exists():
            if not (partitions := self.touched_by(df)):
                return
            df = (merge or self._prefer_new)(self.read(within=partitions), df)
        self.overwrite(df)

    def overwrite(self, df: DataFrame, range_cols: Sequence[str] | None = None) -> None:
        """Overwrite only the partitions that ``df`` touches.

        With ``range_cols``, files cover non-overlapping ranges of those columns.
        """
        writer = self._writer(df, range_cols).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.path)

    def clear(self, *partition: object) -> None:
        """Truncate one partition, which the dynamic mode of ``overwrite`` cannot do."""
        if not self.exists(*partition):
            return
        *parent_cols, leaf_col = self.folders
        parent_reader = self.spark.read.schema(
            self._empty.drop(*parent_cols).schema
        ).options(
            # Nothing is read or committed, so concurrent changes to sibling partitions are harmless.
            **{
                "ignoreMissingFiles": True,
                "mapreduce.fileoutputcommitter.algorithm.version": 2,
            }
        )
        with _CLEAR_LOCK:
            self.spark.sql(
                f"INSERT OVERWRITE {{table}} PARTITION ({leaf_col} = :value) SELECT * FROM {{nothing}}",
                args={"value": str(partition[len(parent_cols)])},
                table=parent_reader.parquet(self._path_of(partition[:-1])),
                nothing=self._empty.drop(*self.folders),
            )

    def delete(self, condition: Column, among: Column) -> None:
        """Delete the rows that match ``condition`` in the partitions that match ``among``.

        Only partially deleted partitions are rewritten; fully deleted ones are truncated.
        """
        if not self.exists():
            return
        should_delete = coalesce(condition, lit(False))
        grouped = self.scan().filter(among).groupBy(*self.folders)
        matches_df = grouped.agg(
            bool_or(should_delete).alias("hit"), bool_and(should_delete).alias("gone")
        )
        affected_partitions = matches_df.filter("hit").collect()
        if partitions_to_rewrite := [
            row[:-2] for row in affected_partitions if not row.gone
        ]:
            self.overwrite(self.read(~should_delete, within=partitions_to_rewrite))
        for row in affected_partitions:
            if row.gone:
                self.clear(*row[:-2])

    def update(self, column: str, value: Column, among: Column) -> None:
        """Set ``column`` to ``value`` in the partitions that match ``among``, skipping unchanged ones."""
        needs_update = ~col(column).eqNullSafe(value)
        if stale_partitions := self.touched_by(self.read(among & needs_update)):
            self.overwrite(self.read(within=stale_partitions).withColumn(column, value))

    def file_counts(self, among: Column | None = None) -> DataFrame:
        """Return the number of ``files`` and ``rows`` in each partition."""
        df = self.scan().select(*self.folders, "_metadata.file_name")
        return (
            (df if among is None else df.filter(among))
            .groupBy(*self.folders)
            .agg(count_distinct("file_name").alias("files"), count("*").alias("rows"))
        )

    def fragmented(
        self, among: Column | None = None, rows_per_file: int = ROWS_PER_FILE
    ) -> list[PartitionValues]:
        """Return the partitions that have more files than their row count requires."""
        needs_compaction = col("files") > F.ceil(col("rows") / rows_per_file)
        return [
            row[:-2]
            for row in self.file_counts(among).filter(needs_compaction).collect()
        ]

    def overwrite_compactly(
        self, df: DataFrame, rows_per_file: int = ROWS_PER_FILE
    ) -> None:
        """Like ``overwrite``, in as few files as ``rows_per_file`` allows, split at minute boundaries."""
        join_keys = [*self.folders, "_minute"]
        df = self._laid_out(df).withColumn("_minute", floor_time(self.order[0], MINUTE))
        running_count = F.sum("count").over(
            Window.partitionBy(*self.folders).orderBy("_minute")
        )
        file_index = floor((running_count - col("count")) / rows_per_file).alias(
            "_file"
        )
        file_assignments_df = (
            df.groupBy(*join_keys).count().select(*join_keys, file_index)
        )
        self.overwrite(
            salted_join(df, file_assignments_df, join_keys, spread_by=self.key),
            ["_file"],
        )

    @cached_property
    def _empty(self) -> DataFrame:
        return self._laid_out(create_local_df(self.spark, [], self.schema))

    def _path_of(self, partition: PartitionValues) -> str:
        segments = (
            f"{name}={value}"
            for name, value in zip(self.folders, partition, strict=False)
        )
        return "/".join([self.path, *segments])

    def _laid_out(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        target_schema = StructType(
            [*self.schema, *(df.schema[name] for name in extra_cols)]
        )
        return (
            df.select(*target_schema.names)
            .to(target_schema)
            .withColumns(dict(self.folders))
        )

    def _stored_near(self, df: DataFrame) -> tuple[int, DataFrame]:
        """Return the row count of ``df`` and the existing rows that could share a key with it."""
        ts_micros = unix_micros("ts") if "ts" in self.key else lit(None).cast("bigint")
        grouped = self._laid_out(df).groupBy(struct(*self.folders).alias("partition"))
        partition_stats = grouped.agg(
            count("*").alias("rows"), F.min(ts_micros), F.max(ts_micros)
        ).collect()
        existing_df = self.read(within=[row.partition for row in partition_stats])
        if time_ranges := sorted(
            row[2:] for row in partition_stats if row[2] is not None
        ):
            range_filters = (
                col("ts").between(
                    from_micros(chunk[0][0]), from_micros(max(end for _, end in chunk))
                )
                for chunk in batched(
                    time_ranges, ceil(len(time_ranges) / _NUM_TIME_RANGES)
                )
            )
            existing_df = existing_df.filter(reduce(or_, range_filters))
        return sum(row.rows for row in partition_stats), existing_df

    def _sieved(self, existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Semi-join ``existing_df`` on key hash to ``incoming_df``, which must be small enough to broadcast."""
        key_hash = xxhash64(*self.key)
        hashes_df = broadcast(incoming_df.select(key_hash.alias("_hash")))
        return existing_df.join(hashes_df, key_hash == col("_hash"), "left_semi")

    def _prefer_new(self, existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return existing_df.join(incoming_df, list(self.key), "left_anti").unionByName(
            incoming_df
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(self._empty.schema).option("basePath", self.path)

    def _writer(
        self, df: DataFrame, range_cols: Sequence[str] | None = None
    ) -> DataFrameWriter:
        """Build the writer. Rebalancing evens out file sizes by coalescing small partitions and splitting skewed ones."""
        helper_cols = [
            name for name in range_cols or () if name not in self.schema.names
        ]
        df = self._laid_out(df, *helper_cols)
        sort_cols = [*self.folders, *self.order]
        if range_cols is not None:
            df = df.repartitionByRange(*self.folders, *range_cols).drop(*helper_cols)
        elif self.rebalanced and _SINGLE_PARTITION_COLUMN in self.folders:
            df = df.hint("rebalance")
        elif self.rebalanced:
            df = df.hint("rebalance", *self.folders)
        if self.rebalanced or self.order:
            df = df.sortWithinPartitions(*sort_cols)
        return df.write.partitionBy(*self.folders)


@dataclass(frozen=True, kw_only=True)
class TableView(Table):
    """A read-only ``Table`` backed by the DataFrame ``rows``, or empty if that is None."""

    rows: DataFrame | None

    def exists(self, *partition: object) -> bool:
        """Return whether the view is backed by a DataFrame."""
        return self.rows is not None

    def scan(self, within: Iterable[PartitionValues] = ((),)) -> DataFrame:
        """Return the rows that map to the partitions in ``within``, with their partition columns."""
        partition_filter = lit(False)
        for partition in within:
            partition_prefix = concat_ws("/", *list(self.folders)[: len(partition)])
            partition_filter |= partition_prefix == "/".join(map(str, partition))
        return (
            self._empty
            if self.rows is None
            else self._laid_out(self.rows).filter(partition_filter)
        )

    def clear(self, *partition: object) -> None:
        """Raise ``PermissionError``, as the view is read-only."""
        raise PermissionError(f"{self.path} is read-only")

    def _writer(
        self, df: DataFrame, range_cols: Sequence[str] | None = None
    ) -> DataFrameWriter:
        raise PermissionError(f"{self.path} is read-only")
