"""Materialize intermediate results that survive executor loss, and run Spark actions concurrently."""

import atexit
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager, suppress
from datetime import datetime
from typing import Any
from uuid import uuid4

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import unix_micros
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtally.functions.clock import from_micros
from airtally.sources.folders import Folder, TemporaryFolder

_SCRATCH_PREFIX = "airtally-scratch"
_WAREHOUSE_DIR_KEY = "spark.sql.warehouse.dir"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_dir(spark: SparkSession) -> str:
    """Return this run's scratch directory, which is accessible to all executors.

    It is created under ``spark.checkpoint.dir``, or in the warehouse directory if that is unset,
    and is deleted when Python exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir() or ""
    matches_config = not configured_dir or current_dir.startswith(
        Folder(spark, configured_dir).uri
    )
    if not (matches_config and f"/{_SCRATCH_PREFIX}-" in current_dir):
        base_dir = configured_dir or current_dir
        folder = TemporaryFolder(
            spark, base_dir or spark.conf.get(_WAREHOUSE_DIR_KEY), _SCRATCH_PREFIX
        )
        if (
            not base_dir
            and folder.uri.startswith("file:")
            and not sc.master.startswith("local")
        ):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        cleanup_stack = ExitStack()
        cleanup_stack.enter_context(suppress(Py4JError, ConnectionError))
        sc.setCheckpointDir(cleanup_stack.enter_context(folder).uri)
        atexit.register(cleanup_stack.close)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a new directory for the block's checkpoints and working copies, and delete it on exit."""
    parent_dir, _, _ = get_shared_dir(spark).rpartition("/")
    with TemporaryFolder(spark, parent_dir) as folder:
        spark.sparkContext.setCheckpointDir(folder.uri)
        try:
            yield
        finally:
            spark.sparkContext.setCheckpointDir(parent_dir)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so that its inputs can safely change."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read the result back.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives the planner
    accurate size statistics. Upstream shuffle files are cleaned up immediately.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "staged")
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark SQL settings for the duration of the block.

    Settings that already have the requested value are neither set nor restored, since another
    thread may own them.
    """
    current_values = {name: spark.conf.get(name, None) for name in settings}
    values_to_restore = {
        name: value for name, value in current_values.items() if value != settings[name]
    }
    for name in values_to_restore:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name, value in values_to_restore.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so the planner knows its size and no Python task runs."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_timestamp(rows: DataFrame, aggregate: Column) -> datetime | None:
    """Collect a timestamp aggregate such as a minimum, or return None if there are no rows."""
    return from_micros(rows.select(unix_micros(aggregate)).collect()[0][0])


@contextmanager
def background_steps(
    spark: SparkSession,
) -> Iterator[Callable[[Callable[[], Any]], Future]]:
    """Yield a function that submits a Spark action to a thread pool. Wait for all actions on exit."""
    with ThreadPoolExecutor() as pool:
        yield lambda action: pool.submit(inheritable_thread_target(spark)(action))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with background_steps(spark) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]
