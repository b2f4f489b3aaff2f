"""Replay archived tables through a streaming job to backfill its tables or test a change."""

from collections.abc import Callable
from functools import partial
from itertools import pairwise
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airtally.functions.clock import from_micros
from airtally.plans.staging import run_concurrently, session_settings, get_shared_dir
from airtally.session import LARGE_STATE_CONF
from airtally.sources.folders import TemporaryFolder
from airtally.streaming.arrivals import read_parquet_stream

_STATE_STORE_CONF = {
    **LARGE_STATE_CONF,
    # Every slice restarts the query, which would have to reinsert all keys from the changelog.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    # Otherwise executors keep a stopped run's state loaded alongside that of the next run.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
_QUERY_START_LOCK = Lock()


class ReplaySource(NamedTuple):
    """An archived table and the timestamp column that defines its arrival order."""

    rows: DataFrame
    arrival: str


def replay(
    job: Callable[..., DataStreamWriter], *sources: ReplaySource, batches: int = 3
) -> None:
    """Stage ``sources`` in time slices of roughly equal size, and run ``job`` on their streams.

    The job stops after each slice and resumes from its checkpoint for the next one. The staged
    files are deleted at the end. A slice may contain many hours of viewers, so the job's state is
    kept off-heap in RocksDB, unless the session configures another state store.
    """
    spark = sources[0].rows.sparkSession
    with TemporaryFolder(spark, get_shared_dir(spark)) as staging_dir:
        for after, until in pairwise(
            [None, *_compute_slice_boundaries(sources[0], batches), None]
        ):
            staging_tasks = (
                partial(_land_slice, source, after, until, f"{staging_dir.uri}/{index}")
                for index, source in enumerate(sources)
            )
            stream_dfs = run_concurrently(spark, *staging_tasks)
            _start(spark, job(*stream_dfs)).awaitTermination()


def _start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start the query, overriding the session config only during startup, when the query copies it."""
    with _QUERY_START_LOCK:
        conf = {
            name: spark.conf.get(name, value)
            for name, value in _STATE_STORE_CONF.items()
        }
        with session_settings(spark, conf):
            return writer.trigger(availableNow=True).start()


def _compute_slice_boundaries(feed: ReplaySource, batches: int) -> list[int]:
    """Return the latest arrival time, in microseconds, of every slice except the last."""
    if batches < 2:
        return []
    quantiles = [index / batches for index in range(1, batches)]
    boundaries = percentile_approx(unix_micros(feed.arrival), quantiles, 100 * batches)
    return feed.rows.select(boundaries).first()[0] or []


def _land_slice(
    feed: ReplaySource, after: int | None, until: int | None, folder: str
) -> DataFrame:
    """Append one slice to ``folder`` and return a streaming DataFrame that reads from it."""
    df, arrival_ts = feed.rows, col(feed.arrival)
    if after is not None:
        df = df.filter(arrival_ts > from_micros(after))
    if until is not None:
        df = df.filter(arrival_ts <= from_micros(until))
    df.write.mode("append").parquet(folder)
    return read_parquet_stream(df.sparkSession, folder, df.schema)
