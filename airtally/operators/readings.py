"""Viewer counts and run status for each source and tick."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    isnull,
    lit,
    max_by,
    struct,
    try_sum,
    unix_micros,
    when,
)

from airtally.functions.clock import from_micros
from airtally.operators.icecast import icecast_counts
from airtally.operators.rtmp import rtmp_counts
from airtally.operators.youtube import youtube_counts, youtube_video_viewers
from airtally.plans.staging import checkpointed, run_concurrently
from airtally.schemas import LIVE_METHOD, POLLED_SOURCES, RUN_KEY, RUNS_SCHEMA, SOURCES
from airtally.settings import DEFAULT_SETTINGS

# The response kind that provides each source's counts.
COUNTED_KIND_BY_SOURCE = {
    "rtmp": "rtmp",
    "icecast": "icecast",
    "youtube": "youtube_video",
}

NOT_POLLED = "not_polled"
OVERFLOW = "overflow"


class SourceFailure(Exception):
    """Raised when a source fails in strict mode."""

    def __init__(
        self, tick_ts: datetime, source: str, endpoint: str | None, error: str
    ) -> None:
        super().__init__(
            f"{source} failed at {tick_ts.isoformat()} on {endpoint}: {error}"
        )
        self.tick_ts = tick_ts
        self.source = source
        self.endpoint = endpoint
        self.error = error


@dataclass(frozen=True)
class Readings:
    """The counts and run statuses of one or more ticks.

    Attributes:
        counts: Rows from successful runs in the history schema, with the tick as their timestamp.
        runs: One row per tick and source, which distinguishes "no viewers" from "failed".
    """

    counts: DataFrame
    runs: DataFrame

    @classmethod
    def combined(cls, parts: Collection["Readings"]) -> "Readings":
        """Union the readings of several sources."""
        return cls(
            reduce(DataFrame.unionByName, (part.counts for part in parts)),
            reduce(DataFrame.unionByName, (part.runs for part in parts)),
        )

    def checkpointed(self) -> "Readings":
        """Eagerly checkpoint the readings so that they no longer depend on any stored table."""
        actions = (lambda: checkpointed(self.counts), lambda: checkpointed(self.runs))
        return Readings(*run_concurrently(self.runs.sparkSession, *actions))

    def first_failure(self) -> SourceFailure | None:
        """Return the earliest failed run, if any, ordered by tick and source processing order."""
        failure = struct(
            unix_micros("tick_ts"), _source_order(), "source", "endpoint", "error"
        )
        earliest = self.runs.filter(~col("ok")).select(F.min(failure)).first()[0]
        return earliest and SourceFailure(from_micros(earliest[0]), *earliest[2:])

    def until(self, failure: SourceFailure) -> "Readings":
        """Return the readings up to and including the run that caused ``failure``."""

        def is_processed(tick: Column) -> Column:
            is_source_processed = _source_order() <= SOURCES.index(failure.source) + 1
            return (tick < failure.tick_ts) | (
                (tick == failure.tick_ts) & is_source_processed
            )

        return Readings(
            self.counts.filter(is_processed(col("ts"))),
            self.runs.filter(is_processed(col("tick_ts"))),
        )


def polled_readings(
    responses: DataFrame,
    sources: Sequence[str] = POLLED_SOURCES,
    rtmp_app: str = DEFAULT_SETTINGS.rtmp_app,
) -> Readings:
    """Compute the readings for all ticks in one batch from decoded responses.

    Every landed video response is counted. Use ``discovery.track_videos`` to count only the videos
    in each tick's video list.
    """
    count_responses = responses.filter(
        col("kind").isin([COUNTED_KIND_BY_SOURCE[name] for name in sources])
    )
    statuses = count_responses.select(*RUN_KEY, "endpoint", "error")
    if summed_sources := [name for name in sources if name != "youtube"]:
        statuses = statuses.union(
            _overflow_errors(usable_counts(responses, summed_sources, rtmp_app))
        )
    runs = response_runs(statuses)
    return Readings(
        drop_failed_source_rows(usable_counts(responses, sources, rtmp_app), runs), runs
    )


def fail_overflowing_runs(readings: Readings) -> Readings:
    """Mark runs whose total viewer count overflows a bigint as failed, and drop their counts."""
    totals = readings.counts.groupBy("ts", "source").agg(
        try_sum("viewers").alias("viewers"), max_by("stream", "viewers").alias("stream")
    )
    statuses = readings.runs.select(*RUN_KEY, "endpoint", "error").union(
        _overflow_errors(totals)
    )
    runs = response_runs(statuses)
    return Readings(drop_failed_source_rows(readings.counts, runs), runs)


def usable_counts(
    responses: DataFrame,
    sources: Sequence[str] = POLLED_SOURCES,
    rtmp_app: str = DEFAULT_SETTINGS.rtmp_app,
) -> DataFrame:
    """Aggregate valid responses into history rows, including those from failed runs."""
    count_fns = {
        "rtmp": lambda: rtmp_counts(responses, rtmp_app),
        "icecast": lambda: icecast_counts(responses),
        "youtube": lambda: youtube_counts(youtube_video_viewers(responses)),
    }
    return reduce(
        DataFrame.unionByName,
        (to_history_rows(count_fns[name](), name) for name in sources),
    )


def hls_readings(viewers: DataFrame, ticks: DataFrame) -> Readings:
    """Build readings from ``hls.tick_viewers`` output. Ticks without loads also succeed."""
    source = lit("hls").alias("source")
    counts = viewers.select(
        col("tick_ts").alias("ts"), source, "stream", "method", "viewers"
    )
    return Readings(counts, constant_runs(ticks, ["hls"], ok=True))


def constant_runs(
    ticks: DataFrame, sources: Sequence[str], ok: bool | None, error: str | None = None
) -> DataFrame:
    """Return one run per tick and source, all with the given status."""
    status_cols = (
        lit(ok).cast("boolean"),
        *(lit(text).cast("string") for text in (None, error)),
    )
    return ticks.select("tick_ts", explode(lit(list(sources))), *status_cols).toDF(
        *RUNS_SCHEMA.names
    )


def to_history_rows(counts: DataFrame, source: str) -> DataFrame:
    """Convert one source's ``tick_ts, stream, viewers`` rows to the history schema."""
    return counts.select(
        col("tick_ts").alias("ts"),
        lit(source).alias("source"),
        "stream",
        lit(LIVE_METHOD).alias("method"),
        "viewers",
    )


def response_runs(responses: DataFrame) -> DataFrame:
    """Aggregate responses into one run per tick and source.

    Any error fails the run, which reports the first failed endpoint in sort order.
    """
    first_error = F.min(when(col("error").isNotNull(), struct("endpoint", "error")))
    return (
        responses.groupBy(*RUN_KEY)
        .agg(first_error.alias("fault"))
        .select(
            *RUN_KEY, col("fault").isNull().alias("ok"), "fault.endpoint", "fault.error"
        )
    )


def with_unpolled_runs(
    readings: Readings, ticks: DataFrame, sources: Sequence[str]
) -> Readings:
    """Add a ``NOT_POLLED`` run with a null ``ok`` for each tick and source without responses."""
    expected_runs = ticks.select("tick_ts", explode(lit(list(sources))).alias("source"))
    error = when(isnull("ok"), NOT_POLLED).otherwise(col("error"))
    runs = expected_runs.join(readings.runs, list(RUN_KEY), "left").withColumn(
        "error", error
    )
    return Readings(readings.counts, runs)


def drop_failed_source_rows(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Drop the rows of failed runs, since a partial sum would look like a loss of viewers."""
    failed_runs = runs.filter(~col("ok")).select(col("tick_ts").alias("ts"), "source")
    return df.join(failed_runs, ["ts", "source"], "left_anti")


def _overflow_errors(counts: DataFrame) -> DataFrame:
    """Return an error row for each sum that overflowed, with the stream in place of the endpoint."""
    return counts.filter(isnull("viewers")).select(
        "ts", "source", "stream", lit(OVERFLOW)
    )


def _source_order() -> Column:
    return array_position(lit(list(SOURCES)), col("source"))
