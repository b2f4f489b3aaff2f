"""Exact viewer counts from the HLS playlist log."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    getbit,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from airtally.functions.aggregates import minute_bitmask
from airtally.functions.clock import HOUR, MINUTE, floor_time, to_micros
from airtally.operators.quality import has_null
from airtally.plans.intervals import (
    MAX_BROADCAST_TICKS,
    join_trailing_window,
    trailing_range_filter,
)
from airtally.schemas import HISTORY_SCHEMA, HLS_IDENTITY_COLUMNS, HLS_METHODS, LOAD_KEY
from airtally.settings import DEFAULT_SETTINGS


def valid_loads(loads: DataFrame) -> DataFrame:
    """Return the loads with a non-null timestamp, IP address, viewer id and stream."""
    return loads.filter(~has_null(*LOAD_KEY))


def loads_by_minute(loads: DataFrame) -> DataFrame:
    """Return the valid loads with the start of their UTC minute as ``minute_ts``."""
    return valid_loads(loads).withColumn("minute_ts", floor_time("ts", MINUTE))


def hourly_presence(loads: DataFrame) -> DataFrame:
    """Return a ``minutes`` bitmask per IP address, viewer id, stream and ``hour_ts``."""
    hour = floor_time("ts", HOUR).alias("hour_ts")
    grouped = valid_loads(loads).groupBy("ip", "uid", "stream", hour)
    return grouped.agg(minute_bitmask("ts").alias("minutes"))


def explode_minutes(presence: DataFrame) -> DataFrame:
    """Explode each hour's ``minutes`` bitmask to one row per active minute, starting at ``ts``."""
    start_micros = unix_micros("hour_ts") + col("_minute").cast("bigint") * to_micros(
        MINUTE
    )
    return (
        presence.withColumn("_minute", explode(sequence(lit(0), lit(59))))
        .filter(getbit("minutes", "_minute") == 1)
        .withColumn("ts", timestamp_micros(start_micros))
        .drop("hour_ts", "minutes", "_minute")
    )


def count_viewers(
    loads: DataFrame, keys: Sequence[str], methods: Sequence[str] = HLS_METHODS
) -> DataFrame:
    """Count distinct viewers per ``keys`` in a single scan, with one column per method.

    A player reloads several times a minute, so loads are deduplicated before being expanded per
    method. Every large shuffle includes the viewer in its key, which avoids skew from a hot stream.
    """
    identity_columns = sorted(
        {column for method in methods for column in HLS_IDENTITY_COLUMNS[method]}
    )

    def viewer_count(method: str) -> Column:
        columns = list(HLS_IDENTITY_COLUMNS[method])
        return (
            count("*") if columns == identity_columns else count_distinct(*columns)
        ).alias(method)

    return (
        loads.select(*keys, *identity_columns)
        .distinct()
        .groupBy(*keys)
        .agg(*map(viewer_count, methods))
    )


def unpivot_methods(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot the per-method columns into ``method`` and ``viewers`` rows."""
    method_columns = [f"`{name}`" for name in counts.columns if name in HLS_METHODS]
    return counts.unpivot(list(keys), method_columns, "method", "viewers")


def minute_viewers(loads: DataFrame, methods: Sequence[str] = HLS_METHODS) -> DataFrame:
    """Return history rows with each stream's distinct viewers per UTC minute.

    Viewers stay for many minutes, so they are deduplicated to one row per hour before being counted
    by minute. Those shuffles include the viewer in their key, which avoids skew from a hot stream.
    """

    def null_if_unused(name: str) -> Column:
        methods_using_column = [
            method
            for method, columns in HLS_IDENTITY_COLUMNS.items()
            if name in columns
        ]
        return when(col("method").isin(methods_using_column), col(name)).alias(name)

    identity_columns = sorted(
        {column for method in methods for column in HLS_IDENTITY_COLUMNS[method]}
    )
    hourly_viewers = (
        hourly_presence(loads)
        .withColumn("method", explode(lit(list(methods))))
        .groupBy("hour_ts", "stream", "method", *map(null_if_unused, identity_columns))
        .agg(bit_or("minutes").alias("minutes"))
    )
    counts = (count_if(col("method") == method).alias(method) for method in methods)
    return _to_history_rows(
        explode_minutes(hourly_viewers).groupBy("ts", "stream").agg(*counts)
    )


def recent_loads(
    loads: DataFrame, as_of: datetime, window: timedelta = DEFAULT_SETTINGS.window
) -> DataFrame:
    """Return the loads between ``as_of - window`` and ``as_of``, inclusive."""
    return loads.filter(col("ts").between(as_of - window, as_of))


def current_viewers(
    loads: DataFrame,
    as_of: datetime,
    window: timedelta = DEFAULT_SETTINGS.window,
    methods: Sequence[str] = HLS_METHODS,
) -> DataFrame:
    """Count each stream's distinct viewers in the trailing window, timestamped ``as_of``."""
    windowed_loads = recent_loads(valid_loads(loads), as_of, window)
    timestamped_loads = windowed_loads.withColumn("ts", lit(as_of))
    return _to_history_rows(count_viewers(timestamped_loads, ["ts", "stream"], methods))


def tick_viewers(
    loads: DataFrame,
    ticks: DataFrame,
    window: timedelta = DEFAULT_SETTINGS.window,
    methods: Sequence[str] = HLS_METHODS,
    *,
    arrived_only: bool = False,
) -> DataFrame:
    """Count current viewers at many ticks at once, as ``tick_ts, stream, method, viewers``.

    With ``arrived_only``, each tick excludes late-arriving loads that landed after it.
    """
    candidates = valid_loads(loads).filter(trailing_range_filter(ticks, window))
    windowed_loads = join_trailing_window(
        candidates,
        ticks,
        window,
        include_start=True,
        broadcast_ticks=MAX_BROADCAST_TICKS,
    )
    if arrived_only:
        windowed_loads = windowed_loads.filter(col("landed_at") <= col("tick_ts"))
    keys = ["tick_ts", "stream"]
    return unpivot_methods(count_viewers(windowed_loads, keys, methods), keys)


def expired(ts_column: str, cutoff: datetime) -> Column:
    """Match loads older than ``cutoff``, and null timestamps, which would otherwise never expire."""
    return col(ts_column).isNull() | (col(ts_column) < cutoff)


def _to_history_rows(counts: DataFrame) -> DataFrame:
    unpivoted = unpivot_methods(counts, ["ts", "stream"])
    return unpivoted.withColumn("source", lit("hls")).select(*HISTORY_SCHEMA.names)
