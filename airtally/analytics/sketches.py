"""Approximate distinct viewer counts using compact, mergeable HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from airtally.functions.clock import HOUR, MINUTE, floor_time
from airtally.operators.hls import unpivot_methods, valid_loads
from airtally.plans.staging import checkpointed
from airtally.schemas import HLS_IDENTITY_COLUMNS

# 2^14 registers: standard error below 1% in at most 16 KB, and nearly exact at low cardinality.
PRECISION = 14


def approx_minute_viewers(loads: DataFrame, precision: int = PRECISION) -> DataFrame:
    """Estimate viewers per minute, stream and method with a single shuffle of sketches."""
    estimates = (
        hll_sketch_estimate(_hll_sketch_agg(identity_columns, precision)).alias(method)
        for method, identity_columns in HLS_IDENTITY_COLUMNS.items()
    )
    grouped = valid_loads(loads).groupBy(floor_time("ts", MINUTE).alias("ts"), "stream")
    return unpivot_methods(grouped.agg(*estimates), ["ts", "stream"])


def hourly_sketches(loads: DataFrame, precision: int = PRECISION) -> DataFrame:
    """Build one ``sketch`` of viewer IDs per stream and hour. Sketches contain no IP addresses."""
    grouped = valid_loads(loads).groupBy(
        "stream", floor_time("ts", HOUR).alias("hour_ts")
    )
    return grouped.agg(_hll_sketch_agg(("uid",), precision).alias("sketch"))


def merge_sketches(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Union the stored and new sketches per stream and hour.

    Each viewer is counted once, even if they appear in both or their loads have since been purged.
    """
    grouped = stored.unionByName(new).groupBy("stream", "hour_ts")
    return grouped.agg(
        hll_union_agg("sketch", allowDifferentLgConfigK=True).alias("sketch")
    )


def reach_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate reach using only the hourly sketches.

    Returns each stream's hourly and cumulative reach, along with the network-wide hourly reach.
    """
    sketch_union = hll_union_agg("sketch", allowDifferentLgConfigK=True)
    cumulative_window = Window.partitionBy("stream").orderBy("hour_ts")
    network_reach = sketches.groupBy("hour_ts").agg(
        hll_sketch_estimate(sketch_union).alias("everyone")
    )
    stream_reach = sketches.select(
        "stream",
        "hour_ts",
        hll_sketch_estimate("sketch").alias("hour_uids"),
        hll_sketch_estimate(sketch_union.over(cumulative_window)).alias("uids_so_far"),
    )
    joined = stream_reach.join(checkpointed(network_reach), "hour_ts")
    return joined.select(
        *stream_reach.columns, col("everyone").alias("network_hour_uids")
    )


def _hll_sketch_agg(identity_columns: tuple[str, ...], precision: int) -> Column:
    # Hash first because hll_sketch_agg takes a single column and ignores empty strings.
    return hll_sketch_agg(xxhash64(*identity_columns), precision)
