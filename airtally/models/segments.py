"""Cluster viewers by watch time, distinct streams and distinct IP addresses.

Runs k-means on log-transformed counts. Viewers with equal counts are aggregated into one weighted
point, so an iteration costs far less than a scan of all viewers. Sums use fixed-point arithmetic,
so the result does not depend on how the points are partitioned.
"""

from collections import defaultdict
from collections.abc import Mapping
from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    count_distinct,
    explode,
    lit,
    log,
    rint,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from airtally.operators.hls import loads_by_minute
from airtally.plans.staging import checkpointed, create_local_df

FEATURE_COLUMNS = ("minutes", "streams", "addresses")

_QUANTIZATION_SCALE = 2.0**30

Centroids = list[list[float]]


def viewer_segments(
    loads: DataFrame, num_segments: int = 5, num_runs: int = 8
) -> DataFrame:
    """Return each viewer id's counts and ``segment``, numbered by ascending watch time."""
    viewers = checkpointed(
        loads_by_minute(loads)
        .select("uid", "minute_ts", "stream", "ip")
        .distinct()
        .groupBy("uid")
        .agg(*(count_distinct(name) for name in ("minute_ts", "stream", "ip")))
        .toDF("uid", *FEATURE_COLUMNS)
    ).withColumn(
        "point",
        array(
            *(
                rint(log(feature) * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE
                for feature in FEATURE_COLUMNS
            )
        ),
    )
    points = checkpointed(viewers.groupBy("point").agg(F.count("*").alias("weight")))
    num_points = points.count()
    centroids = (
        _fit_kmeans(points, min(num_segments, num_points), num_runs)
        if num_points
        else [[0.0] * len(FEATURE_COLUMNS)]
    )
    return viewers.withColumn(
        "segment", _nearest_centroid(lit(sorted(centroids)))["segment"]
    ).drop("point")


def _fit_kmeans(points: DataFrame, num_segments: int, num_runs: int) -> Centroids:
    """Return the lowest-cost centroids from several runs of Lloyd's algorithm that share each scan.

    A run with too few centroids, during initialisation or after a cluster becomes empty, samples
    another as in k-means++. A run stops once an iteration no longer lowers its cost, which
    guarantees termination.
    """
    active_runs = {run_id: [[0.0] * len(FEATURE_COLUMNS)] for run_id in range(num_runs)}
    previous_costs, converged_runs = {}, []
    for seed in count():
        for run_id, clusters in _collect_cluster_stats(
            points, active_runs, seed
        ).items():
            centroids = [row.mean for row in clusters]
            cost = sum(row.cost for row in clusters)
            if len(centroids) < num_segments:
                centroids.append(max(row.drawn for row in clusters).point)
            elif centroids == active_runs[run_id] or cost >= previous_costs.get(
                run_id, cost + 1
            ):
                converged_runs.append((cost, active_runs.pop(run_id)))
                continue
            else:
                previous_costs[run_id] = cost
            active_runs[run_id] = centroids
        if not active_runs:
            return min(converged_runs)[1]


def _collect_cluster_stats(
    points: DataFrame, active_runs: Mapping[int, Centroids], seed: int
) -> dict[int, list[Row]]:
    """Collect ``mean``, ``cost`` and a cost-weighted sample point (``drawn``) per run and cluster."""

    def weighted_sum(value: Column) -> Column:
        return F.sum(
            rint(value * _QUANTIZATION_SCALE).cast("decimal(18)")
            * weight.cast("decimal(18)")
        )

    centroid_schema = StructType.fromDDL("attempt int, centres array<array<double>>")
    centroids = broadcast(
        create_local_df(points.sparkSession, active_runs.items(), centroid_schema)
    )
    distance = col("nearest.distance")
    weight = col("weight")
    random_bits = shiftrightunsigned(xxhash64(lit(seed), "attempt", "point"), 12)
    uniform = (random_bits + 0.5) / 2.0**52
    sums = [
        weighted_sum(col("point")[axis]).cast("double")
        for axis in range(len(FEATURE_COLUMNS))
    ]
    cluster_stats = (
        points.withColumn("attempt", explode(lit(list(active_runs))))
        .join(centroids, "attempt")
        .withColumn("nearest", _nearest_centroid(col("centres")))
        .groupBy("attempt", "nearest.segment")
        .agg(
            array(
                *(total / F.sum(weight) / _QUANTIZATION_SCALE for total in sums)
            ).alias("mean"),
            weighted_sum(distance).alias("cost"),
            F.max(struct(weight * distance / -log(uniform), "point")).alias("drawn"),
        )
    )
    clusters_by_run = defaultdict(list)
    for row in sorted(cluster_stats.collect()):
        clusters_by_run[row.attempt].append(row)
    return clusters_by_run


def _nearest_centroid(centroids: Column) -> Column:
    """Return the squared ``distance`` to the nearest centroid, and its index as ``segment``."""

    def distance_with_index(centroid: Column, index: Column) -> Column:
        deltas = [
            col("point")[axis] - centroid[axis] for axis in range(len(FEATURE_COLUMNS))
        ]
        return struct(
            sum(delta * delta for delta in deltas).alias("distance"),
            index.alias("segment"),
        )

    return array_min(transform(centroids, distance_with_index))
