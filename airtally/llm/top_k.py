"""Exact top-k inner product search using the no-random-access (NRA) algorithm.

See Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware", 2001.
"""

from collections.abc import Iterator
from itertools import product
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from airtally.plans.staging import staged

# Scan depths, as fractions of the sorted lists, at which the stopping condition is checked.
_CHECKPOINTS = (1 / 16, 1 / 4, 1 / 2, 3 / 4, 7 / 8, 15 / 16, 31 / 32, 1)
_QUERY_BATCH_SIZE = 64
_INT64_INFO = np.iinfo(np.int64)
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each x in ``embedding`` to floor(``scale`` * x).

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    shard_rows: int = 8192,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product.

    Both inputs have ``vec_id`` and an integer ``vector``. The output has ``query_id``, ``rank``
    (starting at 1), ``vec_id`` and ``score``. Ties are broken by the smaller id. If
    ``exclude_self`` is set, a query never matches its own id.

    Candidates are partitioned into shards of about ``shard_rows`` rows and queries into blocks of
    about ``block_rows`` rows. Both are hash-partitioned by id, so duplicate vectors do not cause
    skew. Each task searches one shard's sorted lists for one block of queries, and only its local
    top-k results are shuffled and merged.

    Rows with a null id, vector or component are dropped. Duplicate ids are resolved by keeping the
    smallest vector. Shorter vectors are treated as zero-padded, and scores that overflow 64 bits
    are clamped to the bigint range. Other columns are ignored, and the result is empty if either
    input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _valid_vectors(queries)
    candidates = _valid_vectors(candidates)
    num_blocks = max(ceil(queries.count() / block_rows), 1)
    num_shards = max(ceil(candidates.count() / shard_rows), 1)
    query_blocks = queries.withColumns(
        {
            "block": _hash_partition_id(num_blocks),
            "shard": _explode_partition_ids(num_shards),
        }
    )
    candidate_shards = candidates.withColumns(
        {
            "block": _explode_partition_ids(num_blocks),
            "shard": _hash_partition_id(num_shards),
        }
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_shard(block, shard, k + exclude_self), _HITS_SCHEMA
        )

    hits = (
        query_blocks.groupBy("block", "shard")
        .cogroup(candidate_shards.groupBy("block", "shard"))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )
    if exclude_self:
        hits = hits.filter(col("query_id") != col("vec_id"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def threshold_top_k(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of each query's top ``k`` ``vectors`` and the scan depth it reached.

    Each dimension's values are sorted by descending magnitude, which supports both positive and
    negative weights. The components scanned so far give a partial score, and no unseen component
    exceeds the next value in its list in magnitude. This gives lower and upper bounds on the score.
    A query stops once every vector outside the top ``k`` by lower bound has an upper bound below
    the k-th largest lower bound.
    """
    num_vectors = len(vectors)
    order = np.argsort(-abs(vectors), axis=0, kind="stable")
    sorted_lists = np.take_along_axis(vectors, order, axis=0)
    # Scale the scores to leave room for a tie-breaker that favours earlier rows.
    weights = queries * num_vectors
    tie_breaker = np.arange(num_vectors)[::-1].astype(vectors.dtype)

    seen_values = np.zeros_like(vectors)
    unseen_mask = np.ones_like(vectors)
    top_indices = np.zeros((len(queries), k), np.intp)
    stop_depths = np.zeros(len(queries), np.intp)
    prev_depth = 0
    for depth in sorted({ceil(fraction * num_vectors) for fraction in _CHECKPOINTS}):
        np.put_along_axis(
            seen_values, order[prev_depth:depth], sorted_lists[prev_depth:depth], axis=0
        )
        np.put_along_axis(unseen_mask, order[prev_depth:depth], 0, axis=0)
        prev_depth = depth
        unseen_bounds = unseen_mask * abs(sorted_lists[min(depth, num_vectors - 1)])
        active_queries = np.flatnonzero(stop_depths == 0)
        for start in range(0, len(active_queries), _QUERY_BATCH_SIZE):
            batch = active_queries[start : start + _QUERY_BATCH_SIZE]
            partial_scores = weights[batch] @ seen_values.T + tie_breaker
            max_error = abs(weights[batch]) @ unseen_bounds.T
            lower = partial_scores - max_error
            upper = partial_scores + max_error
            top_indices[batch] = np.argpartition(lower, -k, axis=1)[:, -k:]
            threshold = np.take_along_axis(lower, top_indices[batch], axis=1).min(
                axis=1, keepdims=True
            )
            stop_depths[batch[(upper >= threshold).sum(axis=1) == k]] = depth
    return top_indices, stop_depths


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    """Yield one shard's top-k candidates for a block of queries, with their exact scores."""
    for (query_ids, queries), (candidate_ids, vectors) in product(
        _iter_matrices(block), _iter_matrices(shard)
    ):
        common_dims = min(queries.shape[1], vectors.shape[1])
        queries, vectors = _cast_to_exact_dtype(
            queries[:, :common_dims], vectors[:, :common_dims]
        )
        top_indices, _ = threshold_top_k(queries, vectors, min(k, len(candidate_ids)))
        for indices in top_indices.T:
            scores = np.clip(
                (queries * vectors[indices]).sum(axis=1),
                _INT64_INFO.min,
                _INT64_INFO.max,
            )
            yield pa.record_batch(
                [query_ids, candidate_ids[indices], scores.astype(np.int64)],
                schema=_HITS_SCHEMA,
            )


def _iter_matrices(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (ids, matrix) pairs grouped by vector length, each sorted by id.

    Vectors with very large components are yielded separately, so that only they incur the cost of
    arbitrary-precision arithmetic.
    """
    table = table.sort_by("vec_id")
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    for length in np.unique(lengths):
        group = table.filter(lengths == length)
        vectors = (
            pc.list_flatten(group["vector"]).to_numpy().reshape(len(group), length)
        )
        has_large_values = (abs(vectors.astype(float)) > 2**20).any(axis=1)
        for mask in (~has_large_values, has_large_values):
            if mask.any():
                yield group["vec_id"].to_numpy()[mask], vectors[mask]


def _cast_to_exact_dtype(
    queries: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both arrays to the fastest dtype that represents every score bound exactly."""
    score_bound = (
        abs(queries.astype(float)) @ abs(vectors.astype(float)).max(axis=0)
    ).max()
    scaled_bound = (score_bound + 1) * len(vectors)
    dtype = (
        np.float64
        if scaled_bound < 2**52
        else np.int64 if scaled_bound < 2**62 else object
    )
    return queries.astype(dtype), vectors.astype(dtype)


def _valid_vectors(vectors: DataFrame) -> DataFrame:
    non_null = vectors.filter(isnotnull("vec_id") & forall("vector", isnotnull))
    min_vector = F.min(col("vector").cast("array<bigint>")).alias("vector")
    return staged(
        non_null.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(min_vector)
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))
