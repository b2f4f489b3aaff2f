"""Test top-k search against a brute-force reference implementation."""

from math import inf, nan
from random import Random

import numpy as np
import pytest

from airtally.llm import queries, queries_sql
from airtally.llm.top_k import quantize, threshold_top_k, top_inner_products
from tests.llm.corpus import create_df, run_sql, with_conflicting_columns
from tests.support import assert_same_rows, rows


def brute_force_top_k(query_vectors, vectors, k, exclude_own):
    for query_id, query in query_vectors:
        scores = [
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in vectors
            if not (exclude_own and vec_id == query_id)
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, min(-neg_score, 2**63 - 1)


def table(spark, vectors):
    return with_conflicting_columns(
        create_df(spark, vectors, "vec_id bigint, vector array<bigint>")
    )


@pytest.mark.parametrize(("k", "exclude_own"), [(5, True), (1, False), (400, True)])
def test_handles_ties_duplicates_and_edge_cases_across_tiles(spark, k, exclude_own):
    rng = Random(k)
    edge_cases = [
        [],
        [0] * 6,
        [3],
        [1] * 9,
        [2**40, 1, 0, 0, 0, -1],
        [2**22 + 1, 2**29, 0, 0, 1, 1],
    ]
    random_vectors = [[rng.randint(-2, 2) for _ in range(6)] for _ in range(200)]
    vectors = list(
        enumerate(
            [*edge_cases, *random_vectors, *[[2, 2, -2, 0, 1, 1]] * 100], start=-3
        )
    )
    query_vectors = vectors[:10] + vectors[10::25]
    invalid_rows = [(None, [9] * 6), (900, None), (901, [9, None])]
    result_df = top_inner_products(
        table(spark, query_vectors + invalid_rows),
        table(spark, vectors + vectors[:20] + invalid_rows),
        k,
        exclude_own,
        shard_rows=64,
        block_rows=8,
    )
    assert rows(result_df) == list(
        brute_force_top_k(query_vectors, vectors, k, exclude_own)
    )


def test_threshold_scan_stops_early_when_few_vectors_dominate():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-3, 4, (1600, 8)).astype(float)
    vectors[[5, 50, 500]] = -100
    top_indices, scan_depths = threshold_top_k(np.full((1, 8), -1.0), vectors, 3)
    assert sorted(top_indices[0]) == [5, 50, 500] and scan_depths[0] == 100


def test_quantize_floors_components_and_drops_invalid_embeddings(spark):
    embeddings = [[0.5, -0.001, 0.0039], [], None, [1.0, None], [nan], [inf], [-inf]]
    embeddings_df = create_df(
        spark, enumerate(embeddings), "vec_id bigint, embedding array<float>"
    )
    assert rows(quantize(embeddings_df)) == [(0, [128, -1, 0]), (1, [])]


@pytest.mark.parametrize(
    ("asked", "listed"), [([], [(0, [1])]), ([(0, [1])], []), ([(0, [1])], [(0, [1])])]
)
def test_returns_empty_result_without_queries_or_candidates(spark, asked, listed):
    assert rows(top_inner_products(table(spark, asked), table(spark, listed), 5)) == []


def test_query_matches_reference_sql(spark, samples):
    data_dir = samples / "sf0.1"
    expected = run_sql(data_dir, "embeddings", queries_sql.NEAREST_VECTORS)
    assert_same_rows(queries.nearest_vectors(spark, str(data_dir)), expected)
