"""Tests for SimHash fingerprints, Golay indices and near-duplicate groups against brute force."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from airtally.llm import queries, sieves
from airtally.llm.golay import with_nearby_indices
from airtally.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    fingerprint_edges,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    documents,
    create_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import rows


def reference_fingerprint(text, shingle_words=3):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    offsets = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    hash_bits = [
        f"{xxh64_intdigest(' '.join(words[n : n + shingle_words]).encode(), 42):064b}"
        for n in offsets
    ]
    majority_bits = (
        "01"[2 * column.count("1") > len(hash_bits)]
        for column in zip(*hash_bits, strict=True)
    )
    return int("".join(majority_bits) or "0", 2)


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_groups(docs):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    distinct_fingerprints = {fp for _, fp in doc_fingerprints}
    components = reference_components(
        distinct_fingerprints,
        (
            pair
            for pair in combinations(distinct_fingerprints, 2)
            if distance(*pair) <= 2
        ),
    )
    ids_by_component = defaultdict(set)
    for doc_id, fp in doc_fingerprints:
        ids_by_component[components[fp]].add(doc_id)
    return [
        (doc_id, fp, min(ids_by_component[components[fp]] - {None}, default=None))
        for doc_id, fp in doc_fingerprints
    ]


@pytest.mark.parametrize("length", [1, 3, 5])
def test_fingerprint_matches_reference_implementation(length):
    for _, text in make_edge_case_rows():
        assert fingerprint(text or "", length) % 2**64 == reference_fingerprint(
            text, length
        )


def test_words_within_two_bits_share_a_golay_index(spark):
    rng = Random(0)
    centres = [rng.getrandbits(23) for _ in range(20)]
    flip_masks = [1 << a | 1 << b for a in range(23) for b in range(a + 1)]
    words = {(centre ^ mask,) for centre in centres for mask in [0, *flip_masks]}
    nearby_indices, own_index = defaultdict(set), {}
    indexed_df = with_nearby_indices(create_df(spark, words, "word bigint"), "word")
    for word, index, is_own in rows(indexed_df, "word", "index", "is_own"):
        nearby_indices[word].add(index)
        if is_own:
            own_index[word] = index

    assert {len(indices) for indices in nearby_indices.values()} == {1, 6}
    assert len(own_index) == len(words) and max(own_index.values()) < 4096
    for centre in centres:
        assert all(
            nearby_indices[centre] & nearby_indices[centre ^ mask]
            for mask in flip_masks
        )
        assert all(
            own_index[centre] in nearby_indices[centre ^ 1 << bit] for bit in range(23)
        )


@pytest.mark.parametrize(
    ("max_distance", "crowd"),
    [(0, 128), (1, 2), (2, 1000), (2, 4), (2, 1), (3, 6), (4, 20)],
)
def test_edges_yield_same_components_as_all_pairs_comparison(
    spark, max_distance, crowd
):
    rng, fingerprints = Random(max_distance), set()
    for cluster_size in [2] * 150 + [5] * 20 + [40]:
        cluster = [rng.getrandbits(64)]
        while len(cluster) < cluster_size:
            num_flips = rng.randint(max(max_distance, 1), max_distance + 1)
            flipped_bits = rng.sample(range(64), num_flips)
            cluster.append(rng.choice(cluster) ^ sum(1 << bit for bit in flipped_bits))
        fingerprints.update(fp - 2**63 for fp in cluster)

    fingerprints_df = create_df(
        spark, [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    edges = rows(fingerprint_edges(fingerprints_df, max_distance, crowd).distinct())
    all_pairs_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    assert all(distance(*edge) <= max_distance for edge in edges)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, all_pairs_edges
    )


def test_groups_edge_cases_exact_duplicates_and_transitive_matches(spark):
    words = generate_text(0, 3000).split()
    edited_docs = [(300 - n, " ".join(words[4 * n :])) for n in range(25)]
    docs = [
        *make_edge_case_rows(),
        *edited_docs,
        *((n, "The same text") for n in range(1000, 1400)),
    ]
    actual = rows(near_duplicate_groups(documents(spark, docs)).drop("text_hash"))
    expected = brute_force_groups(docs)
    assert Counter(
        (doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in actual
    ) == Counter(expected)
    assert (
        len(
            {
                component_id
                for doc_id, _, component_id in expected
                if doc_id in range(276, 301)
            }
        )
        < 10
    )


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    texts = [(3, "A b c"), (2, "a  B c"), (2, "a  B c"), (None, "a b c")]
    docs = documents(spark, [*texts, (5, None), (4, ""), (6, "d")])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert rows(deduplicated_df.select("doc_id", "key")) == [
        (2, "key"),
        (4, "key"),
        (6, "key"),
    ]


def test_saturated_key_filter_does_not_affect_deduplication(spark, monkeypatch):
    monkeypatch.setattr(sieves, "_FILTER_WORDS", 1)
    docs = documents(spark, [(doc_id, f"word {doc_id % 20}") for doc_id in range(400)])
    assert rows(drop_near_duplicates(docs).select("doc_id")) == [
        (n,) for n in range(20)
    ]


def test_empty_input_returns_no_groups(spark):
    assert rows(near_duplicate_groups(documents(spark, []))) == []


def test_query_matches_brute_force(spark, samples):
    docs = read_sample_rows(samples / "sf0.001", "documents", "doc_id", "text")
    expected = sorted(
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in brute_force_groups(docs)
    )
    assert rows(queries.simhash_groups(spark, str(samples / "sf0.001"))) == expected
