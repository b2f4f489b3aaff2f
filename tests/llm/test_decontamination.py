"""Tests for containment search against a brute-force comparison of all document-item pairs."""

import re
import unicodedata
from collections import Counter

import pytest

from airtally.llm import queries
from airtally.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    documents,
    create_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import rows

PAIR_COLUMNS = ("doc_id", "item_id", "shared_shingles", "item_shingles")


def shingle_set(text):
    words = re.findall(r"[^\W_]+", unicodedata.normalize("NFKC", text or "").casefold())
    return {tuple(words[n : n + 5]) for n in range(len(words) - 4)}


def brute_force_matches(docs, items, threshold=0.8):
    shingled_items = [(item_id, shingle_set(text)) for item_id, text in set(items)]
    return Counter(
        (doc_id, item_id, len(item_shingles & doc_shingles), len(item_shingles))
        for doc_id, doc_shingles in (
            (doc_id, shingle_set(text)) for doc_id, text in set(docs)
        )
        for item_id, item_shingles in shingled_items
        if item_shingles
        and len(item_shingles & doc_shingles) / len(item_shingles) >= threshold
    )


def benchmark(spark, items):
    return with_conflicting_columns(
        create_df(spark, items, "item_id bigint, text string")
    )


@pytest.mark.parametrize("threshold", [0.8, 0.3])
def test_finds_complete_truncated_and_split_items_of_any_length(spark, threshold):
    items = [
        (num_words, generate_text(num_words, num_words))
        for num_words in (4, 5, 6, 14, 20, 21, 44, 70, 400)
    ]
    docs = make_edge_case_rows()
    for item_id, text in items:
        words = text.split()
        filler = generate_text(1000 + item_id, 3000)
        threshold_length = 4 + (len(words) - 4) * 4 // 5
        midpoint = len(words) // 2
        variants = [
            f"{filler} {text.upper().replace(' ', ',\n')}. {filler}",
            " ".join(words[:threshold_length]),
            " ".join(words[: threshold_length - 1]),
            " ".join([*words[midpoint - 2 :], filler, *words[: midpoint + 2]]),
        ]
        docs += [(1000 * item_id + n, variant) for n, variant in enumerate(variants)]
    docs += [(n, items[3][1]) for n in range(200, 400)]
    items += [
        items[3],
        (None, " ".join(generate_text(100, 130_000).split()[-30:])),
        (1, None),
        (2, ""),
        (3, generate_text(104, 40)),
        (3, generate_text(101, 40)),
    ]
    matches_df = find_contamination(
        documents(spark, docs), benchmark(spark, items), 5, threshold
    )
    assert Counter(rows(matches_df, *PAIR_COLUMNS)) == brute_force_matches(
        docs, items, threshold
    )


def test_filter_preserves_schema_duplicates_and_clean_rows_with_shared_id(spark):
    item_text = generate_text(1, 30)
    clean_rows = [(1, generate_text(2, 30)), (2, None), (2, None), (None, "")]
    docs = documents(spark, [*clean_rows, (1, f"Q: {item_text}?"), (None, item_text)])
    filtered_df = drop_contaminated(docs, benchmark(spark, [(0, item_text)]))
    assert filtered_df.dtypes == docs.dtypes
    assert rows(filtered_df.select("doc_id", "text")) == clean_rows


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [(0, generate_text(0, 9))]), ([(0, generate_text(0, 9))], [])],
)
def test_empty_corpus_or_benchmark_returns_no_matches(spark, docs, items):
    assert (
        rows(find_contamination(documents(spark, docs), benchmark(spark, items))) == []
    )


def test_query_matches_brute_force(spark, samples):
    data_dir = samples / "sf0.01"
    expected = brute_force_matches(
        read_sample_rows(data_dir, "documents", "doc_id", "text"),
        read_sample_rows(data_dir, "benchmark", "item_id", "text"),
    )
    matches_df = queries.benchmark_leaks(spark, str(data_dir))
    assert expected and Counter(rows(matches_df, *PAIR_COLUMNS)) == expected
