"""Tests that key filters have no false negatives and that saturation does not affect results."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from airtally.llm import sieves
from airtally.llm.documents import (
    select_keyed_text,
    split_by_candidate_keys,
    exclude_documents,
)
from airtally.llm.token_counts import TokenCountCache, count_tokens
from airtally.llm.vocabulary_files import tokenizer_path
from tests.llm.corpus import documents
from tests.support import rows


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(20_000).select(col("id").alias("key"))
    key_filter = sieves.build_key_filter(keys_df.filter("key < 5000"))
    matched_keys = (
        sieves.prefilter_rows(keys_df, key_filter).toArrow()["key"].to_numpy()
    )
    assert np.array_equal(np.sort(matched_keys[matched_keys < 5000]), np.arange(5000))
    assert len(matched_keys) < 5050


def test_each_text_is_encoded_once_with_saturated_key_filter(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sieves, "_FILTER_WORDS", 1)
    texts = [(doc_id, "a" + " b" * (doc_id % 150)) for doc_id in range(400)] + [
        (0, "a")
    ] * 3
    cache_path = str(tmp_path / "cache")
    counts_df = count_tokens(
        documents(spark, texts), tokenizer_path("byte_bpe_50k.json"), cache_path
    )
    assert Counter(rows(counts_df)) == Counter(
        (doc_id, len(text), len(text.split())) for doc_id, text in texts
    )
    assert spark.read.schema(TokenCountCache.SCHEMA).parquet(cache_path).count() == 150


def test_split_selects_only_documents_with_candidate_keys(spark):
    docs = documents(spark, [(None, "a"), *((doc_id, "a") for doc_id in range(200))])
    unmatched_df, candidates_df = split_by_candidate_keys(
        docs, select_keyed_text(docs.filter("doc_id < 10 OR doc_id IS NULL"))
    )
    assert {doc_id for (doc_id,) in candidates_df.select("doc_id").collect()} == {
        None,
        *range(10),
    }
    assert rows(unmatched_df.select("doc_id")) == [
        (doc_id,) for doc_id in range(10, 200)
    ]


@pytest.mark.parametrize("filter_words", [1, 1 << 21])
def test_excludes_only_rejected_rows_regardless_of_filter_saturation(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(sieves, "_FILTER_WORDS", filter_words)
    valid_rows = [(None, "good"), (1, "good"), (1, "good"), (2, None)]
    docs = documents(
        spark, [*valid_rows, (None, "bad"), *((doc_id, "bad") for doc_id in range(300))]
    )
    filtered_df = exclude_documents(
        docs, select_keyed_text(docs.filter("text = 'bad'")).select("key.*")
    )
    assert filtered_df.dtypes == docs.dtypes
    assert Counter(
        map(tuple, filtered_df.select("doc_id", "text").collect())
    ) == Counter(valid_rows)
