"""Test cached token counts against the underlying tokenizer libraries."""

import random
from collections import Counter
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from airtally.llm import queries
from airtally.llm.token_counts import TokenCountCache, count_tokens
from airtally.llm.vocabulary_files import tokenizer_path
from tests.llm.corpus import documents, make_edge_case_rows, read_sample_rows
from tests.support import rows


def reference_token_counter(name):
    path = tokenizer_path(name)
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_edge_case_counts_match_reference_tokenizer(spark, tmp_path, name):
    count = reference_token_counter(name)
    counts_df = count_tokens(
        documents(spark, make_edge_case_rows()), tokenizer_path(name), str(tmp_path)
    )
    assert Counter(rows(counts_df)) == Counter(
        (doc_id, len((text or "").encode()), count(text or ""))
        for doc_id, text in make_edge_case_rows()
    )


def test_random_text_with_whitespace_and_special_tokens_matches_reference(
    spark, tmp_path
):
    fragments = [
        *"    \n\t\x1c\x85\xa0'.,1×éяώ語́_",
        "the",
        "ing",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    count = reference_token_counter("byte_bpe_50k.json")
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(5000)]
    docs_df = documents(spark, enumerate(texts))
    actual = rows(
        count_tokens(docs_df, tokenizer_path("byte_bpe_50k.json"), str(tmp_path))
    )
    assert [n_tokens for *_, n_tokens in actual] == [count(text) for text in texts]


def test_encodes_only_distinct_cache_misses_and_reuses_hits(spark, tmp_path):
    def get_token_counts(texts, name="byte_bpe_50k.json"):
        docs_df = documents(spark, enumerate(texts))
        return [
            n for *_, n in rows(count_tokens(docs_df, tokenizer_path(name), cache.path))
        ]

    def read_cache():
        return spark.read.schema(TokenCountCache.SCHEMA).parquet(cache.path)

    cache = TokenCountCache(spark, str(tmp_path / "cache"))
    assert get_token_counts(["a b"] * 50 + [None, ""]) == [2] * 50 + [0, 0]
    assert read_cache().count() == 2

    # Cache a lower count alongside the correct one to distinguish a hit from a recomputation.
    cache.append(
        read_cache().first().tokenizer_digest,
        read_cache()
        .filter("n_tokens = 2")
        .selectExpr("content_digest", "1L AS n_tokens"),
    )
    assert get_token_counts(["a b", "a b c"]) == [1, 3]
    assert read_cache().count() == 4
    assert get_token_counts(["a b"], "piece_bpe_32k.model") == [2]
    assert len(list(Path(cache.path).iterdir())) == 2


def test_empty_input_does_not_create_cache(spark, tmp_path):
    path = tokenizer_path("byte_bpe_50k.json")
    assert rows(count_tokens(documents(spark, []), path, str(tmp_path / "cache"))) == []
    assert not (tmp_path / "cache").exists()


def test_query_flags_documents_exceeding_context_length(spark, samples):
    count = reference_token_counter(queries.COUNTING_TOKENIZER)
    data_dir = samples / "sf0.001"
    assert rows(queries.token_counts(spark, str(data_dir))) == sorted(
        (doc_id, len(text.encode()), count(text), count(text) > 1024)
        for doc_id, text in read_sample_rows(data_dir, "documents", "doc_id", "text")
    )
