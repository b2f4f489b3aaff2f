"""Tests that byte-level BPE encoding matches tiktoken and that decoding round-trips exactly."""

from collections import Counter
from hashlib import sha256
from random import Random

import pytest
from tiktoken import Encoding

from airtally.llm import byte_bpe, queries
from airtally.llm.vocabulary_files import tokenizer_path
from tests.llm.corpus import (
    documents,
    create_df,
    make_edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_final_plan, rows


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(tokenizer_path(queries.ENCODING_RANKS))


@pytest.fixture(scope="module")
def library_ids(ranks):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    encoding = Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.mark.parametrize("frequent_bytes", [0, 20_000, byte_bpe.FREQUENT_VOCAB_BYTES])
def test_edge_cases_match_tiktoken_for_any_frequent_vocab_size(
    spark, ranks, library_ids, frequent_bytes
):
    rng = Random(frequent_bytes)
    characters = [
        *map(chr, rng.sample(range(0xE000, 0x33000), 3000)),
        *" \n'st1a" * 300,
    ]
    docs = make_edge_case_rows() + [
        (n, "".join(rng.choices(characters, k=300))) for n in range(200, 230)
    ]
    encoded_df = byte_bpe.encode(
        documents(spark, docs), ranks, frequent_bytes=frequent_bytes
    )
    actual = rows(byte_bpe.decode(encoded_df, ranks))
    assert Counter(
        (doc_id, tuple(ids), decoded) for doc_id, ids, decoded in actual
    ) == Counter(
        (doc_id, tuple(library_ids(text or "")), (text or "").encode())
        for doc_id, text in docs
    )


def test_decode_avoids_shuffle_and_replaces_unknown_ids(spark, ranks):
    a_id = ranks[b"a"]
    long_ids = [ranks[b"b"]] * 300_000
    ids = [None, [], [a_id, -1, None, a_id], long_ids, long_ids, long_ids, [a_id], []]
    ids_df = with_conflicting_columns(
        create_df(spark, enumerate(ids), "doc_id int, ids array<int>")
    )
    decoded_df = byte_bpe.decode(ids_df.coalesce(1), ranks)
    expected_texts = ["", "", "a\ufffd\ufffda", *["b" * 300_000] * 3, "a", ""]
    assert rows(decoded_df) == [
        (n, ids[n] or [], text.encode()) for n, text in enumerate(expected_texts)
    ]
    assert "hashpartitioning" not in get_final_plan(decoded_df.select("doc_id"))


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_handles_empty_corpus_and_null_text(spark, ranks, docs):
    decoded_df = byte_bpe.decode(byte_bpe.encode(documents(spark, docs), ranks), ranks)
    assert rows(decoded_df) == [(doc_id, [], b"") for doc_id, _ in docs]


def test_query_hashes_token_ids_and_decoded_bytes(spark, samples, library_ids):
    expected = []
    for doc_id, text in read_sample_rows(
        samples / "sf0.001", "documents", "doc_id", "text"
    ):
        ids = library_ids(text)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert rows(queries.bpe_digests(spark, str(samples / "sf0.001"))) == sorted(
        expected
    )
