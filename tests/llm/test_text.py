"""Test vectorized tokenization and shingling against plain string operations."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm.text import hash_shingles, tokenize
from tests.llm.corpus import generate_text

text_lists = st.lists(st.text("abAB1é \n.!-", max_size=30), min_size=1, max_size=5)


@settings(deadline=None, database=None)
@given(text_lists, st.booleans())
def test_tokens_match_regex_and_hashes_are_case_insensitive(batch, symbols):
    pattern = r"\w+|[^\w\s]" if symbols else r"\w+"
    expected = [
        (n, word) for n, text in enumerate(batch) for word in re.findall(pattern, text)
    ]
    tokens = tokenize(batch, symbols=symbols)
    joined = "\n".join(batch)
    token_texts = [
        joined[start:end] for start, end in zip(tokens.start, tokens.end, strict=True)
    ]
    assert list(zip(tokens.owner, token_texts, strict=True)) == expected

    pairs = set(zip(map(str.lower, token_texts), tokens.hashes, strict=True))
    assert len(pairs) == len(set(tokens.hashes)) == len({word for word, _ in pairs})


def test_shingles_respect_document_boundaries_and_word_order():
    start_indices, hashes = hash_shingles(tokenize(["a b c", "", "d", "B a b"]), 2)
    assert start_indices.tolist() == [0, 1, 4, 5]
    assert hashes[0] == hashes[3] != hashes[2]


def test_long_text_hashes_match_per_word_hashes():
    text = generate_text(0, 150_000)
    assert np.array_equal(
        tokenize([text]).hashes, tokenize(["x", *text.split()]).hashes[1:]
    )
