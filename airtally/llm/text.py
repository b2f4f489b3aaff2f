"""NumPy-based character classification, tokenization and shingling for batches of texts."""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Character class bit flags. Whitespace has no flags set.
LOWER, UPPER, DIGIT, MARK, SYMBOL = 1, 2, 4, 8, 16
LETTER = LOWER | UPPER
IN_WORD = LETTER | DIGIT | MARK

_SPAN_CHARACTERS = 1 << 18
_SPAN_BOUNDARY = re.compile(r"[\s.,;:/、。]")
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Tokens(NamedTuple):
    """The tokens of a batch of texts, in order. Offsets refer to the newline-joined texts."""

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    shape: np.ndarray


def tokenize(texts: Sequence[str], *, symbols: bool = False) -> Tokens:
    """Split texts into words (runs of letters, digits and marks) and, optionally, single symbols.

    ``owner`` is the index of the token's source text, ``hashes`` are case-insensitive, and
    ``shape`` encodes the character classes of the token's first and last characters.
    """
    spans = [_scan(*span, symbols) for span in characters(texts)]
    start, end, hashes, shape = map(np.concatenate, zip(*spans, strict=True))
    return Tokens(find_text_indices(texts, start), start, end, hashes, shape)


def hash_shingles(tokens: Tokens, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first token index and hash of every ``length``-token shingle within a text."""
    count = max(len(tokens.hashes) - length + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(length):
        hashes = mix64(hashes + tokens.hashes[offset : offset + count])
    start_indices = np.flatnonzero(tokens.owner[:count] == tokens.owner[length - 1 :])
    return start_indices, hashes[start_indices]


def characters(texts: Sequence[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (offset, case-folded code points, character classes) for each span of the joined texts.

    Spans end on word boundaries. Processing one at a time keeps the arrays small for long texts.
    """
    joined, offset = "\n".join(texts) + "\n", 0
    while offset < len(joined):
        span_end = _SPAN_BOUNDARY.search(
            joined, min(offset + _SPAN_CHARACTERS, len(joined) - 1)
        ).end()
        codes = np.frombuffer(
            joined[offset:span_end].encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        unique_codes = np.flatnonzero(np.bincount(codes))
        folded = np.zeros(unique_codes[-1] + 1, np.uint32)
        char_classes = np.zeros(unique_codes[-1] + 1, np.uint8)
        folded[unique_codes] = [_casefold_codepoint(chr(code)) for code in unique_codes]
        char_classes[unique_codes] = [
            _classify_character(chr(code)) for code in unique_codes
        ]
        yield offset, folded[codes], char_classes[codes]
        offset = span_end


def find_text_indices(texts: Sequence[str], offsets: np.ndarray) -> np.ndarray:
    """Map ascending ``offsets`` to text indices. A separator belongs to the text before it."""
    ends = np.cumsum([len(text) + 1 for text in texts])
    return np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(offsets, ends), prepend=0)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values * _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(32)
    return mixed


def _scan(
    offset: int, codes: np.ndarray, char_classes: np.ndarray, symbols: bool
) -> tuple[np.ndarray, ...]:
    in_word = (char_classes & IN_WORD) != 0
    boundaries = np.flatnonzero(
        np.concatenate([[True], ~(in_word[1:] & in_word[:-1]), [True]])
    )
    start, end = boundaries[:-1], boundaries[1:]
    position_in_token = np.arange(len(codes)) - np.repeat(start, end - start)
    positional_codes = (position_in_token << 21 | codes).view(np.uint64)
    hashes = np.add.reduceat(mix64(positional_codes), start)
    token_indices = np.flatnonzero(
        char_classes[start] & (IN_WORD | SYMBOL if symbols else IN_WORD)
    )
    start = start[token_indices]
    end = end[token_indices]
    shape = (
        char_classes[start].astype(np.uint64) << np.uint64(8) | char_classes[end - 1]
    )
    return start + offset, end + offset, mix64(hashes[token_indices]), shape


def _casefold_codepoint(character: str) -> int:
    folded = character.casefold()
    return ord(folded if len(folded) == 1 else character.lower()[0])


def _classify_character(character: str) -> int:
    if character.isalpha():
        return UPPER if character.isupper() else LOWER
    if character.isspace():
        return 0
    return {"N": DIGIT, "M": MARK}.get(unicodedata.category(character)[0], SYMBOL)
