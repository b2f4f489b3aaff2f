"""Cached token counts, computed once per distinct text and tokenizer."""

import codecs
import hashlib
import os
import re
from collections.abc import Callable
from importlib.metadata import version
from itertools import batched
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8, octet_length, sha2, unhex
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from airtally.llm.documents import TextTransform, select_keyed_text, map_texts
from airtally.llm.sieves import build_key_filter, prefilter_rows
from airtally.llm.vocabulary_files import read_tokenizer_file
from airtally.plans.groups import salted_join
from airtally.plans.staging import create_local_df, staged
from airtally.sources.folders import Folder

_DIGEST_COLUMNS = ["tokenizer_digest", "content_digest"]
_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
# Latin, Greek and Cyrillic letters whose classification is stable across Unicode versions.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ɏά-ώЀ-ҁ]++"
_PLAIN_WORD = re.compile(f" ?{_LETTERS}")
# Match a space and a run of letters followed by ASCII whitespace, a digit or punctuation;
# otherwise match everything up to the next word's leading space.
_WORD = re.compile(rf" {_LETTERS}(?=[\0-@])|.[^ ]*+(?: (?!\S)[^ ]*+)*+", re.DOTALL)
_WORD_CACHE_SIZE = 1_000_000

TokenCounter = Callable[[list[str]], list[int]]


class TokenCountCache:
    """Parquet cache of token counts on shared storage, keyed by tokenizer and content digest."""

    SCHEMA = (
        "content_digest binary, n_tokens bigint, tokenizer_digest string, batch string"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def read(self, tokenizer_digest: str) -> DataFrame:
        """Read one tokenizer's counts, deduplicating entries written by concurrent runs."""
        if Folder(self.spark, self.path).exists():
            entries = self.spark.read.schema(self.SCHEMA).parquet(self.path)
        else:
            entries = create_local_df(self.spark, [], StructType.fromDDL(self.SCHEMA))
        tokenizer_entries = entries.filter(col("tokenizer_digest") == tokenizer_digest)
        return tokenizer_entries.groupBy(*_DIGEST_COLUMNS).agg(
            F.min("n_tokens").alias("n_tokens")
        )

    def append(self, tokenizer_digest: str, counts: DataFrame) -> None:
        """Write counts to a new batch partition so that concurrent runs do not conflict."""
        counts.write.parquet(
            f"{self.path}/tokenizer_digest={tokenizer_digest}/batch={uuid4().hex}"
        )


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row, including duplicates.

    ``tokenizer_file`` is a tokenizers ``.json`` file or a sentencepiece ``.model`` file. No special
    tokens are added, and truncation and padding are disabled. Special token strings within a text
    follow the library's own handling.

    Texts are looked up in the cache at ``cache_path`` by their SHA-256 and a digest of the
    tokenizer file and library version. Cache misses are deduplicated and encoded, and their counts
    are appended to the cache. All other joins use digests rather than text. The only normalisation
    is conversion to valid UTF-8, with null treated as empty, so case, whitespace and Unicode
    composition all affect the counts.

    Null ids are kept, other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    library = _LIBRARIES.get(Path(tokenizer_file).suffix)
    if library is None:
        raise ValueError(f"a tokenizer's file must end in one of {list(_LIBRARIES)}")
    model = read_tokenizer_file(tokenizer_file)
    tokenizer_digest = hashlib.sha256(
        f"{library} {version(library)} ".encode() + model
    ).hexdigest()
    cache = TokenCountCache(spark, cache_path)

    texts = select_keyed_text(docs)
    n_bytes = octet_length("text").cast("bigint").alias("n_bytes")
    doc_digests = staged(texts.select("key", n_bytes, _content_digest())).withColumn(
        "tokenizer_digest", lit(tokenizer_digest)
    )
    cache_misses = staged(
        doc_digests.groupBy(*_DIGEST_COLUMNS)
        .agg(F.min("key").alias("key"))
        .join(cache.read(tokenizer_digest), _DIGEST_COLUMNS, "left_anti")
        .select("key")
    )
    if not cache_misses.isEmpty():
        broadcast_model = spark.sparkContext.broadcast(model)

        def make_transform() -> TextTransform:
            counter = _make_counter(library, broadcast_model.value)
            return lambda batch: [counter(batch)]

        uncached_texts = _select_texts_by_key(
            texts, cache_misses, doc_digests.select("key").exceptAll(cache_misses)
        )
        counts = map_texts(
            uncached_texts.select(_content_digest(), "text"),
            make_transform,
            "n_tokens bigint",
        )
        cache.append(tokenizer_digest, counts)

    doc_counts = salted_join(
        doc_digests, cache.read(tokenizer_digest), _DIGEST_COLUMNS, spread_by=["key"]
    )
    return doc_counts.select("key.doc_id", "n_bytes", "n_tokens")


def _select_texts_by_key(
    texts: DataFrame, selected_keys: DataFrame, other_keys: DataFrame
) -> DataFrame:
    """Return one row of ``texts`` for each key in ``selected_keys``.

    ``other_keys`` must contain the keys of all remaining rows. Rows that are definitely not in
    ``other_keys`` are selected without a shuffle. Only rows that pass both Bloom filters, such as
    duplicates, are shuffled for an exact join.
    """
    selected_filter = build_key_filter(selected_keys)
    other_filter = build_key_filter(other_keys)
    definite_matches = prefilter_rows(texts, lambda hashes: ~other_filter(hashes))
    possible_matches = prefilter_rows(
        texts, lambda hashes: other_filter(hashes) & selected_filter(hashes)
    )
    return definite_matches.unionByName(
        possible_matches.dropDuplicates(["key"]).join(selected_keys, "key", "left_semi")
    )


def _content_digest() -> Column:
    return unhex(sha2(make_valid_utf8("text"), 256)).alias("content_digest")


def _make_counter(library: str, model: bytes) -> TokenCounter:
    if library == "sentencepiece":
        processor = SentencePieceProcessor(model_proto=model)
        return lambda texts: [
            len(ids) for ids in processor.encode(texts, num_threads=1)
        ]

    # Disable tokenizer parallelism because each Spark task has a single core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count(texts: list[str]) -> list[int]:
        return [
            len(encoding)
            for batch in batched(texts, 1024)
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]

    if _can_split_on_words(tokenizer):
        return _with_word_cache(_make_word_counter(tokenizer, count))
    return count


def _can_split_on_words(tokenizer: Tokenizer) -> bool:
    """Return whether splitting a text into ``_WORD`` matches is guaranteed to preserve its tokens."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        )
        and not any(token.content[:1].isalpha() for token in added_tokens)
    )


def _make_word_counter(
    tokenizer: Tokenizer, fallback_counter: TokenCounter
) -> TokenCounter:
    """Build a counter for individual words that gives the same results as ``fallback_counter``.

    A letters-only word is a single pre-token, so it is passed directly to the tokenizer's model.
    """
    alphabet = set(ByteLevel.alphabet())
    substitute_chars = iter(sorted(char for char in alphabet if ord(char) > 255))
    byte_to_char = "".join(
        chr(n) if chr(n) in alphabet else next(substitute_chars) for n in range(256)
    )
    tokenize_word = tokenizer.model.tokenize

    def count_word(word: str) -> int:
        if _PLAIN_WORD.fullmatch(word):
            return len(
                tokenize_word(
                    codecs.charmap_decode(word.encode(), "strict", byte_to_char)[0]
                )
            )
        return fallback_counter([word])[0]

    return lambda words: [count_word(word) for word in words]


def _with_word_cache(counter: TokenCounter) -> TokenCounter:
    """Memoize counts for recent words, which gives the same results several times faster."""
    word_cache: dict[str, int] = {}

    def count_by_words(texts: list[str]) -> list[int]:
        if len(word_cache) > _WORD_CACHE_SIZE:
            word_cache.clear()
        words_per_text = [_WORD.findall(text) for text in texts]
        uncached_words = list(set().union(*words_per_text).difference(word_cache))
        word_cache.update(zip(uncached_words, counter(uncached_words), strict=True))
        return [sum(map(word_cache.__getitem__, words)) for words in words_per_text]

    return count_by_words
