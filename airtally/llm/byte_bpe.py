"""Byte-level BPE tokenisation that encodes each distinct word in the corpus only once."""

import base64
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    collect_set,
    concat,
    explode_outer,
    floor,
    get,
    greatest,
    lit,
    log2,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType
from tiktoken import Encoding

from airtally.llm.documents import select_keyed_text, slice_batches
from airtally.llm.vocabulary_files import read_tokenizer_file
from airtally.plans.staging import create_local_df, staged

# Pre-tokenisation regex used by GPT-2 and the vocabularies derived from it.
SPLIT_PATTERN = (
    r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
FREQUENT_VOCAB_BYTES = 24 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_FREQUENT_WORD_LENGTH = 1024
_ASSEMBLY_BATCH_BYTES = 1 << 20
_IDS_PER_ROW = 8
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}".encode()

Ranks = dict[bytes, int]


def read_ranks(path: str) -> Ranks:
    """Read the token-to-id mapping from a ``.tiktoken`` file."""
    lines = (line.split() for line in read_tokenizer_file(path).splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    frequent_bytes: int = FREQUENT_VOCAB_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, matching tiktoken without special tokens.

    Texts are exploded into words (matches of ``pattern``). One shuffle finds the distinct words,
    each is encoded once, and the ids are joined back and sorted by position.

    Word counts are heavily skewed, so frequent and rare words are joined separately. The most
    frequent words, up to ``frequent_bytes``, are broadcast. Only rare word occurrences and their
    positions are shuffled by word, then joined to their document's compressed word indices. Texts
    are never shuffled, and the ids do not depend on the frequency cutoff.

    Null or empty text produces no token ids. Null document ids and duplicate rows are preserved,
    other columns are ignored, and empty input returns no rows.

    Word arrays are much larger than their source texts, so this sets the session's Arrow batch
    limit to 16 MB unless one is already configured.
    """
    spark = docs.sparkSession
    spark.conf.set(
        _ARROW_BATCH_BYTES_CONF, spark.conf.get(_ARROW_BATCH_BYTES_CONF, "16m")
    )
    matches = regexp_extract_all("text", lit(_to_java_pattern(spark, pattern)), 0)
    doc_words = select_keyed_text(docs).select("key", matches.alias("words"))
    # Use explode_outer: with explode, the planner infers a filter that evaluates the regex again.
    occurrences = doc_words.select(explode_outer("words").alias("word"))
    vocabulary = staged(
        _with_token_ids(occurrences.groupBy("word").count().dropna(), ranks)
    )

    frequent_vocab = _collect_frequent_words(vocabulary, frequent_bytes)
    frequent_words, frequent_ids = (
        spark.sparkContext.broadcast(frequent_vocab[name].combine_chunks())
        for name in ("word", "ids")
    )
    sorted_by_position = sort_array(collect_set(struct("position", "ids")))
    rare_ids = staged(
        _rare_word_occurrences(doc_words, frequent_words)
        .join(vocabulary, "word")
        .groupBy("key")
        .agg(sorted_by_position["ids"].alias("rare_ids"))
    )
    indexed_docs = _encode_word_indices(doc_words, frequent_words).join(
        rare_ids, "key", "left"
    )
    return _assemble_token_ids(
        indexed_docs.select("key.doc_id", "outline", "rare_ids"), frequent_ids
    )


def decode(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the ``decoded`` bytes for every row.

    The ids are exploded in small chunks, since an extra row costs more than a lookup, and each id
    is broadcast-joined to its token bytes. A document's rows stay contiguous and ordered, so they
    can be regrouped without a shuffle.

    Null ``ids`` are treated as empty. An id that is null or not in ``ranks`` decodes to U+FFFD.
    """
    tokens = create_local_df(
        encoded.sparkSession, ranks.items(), StructType.fromDDL("token binary, id int")
    )
    positions = sequence(lit(1), greatest(F.size("ids"), lit(1)), lit(_IDS_PER_ROW))
    chunks = (
        encoded.select("doc_id", coalesce("ids", array()).alias("ids"))
        .withColumn("position", explode_outer(positions))
        .withColumns(
            {"ids": F.slice("ids", "position", _IDS_PER_ROW), "decoded": lit(b"")}
        )
    )
    for i in range(_IDS_PER_ROW):
        fallback = when(F.size("ids") > i, lit(_REPLACEMENT_CHAR)).otherwise(lit(b""))
        chunks = (
            chunks.withColumn("id", get("ids", i))
            .join(broadcast(tokens), "id", "left")
            .withColumn("decoded", concat("decoded", coalesce("token", fallback)))
            .drop("id", "token")
        )
    return chunks.mapInArrow(
        _regroup_documents, chunks.drop("position").schema.toNullable()
    )


def _with_token_ids(words: DataFrame, ranks: Ranks) -> DataFrame:
    """Add an ``ids`` column with the BPE token ids of each ``word``."""
    broadcast_ranks = words.sparkSession.sparkContext.broadcast(ranks)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _build_encoding(r"[\s\S]+", broadcast_ranks.value)
        for batch in batches:
            ids = [encoding.encode_ordinary(word) for word in batch["word"].to_pylist()]
            yield batch.append_column("ids", pa.array(ids, pa.list_(pa.int32())))

    return words.mapInArrow(encode_words, "word string, count bigint, ids array<int>")


def _collect_frequent_words(vocabulary: DataFrame, budget_bytes: int) -> pa.Table:
    """Collect the top words and their ids that fit in ``budget_bytes``, most frequent first."""
    short_words = vocabulary.filter(octet_length("word") <= _MAX_FREQUENT_WORD_LENGTH)
    count_bucket = floor(8 * log2("count"))
    sizes = short_words.groupBy(count_bucket).agg(
        F.sum(octet_length("word") + 4 * F.size("ids") + 8)
    )
    within_budget = lit(False)
    for bucket, size in sorted(sizes.collect(), reverse=True):
        budget_bytes -= size
        if budget_bytes >= 0:
            within_budget = count_bucket >= bucket
    return (
        short_words.filter(within_budget).toArrow().sort_by([("count", "descending")])
    )


def _rare_word_occurrences(
    doc_words: DataFrame, frequent_words: Broadcast
) -> DataFrame:
    """Return ``key``, ``position`` and ``word`` for each occurrence of a rare word."""

    def explode_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_indices, offsets = _lookup_word_indices(
                batch["words"], frequent_words.value
            )
            rare_positions = np.flatnonzero(word_indices == 0)
            row_indices = np.searchsorted(offsets, rare_positions, side="right") - 1
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_indices),
                    "position": (rare_positions - offsets[row_indices]).astype(
                        np.int32
                    ),
                    "word": batch["words"].flatten().take(rare_positions),
                }
            )

    schema = (
        StructType([doc_words.schema["key"]])
        .add("position", "integer")
        .add("word", "string")
    )
    return doc_words.mapInArrow(explode_rare_words, schema)


def _encode_word_indices(doc_words: DataFrame, frequent_words: Broadcast) -> DataFrame:
    """Return ``key`` and ``outline``, the word indices split into byte planes and compressed."""

    def compress_indices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            word_indices, offsets = _lookup_word_indices(
                batch["words"], frequent_words.value
            )
            documents = np.split(
                word_indices.view(np.uint8).reshape(-1, 4), offsets[1:-1]
            )
            compressed = [compress(document.T.tobytes()) for document in documents]
            yield pa.record_batch(
                {"key": batch["key"], "outline": pa.array(compressed, pa.binary())}
            )

    return doc_words.mapInArrow(
        compress_indices, StructType([doc_words.schema["key"]]).add("outline", "binary")
    )


def _lookup_word_indices(
    words: pa.ListArray, frequent_words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's 1-based index in ``frequent_words`` (0 if rare) and the row offsets."""
    word_indices = (
        pc.index_in(words.flatten(), frequent_words).fill_null(-1).to_numpy() + 1
    )
    offsets = words.offsets.to_numpy()
    return word_indices, offsets - offsets[0]


def _assemble_token_ids(indexed_docs: DataFrame, frequent_ids: Broadcast) -> DataFrame:
    """Map the word indices in ``outline`` to token ids, filling zeros from ``rare_ids`` in order."""

    def assemble_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        id_lookup = frequent_ids.value
        for batch in slice_batches(batches, "outline", _ASSEMBLY_BATCH_BYTES):
            byte_planes = [
                np.frombuffer(decompress(compressed), np.uint8).reshape(4, -1)
                for compressed in batch["outline"].to_pylist()
            ]
            offsets = np.cumsum([0, *(planes.shape[1] for planes in byte_planes)])
            word_indices = (
                np.frombuffer(np.hstack(byte_planes).T.tobytes(), np.int32) - 1
            )
            rare_ids = batch["rare_ids"].flatten().cast(id_lookup.type)
            word_indices[word_indices < 0] = len(id_lookup) + np.arange(len(rare_ids))
            ids_per_word = pa.concat_arrays([id_lookup, rare_ids]).take(word_indices)
            ids = pa.ListArray.from_arrays(
                ids_per_word.offsets.take(offsets), ids_per_word.values
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    schema = StructType(
        [indexed_docs.schema["doc_id"], *StructType.fromDDL("ids array<int>")]
    )
    return indexed_docs.mapInArrow(assemble_ids, schema)


def _regroup_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup exploded rows into documents, which may span batch boundaries."""
    pending = []
    for batch in batches:
        if pending and len(starts := _document_starts(batch)):
            yield _build_document_batch(
                pa.concat_batches([*pending, batch.slice(0, starts[-1])])
            )
            pending, batch = [], batch.slice(starts[-1])
        pending.append(batch)
    if pending:
        yield _build_document_batch(pa.concat_batches(pending))


def _document_starts(batch: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(batch["position"].to_numpy() == 1)


def _build_document_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    starts = _document_starts(batch)
    offsets = np.append(starts, len(batch)).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(starts),
            "ids": pa.ListArray.from_arrays(
                batch["ids"].offsets.take(offsets), batch["ids"].values
            ),
            "decoded": pc.binary_join(
                pa.ListArray.from_arrays(offsets, batch["decoded"]), b""
            ),
        }
    )


def _to_java_pattern(spark: SparkSession, pattern: str) -> str:
    """Convert to a Java regex, adding letters and numbers newer than the JVM's Unicode version."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))
    byte_ranks = {bytes([value]): value for value in range(256)}
    for char_class in (r"\p{L}", r"\p{N}"):
        members = bytes(
            _build_encoding(char_class, byte_ranks).encode_ordinary(characters)
        ).decode()
        members_df = create_local_df(
            spark, [(members,)], StructType.fromDDL("members string")
        )
        missing_chars = members_df.select(
            regexp_replace("members", char_class, "")
        ).collect()[0][0]
        runs = groupby(enumerate(missing_chars), lambda entry: ord(entry[1]) - entry[0])
        spans = ([character for _, character in run] for _, run in runs)
        if ranges := "".join(f"{span[0]}-{span[-1]}" for span in spans):
            pattern = pattern.replace(
                char_class, rf"[{char_class}[\p{{Cn}}&&[{ranges}]]]"
            )
    return f"(?U){pattern}"


def _build_encoding(pattern: str, ranks: Ranks) -> Encoding:
    return Encoding(
        "byte_bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
