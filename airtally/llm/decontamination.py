"""Detect short benchmark items inside long documents using MinHash containment search.

An item is a tiny fraction of the document containing it, so Jaccard similarity is uninformative.
Following Zhu, Nargesian, Pu and Miller, "LSH Ensemble", 2016, items are partitioned by size, and
each partition derives its own collision probability from the containment threshold. Documents are
sketched in windows sized to the partition's items, so recall does not depend on document length.
"""

import unicodedata
from collections.abc import Iterator
from math import ceil, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    lit,
    log2,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from airtally.llm.documents import (
    select_keyed_text,
    iter_text_batches,
    text_or_empty,
    exclude_documents,
)
from airtally.llm.sieves import (
    HashFilter,
    build_bloom_filter,
    build_key_filter,
    map_prefiltered,
)
from airtally.llm.text import mix64, hash_shingles, tokenize
from airtally.plans.groups import salted_join
from airtally.plans.staging import staged

_MIN_WINDOW_SIZE = 16


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Find pairs where a document contains at least ``min_containment`` of an item's shingles.

    ``items`` has ``item_id`` and ``text``. The result has ``doc_id``, ``text_hash``, ``item_id``,
    ``shared_shingles``, ``item_shingles`` and ``containment``. Words are runs of letters and
    digits, compared case-insensitively after NFKC normalisation. Every candidate pair is verified
    by comparing shingle text across the whole document. The false negative probability per pair is
    at most ``miss_rate``, regardless of where the shingles occur in the document.

    Texts that are null or shorter than a shingle never match. In both inputs, ids may be null and
    rows are deduplicated by id and text. Other columns are ignored, and the result is empty if
    either input is empty.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    item_key = struct("item_id", xxhash64("text").alias("text_hash")).alias("key")
    item_shingles = staged(
        _shingle_rows(
            items.select(item_key, text_or_empty()),
            _accept_all,
            shingle_words,
            _accept_all,
        )
        .withColumnRenamed("key", "item")
        .distinct()
    )
    shingle_sets = staged(_partition_by_size(item_shingles))
    hash_counts = {
        window: _required_hash_count(min_size, window, min_containment, miss_rate)
        for window, min_size in shingle_sets.groupBy("window")
        .min("item_shingles")
        .collect()
    }
    lsh_index = staged(_item_sketches(shingle_sets, hash_counts))

    texts = select_keyed_text(docs)
    band_filter = build_bloom_filter(lsh_index, col("band"))
    probes = staged(_window_sketches(texts, shingle_words, hash_counts, band_filter))
    candidates = staged(
        salted_join(probes, lsh_index, ["band"], spread_by=["key"])
        .select("key", "item")
        .distinct()
    )

    key_filter = build_key_filter(candidates)
    shingle_filter = build_bloom_filter(item_shingles, col("hash"))
    doc_shingles = _shingle_rows(texts, key_filter, shingle_words, shingle_filter)
    shingles_with_size = item_shingles.join(
        shingle_sets.select("item", "item_shingles"), "item"
    )
    return (
        salted_join(
            candidates, shingles_with_size.drop("hash"), ["item"], spread_by=["key"]
        )
        .join(doc_shingles, ["key", "shingle"], "left_semi")
        .groupBy("key", "item", "item_shingles")
        .agg(count("*").alias("shared_shingles"))
        .select("key.*", "item.item_id", "shared_shingles", "item_shingles")
        .withColumn("containment", col("shared_shingles") / col("item_shingles"))
        .filter(col("containment") >= min_containment)
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Drop rows flagged by ``find_contamination``, preserving all columns and duplicate rows."""
    matches = find_contamination(docs, items, shingle_words, min_containment)
    return exclude_documents(
        docs, staged(matches.select("doc_id", "text_hash").distinct())
    )


def _partition_by_size(item_shingles: DataFrame) -> DataFrame:
    """Collect each item's shingle hashes; ``window`` is their count rounded up to a power of two."""
    exponent = F.ceil(log2(greatest("item_shingles", lit(_MIN_WINDOW_SIZE))))
    return (
        item_shingles.groupBy("item")
        .agg(collect_list("hash").alias("hashes"), count("*").alias("item_shingles"))
        .withColumn("window", F.pow(2, exponent).cast("bigint"))
    )


def _required_hash_count(
    min_size: int, window: int, containment: float, miss_rate: float
) -> int:
    """Return the hash function count for a partition whose smallest item has ``min_size`` shingles.

    For one hash function, the item's minimum-hash shingle is in the document with probability
    ``containment``. It then causes a collision unless another shingle in its window hashes lower.
    """
    collision_prob = containment * min_size / (min_size + window - 1)
    return ceil(log(miss_rate) / log1p(-collision_prob))


def _min_hashes(
    hashes: np.ndarray, starts: dict[int, np.ndarray], hash_counts: dict[int, int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the window size and LSH bands for each partition and hash function.

    ``starts`` maps each window size to its segment offsets in ``hashes``, with one band per segment.
    """
    seeds = np.arange(1, max(hash_counts.values(), default=0) + 1, dtype=np.uint64)
    for i, multiplier in enumerate(mix64(mix64(seeds)) | np.uint64(1)):
        permuted = hashes * multiplier
        for window in starts:
            if i < hash_counts[window]:
                yield window, mix64(
                    np.minimum.reduceat(permuted, starts[window]) + np.uint64(window)
                )


def _item_sketches(shingle_sets: DataFrame, hash_counts: dict[int, int]) -> DataFrame:
    """Build the LSH index, with columns ``item`` and ``band``."""

    def sketch_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for window in np.unique(batch["window"]).tolist():
                partition = batch.filter(batch["window"].to_numpy() == window)
                hashes = partition["hashes"].flatten().to_numpy().view(np.uint64)
                offsets = partition["hashes"].offsets.to_numpy()
                for _, bands in _min_hashes(
                    hashes, {window: offsets[:-1] - offsets[0]}, hash_counts
                ):
                    yield pa.record_batch(
                        {"item": partition["item"], "band": bands.view(np.int64)}
                    )

    return shingle_sets.mapInArrow(
        sketch_items, StructType([shingle_sets.schema["item"]]).add("band", "long")
    )


def _window_sketches(
    texts: DataFrame,
    shingle_words: int,
    hash_counts: dict[int, int],
    band_filter: HashFilter,
) -> DataFrame:
    """Return distinct ``key`` and ``band`` pairs for document windows passing ``band_filter``."""

    def sketch_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, raw_texts in iter_text_batches(batches):
            tokens = tokenize(_normalise_texts(raw_texts))
            shingle_starts, hashes = hash_shingles(tokens, shingle_words)
            text_indices = tokens.owner[shingle_starts]
            positions = (
                np.arange(len(text_indices))
                - np.searchsorted(text_indices, np.arange(len(raw_texts)))[text_indices]
            )
            starts = {
                window: np.flatnonzero(positions % window == 0)
                for window in hash_counts
            }
            sketches = list(_min_hashes(hashes, starts, hash_counts))
            if sketches:
                row_indices = text_indices[
                    np.concatenate([starts[window] for window, _ in sketches])
                ]
                bands = np.concatenate([bands for _, bands in sketches])
                if len(hits := np.flatnonzero(band_filter(bands))):
                    keys = batch["key"].take(row_indices[hits])
                    yield pa.record_batch(
                        {"key": keys, "band": bands[hits].view(np.int64)}
                    )

    schema = StructType([texts.schema["key"]]).add("band", "long")
    return texts.mapInArrow(sketch_windows, schema).distinct()


def _shingle_rows(
    texts: DataFrame,
    key_filter: HashFilter,
    shingle_words: int,
    shingle_filter: HashFilter,
) -> DataFrame:
    """Return ``key``, ``shingle`` and ``hash`` rows that pass both the key and shingle filters."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, raw_texts in iter_text_batches(batches):
            normalised = _normalise_texts(raw_texts)
            joined_text, tokens = "\n".join(normalised), tokenize(normalised)
            shingle_starts, hashes = hash_shingles(tokens, shingle_words)
            hits = np.flatnonzero(shingle_filter(hashes))
            token_indices = shingle_starts[hits, None] + np.arange(shingle_words)
            spans = np.stack(
                [tokens.start[token_indices], tokens.end[token_indices]], axis=2
            ).tolist()
            shingles = [
                " ".join(joined_text[start:end] for start, end in span)
                for span in spans
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(tokens.owner[shingle_starts[hits]]),
                    "shingle": pa.array(shingles, pa.string()),
                    "hash": hashes[hits].view(np.int64),
                }
            )

    schema = (
        StructType([texts.schema["key"]]).add("shingle", "string").add("hash", "long")
    )
    return map_prefiltered(texts, key_filter, extract_shingles, schema)


def _accept_all(hashes: np.ndarray) -> np.ndarray:
    return np.ones(len(hashes), bool)


def _normalise_texts(texts: list[str]) -> list[str]:
    return [unicodedata.normalize("NFKC", text).casefold() for text in texts]
