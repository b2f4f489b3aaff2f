"""Near-duplicate detection using 64-bit SimHash fingerprints and Golay-code fuzzy hashing."""

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from airtally.llm.documents import (
    document_key,
    select_keyed_text,
    map_texts,
    split_by_candidate_keys,
)
from airtally.llm.golay import WORD_BITS, with_nearby_indices
from airtally.plans.components import connected_components
from airtally.plans.groups import salted_join, with_group_aggregates
from airtally.plans.staging import staged

MAX_DISTANCE = 4
HOT_BUCKET_THRESHOLD = 128

_SEED = 42
# (bit offset, width) of the three fingerprint segments; each fits in a Golay word.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_SPAN_BYTES = 1 << 18
_SPACE = re.compile(rb"\s")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` for every row.

    Two documents share an edge if the Hamming distance between their fingerprints is at most
    ``max_distance``. ``component_id`` is the smallest ``doc_id`` in the row's connected component.
    Fingerprints are deduplicated before the search, so exact duplicates do not add to its cost.

    Null texts and texts with no words have fingerprint 0 and are matched like any other. Duplicate
    rows are preserved. ``component_id`` is null only if every id in the component is null. Other
    columns are ignored, and empty input returns no rows.
    """

    def fingerprint_batch(texts: list[str]) -> list[list[int]]:
        return [[fingerprint(text, shingle_words) for text in texts]]

    doc_fingerprints = staged(
        map_texts(
            select_keyed_text(docs), lambda: fingerprint_batch, "fingerprint bigint"
        )
    )
    distinct = staged(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("key.doc_id").alias("first_id")
        )
    )
    roots = connected_components(
        fingerprint_edges(distinct.select("fingerprint"), max_distance)
    )
    connected = with_group_aggregates(
        staged(
            distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint")
        ),
        ["root"],
        F.min("first_id").alias("linked_id"),
        spread_by=["fingerprint"],
    )
    components = distinct.join(
        connected.select("fingerprint", "linked_id"), "fingerprint", "left"
    )
    return salted_join(
        doc_fingerprints, components, ["fingerprint"], spread_by=["key"]
    ).select(
        "key.*", "fingerprint", coalesce("linked_id", "first_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one copy of the document with the smallest id in each group, with all its columns.

    Nulls and other edge cases are grouped as in ``near_duplicate_groups``. If different texts in a
    group share the smallest id, each of them is kept. Only texts that are candidates for removal
    are shuffled.
    """
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    key_stats = staged(
        near_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy(struct("doc_id", "text_hash").alias("key"))
        .agg(bool_or(is_canonical).alias("is_first"), count("*").alias("repeats"))
    )
    non_candidates, candidates = split_by_candidate_keys(
        docs, key_stats.filter(~col("is_first") | (col("repeats") > 1))
    )
    canonical_keys = key_stats.filter("is_first").select("key")
    return non_candidates.union(
        candidates.select(struct("*").alias("row"), document_key().alias("key"))
        .withColumn("copy", row_number().over(Window.partitionBy("key").orderBy("key")))
        .filter(col("copy") == 1)
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Compute the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and only A-Z is lowercased. Every occurrence of a shingle is counted, and a
    text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _shingles(text.encode().lower(), shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "big", signed=True
    )


def fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int,
    hot_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints for finding connected components.

    The components are exactly those formed by connecting all pairs within ``max_distance``.

    Candidate pairs come from a self-join on the buckets from ``_assign_buckets`` and are verified
    by Hamming distance. Hot buckets with more than ``hot_threshold`` fingerprints, as produced by
    large near-duplicate clusters, skip the self-join. Their members are connected by
    ``_hot_bucket_edges``, which is also exact.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    collisions = with_group_aggregates(
        _assign_buckets(fingerprints, max_distance),
        ["bucket"],
        count("*").alias("members"),
        bool_or("resident").alias("inhabited"),
        spread_by=["fingerprint"],
        having=(col("members") > 1) & col("inhabited"),
    )
    is_hot = (col("members") > hot_threshold).alias("crowded")
    collisions = staged(collisions.select("bucket", "fingerprint", "resident", is_hot))

    probes = collisions.filter(~col("crowded"))
    indexed = probes.filter("resident").select("bucket", col("fingerprint").alias("b"))
    within_distance = bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance
    verified_pairs = (
        probes.select("bucket", col("fingerprint").alias("a"))
        .join(indexed, "bucket")
        .filter((col("a") < col("b")) & within_distance)
    )
    hot_fingerprints = collisions.filter("crowded").select("fingerprint").distinct()
    return verified_pairs.select("a", "b").unionByName(
        _hot_bucket_edges(hot_fingerprints, max_distance)
    )


def _assign_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return the buckets each fingerprint probes; ``resident`` marks those it is also indexed in.

    By the cyclic pigeonhole principle, if d bits differ then some segment contains at most d/3 of
    them and, together with the next segment, at most 2d/3. Each segment and its successor therefore
    form a bucket key. A segment that must match exactly is used as is; one that allows one or two
    bit errors is expanded to its nearby Golay indices. For any two fingerprints within
    ``max_distance``, each probes a bucket in which the other is indexed.
    """
    segments = [
        shiftrightunsigned("fingerprint", offset).bitwiseAND((1 << width) - 1)
        for offset, width in _SEGMENTS
    ]
    segment_pairs = [
        struct(
            lit(i).cast("bigint").alias("bucket"),
            lit(True).alias("resident"),
            segments[i - 1].alias("leading"),
            segments[i].alias("following"),
        )
        for i in range(len(segments))
    ]
    df = fingerprints.select("fingerprint", inline(array(segment_pairs)))
    for segment_col, max_errors in (
        ("leading", max_distance // 3),
        ("following", 2 * max_distance // 3),
    ):
        if max_errors:
            df = with_nearby_indices(df, segment_col)
        if max_errors == 1:
            df = df.withColumn("resident", col("resident") & col("is_own"))
        bucket = shiftleft("bucket", WORD_BITS) + col(
            "index" if max_errors else segment_col
        )
        df = df.withColumn("bucket", bucket).drop(segment_col, "index", "is_own")
    return df


def _hot_bucket_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect fingerprints within ``max_distance`` without pairwise comparisons.

    Two fingerprints are within ``max_distance`` if and only if some midpoint lies within the inner
    radius (``max_distance // 2``) of one and within the remaining distance of the other. Every
    fingerprint around a midpoint gets an edge to the smallest one within the inner radius, so the
    cost is linear in the number of fingerprints, however densely they are clustered.
    """
    inner_radius = max_distance // 2
    flip_masks = [
        sum(1 << position for position in positions)
        for num_bits in range(max_distance - inner_radius + 1)
        for positions in combinations(range(64), num_bits)
    ]
    midpoints = fingerprints.select(
        col("fingerprint").alias("a"),
        explode(lit(np.array(flip_masks, np.uint64).view(np.int64))).alias("flip"),
    ).withColumn("midpoint", col("a").bitwiseXOR(col("flip")))
    return with_group_aggregates(
        midpoints,
        ["midpoint"],
        F.min(when(bit_count("flip") <= inner_radius, col("a"))).alias("b"),
        count("*").alias("members"),
        spread_by=["a"],
        having=(col("members") > 1) & isnotnull("b"),
    ).select("a", "b")


def _shingles(text: bytes, length: int) -> Iterator[Iterator[bytes]]:
    """Yield the text's word shingles in chunks of bounded size."""
    words, start, is_short = [], 0, True
    while start < len(text):
        boundary = _SPACE.search(text, start + _SPAN_BYTES)
        end = boundary.end() if boundary else len(text)
        words += text[start:end].split()
        start = end
        if len(words) >= length:
            yield map(
                b" ".join,
                zip(*(words[offset:] for offset in range(length)), strict=False),
            )
            words, is_short = words[len(words) - length + 1 :], False
    if words and is_short:
        yield iter([b" ".join(words)])
