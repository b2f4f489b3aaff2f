"""Fixed-size Bloom filters for pruning most rows before an exact join."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    call_function,
    lit,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

_FILTER_WORDS = 1 << 21

# Maps 64-bit hashes to a boolean mask of those that pass the filter.
HashFilter = Callable[[np.ndarray], np.ndarray]
BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def build_bloom_filter(rows: DataFrame, hash_col: Column) -> HashFilter:
    """Build a Bloom filter over the values of ``hash_col`` in ``rows``.

    Each value sets two bits in one word. The broadcast is always 16 MB regardless of the row count;
    more rows only increase the false positive rate.
    """

    def bit_mask(shift: int) -> Column:
        bit_index = shiftrightunsigned(hash_col, shift).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), bit_index)

    nonzero_words = (
        rows.groupBy(hash_col.bitwiseAND(_FILTER_WORDS - 1).alias("word"))
        .agg(bit_or(bit_mask(52).bitwiseOR(bit_mask(58))).alias("bits"))
        .toArrow()
    )
    words = np.zeros(_FILTER_WORDS, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_words = rows.sparkSession.sparkContext.broadcast(words)

    def bloom_filter(hashes: np.ndarray) -> np.ndarray:
        signed = hashes.view(np.int64)
        bits = broadcast_words.value[signed & (len(broadcast_words.value) - 1)]
        mask = bits != 0
        bits, signed = bits[mask], signed[mask]
        mask[mask.copy()] = (
            (bits >> (signed >> 52 & 63)) & (bits >> (signed >> 58 & 63)) & 1
        )
        return mask

    return bloom_filter


def build_key_filter(rows: DataFrame) -> HashFilter:
    """Build a Bloom filter over the ``key`` column of ``rows``, for use with ``prefilter_rows``."""
    return build_bloom_filter(rows, xxhash64("key"))


def might_contain(key: Column, key_filter: HashFilter) -> Column:
    """Test ``key`` against a filter from ``build_key_filter``. Only its hash leaves the JVM."""

    @arrow_udf("boolean")
    def probe(hashes: pa.Array) -> pa.Array:
        return pa.array(key_filter(hashes.to_numpy()))

    return probe(xxhash64(key))


def prefilter_rows(rows: DataFrame, key_filter: HashFilter) -> DataFrame:
    """Return the rows whose ``key`` passes the filter, without a shuffle."""
    return map_prefiltered(rows, key_filter, iter, rows.schema)


def map_prefiltered(
    rows: DataFrame,
    key_filter: HashFilter,
    transform: BatchTransform,
    schema: StructType,
) -> DataFrame:
    """Filter rows as in ``prefilter_rows`` and apply ``transform`` in the same Python worker."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask = key_filter(batch["_hash"].to_numpy())
            if mask.any():
                yield batch.drop_columns("_hash").filter(mask)

    hashed = rows.withColumn("_hash", xxhash64("key"))
    return hashed.mapInArrow(lambda batches: transform(filter_batches(batches)), schema)
