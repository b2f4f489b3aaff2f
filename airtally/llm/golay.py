"""Fuzzy hashing with the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords, whose 12 message
bits are the word's index. Decoding a word and its 23 neighbours gives at most six *nearby* indices.
If two words differ in one bit, each one's index is among the other's nearby indices. If they differ
in two bits, they share a neighbour and therefore a nearby index.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, shiftright
from pyspark.sql.types import StructType

from airtally.plans.staging import create_local_df

WORD_BITS, CHECK_BITS = 23, 11
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def with_nearby_indices(df: DataFrame, word_col: str) -> DataFrame:
    """Expand each row into one row per nearby ``index`` of ``word_col``.

    ``is_own`` flags the index that the word itself decodes to. The code is linear, so corrections
    depend only on the word's syndrome, and decoding is a broadcast join with a fixed lookup table.
    """
    schema = StructType.fromDDL("syndrome bigint, correction bigint, is_own boolean")
    corrections = create_local_df(df.sparkSession, _build_correction_table(), schema)
    return (
        df.withColumn("syndrome", _syndrome_column(word_col))
        .join(broadcast(corrections), "syndrome")
        .withColumn(
            "index", shiftright(word_col, CHECK_BITS).bitwiseXOR(col("correction"))
        )
        .drop("syndrome", "correction")
    )


def _build_correction_table() -> list[tuple[int, int, bool]]:
    """For each syndrome, list the message bits to flip to reach each nearby codeword."""
    bit_masks = [1 << position for position in range(WORD_BITS)]
    error_patterns = {
        _syndrome(sum(flipped_bits)): sum(flipped_bits)
        for weight in range(4)
        for flipped_bits in combinations(bit_masks, weight)
    }
    neighbour_masks = {_syndrome(mask): mask for mask in (0, *bit_masks)}
    return [
        (syndrome, correction, correction == error >> CHECK_BITS)
        for syndrome, error in error_patterns.items()
        for correction in {
            (mask ^ error_patterns[syndrome ^ delta]) >> CHECK_BITS
            for delta, mask in neighbour_masks.items()
        }
    ]


def _syndrome(word: int) -> int:
    """Return ``word`` modulo the generator polynomial over GF(2)."""
    while word >> CHECK_BITS:
        word ^= _GENERATOR_POLYNOMIAL << (word.bit_length() - CHECK_BITS - 1)
    return word


def _syndrome_column(word_col: str) -> Column:
    bit_syndromes = (
        shiftright(word_col, position).bitwiseAND(1) * _syndrome(1 << position)
        for position in range(WORD_BITS)
    )
    return reduce(lambda acc, x: acc.bitwiseXOR(x), bit_syndromes)
