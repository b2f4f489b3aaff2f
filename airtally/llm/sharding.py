"""Shuffled training shards stratified by source, implemented in pure Spark SQL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, floor, lit, struct, xxhash64

from airtally.llm.ranking import choose_bucket_count, with_rank


def assign_shards(
    docs: DataFrame, shards: int, stratum_col: str = "source", seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's consecutive zero-based position within its shard.

    Each stratum's rows are shuffled by a seeded hash of ``doc_id``, and the i-th of its n rows gets
    the fractional rank (i + 1/2) / n. Sorting by that rank interleaves the strata proportionally,
    and the result is split into ``shards`` contiguous ranges. Shard row counts differ by at most
    one. Every shard, and every contiguous range of slots within it, matches the overall stratum
    distribution up to rounding.

    All rows are kept, including duplicates. Rows with the same stratum and ``doc_id``, null or not,
    get consecutive ranks in arbitrary order. Null is treated as a separate stratum, and the text
    does not affect the assignment. Existing ``shard`` and ``slot`` columns are overwritten and all
    other columns are passed through. If there are fewer rows than shards, or no rows, some shards
    are empty.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    num_buckets = choose_bucket_count(docs)
    hashed = docs.select(
        struct("*").alias("row"),
        "doc_id",
        col(stratum_col).alias("stratum"),
        xxhash64(lit(seed), "doc_id").alias("draw"),
    )
    hash_bucket = floor(col("draw") / 2.0**64 * num_buckets)
    ranked = with_rank(hashed, ["draw", "doc_id"], hash_bucket, ["stratum"]).select(
        "row",
        "stratum",
        xxhash64(lit(seed), "stratum").alias("turn"),
        ((col("rank") + 0.5) / col("total")).alias("fraction"),
    )
    fraction_bucket = floor(col("fraction") * num_buckets)
    interleaved = with_rank(ranked, ["fraction", "turn", "stratum"], fraction_bucket)

    shard = _integer_divide(col("rank") * shards, col("total"))
    slot = col("rank") - _integer_divide(
        shard * col("total") + (shards - 1), lit(shards)
    )
    assigned_row = (
        col("row").withField("shard", shard.cast("int")).withField("slot", slot)
    )
    return interleaved.select(assigned_row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to ``path``, which must not already exist.

    Reading a shard's files in name order yields its rows in slot order. Large shards are written
    by multiple tasks.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
