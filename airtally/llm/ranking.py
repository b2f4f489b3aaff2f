"""Exact distributed ranking within groups of any size, or across a whole table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct


def choose_bucket_count(df: DataFrame) -> int:
    """Return a bucket count large enough to balance the shuffle partitions. Ranks are unaffected."""
    return 8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    bucket: Column,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``rank``, zero-based in ``order_by`` order, and ``total``, the size of the row's group.

    ``bucket`` splits the sort order into ranges and must be non-decreasing in that order. Rows are
    sorted only within their bucket, and cumulative counts give each bucket's offset, so no task has
    to process a whole group. Nulls in ``group_cols`` are treated as ordinary grouping values.
    """
    bucketed = df.withColumn("_cell", struct(*group_cols, bucket.alias("_number")))
    group_window = Window.partitionBy(*(col("_cell")[name] for name in group_cols))
    cumulative_count = F.sum("count").over(group_window.orderBy("_cell._number"))
    bucket_offsets = (
        bucketed.groupBy("_cell")
        .count()
        .select(
            "_cell",
            (cumulative_count - col("count")).alias("_start"),
            F.sum("count").over(group_window).alias("total"),
        )
    )
    rank_in_bucket = row_number().over(Window.partitionBy("_cell").orderBy(*order_by))
    return (
        bucketed.withColumn("_place", rank_in_bucket)
        .join(bucket_offsets, "_cell")
        .select(*df.columns, (col("_start") + col("_place") - 1).alias("rank"), "total")
    )
