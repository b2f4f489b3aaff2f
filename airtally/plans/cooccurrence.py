"""Count the members shared by each pair of items, using a tiled sparse matrix product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from airtally.plans.groups import with_group_aggregates

ITEMS_PER_BLOCK = 128


def count_shared_members(
    memberships: DataFrame,
    member_col: str,
    item_col: str,
    items_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Return ``a``, ``b`` and ``shared`` for each item pair ``a < b`` with a member in common.

    ``memberships`` must be distinct. To avoid a self-join, each member's items are split into
    blocks of about ``items_per_block``, and each pair of blocks forms a tile of the result.
    Identical tiles are merged into one weighted tile, so a million members with the same items are
    exploded only once, while the tiles of a member with every item are spread across the cluster.
    """
    with_block_counts = with_group_aggregates(
        memberships,
        [member_col],
        count("*").alias("_items"),
        spread_by=[item_col],
        having=col("_items") > 1,
    ).withColumn("blocks", ceil(col("_items") / items_per_block))
    blocks = with_block_counts.groupBy(
        member_col, "blocks", pmod(xxhash64(item_col), col("blocks")).alias("block")
    ).agg(sort_array(collect_list(item_col)).alias("items"))

    diagonal = blocks.select(col("items").alias("rows"), col("items").alias("columns"))
    off_diagonal = (
        blocks.withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .filter(col("other") != col("block"))
        .groupBy(member_col, least("block", "other"), greatest("block", "other"))
        .agg(F.min("items").alias("rows"), F.max("items").alias("columns"))
        .filter(col("rows") != col("columns"))
        .select("rows", "columns")
    )

    # Tiles are small but explode into many rows, so their partitions must not be coalesced by size.
    num_partitions = int(
        memberships.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tiles = (
        diagonal.unionByName(off_diagonal)
        .groupBy("rows", "columns")
        .count()
        .repartition(num_partitions)
    )
    is_diagonal = (col("rows") == col("columns")).alias("mirrored")
    return (
        tiles.select("count", "columns", is_diagonal, explode("rows").alias("x"))
        .select("count", "mirrored", "x", explode("columns").alias("y"))
        .filter(~col("mirrored") | (col("x") < col("y")))
        .groupBy(least("x", "y").alias("a"), greatest("x", "y").alias("b"))
        .agg(F.sum("count").alias("shared"))
    )
