"""Skew-resistant aggregates, joins and grids that never shuffle a whole group to one task."""

from collections.abc import Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    explode,
    getbit,
    inline,
    lit,
    pmod,
    sequence,
    struct,
)

# One salt per bit of a bigint. Adaptive query execution splits any partition that is still too large.
_SALTS = 64
SERIES_PER_LIST = 50_000

ROWS_PER_TASK = 1_000_000
# Minimum number of rows that justifies a separate task or output file.
_FEW_ROWS = 20_000


def repartition_by_row_count(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the number of partitions with the approximate row ``count``.

    Grouping by a superset of these keys then needs no further shuffle. Use this when groups are
    small, where map-side aggregation would only hold a whole input split in memory.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    # Use at least two partitions; with one, Spark would run every downstream step in a single task.
    num_partitions = max(
        ceil(count / ROWS_PER_TASK), min(num_cores, count // _FEW_ROWS), 2
    )
    return rows.repartition(num_partitions, *keys)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    spread_by: Sequence[str],
    having: Column | None = None,
) -> DataFrame:
    """Add group-level aggregates to every row, like a window partitioned by ``keys``.

    Rows are salted by ``spread_by``. The aggregates are combined map-side and then replicated only
    to the salts that their group uses, so a hot key is spread across tasks while a single-row group
    needs only one copy. Groups that fail ``having`` or have a null key are dropped.
    """
    salted = _add_salt(rows, spread_by)
    groups = salted.groupBy(*keys).agg(*aggregates, _salt_bitmask())
    if having is not None:
        groups = groups.filter(having)
    return salted.join(_replicate_across_salts(groups), [*keys, "_salt"]).drop("_salt")


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to the lookup ``table``, salting by ``spread_by`` to distribute hot keys.

    ``how`` must be an inner join or any type of left join. ``rows`` is scanned twice, first to find
    the salts that each key uses, so it should be cheap to read.
    """
    salted = _add_salt(rows, spread_by)
    matched_lookup = table.join(salted.groupBy(*keys).agg(_salt_bitmask()), list(keys))
    return salted.join(
        _replicate_across_salts(matched_lookup), [*keys, "_salt"], how
    ).drop("_salt")


def with_share(
    rows: DataFrame, value: str, keys: Sequence[str], *, spread_by: Sequence[str]
) -> DataFrame:
    """Add a ``share`` column with each row's ``value`` as a fraction of its group total."""
    with_totals = with_group_aggregates(
        rows, keys, F.sum(value).alias("_total"), spread_by=spread_by
    )
    return with_totals.select(
        *rows.columns, (col(value) / col("_total")).alias("share")
    )


def build_series_grid(
    times: DataFrame, series: DataFrame, bucket_size: int = SERIES_PER_LIST
) -> DataFrame:
    """Return the Cartesian product of ``times`` and ``series``, for reports that must have no gaps.

    The series are counted and hashed into buckets of about ``bucket_size``, usually just one. Each
    bucket is collected into an array and exploded for every row of ``times``, which is not shuffled.
    """
    num_buckets = max(ceil(series.count() / bucket_size), 1)

    def explode_bucket(bucket_id: int) -> DataFrame:
        bucket = series.filter(
            pmod(F.hash(*series.columns), lit(num_buckets)) == bucket_id
        )
        series_array = bucket.select(collect_list(struct(*series.columns))).scalar()
        return times.withColumn("_series", series_array).select(
            *times.columns, inline("_series")
        )

    return reduce(DataFrame.union, map(explode_bucket, range(num_buckets)))


def _add_salt(rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    # Unlike pmod, a bitmask is non-nullable; an inferred null filter would prevent reuse of ``rows``.
    return rows.withColumn("_salt", F.hash(*spread_by).bitwiseAND(_SALTS - 1))


def _salt_bitmask() -> Column:
    salt_bit = call_function("shiftleft", lit(1).cast("bigint"), col("_salt"))
    return bit_or(salt_bit).alias("_occupied")


def _replicate_across_salts(groups: DataFrame) -> DataFrame:
    return (
        groups.withColumn("_salt", explode(sequence(lit(0), lit(_SALTS - 1))))
        .filter(getbit("_occupied", "_salt") == 1)
        .drop("_occupied")
    )
