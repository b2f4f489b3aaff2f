"""Data quality checks that validate landed rows against the log and history constraints."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, length, lit, when

from airtally.schemas import HISTORY_SCHEMA, HISTORY_KEY, LOAD_KEY, METHODS, SOURCES


@dataclass(frozen=True)
class ColumnLimits:
    """Column size limits of a relational deployment. The store itself has no such limits."""

    ip_length: int = 45
    load_stream_length: int = 10
    count_stream_length: int = 16
    viewers: tuple[int, int] = (-32_768, 32_767)


RELATIONAL_LIMITS = ColumnLimits()


def has_null(*columns: str) -> Column:
    """Return a condition that is true if any of ``columns`` is null."""
    return reduce(or_, map(isnull, columns))


def count_rejection_reason() -> Column:
    """Return the name of the first history rule that a count violates, or null if it is valid."""
    return coalesce(
        *(when(is_violated, name) for name, is_violated in _count_rules().items())
    )


def load_violations(
    loads: DataFrame, limits: ColumnLimits = RELATIONAL_LIMITS
) -> DataFrame:
    """Return one flagged row per distinct load that has a null, is duplicated or is too long."""
    return _filter_violations(
        loads.groupBy(*LOAD_KEY).agg(count("*").alias("copies")),
        has_null=has_null(*LOAD_KEY),
        repeated=col("copies") > 1,
        ip_too_long=length("ip") > limits.ip_length,
        stream_too_long=length("stream") > limits.load_stream_length,
    )


def count_violations(
    counts: DataFrame, limits: ColumnLimits = RELATIONAL_LIMITS
) -> DataFrame:
    """Return the ``row_id`` and flags of every incoming count that violates a constraint.

    Rows with a unique key are joined back on ``row_id``, so a hot key cannot skew the join.
    """
    unique_key_rows = (
        counts.groupBy(*HISTORY_KEY)
        .agg(F.min("row_id").alias("row_id"), (count("*") == 1).alias("alone"))
        .filter("alone")
        .select("row_id", "alone")
    )
    return _filter_violations(
        counts.join(unique_key_rows, "row_id", "left"),
        **_count_rules(),
        repeated_key=col("alone").isNull() & ~has_null(*HISTORY_KEY),
        stream_too_long=length("stream") > limits.count_stream_length,
        count_out_of_range=~col("viewers").between(*limits.viewers),
    ).drop("alone", *HISTORY_SCHEMA.names)


def poll_errors(responses: DataFrame) -> DataFrame:
    """Return the decoded responses that failed, with their source and error."""
    return responses.filter(col("error").isNotNull()).select(
        "tick_ts", "source", "kind", "endpoint", "status_code", "error"
    )


def _count_rules() -> dict[str, Column]:
    return {
        "has_null": has_null(*HISTORY_SCHEMA.names),
        "bad_source": ~col("source").isin(*SOURCES),
        "bad_method": ~col("method").isin(*METHODS),
    }


def _filter_violations(rows: DataFrame, **rules: Column) -> DataFrame:
    flags = {
        name: coalesce(is_violated, lit(False)) for name, is_violated in rules.items()
    }
    return rows.withColumns(flags).filter(reduce(or_, map(col, flags)))
