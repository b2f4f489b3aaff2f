"""Timestamp aggregates that support multi-stage aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, call_function, col, lit, struct, unix_micros

from airtally.functions.clock import utc_minute


def time_span(start_col: str = "ts", end_col: str = "ts") -> tuple[Column, Column]:
    """Return a group's ``first_ts`` and ``last_ts``, from raw timestamps or partial aggregates."""
    return F.min(start_col).alias("first_ts"), F.max(end_col).alias("last_ts")


def peak_candidate(value: Column, ts_col: str) -> Column:
    """Build a struct whose max holds the highest ``value`` and its earliest timestamp, ``at``."""
    return struct(value.alias("value"), -unix_micros(ts_col), col(ts_col).alias("at"))


def minute_bitmask(ts_col: str) -> Column:
    """Return a bitmask with one bit set for each minute of the hour in which a group has rows."""
    return bit_or(call_function("shiftleft", lit(1).cast("bigint"), utc_minute(ts_col)))
