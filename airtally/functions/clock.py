"""UTC time arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    translate,
    unix_micros,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // MICROSECOND


def from_micros(micros: int | None) -> datetime | None:
    """Convert a ``unix_micros`` value to a UTC datetime; collected timestamps are naive."""
    return None if micros is None else EPOCH + micros * MICROSECOND


def floor_time(ts: Column | str, period: timedelta) -> Column:
    """Truncate ``ts`` to the start of its UTC minute, hour or other ``period``."""
    micros = unix_micros(ts)
    return timestamp_micros(micros - pmod(micros, lit(to_micros(period))))


def period_number(ts: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the epoch and ``ts``."""
    return to_whole_units(unix_micros(ts), period)


def to_whole_units(microseconds: Column, unit: timedelta) -> Column:
    """Floor-divide ``microseconds`` by ``unit`` without floating-point error."""
    unit_micros = lit(to_micros(unit))
    return call_function(
        "div", microseconds - pmod(microseconds, unit_micros), unit_micros
    )


def shift_time(ts: Column | str, offset: timedelta) -> Column:
    """Shift ``ts`` by exactly ``offset``; adding an interval would be affected by DST."""
    return timestamp_micros(unix_micros(ts) + to_micros(offset))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(period_number(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return pmod(period_number(ts, HOUR), lit(24)).cast("int")


def utc_minute(ts: Column | str) -> Column:
    """Return the UTC minute of the hour, 0 to 59."""
    return pmod(period_number(ts, MINUTE), lit(60)).cast("int")


def utc_label(ts: Column | str) -> Column:
    """``ts`` as text that is safe in a folder name, such as ``20250314T225702.25``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = timestamp_add("MICROSECOND", unix_micros(ts), epoch)
    return translate(utc_ntz.cast("string"), " -:", "T")
