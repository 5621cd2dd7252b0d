"""Conversions between epoch values, instants (`timestamp`) and wall-clock times (`timestamp_ntz`).

Wall-clock times are interpreted as UTC. An epoch value becomes null only if it would overflow a
timestamp.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS = 1_000
MICROS = 1_000_000

_EPOCH = datetime(1970, 1, 1)
_SECONDS_PER_DAY = 86_400
# Largest epoch offset, in seconds, that fits in int64 microseconds, rounded down to whole days.
_MAX_EPOCH_SECONDS = 106_751_991 * _SECONDS_PER_DAY


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Create a `timestamp_ntz` literal that, unlike `lit`, ignores the system time zone."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def date_literal(day: date | None) -> Column:
    """Create a date literal that, unlike `lit`, supports the very old dates found in dirty data."""
    return F.lit(day and day.isoformat()).cast("date")


def is_among(day: Column, days: Iterable[date]) -> Column:
    """Check whether `day` is in `days`, in a form that allows partition and row group pruning."""
    return day.isin([date_literal(d) for d in days])


def epoch_to_instant(count: Column, per_second: int) -> Column:
    """Convert epoch `MILLIS` or `MICROS` to `timestamp`, truncating toward zero to seconds."""
    seconds = F.call_function("div", count, F.lit(per_second))
    return F.when(_fits_timestamp(count, per_second), F.timestamp_seconds(seconds))


def epoch_to_wall_clock(count: Column, per_second: int) -> Column:
    """Convert epoch `MILLIS` or `MICROS` to `timestamp_ntz`, preserving fractional seconds."""
    timestamp = F.timestamp_add(
        "MICROSECOND", count * (MICROS // per_second), timestamp_ntz_literal(_EPOCH)
    )
    return F.when(_fits_timestamp(count, per_second), timestamp)


def wall_clock_to_epoch(moment: Column, per_second: int = 1) -> Column:
    """Convert a `timestamp_ntz` to whole epoch seconds, `MILLIS` or `MICROS`."""
    elapsed = moment - timestamp_ntz_literal(_EPOCH)
    if per_second > 1:
        elapsed = elapsed.cast("decimal(20,6)") * per_second
    return elapsed.cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds elapsed between two `timestamp_ntz` values."""
    return (end - start).cast("bigint")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a `timestamp`."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def hour_start(moment: Column) -> Column:
    """Truncate a `timestamp_ntz` to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(moment), moment.cast("date").cast("timestamp_ntz")
    )


def second_start(moment: Column) -> Column:
    """Truncate a `timestamp_ntz` to the second."""
    return F.timestamp_add(
        "SECOND", F.minute(moment) * 60 + F.second(moment), hour_start(moment)
    )


def month_key(day: Column) -> Column:
    """Return a date's year and month as a `YYYYMM` integer."""
    return F.year(day) * 100 + F.month(day)


def midnight_epoch(day: Column, timezone: Column) -> Column:
    """Return the start of `day` in the given time zone as epoch seconds."""
    zero = F.lit(0)
    midnight = F.make_timestamp_ltz(
        F.year(day), F.month(day), F.day(day), zero, zero, zero, timezone
    )
    return F.unix_seconds(midnight)


def date_range_array(start: Column, end: Column) -> Column:
    """Return an array of dates from `start` to `end` (exclusive), or null if the range is empty."""
    offsets = F.sequence(F.lit(0), F.datediff(end, start) - 1)
    return F.when(
        start < end, F.transform(offsets, lambda offset: F.date_add(start, offset))
    )


def _fits_timestamp(count: Column, per_second: int) -> Column:
    return count.between(
        -_MAX_EPOCH_SECONDS * per_second, _MAX_EPOCH_SECONDS * per_second
    )
