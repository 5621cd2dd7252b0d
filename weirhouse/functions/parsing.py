"""Strict parsers for string columns. Values that do not match the expected format become null.

Spark's built-in casts also accept values like `2024-7` and `1e3`, so a regex guards each cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_NUMBER_PATTERN = r" *([+-]?\d+)(?:\.\d+)? *"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches a regex."""
    return text.rlike(rf"\A{pattern}\z")


def parse_date(text: Column) -> Column:
    """Parse a valid date in the exact format `YYYY-MM-DD`."""
    return F.when(is_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def parse_leading_date(text: Column) -> Column:
    """Parse a leading date followed by a space, `T` or the end of the string."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}(?:\z|[ T])"),
        text.substr(1, 10).try_cast("date"),
    )


def parse_month(text: Column) -> Column:
    """Parse `MM/YYYY` as the first day of that month."""
    first_day = F.concat(text.substr(4, 4), F.lit("-"), text.substr(1, 2), F.lit("-01"))
    return F.when(
        is_full_match(text, r"\d\d/(?!0000)\d{4}"), first_day.try_cast("date")
    )


def parse_time(text: Column) -> Column:
    """Parse a valid `timestamp_ntz` in the exact format `YYYY-MM-DD HH:MM:SS`."""
    return F.when(
        is_full_match(text, f"{_DATE_PATTERN} {_TIME_PATTERN}"),
        text.try_cast("timestamp_ntz"),
    )


def parse_minute_timestamp(text: Column) -> Column:
    """Parse a valid `timestamp_ntz` in the exact format `YYYY-MM-DDTHH:MM`."""
    return F.when(
        is_full_match(text, rf"{_DATE_PATTERN}T\d\d:\d\d"),
        text.try_cast("timestamp_ntz"),
    )


def parse_local_time(text: Column) -> Column:
    """Parse an ISO local timestamp, ignoring the trailing `Z` that some APIs add to local times."""
    pattern = rf"{_DATE_PATTERN}[T ]{_TIME_PATTERN}(?:\.\d+)?Z?"
    return F.when(is_full_match(text, pattern), text.try_cast("timestamp_ntz"))


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse a plain decimal with an optional sign and fraction, rounding half away from zero."""
    return F.when(
        is_full_match(text, _NUMBER_PATTERN),
        text.try_cast(f"decimal({precision},{scale})"),
    )


def parse_whole_number(text: Column) -> Column:
    """Parse a plain decimal as a `bigint`, truncating toward zero (`12.5` becomes 12)."""
    return F.regexp_extract(text, rf"\A{_NUMBER_PATTERN}\z", 1).try_cast("bigint")
