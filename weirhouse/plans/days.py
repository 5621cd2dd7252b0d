"""Determine the dates to process and their daily request windows."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.times import date_range_array, midnight_epoch


def with_adjacent_days(days: Iterable[date]) -> set[date]:
    """Return the given dates plus the day before and the day after each."""
    ordinals = {day.toordinal() + offset for day in days for offset in (-1, 0, 1)}
    return {date.fromordinal(n) for n in ordinals if 1 <= n <= date.max.toordinal()}


def collect_distinct_days(df: DataFrame, column: str) -> list[date]:
    """Collect a column's sorted, distinct non-null dates. Low cardinality makes this safe."""
    return sorted(day for (day,) in df.select(column).dropna().distinct().collect())


def count_rows_per_day(df: DataFrame, day: Column) -> dict[date, int]:
    """Collect row counts by non-null date. Low cardinality makes this safe."""
    return dict(df.groupBy(day.alias("day")).count().dropna().collect())


def split_into_daily_windows(
    date_ranges: DataFrame, start: Column, end: Column, timezone: Column
) -> DataFrame:
    """Explode each row's date range `[start, end)` into one request window per day.

    Adds `request_day`, `next_day`, their midnights in `timezone` as `after_epoch` and
    `before_epoch`, and `day_path` formatted as `YYYY/MM/DD`.
    """
    day = F.col("request_day")
    next_day = F.date_add(day, 1)
    return date_ranges.withColumn(
        "request_day", F.explode(date_range_array(start, end))
    ).withColumns(
        {
            "next_day": next_day,
            "after_epoch": midnight_epoch(day, timezone),
            "before_epoch": midnight_epoch(next_day, timezone),
            "day_path": F.translate(day.cast("string"), "-", "/"),
        }
    )
