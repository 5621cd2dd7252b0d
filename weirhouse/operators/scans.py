"""Window functions for keys with too many rows for a single task.

Each key's rows are split into ordered blocks. One window runs within each block, and a second
runs over one summary row per block to compute the values carried over from other blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scan:
    """A window function that can be computed per block and merged across blocks."""

    value: Column
    window: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def previous_row(*columns: str | Column) -> Scan:
    """Build a `lag` scan over a struct of `columns`; null for a key's first row."""
    row = F.struct(*columns)
    return Scan(
        row,
        lambda c, w: F.lag(c).over(w),
        lambda order: F.max_by(row, order),
        F.coalesce,
    )


def next_row(*columns: str | Column) -> Scan:
    """Build a `lead` scan over a struct of `columns`; null for a key's last row."""
    row = F.struct(*columns)
    return Scan(
        row,
        lambda c, w: F.lead(c).over(w),
        lambda order: F.min_by(row, order),
        F.coalesce,
    )


def max_before(value: Column) -> Scan:
    """Build a running maximum over a key's preceding rows; null if none has a value."""
    return Scan(
        value,
        lambda c, w: F.max(c).over(_earlier(w)),
        lambda _: F.max(value),
        F.greatest,
    )


def count_before(condition: Column) -> Scan:
    """Build a running count of a key's preceding rows that match `condition`."""
    return Scan(
        condition.cast("bigint"),
        lambda c, w: F.sum(c).over(_earlier(w)),
        lambda _: F.count_if(condition),
        lambda local, carry: F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0)),
    )


def with_scans(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block_id: Column,
    **scans: Scan,
) -> DataFrame:
    """Add one column per scan, partitioned by `keys` and ordered by `order`.

    Keys must not be null, `order` must be unique within a key, and `block_id` must be
    non-decreasing in that order. A window partition holds at most one block of a key, or one
    summary row for each of its blocks.
    """
    blocked_df = df.withColumn("_block", block_id)
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    summary_window = Window.partitionBy(*keys).orderBy("_block")
    carry_cols = {name: f"_carried_{name}" for name in scans}
    carry_df = (
        blocked_df.groupBy(*keys, "_block")
        .agg(
            *(
                scan.summary(F.struct(*order)).alias(name)
                for name, scan in scans.items()
            )
        )
        .select(
            *keys,
            "_block",
            *(
                scan.window(F.col(name), summary_window).alias(carry_cols[name])
                for name, scan in scans.items()
            ),
        )
        # Most keys fit in one block and need no carry-over, so this side of the join stays small.
        .dropna("all", subset=list(carry_cols.values()))
    )
    return (
        blocked_df.withColumns(
            {
                name: scan.window(scan.value, block_window)
                for name, scan in scans.items()
            }
        )
        .join(carry_df, [*keys, "_block"], "left")
        .select(
            *df.columns,
            *(
                scan.merge(F.col(name), F.col(carry_cols[name])).alias(name)
                for name, scan in scans.items()
            ),
        )
    )


def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
