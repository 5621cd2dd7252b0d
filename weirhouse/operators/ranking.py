"""Latest-row and top-N selection. Every operator reduces its input before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the latest row for each key by `order`, with nulls sorting lowest.

    `totals` are additional aggregates over all rows of the key, computed in the same pass.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_winner")
    return (
        df.groupBy(*keys)
        .agg(latest_row, *(agg_expr.alias(name) for name, agg_expr in totals.items()))
        .select(*keys, "_winner.*", *totals)
        .select(*df.columns, *totals)
    )


def top_rows(df: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the first `limit` rows by `order`, with a leading 1-based `position` column."""
    position = F.row_number().over(Window.orderBy(*order)).alias("position")
    return df.orderBy(*order).limit(limit).select(position, "*")


def top_rows_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key by `order`, with a 1-based `position` column.

    Spark also applies the limit map-side, so each task shuffles at most `limit` rows per key.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= limit)
