"""Bulk inserts, updates and deletes that return the updated table as a new DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.operators.skew import repeat_rows


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert new rows and fully replace matching ones. `updates` must have one row per key."""
    return (
        target.join(updates, list(keys), "left_anti")
        .unionByName(updates)
        .select(target.columns)
    )


def advance_states(
    df: DataFrame,
    column: str,
    transitions: Mapping[str, str],
    condition: Column,
    **updates: Column,
) -> DataFrame:
    """Apply one state transition to rows matching `condition`, and set the columns in `updates`.

    Rows whose state has no entry in `transitions` are left unchanged.
    """
    transition_map = F.create_map(
        *(F.lit(state) for pair in transitions.items() for state in pair)
    )
    should_update = condition & F.col(column).isin(*transitions)
    changes = {column: F.try_element_at(transition_map, F.col(column)), **updates}
    return df.withColumns(
        {
            name: F.when(should_update, value).otherwise(F.col(name))
            for name, value in changes.items()
        }
    )


def delete_first(
    df: DataFrame, key: str, order: Sequence[Column], limit: int
) -> DataFrame:
    """Delete the first `limit` rows by `order`. `key` must be unique."""
    keys_to_delete = df.orderBy(*order).limit(limit).select(key)
    return df.join(keys_to_delete, key, "left_anti").select(df.columns)


def find_missing_rows(expected: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the rows of `expected` that are missing from `existing`, preserving duplicates.

    Equivalent to `exceptAll`, but generates the copies of heavily duplicated rows in parallel.
    """
    missing_counts = (
        expected.withColumn("_copies", F.lit(1))
        .unionByName(existing.select(*expected.columns, F.lit(-1).alias("_copies")))
        .groupBy(*expected.columns)
        .agg(F.sum("_copies").alias("_copies"))
    )
    return repeat_rows(missing_counts, "_copies")
