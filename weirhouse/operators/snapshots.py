"""Derive CDC events and SCD Type 2 history from daily full snapshots of a keyed table.

A key occurs at most once per snapshot, so the number of days bounds the size of every window
partition and of the broadcast table of snapshot dates.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.functions.times import date_literal
from weirhouse.plans.days import collect_distinct_days
from weirhouse.sources.tables import inline_table


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the rows with the latest `dt`."""
    return snapshots.filter(
        F.col("dt") == date_literal(snapshots.agg(F.max("dt")).first()[0])
    )


def split_snapshots(snapshots: DataFrame) -> list[tuple[date, DataFrame]]:
    """Return a `(dt, snapshot)` pair for each snapshot date, in ascending order."""
    days = collect_distinct_days(snapshots, "dt")
    return [(day, snapshots.filter(F.col("dt") == date_literal(day))) for day in days]


def diff_snapshots(snapshots: DataFrame, key: str) -> DataFrame:
    """Diff each snapshot against the previous one, returning `key, dt, op, before, after`.

    `op` is `r` (read) for rows of the first snapshot, then `c` (create), `u` (update) or `d`
    (delete). All dates are compared in a single shuffle.
    """
    days = collect_distinct_days(snapshots, "dt")
    snapshot_dates = inline_table(
        snapshots.sparkSession,
        zip(days, [None, *days], [*days[1:], None]),
        "dt date, previous_day date, next_day date",
    )
    key_window = Window.partitionBy(key).orderBy("dt")
    row, before = F.col("row"), F.col("before")
    op = (
        F.when(F.col("previous_day").isNull(), "r")
        .when(before.isNull(), "c")
        .when(before != row, "u")
    )
    upsert_event = _change(F.col("dt"), op, before, row)
    delete_event = _change(
        F.col("next_day"), F.when(F.col("vanishes"), "d"), row, F.lit(None)
    )
    return (
        snapshots.select(
            key, "dt", F.struct(*snapshots.drop("dt").columns).alias("row")
        )
        .join(F.broadcast(snapshot_dates), "dt")
        .select(
            "*",
            F.when(
                F.lag("dt").over(key_window) == F.col("previous_day"),
                F.lag(row).over(key_window),
            ).alias("before"),
            (~F.lead("dt").over(key_window).eqNullSafe(F.col("next_day"))).alias(
                "vanishes"
            ),
        )
        .select(key, F.inline(F.array(upsert_event, delete_event)))
        .filter(F.col("op").isNotNull())
    )


def build_scd2_history(snapshots: DataFrame, key: str) -> DataFrame:
    """Return one SCD Type 2 row per version of a key, with `valid_from, valid_to, is_current`."""
    return (
        diff_snapshots(snapshots, key)
        .withColumn(
            "valid_to", F.lead("dt").over(Window.partitionBy(key).orderBy("dt"))
        )
        .filter(F.col("after").isNotNull())
        .select(
            "after.*",
            F.col("dt").alias("valid_from"),
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
    )


def _change(day: Column, op: Column, before: Column, after: Column) -> Column:
    return F.struct(
        day.alias("dt"), op.alias("op"), before.alias("before"), after.alias("after")
    )
