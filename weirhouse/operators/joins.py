"""Skew-tolerant joins.

None of these joins forces a broadcast. Spark broadcasts a side only if it is below the session's
size threshold; otherwise both sides are shuffled, and adaptive query execution (AQE) splits skewed
partitions. AQE detects skew by compressed size, which misses large numbers of identical rows, so
joins on raw lines are salted.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.times import seconds_between, wall_clock_to_epoch
from weirhouse.operators.ranking import top_rows_per_key
from weirhouse.operators.scans import max_before, with_scans
from weirhouse.operators.skew import is_hot_key, salt
from weirhouse.storage import materialize


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join facts to a lookup table that was aggregated by the join keys.

    If Spark reuses the aggregation's partitioning for the join, AQE cannot split skewed partitions
    of `facts`. Rewriting a key as `least(key, key)` hides that partitioning from the planner.
    """
    return facts.join(
        lookup.withColumn(keys[0], F.least(keys[0], keys[0])), list(keys), how
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_left: Column,
    hot_right: Column | None = None,
) -> DataFrame:
    """Join by salting hot keys and replicating the other side's matches to every salt bucket.

    `hot_left` and `hot_right` identify each side's hot keys (see `is_hot_key`) and must depend only
    on the join keys. Only an inner join can salt its right side, since the other join types must
    process each left row exactly once.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"Cannot salt a {how} join.")
    if hot_right is not None and how != "inner":
        raise ValueError("Only an inner join can spread its right side.")
    hot_right = F.lit(False) if hot_right is None else hot_right & ~hot_left
    num_buckets = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def with_salt(df: DataFrame, is_hot: Column, replicate: Column) -> DataFrame:
        # The partition ID separates identical rows and is stable across task retries.
        row_salt = salt(num_buckets, F.spark_partition_id(), *df.columns)
        all_salts = F.sequence(F.lit(0), F.lit(num_buckets - 1))
        salts = (
            F.when(is_hot, F.array(row_salt))
            .when(replicate, all_salts)
            .otherwise(F.lit([0]))
        )
        return df.withColumn("_salt", F.explode(salts))

    salted_left = with_salt(left, hot_left, hot_right)
    salted_right = with_salt(right, hot_right, hot_left)
    return salted_left.join(salted_right, [*keys, "_salt"], how).drop("_salt")


def many_to_many_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join with support for hot keys on either side, adding a `matched` flag."""
    hot_left = is_hot_key(left, keys)
    matched = salted_join(left, right, keys, "inner", hot_left, is_hot_key(right, keys))
    unmatched = salted_join(
        left, right.select(*keys).distinct(), keys, "left_anti", hot_left
    )
    return matched.withColumn("matched", F.lit(True)).unionByName(
        unmatched.withColumn("matched", F.lit(False)), allowMissingColumns=True
    )


def first_rows_per_key(
    df: DataFrame, keys: Sequence[str], order: str, hot: Column | None = None
) -> DataFrame:
    """Keep all rows tied for the minimum `order` per key, dropping null keys and order values.

    Unlike a ranking window, the join distributes large numbers of ties across tasks. Provide `hot`
    to skip hot key detection.
    """
    hot = is_hot_key(df, keys) if hot is None else hot
    min_per_key = df.groupBy(*keys).agg(F.min(order).alias(order))
    return salted_join(df, min_per_key, [*keys, order], "left_semi", hot).select(
        *df.columns
    )


def forward_interval_join(
    starts: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    start_time: str,
    event_time: str,
    max_delay: timedelta,
) -> DataFrame:
    """Join each start to its key's events in the closed interval `[start, start + max_delay]`.

    Adds `delay_seconds`. The join key includes a time bucket, so a hot key is distributed across
    tasks and only rows that are close in time are compared. `events` is read twice.
    """
    max_seconds = int(max_delay.total_seconds())
    start_bucket = F.floor(wall_clock_to_epoch(F.col(start_time)) / max_seconds)
    event_bucket = F.floor(wall_clock_to_epoch(F.col(event_time)) / max_seconds)
    starts = starts.withColumn(
        "_bucket", F.explode(F.array(start_bucket, start_bucket + 1))
    )
    events = events.withColumn("_bucket", event_bucket)
    join_keys = [*keys, "_bucket"]
    return (
        salted_join(events, starts, join_keys, "inner", is_hot_key(events, join_keys))
        .withColumn(
            "delay_seconds", seconds_between(F.col(start_time), F.col(event_time))
        )
        .filter(F.col("delay_seconds").between(0, max_seconds))
        .drop("_bucket")
    )


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    event_time: str,
    state_time: str,
    max_array_size: int = 32,
    hot: Column | None = None,
) -> DataFrame:
    """Join each event to the latest state for its key at or before the event time.

    Timestamp ties resolve to the greatest state by its remaining columns. Keys and timestamps must
    not be null. Histories of at most `max_array_size` states are joined as one small array;
    longer ones are resolved by a scan in daily blocks. Provide `hot` to skip hot key detection
    on `events`.
    """
    hot = is_hot_key(events, [key]) if hot is None else hot
    state = F.struct(
        state_time, *(c for c in states.columns if c not in (key, state_time))
    )
    states = states.select(key, state.alias("_state"))
    histories = materialize(
        top_rows_per_key(states, [key], [F.col("_state")], max_array_size + 1)
        .groupBy(key)
        .agg(F.collect_list("_state").alias("_history"))
    )
    has_long_history = F.zeroifnull(F.array_size("_history")) > max_array_size
    as_of_state = F.array_max(
        F.filter("_history", lambda s: s[state_time] <= F.col(event_time))
    )
    joined = salted_join(events, histories, [key], "left", hot)
    resolved = joined.filter(~has_long_history).select(
        *events.columns, as_of_state.alias("_state")
    )
    scan_keys = histories.filter(has_long_history).select(key)
    if not scan_keys.isEmpty():
        # Materializing discards the partitioning by key, so the scan can distribute hot keys.
        scan_events = materialize(
            salted_join(events, scan_keys, [key], "left_semi", hot)
        )
        scan_states = salted_join(
            states, scan_keys, [key], "left_semi", is_hot_key(states, [key])
        )
        resolved = resolved.unionByName(
            _as_of_join_by_scan(
                scan_events, materialize(scan_states), key, event_time, state_time
            )
        )
    return resolved.select(*events.columns, "_state.*")


def _as_of_join_by_scan(
    events: DataFrame, states: DataFrame, key: str, event_time: str, state_time: str
) -> DataFrame:
    """Forward-fill the state over each key's distinct timestamps, then join it to the events."""
    timeline = (
        states.withColumn(event_time, F.col("_state")[state_time])
        .unionByName(events.select(key, event_time), allowMissingColumns=True)
        .groupBy(key, event_time)
        .agg(F.max("_state").alias("_state"))
    )
    day = F.col(event_time).cast("date")
    filled = with_scans(
        timeline, [key], [event_time], day, _earlier=max_before(F.col("_state"))
    )
    filled = filled.select(
        key, event_time, F.greatest("_state", "_earlier").alias("_state")
    )
    join_keys = [key, event_time]
    return salted_join(events, filled, join_keys, "left", is_hot_key(events, join_keys))
