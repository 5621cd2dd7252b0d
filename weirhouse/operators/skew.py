"""Hot key detection and data skew mitigation."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A key is hot if it accounts for at least this fraction of a table's rows.
HOT_KEY_FRACTION = 0.01
# The smallest fraction Spark's largest sketch can resolve. Caps the number of hot keys at 32,000.
_MIN_KEY_FRACTION = 1 / 16_000


def salt(num_buckets: int, *columns: str | Column) -> Column:
    """Return a hash-based salt that, unlike a random one, is stable across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets)).cast("int")


def task_group(num_groups: int = 256) -> Column:
    """Return a task group ID for pre-aggregating sketches, so no single task merges them all."""
    return F.spark_partition_id() % num_groups


def aggregate_with_salt(
    df: DataFrame, keys: Sequence[str], counted: str, summed: str, num_buckets: int = 10
) -> DataFrame:
    """Per key, count non-null `counted` values as `total_count` and sum `summed` as `total_sum`.

    Partial aggregates are first merged by key and salt. This only helps when there are so many map
    tasks that even the partial aggregates for one key overwhelm a reducer.
    """
    sum_type = df.agg(F.sum(summed)).schema[0].dataType
    return (
        df.groupBy(*keys, salt(num_buckets, counted))
        .agg(F.count(counted).alias("total_count"), F.sum(summed).alias("total_sum"))
        .groupBy(*keys)
        .agg(
            F.sum("total_count").alias("total_count"),
            F.sum("total_sum").cast(sum_type).alias("total_sum"),
        )
    )


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = 1_000, number: str | None = None
) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, and drop that column.

    Large counts are split into chunks and repartitioned before being exploded. If set, `number`
    names an output column holding each copy's 0-based index.
    """
    count = F.col(count_col).cast("bigint")
    start = F.col("_start")
    output_cols = [name for name in df.columns if name != count_col]
    # Chunks are tiny until exploded; an explicit partition count stops AQE from coalescing them.
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.filter(count > 0)
        .withColumn("_start", F.explode(F.sequence(F.lit(0), count - 1, F.lit(chunk))))
        .repartition(num_partitions, *output_cols, "_start")
        .withColumn(
            "_copy", F.explode(F.sequence(start, F.least(start + chunk, count) - 1))
        )
        .select(*output_cols, *([F.col("_copy").alias(number)] if number else []))
    )


def hot_keys(df: DataFrame, column: str, share: float = HOT_KEY_FRACTION) -> DataFrame:
    """Estimate in one pass which values account for at least `share` of a column's non-null rows.

    Shuffles fixed-size frequent-item sketches instead of keys. Every such value is reported, and
    none below `share / 2`. Returns `key_column, key_value, estimated_rows, total_rows`.
    """
    cutoff = 0.75 * share
    top_k = math.ceil(2 / share)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col(column), F.lit(30 * top_k)
    )
    frequent_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch), {top_k})"
    )
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(task_group())
        .agg(sketch.alias("sketch"), F.count("*").alias("total_rows"))
        .groupBy(F.lit(column).alias("key_column"))
        .agg(frequent_items.alias("frequent"), F.sum("total_rows").alias("total_rows"))
        .select(
            "key_column",
            F.inline("frequent").alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .filter(F.col("estimated_rows") >= F.col("total_rows") * cutoff)
        .withColumn("key_value", F.col("key_value").cast("string"))
    )


def is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Detect hot keys in one pass over `df` and return a predicate on `keys` that matches them.

    A key is hot if it has as many rows as an average shuffle partition, or at least
    `HOT_KEY_FRACTION` of all rows. More shuffle partitions therefore lower the threshold.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    threshold = min(HOT_KEY_FRACTION, max(1 / num_partitions, _MIN_KEY_FRACTION))
    key_hash = F.xxhash64(*keys)
    hot_key_rows = hot_keys(
        df.select(key_hash.alias("key_hash")), "key_hash", threshold
    ).collect()
    return key_hash.isin([int(row.key_value) for row in hot_key_rows])


def round_robin_partition_id(num_partitions: int) -> Column:
    """Assign partition IDs round-robin, offsetting each task by its input partition ID."""
    position = F.monotonically_increasing_id() % (1 << 33) + F.spark_partition_id()
    return (position % num_partitions).cast("int")


def hash_partition_id(num_partitions: int, key: str) -> Column:
    """Return the partition ID that `repartition(num_partitions, key)` would assign to a row."""
    return F.pmod(F.hash(key), F.lit(num_partitions))


def profile_partitioning(
    df: DataFrame, key: str, num_partitions: int, strategies: Mapping[str, Column]
) -> DataFrame:
    """Profile named partitioning strategies in one scan, without repartitioning the rows.

    Returns `spread, slice_id, slice_rows, slice_keys, total_rows` for each strategy and partition,
    including empty partitions. `slice_keys` counts the distinct values of `key`, including null.
    """
    empty_partitions = df.sparkSession.range(num_partitions, numPartitions=1).select(
        F.explode(F.lit(list(strategies))).alias("spread"),
        F.col("id").cast("int").alias("slice_id"),
        F.lit(0).alias("count"),
    )
    return (
        df.select(
            key,
            *(partition_id.alias(name) for name, partition_id in strategies.items()),
        )
        .groupBy(key, *strategies)
        .count()
        .unpivot([key, "count"], list(strategies), "spread", "slice_id")
        .groupBy("spread", "slice_id", key)
        .agg(F.sum("count").alias("count"))
        .unionByName(empty_partitions, allowMissingColumns=True)
        .groupBy("spread", "slice_id")
        .agg(
            F.sum("count").alias("slice_rows"),
            F.count_if(F.col("count") > 0).alias("slice_keys"),
        )
        .withColumn(
            "total_rows", F.sum("slice_rows").over(Window.partitionBy("spread"))
        )
    )
