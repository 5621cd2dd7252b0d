"""Single-pass data profiling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.operators.skew import task_group

# 2**14 registers: HyperLogLog sketches of at most 16 KB with a standard error of 0.8%.
SKETCH_BITS = 14


def text_column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column: null count, min/max, max length and approximate distinct count."""
    partials = df.groupBy(task_group()).agg(*map(_partial_profile, df.columns))
    profiles = partials.agg(
        F.array(*map(_merged_profile, df.columns)).alias("profiles")
    )
    return profiles.select(F.inline("profiles"))


def partition_profile(df: DataFrame) -> DataFrame:
    """Return the row count of each non-empty partition as `partition_id, partition_rows`."""
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(
        F.count("*").alias("partition_rows")
    )


def _partial_profile(name: str) -> Column:
    text = F.col(name).cast("string")
    return F.struct(
        F.count("*").alias("total_rows"),
        F.count_if(text.isNull()).alias("null_rows"),
        F.min(text).alias("min_text"),
        F.max(text).alias("max_text"),
        F.max(F.length(text)).alias("max_length"),
        # Hash values first because the sketch ignores empty strings.
        F.hll_sketch_agg(F.when(text.isNotNull(), F.xxhash64(text)), SKETCH_BITS).alias(
            "sketch"
        ),
    ).alias(name)


def _merged_profile(name: str) -> Column:
    partial = F.col(name)
    return F.struct(
        F.lit(name).alias("column_name"),
        F.zeroifnull(F.sum(partial.total_rows)).alias("total_rows"),
        F.zeroifnull(F.sum(partial.null_rows)).alias("null_rows"),
        F.min(partial.min_text).alias("min_text"),
        F.max(partial.max_text).alias("max_text"),
        F.max(partial.max_length).alias("max_length"),
        F.hll_sketch_estimate(F.hll_union_agg(partial.sketch)).alias("distinct_values"),
    )
