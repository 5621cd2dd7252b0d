"""Approximate distinct user counts over long periods, using daily HyperLogLog (HLL) sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirhouse.operators.profile import SKETCH_BITS
from weirhouse.sinks.files import Layout, overwrite_partitions
from weirhouse.sources.files import read_lake_table

_SUMMARY_SCHEMA = "event_date date, installs bigint, users binary"


def store_daily_summaries(installs: DataFrame, summary_path: str) -> None:
    """Write daily install counts and HLL user sketches.

    Only the date partitions present in `installs` are overwritten, so it must hold complete days.
    """
    summaries = (
        installs.filter(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
        .groupBy(F.to_date("ts").alias("event_date"))
        .agg(
            F.count("*").alias("installs"),
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        )
    )
    overwrite_partitions(
        summaries, summary_path, Layout(["event_date"], rebalance=False)
    )


def rolling_users(spark: SparkSession, summary_path: str) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct users for each date."""
    # An unpartitioned window is safe here: there is only one row per calendar day.
    date_window = Window.orderBy(F.unix_date("event_date"))
    windows = {
        "users_7d": date_window.rangeBetween(-6, 0),
        "users_to_date": date_window.rangeBetween(Window.unboundedPreceding, 0),
    }
    return read_lake_table(spark, summary_path, _SUMMARY_SCHEMA).select(
        "event_date",
        "installs",
        F.hll_sketch_estimate("users").alias("users_day"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg("users").over(window)).alias(name)
            for name, window in windows.items()
        ),
    )
