"""Install report queries that read from a data directory and write to scratch storage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from weirhouse.installs.audience import rolling_users, store_daily_summaries
from weirhouse.installs.reports import GRID_COLUMNS, daily_report, load_hourly_grid
from weirhouse.sinks.warehouse import create_temp_warehouse
from weirhouse.sources.tables import read_table
from weirhouse.storage import create_scratch_folder


def installs_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count installs, users and new users by day and platform."""
    return daily_report(read_table(spark, data_dir, "app_installs"))


def installs_hourly_grid(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = datetime(2024, 7, 17, 0, 20),
) -> DataFrame:
    """Load install counts for the last 1,000 hours into a warehouse table and return it."""
    warehouse = create_temp_warehouse(spark)
    installs = read_table(spark, data_dir, "app_installs")
    load_hourly_grid(installs, warehouse, "installs_hourly", run_time)
    return warehouse.read("installs_hourly").select(GRID_COLUMNS)


def installs_rolling_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct users with an install."""
    summary_path = create_scratch_folder(spark, "install_summaries")
    store_daily_summaries(read_table(spark, data_dir, "app_installs"), summary_path)
    return rolling_users(spark, summary_path)
