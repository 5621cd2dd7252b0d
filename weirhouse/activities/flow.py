"""End-to-end activity pipeline from the API to the warehouse."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.activities.backfill import backfill_activities
from weirhouse.activities.silver import rebuild_lake_table
from weirhouse.sinks.warehouse import Warehouse
from weirhouse.sources.api import FetchPolicy, Transport
from weirhouse.sources.files import read_lake_table

_log = logging.getLogger(__name__)


def run_activity_flow(
    transport: Transport,
    accounts: DataFrame,
    raw_root: str,
    silver_path: str,
    warehouse: Warehouse,
    table: str,
    start: date,
    end: date,
    policy: FetchPolicy = FetchPolicy(),
    stop_before_warehouse: bool = False,
) -> DataFrame:
    """Backfill activities for `[start, end)`, then rebuild the silver and warehouse tables.

    Both tables are built from all raw files, including those written by other jobs. Every step
    overwrites its output, so the flow is safe to rerun after a failure at any step. Returns the
    `account_id, request_day` of failed fetches, which do not block other days.
    """
    outcomes_df = backfill_activities(transport, accounts, raw_root, start, end, policy)
    silver_df = rebuild_lake_table(accounts.sparkSession, raw_root, silver_path)
    if not stop_before_warehouse:
        warehouse.replace(silver_df, table)
    failed_df = outcomes_df.filter(F.col("outcome") == "failed").select(
        "account_id", "request_day"
    )
    if failure_count := failed_df.count():
        _log.warning("Could not fetch %d days of activities", failure_count)
    return failed_df


def reconcile_load(silver_path: str, warehouse: Warehouse, table: str) -> DataFrame:
    """Return silver and warehouse row counts and warehouse totals by activity type and local date."""
    warehouse_df = warehouse.read(table)
    silver_df = read_lake_table(
        warehouse_df.sparkSession, silver_path, warehouse_df.schema
    )
    return (
        silver_df.select(
            "activity_type", "start_datetime_local", F.lit(True).alias("in_lake")
        )
        .unionByName(
            warehouse_df.withColumn("in_lake", F.lit(False)), allowMissingColumns=True
        )
        .groupBy(
            "activity_type", F.to_date("start_datetime_local").alias("activity_date")
        )
        .agg(
            F.count_if("in_lake").alias("silver_rows"),
            F.count_if(~F.col("in_lake")).alias("warehouse_rows"),
            F.zeroifnull(F.sum("moving_time_local_sec")).alias("moving_seconds"),
            F.zeroifnull(F.sum("distance_meters")).alias("distance_meters"),
        )
    )
