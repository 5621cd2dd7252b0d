"""The card mart's warehouse load, the raw transaction load and the end-to-end pipeline."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from weirhouse.cards.feeds import FeedFolder, load_day
from weirhouse.cards.mart import (
    MART_LAYOUT,
    MART_NAME,
    load_mart_days,
    read_mart_partitions,
)
from weirhouse.functions.times import date_literal, is_among, month_key
from weirhouse.monitoring.loads import read_report, rebuild_report
from weirhouse.plans.days import collect_distinct_days, count_rows_per_day
from weirhouse.sinks.audit import AuditLog, RowCountMismatch
from weirhouse.sinks.files import Layout, overwrite_partitions
from weirhouse.sinks.warehouse import Warehouse
from weirhouse.storage import list_partition_values, require_path

# The input is already split into daily files, so partitioning by day needs no shuffle.
TRANSACTIONS_LAYOUT = Layout(
    ["load_date"], file_format=MART_LAYOUT.file_format, rebalance=False
)

_WAREHOUSE_LAYOUT = Layout(["load_month"], sort_by=["card_order_dt"])


def load_warehouse(
    spark: SparkSession,
    lake_path: str,
    warehouse: Warehouse,
    table: str = MART_NAME,
    first_day: date = date.min,
) -> DataFrame:
    """Incrementally append the mart's load dates missing from the table, from `first_day` onward.

    Already loaded partitions are not read. Returns the rows rejected for an invalid load date.
    """

    def read_partitions(partitions: list[str]) -> DataFrame:
        df = read_mart_partitions(spark, lake_path, partitions).drop("partition_date")
        return df.withColumns(
            {"load_date": load_day(), "load_month": month_key(load_day())}
        )

    partitions = list_partition_values(
        spark, require_path(spark, lake_path), "partition_date"
    )
    warehouse.create(table, read_partitions([]).schema, _WAREHOUSE_LAYOUT)
    target_df = warehouse.read(table).filter(
        F.col("load_month") >= month_key(date_literal(first_day))
    )
    loaded_days = collect_distinct_days(target_df, "load_date")
    pending_partitions = set(partitions).difference(map(str, loaded_days))
    source_df = read_partitions(
        [name for name in pending_partitions if name >= str(first_day)]
    )
    has_valid_date = F.col("load_date").isNotNull()
    new_df = source_df.filter(
        has_valid_date & ~is_among(F.col("load_date"), loaded_days)
    )
    warehouse.append(new_df, table, _WAREHOUSE_LAYOUT)
    return source_df.filter(~has_valid_date)


def load_transactions(
    transactions: DataFrame, lake_path: str, audit_log: AuditLog, run_time: datetime
) -> None:
    """Overwrite the load date partitions present in `transactions`, then log their row counts."""
    valid_df = transactions.filter(load_day().isNotNull())
    write_metrics = Observation()
    observed_df = valid_df.observe(write_metrics, F.count("*").alias("rows"))
    overwrite_partitions(observed_df, lake_path, TRANSACTIONS_LAYOUT)
    counts = count_rows_per_day(valid_df, F.col("load_date").cast("date"))
    if sum(counts.values()) != write_metrics.get["rows"]:
        raise RowCountMismatch("The transactions changed while they were being loaded.")
    audit_log.record("card_transactions", counts, run_time)


def run_card_flow(
    folder: FeedFolder,
    lake_path: str,
    audit_log: AuditLog,
    warehouse: Warehouse,
    run_time: datetime,
    first_day: date = date.min,
    stop_before_warehouse: bool = False,
) -> None:
    """Build and log the mart from `first_day` onward, load the warehouse and rebuild the report.

    Every step is safe to retry, so an interrupted pipeline can simply be rerun.
    """
    load_mart_days(folder, lake_path, audit_log, run_time, first_day)
    if stop_before_warehouse:
        return
    load_warehouse(folder.spark, lake_path, warehouse, first_day=first_day)
    rebuild_report(folder.spark, audit_log.path, warehouse)


def build_reconciliation_report(warehouse: Warehouse) -> DataFrame:
    """Join the mart's monitoring report rows with the `warehouse_rows` count per load date."""
    report = read_report(warehouse).filter(F.col("datamart_name") == MART_NAME)
    warehouse_counts = (
        warehouse.read(MART_NAME).groupBy(F.col("load_date").cast("string")).count()
    )
    return report.join(warehouse_counts, "load_date", "left").select(
        *report.columns, F.zeroifnull("count").alias("warehouse_rows")
    )
