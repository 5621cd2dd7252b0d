"""Reports built from the audit log of data mart loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirhouse.functions.parsing import parse_date
from weirhouse.functions.times import date_range_array
from weirhouse.sinks.audit import AuditLog
from weirhouse.sinks.files import Layout
from weirhouse.sinks.warehouse import Warehouse
from weirhouse.storage import require_path

REPORT_TABLE = "load_report"

_REPORT_LAYOUT = Layout(["datamart_name"], sort_by=["created_at"])


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest log timestamp for each mart, load date and row count."""
    return entries.groupBy("datamart_name", "load_date", "total_rows").agg(
        F.max("created_at").alias("created_at")
    )


def rebuild_report(
    spark: SparkSession, log_path: str, warehouse: Warehouse, table: str = REPORT_TABLE
) -> None:
    """Overwrite the monitoring table, deduplicating reruns with the same row count."""
    report = get_latest_entries(AuditLog(spark, require_path(spark, log_path)).read())
    # Partition directory names cannot distinguish an empty string from null, so store a flag.
    is_empty = F.col("datamart_name").eqNullSafe("")
    warehouse.replace(
        report.withColumn("name_is_empty", is_empty), table, _REPORT_LAYOUT
    )


def read_report(warehouse: Warehouse, table: str = REPORT_TABLE) -> DataFrame:
    """Read the monitoring table, restoring empty mart names."""
    name = F.when(F.col("name_is_empty"), "").otherwise(F.col("datamart_name"))
    return warehouse.read(table).select(
        name.alias("datamart_name"), "load_date", "total_rows", "created_at"
    )


def check_load_health(entries: DataFrame) -> DataFrame:
    """Return the load status of each calendar day between a mart's first and last logged load date.

    A day's row count comes from its latest run. The status is `missing` if there is no count,
    `drop` if it is below half the last known count, `spike` if above twice that, and otherwise `ok`.
    """
    # Each window partition has at most one row per calendar day.
    mart_window = Window.partitionBy("datamart_name").orderBy("load_date")
    next_load_date = F.coalesce(
        F.lead("load_date").over(mart_window), F.date_add("load_date", 1)
    )
    is_logged = F.col("pos") == 0
    row_count, previous_count = (
        F.col(name).cast("decimal(20,0)") for name in ("total_rows", "previous_rows")
    )
    status = (
        F.when(row_count.isNull(), "missing")
        .when(row_count * 2 < previous_count, "drop")
        .when(row_count > previous_count * 2, "spike")
        .otherwise("ok")
    )
    return (
        entries.distinct()
        .groupBy("datamart_name", parse_date(F.col("load_date")).alias("load_date"))
        .agg(
            F.count("*").alias("runs"),
            F.max(F.struct("created_at", "total_rows")).alias("last"),
        )
        .dropna(subset=["datamart_name", "load_date"])
        .withColumn("days", date_range_array(F.col("load_date"), next_load_date))
        .select(
            "datamart_name",
            "runs",
            "last",
            F.posexplode("days").alias("pos", "load_date"),
        )
        .select(
            "datamart_name",
            "load_date",
            F.when(is_logged, F.col("runs")).otherwise(0).alias("runs"),
            F.when(is_logged, F.col("last.total_rows")).alias("total_rows"),
        )
        .withColumn(
            "previous_rows",
            F.last("total_rows", True).over(
                mart_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn("verdict", status)
    )
