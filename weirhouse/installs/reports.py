"""Daily and hourly install counts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.functions.text import normalize_text
from weirhouse.functions.times import hour_start, month_key, timestamp_ntz_literal
from weirhouse.sinks.files import Layout
from weirhouse.sinks.warehouse import Warehouse
from weirhouse.storage import materialize

GRID_PLATFORMS = ["iOS", "Android"]
GRID_COLUMNS = ["hours_back", "os", "hour_start", "dt", "month_key", "installs"]
GRID_LAYOUT = Layout(["month_key"], sort_by=["hours_back", "dt"])


def daily_report(installs: DataFrame) -> DataFrame:
    """Count installs, distinct users and first-time users per day and platform."""
    platform = F.coalesce(
        F.nullif(normalize_text(F.col("os")), F.lit("")), F.lit("unknown")
    )
    # Pre-aggregation limits each user's window partition to one row per day and platform.
    is_first_day = F.col("event_date") == F.min("event_date").over(
        Window.partitionBy("user_id")
    )
    return (
        installs.filter(F.col("ts").isNotNull())
        .groupBy(
            "user_id", F.to_date("ts").alias("event_date"), platform.alias("platform")
        )
        .count()
        .withColumn("new_user_id", F.when(is_first_day, F.col("user_id")))
        .groupBy("event_date", "platform")
        .agg(
            F.sum("count").alias("installs"),
            F.count("user_id").alias("users"),
            F.count("new_user_id").alias("new_users"),
        )
    )


def hourly_grid(
    installs: DataFrame, run_time: datetime, hours: int = 1_000
) -> DataFrame:
    """Count hourly installs per platform over the last `hours` hours, filling gaps with zero."""
    current_hour = run_time.replace(minute=0, second=0, microsecond=0)
    end_time = current_hour + timedelta(hours=1)
    grid = installs.sparkSession.range(hours, numPartitions=1).select(
        F.col("id").alias("hours_back"),
        F.explode(F.lit(GRID_PLATFORMS)).alias("os"),
        F.timestamp_add(
            "HOUR", -F.col("id"), timestamp_ntz_literal(current_hour)
        ).alias("hour_start"),
    )
    counts = (
        installs.filter(F.col("os").isin(GRID_PLATFORMS))
        .filter(F.col("ts") >= timestamp_ntz_literal(end_time - timedelta(hours=hours)))
        .filter(F.col("ts") < timestamp_ntz_literal(end_time))
        .groupBy("os", hour_start(F.col("ts")).alias("hour_start"))
        .agg(F.count("*").alias("installs"))
    )
    day = F.to_date("hour_start")
    return (
        grid.join(counts, ["os", "hour_start"], "left")
        .withColumns({"dt": day, "month_key": month_key(day)})
        .fillna(0, "installs")
        .select(GRID_COLUMNS)
    )


def load_hourly_grid(
    installs: DataFrame, warehouse: Warehouse, table: str, run_time: datetime
) -> None:
    """Upsert the hourly grid ending at `run_time` into a warehouse table, keyed on `hour_start`."""
    grid = materialize(hourly_grid(installs, run_time))
    warehouse.create(table, grid.schema, GRID_LAYOUT)
    unchanged_rows = warehouse.read(table).join(grid, "hour_start", "left_anti")
    warehouse.replace(grid.unionByName(materialize(unchanged_rows)), table, GRID_LAYOUT)
