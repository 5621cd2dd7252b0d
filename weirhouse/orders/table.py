"""Views and bulk maintenance of the order table, which has one row per `id`."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.times import timestamp_ntz_literal
from weirhouse.operators.merge import advance_states, delete_first
from weirhouse.operators.ranking import latest_per_key, top_rows
from weirhouse.sinks.versions import VersionedTable
from weirhouse.sources.tables import SCHEMAS

# Maps each non-terminal status to the next status.
NEXT_STATUS = {"created": "processing", "processing": "shipped", "shipped": "delivered"}


def get_orders_table(spark: SparkSession, table_path: str) -> VersionedTable:
    """Return the lake table. Each job commits a new version, so a failed job changes nothing."""
    return VersionedTable(spark, table_path, SCHEMAS["order_events"])


def get_latest_event_per_order(orders: DataFrame) -> DataFrame:
    """Return the latest full row for each order, with the order's event count in `events`."""
    events = orders.select("order_id", "id", "status", "ts")
    return latest_per_key(events, ["order_id"], ["ts", "id"], events=F.count("*"))


def get_newest_events(orders: DataFrame, count: int = 100) -> DataFrame:
    """Return the `count` most recent rows, ranked deterministically in `position`."""
    return top_rows(orders, _newest_first(), count)


def advance_statuses(
    orders: DataFrame, table_path: str, run_time: datetime, id_step: int = 5
) -> DataFrame:
    """Advance non-terminal rows whose id is a multiple of `id_step` by one status, and commit."""
    is_eligible = F.col("id") % id_step == 0
    updated = advance_states(
        orders, "status", NEXT_STATUS, is_eligible, ts=timestamp_ntz_literal(run_time)
    )
    return get_orders_table(orders.sparkSession, table_path).commit(updated)


def delete_newest(orders: DataFrame, table_path: str, count: int = 1) -> DataFrame:
    """Delete exactly the `count` most recent rows and commit the table."""
    remaining = delete_first(orders, "id", _newest_first(), count)
    return get_orders_table(orders.sparkSession, table_path).commit(remaining)


def _newest_first() -> list[Column]:
    return [F.desc_nulls_last("ts"), F.desc("id")]
