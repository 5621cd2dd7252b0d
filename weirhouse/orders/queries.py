"""Order queries that read tables from a data directory and write output to scratch space."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from weirhouse.orders import changes, flow, table
from weirhouse.sources.tables import read_table
from weirhouse.sources.topics import open_archived_topics
from weirhouse.storage import create_scratch_folder


def order_latest_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event for each order."""
    return table.get_latest_event_per_order(_orders(spark, data_dir))


def order_newest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent rows of the order table."""
    return table.get_newest_events(_orders(spark, data_dir))


def order_status_advance(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2024, 6, 17)
) -> DataFrame:
    """Return the order table after advancing eligible rows to their next status."""
    return table.advance_statuses(
        _orders(spark, data_dir), create_scratch_folder(spark, "orders"), run_time
    )


def order_delete_newest(
    spark: SparkSession, data_dir: str, count: int = 1
) -> DataFrame:
    """Return the order table after deleting its `count` most recent rows."""
    return table.delete_newest(
        _orders(spark, data_dir), create_scratch_folder(spark, "orders"), count
    )


def order_changes_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message of the CDC topic into a typed envelope."""
    return changes.flatten_envelopes(_messages(spark, data_dir))


def order_events_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order table with all CDC events applied."""
    scratch_dir = create_scratch_folder(spark, "orders")
    orders = _orders(spark, data_dir)
    messages = _messages(spark, data_dir)
    return changes.merge_changes(
        orders, messages, f"{scratch_dir}/table", f"{scratch_dir}/quarantine"
    )


def order_table_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Return the order table with changes applied up to and including `as_of`."""
    return changes.table_as_of(
        _orders(spark, data_dir), _messages(spark, data_dir), as_of
    )


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each row with its validity interval."""
    history_path = create_scratch_folder(spark, "order_history")
    return changes.rebuild_status_history(_messages(spark, data_dir), history_path)


def order_change_chain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes that are inconsistent with their row's last known state."""
    return changes.find_inconsistent_changes(
        _orders(spark, data_dir), _messages(spark, data_dir)
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and wait times for each status transition."""
    return flow.aggregate_status_transitions(_messages(spark, data_dir))


def order_delivery_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's probability of eventual delivery."""
    return flow.compute_delivery_probabilities(
        _orders(spark, data_dir), _messages(spark, data_dir)
    )


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_events")


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_archived_topics(spark, data_dir).read(changes.TOPIC)
