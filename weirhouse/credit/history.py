"""Track changes to credit applications across daily snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.times import (
    MILLIS,
    date_literal,
    epoch_to_wall_clock,
    wall_clock_to_epoch,
)
from weirhouse.operators.changes import (
    decode_changes,
    encode_changes,
    flatten_images,
    with_change_key,
)
from weirhouse.operators.merge import upsert
from weirhouse.operators.snapshots import diff_snapshots, build_scd2_history
from weirhouse.sinks.files import overwrite_table
from weirhouse.sinks.versions import VersionedTable
from weirhouse.sources.tables import SCHEMAS, as_struct
from weirhouse.sources.topics import Topics

_ROW_SCHEMA = SCHEMAS["application_snapshots"].removesuffix(", dt date")


def open_applications_table(spark: SparkSession, table_path: str) -> VersionedTable:
    """Open the table holding each application's latest record and last-seen date."""
    return VersionedTable(spark, table_path, f"{_ROW_SCHEMA}, last_dt date")


def merge_snapshot(snapshot: DataFrame, day: date, table_path: str) -> None:
    """Upsert a daily snapshot into the applications table, keeping rows not in the snapshot."""
    table = open_applications_table(snapshot.sparkSession, table_path)
    updates = snapshot.drop("dt").withColumn("last_dt", date_literal(day))
    table.commit(upsert(table.read(), updates, ["app_id"]))


def rebuild_history(snapshots: DataFrame, history_path: str) -> DataFrame:
    """Overwrite the SCD Type 2 history table, which has one row per application version."""
    return overwrite_table(build_scd2_history(snapshots, "app_id"), history_path)


def publish_change_feed(
    snapshots: DataFrame, topics: Topics, topic: str, initial_snapshot: bool = True
) -> None:
    """Publish the differences between consecutive snapshots as CDC envelopes keyed by `app_id`.

    Events are timestamped at midnight UTC on their snapshot date and published in order per key.
    """
    changes = diff_snapshots(snapshots, "app_id")
    if not initial_snapshot:
        changes = changes.filter(F.col("op") != "r")
    midnight_ms = wall_clock_to_epoch(F.col("dt").cast("timestamp_ntz")) * MILLIS
    sorted_changes = changes.sortWithinPartitions("app_id", "dt").withColumn(
        "ts_ms", midnight_ms
    )
    topics.publish(encode_changes(sorted_changes, "app_id"), topic)


def read_change_feed(topics: Topics, topic: str) -> DataFrame:
    """Read the published CDC events, flattening the before and after images into columns."""
    row_schema = as_struct(_ROW_SCHEMA)
    return with_change_key(
        decode_changes(topics.read(topic), row_schema.simpleString()), "app_id"
    ).select(
        "app_id",
        epoch_to_wall_clock(F.col("ts_ms"), MILLIS).cast("date").alias("dt"),
        "op",
        *flatten_images(row_schema.names[1:]),
    )
