"""Batch jobs for the order CDC topic: decoding, merging, history and consistency checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.times import (
    MICROS,
    MILLIS,
    epoch_to_wall_clock,
    timestamp_ntz_literal,
    wall_clock_to_epoch,
)
from weirhouse.operators.changes import (
    CHANGE_ORDER,
    extract_after_images,
    apply_changes,
    changed_row,
    decode_changes,
    deduplicate_changes_with_offsets,
    flatten_images,
    with_change_key,
    scan_changes,
)
from weirhouse.operators.scans import count_before, next_row, previous_row
from weirhouse.orders.table import get_orders_table
from weirhouse.sinks.files import overwrite, overwrite_table
from weirhouse.storage import materialize

TOPIC = "order_events"
ROW_FIELDS = ("id", "order_id", "status", "ts")

_ROW_TYPE = "struct<id:bigint,order_id:bigint,status:string,ts:bigint>"


def decode_order_changes(messages: DataFrame) -> DataFrame:
    """Decode a batch or stream of order CDC messages. Row timestamps are epoch microseconds."""
    return decode_changes(messages, _ROW_TYPE)


def extract_order_after_images(messages: DataFrame) -> DataFrame:
    """Return the after image of each insert and update, with its message partition and offset."""
    return extract_after_images(messages, _ROW_TYPE).select(
        "msg_partition", "msg_offset", "after.*"
    )


def flatten_envelopes(messages: DataFrame) -> DataFrame:
    """Return one row per message with its before and after images, or its raw text if corrupt."""
    return decode_order_changes(messages).select(
        "msg_partition",
        "msg_offset",
        "op",
        "ts_ms",
        *flatten_images(ROW_FIELDS),
        "is_corrupt",
        F.when(F.col("is_corrupt"), F.col("msg_value").cast("string")).alias(
            "corrupt_text"
        ),
    )


def merge_changes(
    orders: DataFrame, messages: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Apply the latest change per id and commit the table. Quarantine messages without an id."""
    row_id = changed_row()["id"]
    changes = materialize(
        decode_order_changes(messages).select(
            row_id.alias("id"),
            "after",
            *CHANGE_ORDER,
            *(
                F.when(row_id.isNull(), F.col(name)).alias(name)
                for name in ("msg_key", "msg_value")
            ),
        )
    )
    overwrite(changes.filter(F.col("id").isNull()).drop("id", "after"), quarantine_path)
    merged = apply_changes(
        orders, changes.filter(F.col("id").isNotNull()), "id", _image_to_row
    )
    return get_orders_table(orders.sparkSession, table_path).commit(merged)


def table_as_of(orders: DataFrame, messages: DataFrame, as_of: datetime) -> DataFrame:
    """Reconstruct the table as of a UTC timestamp, to reproduce a report or roll back a bad update.

    `orders` is the initial snapshot from the start of the topic. Changes without a timestamp are
    excluded. A redelivered change applies only at its first offset, so it cannot revert later ones.
    """
    is_within_cutoff = epoch_to_wall_clock(
        F.col("ts_ms"), MILLIS
    ) <= timestamp_ntz_literal(as_of)
    changes = with_change_key(decode_order_changes(messages), "id").filter(
        is_within_cutoff
    )
    deduplicated = materialize(deduplicate_changes_with_offsets(changes, "id", "after"))
    return apply_changes(orders, deduplicated, "id", _image_to_row)


def build_status_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per record version and its validity interval."""
    changes = deduplicate_changes_with_offsets(
        with_change_key(decode_order_changes(messages), "id"), "id", "after", "ts_ms"
    )
    has_after_image = F.col("after").isNotNull()
    change_type = F.when(has_after_image, "update").otherwise("delete").alias("kind")
    return (
        scan_changes(
            changes,
            ["id"],
            earlier=count_before(has_after_image),
            next=next_row("ts_ms", change_type),
        )
        .filter(has_after_image)
        .select(
            "id",
            (F.col("earlier") + 1).cast("int").alias("version"),
            "after.order_id",
            "after.status",
            epoch_to_wall_clock(F.col("ts_ms"), MILLIS).alias("valid_from"),
            epoch_to_wall_clock(F.col("next.ts_ms"), MILLIS).alias("valid_to"),
            F.col("next.kind").alias("ended_by"),
        )
    )


def rebuild_status_history(messages: DataFrame, history_path: str) -> DataFrame:
    """Rebuild and overwrite the status history table."""
    return overwrite_table(build_status_history(messages), history_path)


def find_inconsistent_changes(orders: DataFrame, messages: DataFrame) -> DataFrame:
    """Find changes whose before image differs from the row's last known state, suggesting data loss.

    `orders` is the initial snapshot from the start of the topic. `problem` is `unexpected_insert`
    for an insert of an existing row, `unknown_row` for a change to a missing row, and
    `stale_before` for a before image with mismatched values.
    """
    changes = with_change_key(decode_order_changes(messages), "id")
    changes = deduplicate_changes_with_offsets(changes, "id", "op", "before", "after")
    initial_snapshot = orders.withColumn("ts", wall_clock_to_epoch(F.col("ts"), MICROS))
    is_first_change = F.col("previous").isNull()
    prior_state = F.when(is_first_change, F.col("initial")).otherwise(
        F.col("previous.after")
    )
    return (
        scan_changes(changes, ["id"], previous=previous_row("after"))
        .filter(
            is_first_change
            | _classify_inconsistency(F.col("previous.after")).isNotNull()
        )
        .join(
            initial_snapshot.select("id", F.struct(*ROW_FIELDS).alias("initial")),
            "id",
            "left",
        )
        .select(
            "msg_partition",
            "msg_offset",
            "id",
            "op",
            _classify_inconsistency(prior_state).alias("problem"),
        )
        .filter(F.col("problem").isNotNull())
    )


def _classify_inconsistency(prior_state: Column) -> Column:
    before = F.col("before")
    return (
        F.when(before.isNull() & prior_state.isNotNull(), "unexpected_insert")
        .when(before.isNotNull() & prior_state.isNull(), "unknown_row")
        .when(before.dropFields("id") != prior_state.dropFields("id"), "stale_before")
    )


def _image_to_row(image: Column) -> list[Column]:
    ts = epoch_to_wall_clock(image["ts"], MICROS)
    return [(ts if name == "ts" else image[name]).alias(name) for name in ROW_FIELDS]
