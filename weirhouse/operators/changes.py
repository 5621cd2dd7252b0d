"""Change data capture (CDC) operators for `{before, after, source, op, ts_ms}` envelopes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.text import digest
from weirhouse.operators.documents import with_json
from weirhouse.operators.ranking import latest_per_key
from weirhouse.operators.scans import Scan, with_scans

CHANGE_ORDER = ("msg_offset", "msg_partition")

# Offsets are unique within a topic partition, so a fixed offset range bounds the block size.
OFFSETS_PER_BLOCK = 16_384


def decode_changes(messages: DataFrame, row_type: str) -> DataFrame:
    """Add `before, after, op, ts_ms, lsn, is_corrupt` to a batch or stream of messages.

    Values that are not well-formed JSON objects are flagged as corrupt and decode to nulls.
    """
    envelope_type = (
        f"struct<before:{row_type},after:{row_type},"
        "source:struct<lsn:bigint>,op:string,ts_ms:bigint>"
    )
    decoded = with_json(
        messages, "envelope", F.col("msg_value").cast("string"), envelope_type
    )
    return decoded.select(
        *messages.columns,
        *(
            f"envelope.{field}"
            for field in ("before", "after", "op", "ts_ms", "source.lsn")
        ),
        F.col("envelope").isNull().alias("is_corrupt"),
    )


def extract_after_images(messages: DataFrame, row_type: str) -> DataFrame:
    """Parse only the `after` image of each envelope, dropping messages that have none."""
    payload = F.col("msg_value").cast("string")
    decoded = with_json(messages, "envelope", payload, f"struct<after:{row_type}>")
    return decoded.select(*messages.columns, "envelope.after").filter(
        F.col("after").isNotNull()
    )


def encode_changes(changes: DataFrame, key: str) -> DataFrame:
    """Serialize `before, after, op, ts_ms` rows as JSON message keys and values."""
    envelope = F.struct("before", "after", "op", "ts_ms")
    return changes.select(
        F.to_json(F.struct(key)).alias("msg_key"),
        F.to_json(envelope, {"ignoreNullFields": "false"}).alias("msg_value"),
    )


def flatten_images(fields: Sequence[str]) -> list[Column]:
    """Flatten both row images into `before_<field>` and `after_<field>` columns."""
    return [
        F.col(image)[f].alias(f"{image}_{f}")
        for image in ("before", "after")
        for f in fields
    ]


def changed_row() -> Column:
    """Return the `after` image, or the `before` image for a delete."""
    return F.coalesce("after", "before")


def with_change_key(changes: DataFrame, key: str) -> DataFrame:
    """Extract the changed row's key into a column and drop changes with a null key."""
    return changes.withColumn(key, changed_row()[key]).filter(F.col(key).isNotNull())


def deduplicate_changes(changes: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the given decoded columns, deduplicating messages with identical values."""
    hashed = changes.select(digest(F.col("msg_value")).alias("_digest"), *columns)
    return hashed.distinct().drop("_digest")


def deduplicate_changes_with_offsets(changes: DataFrame, *columns: str) -> DataFrame:
    """Like `deduplicate_changes`, but include the first occurrence's offset and partition."""
    return (
        changes.groupBy(digest(F.col("msg_value")), *columns)
        .agg(F.min(F.struct(*CHANGE_ORDER)).alias("_first"))
        .select(*columns, "_first.*")
    )


def scan_changes(changes: DataFrame, keys: Sequence[str], **scans: Scan) -> DataFrame:
    """Run window scans over each key's messages in offset order."""
    block_id = F.floor(F.col("msg_offset") / OFFSETS_PER_BLOCK)
    return with_scans(changes, keys, CHANGE_ORDER, block_id, **scans)


def apply_changes(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    to_row: Callable[[Column], Sequence[Column]],
) -> DataFrame:
    """Apply each key's latest change to `target` as an upsert or delete.

    `to_row` maps a row image to the target's columns. `changes` is read twice.
    """
    latest_changes = latest_per_key(
        changes.select(key, "after", *CHANGE_ORDER), [key], CHANGE_ORDER
    )
    upserts = latest_changes.filter(F.col("after").isNotNull())
    unchanged = target.join(changes.select(key).distinct(), key, "left_anti")
    return unchanged.unionByName(upserts.select(*to_row(F.col("after")))).select(
        target.columns
    )
