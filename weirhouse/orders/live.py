"""Streaming jobs for the order CDC topic. None of them drops late-arriving messages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirhouse.functions.times import MICROS, epoch_to_wall_clock, hour_start
from weirhouse.operators.changes import changed_row, scan_changes
from weirhouse.operators.scans import max_before
from weirhouse.orders.changes import (
    ROW_FIELDS,
    TOPIC,
    extract_order_after_images,
    decode_order_changes,
)
from weirhouse.sinks.files import Layout, overwrite_partitions
from weirhouse.sources.files import read_lake_table
from weirhouse.sources.topics import Topics
from weirhouse.storage import cached
from weirhouse.streaming.dedup import deduplicate_messages
from weirhouse.streaming.rollup import RollupTable
from weirhouse.streaming.start import append_batch, checkpoint_path, start_foreach_batch

ALLOWED_LATENESS = timedelta(hours=1)

_CHANGE_LOG_SCHEMA = "lsn bigint, op string, ts_ms bigint, id bigint, order_id bigint, status string, ts bigint"
_HOURLY_SCHEMA = (
    "hour_start timestamp_ntz, status string, entered bigint, inserted bigint"
)
_ROUTED_SCHEMA = (
    "msg_partition int, msg_offset bigint, id bigint, event_time timestamp_ntz, "
    "newest_before timestamp_ntz, route string"
)
_MESSAGE_POSITION_COLUMNS = ["msg_partition", "msg_offset"]
_ROUTED_LAYOUT = Layout(["route", "batch"], rebalance=False)


def stream_change_log(
    topics: Topics, log_path: str, interval: str | None = None
) -> StreamingQuery:
    """Append each change, including deletes, to a Parquet log, dropping redeliveries."""
    changes = decode_order_changes(topics.stream(TOPIC, checkpoint_path(log_path)))
    row_columns = (changed_row()[name].alias(name) for name in ROW_FIELDS)
    deduplicated = deduplicate_messages(
        changes.filter(changed_row().isNotNull()), "lsn", "op", "ts_ms", *row_columns
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, batch_id, log_path)

    return start_foreach_batch(
        deduplicated, "order_change_log", log_path, write_batch, interval
    )


def read_change_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Read the change log, which contains each change exactly once."""
    return read_lake_table(spark, log_path, _CHANGE_LOG_SCHEMA)


def stream_hourly_entries(
    topics: Topics, table_path: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the hourly status counts, deduplicating redelivered messages."""
    is_insert = F.col("before").isNull()
    entries = deduplicate_messages(
        decode_order_changes(topics.stream(TOPIC, checkpoint_path(table_path)))
        .filter(F.col("after.ts").isNotNull())
        .filter(is_insert | ~F.col("before.status").eqNullSafe(F.col("after.status"))),
        hour_start(epoch_to_wall_clock(F.col("after.ts"), MICROS)).alias("hour_start"),
        "after.status",
        is_insert.cast("bigint").alias("inserted"),
    ).withColumn("entered", F.lit(1))
    table = RollupTable(
        entries.sparkSession, table_path, _HOURLY_SCHEMA, _sum_hourly_counts
    )
    return start_foreach_batch(
        entries, "order_status_hourly", table_path, table.merge, interval
    )


def read_hourly_entries(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the counts of rows that entered each status, by event-time hour."""
    return RollupTable(spark, table_path, _HOURLY_SCHEMA, _sum_hourly_counts).read()


def stream_routes(
    topics: Topics, routes_path: str, interval: str | None = None
) -> StreamingQuery:
    """Append each row version to the `route=on_time`, `route=late` or `route=undated` partition.

    A row is late if it lags the maximum preceding event time in its topic partition by more than
    `ALLOWED_LATENESS`. Messages are processed in offset order regardless of micro-batch boundaries.
    A message that arrives after higher offsets were routed fails the query, since it could have
    changed their routes.
    """
    messages = topics.stream(TOPIC, checkpoint_path(routes_path))
    progress_table = RollupTable(
        messages.sparkSession,
        f"{checkpoint_path(routes_path)}/newest",
        "msg_partition int, msg_offset bigint, event_time timestamp_ntz",
        lambda df: df.groupBy("msg_partition").agg(
            F.max("msg_offset").alias("msg_offset"),
            F.max("event_time").alias("event_time"),
        ),
    )

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        prior_progress = progress_table.read(before=batch_id)
        last_offsets = prior_progress.select("msg_partition", "msg_offset").dropna()
        processed_offsets = {
            (TOPIC, partition): offset for partition, offset in last_offsets.collect()
        }
        if processed_offsets:
            _validate_offset_order(batch, last_offsets, routes_path)
        event_time = epoch_to_wall_clock(F.col("ts"), MICROS).alias("event_time")
        after_images = extract_order_after_images(
            topics.in_offset_order(batch, processed_offsets)
        )
        with cached(
            after_images.select(*_MESSAGE_POSITION_COLUMNS, "id", event_time)
        ) as events:
            progress_table.merge(events.drop("id"), batch_id)
            routed = _with_route(events, prior_progress.drop("msg_offset"))
            routed_with_batch_id = routed.withColumn("batch", F.lit(batch_id))
            overwrite_partitions(routed_with_batch_id, routes_path, _ROUTED_LAYOUT)

    return start_foreach_batch(
        messages, "order_routes", routes_path, route_batch, interval
    )


def read_routes(spark: SparkSession, routes_path: str) -> DataFrame:
    """Read the rows from all route partitions."""
    return read_lake_table(spark, routes_path, _ROUTED_SCHEMA)


def _sum_hourly_counts(entries: DataFrame) -> DataFrame:
    return entries.groupBy("hour_start", "status").agg(
        F.sum("entered").alias("entered"), F.sum("inserted").alias("inserted")
    )


def _validate_offset_order(
    batch: DataFrame, last_offsets: DataFrame, routes_path: str
) -> None:
    """Raise if the batch has an unrouted row at or below its partition's last processed offset."""
    joined = batch.join(
        last_offsets.toDF("msg_partition", "last_offset"), "msg_partition"
    )
    out_of_order = extract_order_after_images(
        joined.filter(F.col("msg_offset") <= F.col("last_offset"))
    )
    if (min_offset := out_of_order.agg(F.min("msg_offset")).first()[0]) is None:
        return
    routed = read_routes(batch.sparkSession, routes_path).filter(
        F.col("msg_offset") >= min_offset
    )
    if (
        unrouted := out_of_order.join(routed, _MESSAGE_POSITION_COLUMNS, "left_anti")
        .select(_MESSAGE_POSITION_COLUMNS)
        .first()
    ):
        raise ValueError(f"{unrouted} arrived after higher offsets had been routed.")


def _with_route(batch: DataFrame, prior_max_event_times: DataFrame) -> DataFrame:
    event_time = F.col("event_time")
    route = (
        F.when(event_time.isNull(), "undated")
        .when(
            event_time < F.try_subtract("newest_before", F.lit(ALLOWED_LATENESS)),
            "late",
        )
        .otherwise("on_time")
    )
    return (
        scan_changes(batch, ["msg_partition"], in_batch=max_before(event_time))
        .join(
            prior_max_event_times.toDF("msg_partition", "before_batch"),
            "msg_partition",
            "left",
        )
        .select(
            *batch.columns,
            F.greatest("in_batch", "before_batch").alias("newest_before"),
        )
        .withColumn("route", route)
    )
