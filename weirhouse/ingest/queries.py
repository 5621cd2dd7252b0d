"""Ingestion jobs that read tables from a data directory and write to scratch directories."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.times import timestamp_ntz_literal
from weirhouse.ingest.backfills import (
    derive_cursor_updates,
    plan_backfill,
    replay_period,
)
from weirhouse.ingest.captures import land_captures, read_captures
from weirhouse.ingest.copies import parallel_extract
from weirhouse.plans.cursors import CursorTable
from weirhouse.sources.database import SparkDatabase
from weirhouse.sources.tables import inline_table, read_table
from weirhouse.sources.topics import open_archived_topics
from weirhouse.storage import create_scratch_folder


def order_events_parallel_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the order events table to the lake in eight parallel ID ranges."""
    source = SparkDatabase.from_folder(spark, data_dir)
    lake_path = create_scratch_folder(spark, "order_events")
    return parallel_extract(
        source, "order_events", lake_path, split_column="id", ranges=8
    )


def poll_capture_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the weather and repository payloads in the raw zone and read them back."""
    raw_root = f"{create_scratch_folder(spark, 'captures')}/raw"
    land_captures(read_table(spark, data_dir, "api_responses"), raw_root)
    return read_captures(spark, raw_root)


def api_day_windows(
    spark: SparkSession, data_dir: str, end: date = date(2024, 7, 17)
) -> DataFrame:
    """Plan the daily request windows needed to backfill each account's history."""
    return plan_backfill(read_table(spark, data_dir, "api_responses"), end)


def topic_offset_range_replay(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Replay one week of messages from every topic partition."""
    return replay_period(
        open_archived_topics(spark, data_dir), since, since + timedelta(weeks=1)
    )


def load_cursor_upsert(
    spark: SparkSession,
    data_dir: str,
    second_batch_start: datetime = datetime(2024, 7, 1),
    run_date: date = date(2024, 7, 17),
) -> DataFrame:
    """Rebuild the cursors for all marts and the earthquake load from the log in two batches."""
    load_log = read_table(spark, data_dir, "mart_load_log")
    cursors = CursorTable(spark, create_scratch_folder(spark, "cursors"))
    is_first_batch = F.col("updated_at") < timestamp_ntz_literal(second_batch_start)
    for batch_filter in (is_first_batch, ~is_first_batch):
        cursors.write(derive_cursor_updates(load_log).filter(batch_filter))
    earthquake = inline_table(spark, [["earthquake"]], "table_name string")
    table_names = earthquake.union(load_log.select("datamart_name"))
    return cursors.look_up(
        table_names.dropna().distinct(), default=run_date - timedelta(weeks=1)
    )
