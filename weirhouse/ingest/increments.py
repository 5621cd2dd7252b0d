"""Incremental loading and reconciliation of append-only tables, partitioned by date in the lake."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.times import is_among
from weirhouse.operators.merge import find_missing_rows
from weirhouse.plans.cursors import read_lake_cursor
from weirhouse.plans.ranges import KeySplit
from weirhouse.sinks.files import Layout, append
from weirhouse.sources.database import Database, read_range_partitioned
from weirhouse.sources.files import read_lake_table
from weirhouse.storage import materialize

EVENT_DATE_LAYOUT = Layout(["event_date"])


def with_event_date(df: DataFrame, time_column: str) -> DataFrame:
    """Add the `event_date` partition column, derived from `time_column`."""
    return df.withColumn("event_date", F.col(time_column).cast("date"))


def incremental_load(
    source: Database,
    table: str,
    lake_path: str,
    time_column: str = "ts",
    ranges: int = 1,
) -> None:
    """Append source rows that are strictly newer than the lake's cursor (high-water mark).

    The filter is pushed down to the source. If the lake table is empty, all rows are loaded.
    Late-arriving rows timestamped at or before the cursor are skipped; `repair_lake` adds them.
    """
    source_df = source.read(table)
    cursor = read_lake_cursor(
        source_df.sparkSession, lake_path, time_column, "event_date"
    )
    if ranges > 1:
        lower_bound, upper_bound, _ = source.extent(table, time_column)
        lower_bound = datetime.fromisoformat(cursor) if cursor else lower_bound
        source_df = source.read(
            table, KeySplit(time_column, lower_bound, upper_bound, ranges)
        )
    if cursor is not None:
        source_df = source_df.filter(
            F.col(time_column)
            > F.lit(cursor).cast(source_df.schema[time_column].dataType)
        )
    append(with_event_date(source_df, time_column), lake_path, EVENT_DATE_LAYOUT)


def repair_lake(
    source: Database,
    table: str,
    lake_path: str,
    time_column: str = "ts",
    ranges: int = 1,
) -> DataFrame:
    """Append source rows that are missing from the lake, including duplicates.

    Date partitions are first compared by row count and checksum, so only rows in mismatched
    partitions are shuffled. Returns `event_date, source_rows, lake_rows, added_rows`.
    """
    source_df = with_event_date(
        read_range_partitioned(source, table, time_column, ranges), time_column
    )
    lake_df = read_lake_table(source_df.sparkSession, lake_path, source_df.schema)
    partition_stats = materialize(
        _signed_checksums(source_df, sign=1)
        .union(_signed_checksums(lake_df, sign=-1))
        .groupBy("event_date")
        .agg(
            F.count_if(F.col("sign") > 0).alias("source_rows"),
            F.count_if(F.col("sign") < 0).alias("lake_rows"),
            ((F.sum("sign") != 0) | (F.sum("checksum") != 0)).alias("differs"),
        )
    )
    mismatched_dates = [
        day
        for (day,) in partition_stats.filter("differs").select("event_date").collect()
    ]
    partition_filter = is_among(F.col("event_date"), filter(None, mismatched_dates))
    if None in mismatched_dates:
        partition_filter |= F.col("event_date").isNull()
    missing_df = materialize(
        find_missing_rows(
            source_df.filter(partition_filter), lake_df.filter(partition_filter)
        )
    )
    append(missing_df, lake_path, EVENT_DATE_LAYOUT)
    count_columns = ("source_rows", "lake_rows", "added_rows")
    return (
        missing_df.select("event_date", F.lit(1).alias("added_rows"))
        .unionByName(partition_stats, allowMissingColumns=True)
        .fillna(0, count_columns)
        .groupBy("event_date")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )


def _signed_checksums(df: DataFrame, sign: int) -> DataFrame:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*df.columns, *(F.isnull(name) for name in df.columns))
    checksum = row_hash.cast("decimal(20,0)") * sign
    return df.select(
        "event_date", F.lit(sign).alias("sign"), checksum.alias("checksum")
    )
