"""Full loads of a database table, either overwritten in place or stored as daily snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from weirhouse.functions.times import date_literal
from weirhouse.plans.ranges import KeySplit
from weirhouse.sinks.audit import RowCountMismatch
from weirhouse.sinks.files import (
    Layout,
    truncate_partitions,
    overwrite_partitions,
    overwrite_table,
)
from weirhouse.sources.database import Database, read_range_partitioned
from weirhouse.storage import materialize, release_materialized

SNAPSHOT_LAYOUT = Layout(["dt"], rebalance=False)


def full_refresh(source: Database, table: str, lake_path: str) -> DataFrame:
    """Read a small table over a single connection, then overwrite and return the lake table.

    Existing data is preserved until the source table has been fully read.
    """
    return _publish(materialize(source.read(table)), lake_path)


def parallel_extract(
    source: Database, table: str, lake_path: str, split_column: str, ranges: int = 8
) -> DataFrame:
    """Read a large table in parallel key ranges and overwrite the lake table.

    Existing data is preserved until the source has been fully read and its row count validated.
    """
    lower_bound, upper_bound, expected_count = source.extent(table, split_column)
    extracted_df = materialize(
        source.read(table, KeySplit(split_column, lower_bound, upper_bound, ranges))
    )
    if (actual_count := extracted_df.count()) != expected_count:
        raise RowCountMismatch(
            f"{table} has {expected_count} rows, but {actual_count} were copied."
        )
    return _publish(extracted_df, lake_path)


def export_snapshot(
    source: Database,
    table: str,
    bronze_root: str,
    day: date,
    split_column: str | None = None,
    ranges: int = 8,
) -> None:
    """Export a table to `<bronze_root>/<table>/dt=<day>`, overwriting only that partition.

    Column types come from the source schema, so they do not vary with each day's data. The
    partition becomes visible only once it is fully written.
    """
    snapshot_df = read_range_partitioned(
        source, table, split_column, ranges
    ).withColumn("dt", date_literal(day))
    path = f"{bronze_root}/{table}"
    write_metrics = Observation()
    overwrite_partitions(
        snapshot_df.observe(write_metrics, F.count("*").alias("rows")),
        path,
        SNAPSHOT_LAYOUT,
    )
    if write_metrics.get["rows"] == 0:
        truncate_partitions(snapshot_df, path, SNAPSHOT_LAYOUT, [day])


def _publish(extracted_df: DataFrame, lake_path: str) -> DataFrame:
    lake_df = overwrite_table(extracted_df, lake_path)
    release_materialized(extracted_df)
    return lake_df
