"""Write customs records as CSV layouts and filtered extracts, and profile partition skew."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import reduce
from typing import Literal

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.parsing import parse_whole_number
from weirhouse.operators.skew import (
    round_robin_partition_id,
    hash_partition_id,
    profile_partitioning,
)
from weirhouse.session import run_concurrently
from weirhouse.sinks.files import Layout, overwrite, overwrite_joined, overwrite_table
from weirhouse.sources.files import csv_format, read_partitions, read_lake_table
from weirhouse.storage import cached, materialize, release_materialized
from weirhouse.trade.records import with_load_day

LayoutName = Literal["flat", "dated", "dated_compact", "single_file"]

_FLAT_LAYOUT = Layout(file_format=csv_format(";"))
_DATED_LAYOUT = replace(_FLAT_LAYOUT, folders=["load_dt"], rebalance=False)
_WRITERS = {
    "flat": (overwrite, _FLAT_LAYOUT),
    "dated": (overwrite, _DATED_LAYOUT),
    "dated_compact": (overwrite_joined, replace(_DATED_LAYOUT, rebalance=True)),
    "single_file": (overwrite_joined, _FLAT_LAYOUT),
}


def write_layout(lines: DataFrame, path: str, layout: LayoutName) -> DataFrame:
    """Add `load_dt`, overwrite `path` with semicolon-delimited CSV, and read the output back.

    All layouts are written in parallel. For consumers that need a single file, the part files are
    then concatenated: one file per date for `dated_compact`, and one overall for `single_file`.
    """
    dated_df = with_load_day(lines)
    layout_spec = _write(dated_df, path, layout)
    return read_lake_table(
        lines.sparkSession, path, dated_df.schema, layout_spec.file_format
    )


def rewrite_layouts(
    lines: DataFrame,
    root: str,
    load_date: date,
    layouts: Sequence[LayoutName] = ("flat", "dated", "dated_compact"),
) -> DataFrame:
    """Write all records in each layout, and read one load date back from each.

    The input is parsed once. For date-partitioned layouts, only the requested partition is read.
    """
    dated_df = materialize(with_load_day(lines))

    def write_and_read_back(layout: LayoutName) -> DataFrame:
        spark = lines.sparkSession
        path = f"{root}/{layout}"
        layout_spec = _write(dated_df, path, layout)
        schema = dated_df.schema
        if layout_spec.folders:
            df = read_partitions(
                spark, path, "load_dt", [load_date], schema, layout_spec.file_format
            )
        else:
            df = read_lake_table(spark, path, schema, layout_spec.file_format)
        return df.filter(F.col("load_dt") == load_date).select(
            F.lit(layout).alias("layout"), "*"
        )

    layout_dfs = run_concurrently(lines.sparkSession, write_and_read_back, layouts)
    release_materialized(dated_df)
    return reduce(DataFrame.union, layout_dfs)


def cut_extracts(lines: DataFrame, root: str) -> DataFrame:
    """Write the predefined extracts from a single source scan and return their monthly row counts.

    Each extract has its own directory under `root`. A record can appear in multiple extracts.
    """
    extract_filters = {
        "country_de": (F.col("country") == "DE") & F.col("value").isNotNull(),
        "region_26000": parse_whole_number(F.col("region")) == 26_000,
        "without_first_month": F.col("month") != "01/2016",
    }
    with cached(lines, StorageLevel.DISK_ONLY):
        extract_dfs = [
            overwrite_table(lines.filter(condition), f"{root}/{name}").withColumn(
                "extract_name", F.lit(name)
            )
            for name, condition in extract_filters.items()
        ]
    combined_df = reduce(DataFrame.union, extract_dfs)
    return combined_df.groupBy("extract_name", "month").agg(
        F.count("*").alias("total_rows")
    )


def profile_partition_sizes(lines: DataFrame, num_partitions: int = 8) -> DataFrame:
    """Compare partition sizes under round-robin partitioning and hash partitioning by load date."""
    strategies = {
        "even": round_robin_partition_id(num_partitions),
        "by_load_date": hash_partition_id(num_partitions, "load_date"),
    }
    profile_df = profile_partitioning(lines, "load_date", num_partitions, strategies)
    return profile_df.withColumnRenamed("slice_keys", "load_dates")


def _write(dated_df: DataFrame, path: str, layout: LayoutName) -> Layout:
    if layout not in _WRITERS:
        raise ValueError(f"Unknown layout: {layout!r}")
    writer, layout_spec = _WRITERS[layout]
    writer(dated_df, path, layout_spec)
    return layout_spec
