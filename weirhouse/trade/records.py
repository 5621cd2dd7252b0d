"""Read the customs CSV file and cast its columns to their target types."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions import parsing
from weirhouse.sinks.files import Layout, overwrite_table
from weirhouse.sources.files import csv_format, read_files

_COLUMN_RENAMES = {"direction_eng": "direction", "measure_eng": "measure"}


def read_customs(spark: SparkSession, path: str) -> DataFrame:
    """Read the customs CSV file with an all-string schema derived from its header."""
    file_format = csv_format(";")
    schema = spark.read.options(**file_format.read_options).csv(path).schema
    return read_files(spark, [path], schema, file_format)


def trade_value() -> Column:
    """Parse the `value` column as a decimal, returning null for invalid values."""
    return parsing.parse_decimal(F.col("value"), 18, 2)


def with_load_day(lines: DataFrame) -> DataFrame:
    """Rename columns to their short names and add `load_dt`, the date parsed from `load_date`."""
    load_date = parsing.parse_leading_date(F.col("load_date"))
    return lines.withColumnsRenamed(_COLUMN_RENAMES).withColumn("load_dt", load_date)


def cast_columns(lines: DataFrame) -> DataFrame:
    """Cast date and numeric columns. Invalid values become null and are counted in `bad_fields`."""
    typed_columns = {
        "month": parsing.parse_month(F.col("month")),
        "value": trade_value(),
        "netto": parsing.parse_decimal(F.col("netto"), 18, 3),
        **{
            name: parsing.parse_whole_number(F.col(name))
            for name in ("quantity", "region", "district")
        },
        "load_date": parsing.parse_leading_date(F.col("load_date")),
    }
    non_null_count = reduce(
        add, (F.col(name).isNotNull().cast("int") for name in typed_columns)
    )
    return (
        lines.withColumns({**typed_columns, "bad_fields": non_null_count})
        .withColumn("bad_fields", F.col("bad_fields") - non_null_count)
        .withColumnsRenamed(
            {"month": "month_start", "load_date": "load_dt", **_COLUMN_RENAMES}
        )
    )


def build_typed_table(lines: DataFrame, silver_path: str) -> DataFrame:
    """Overwrite the typed Parquet table, partitioned by load date."""
    return overwrite_table(cast_columns(lines), silver_path, Layout(["load_dt"]))
