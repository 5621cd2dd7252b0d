"""Customs jobs that read tables from a data directory and write any output to scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weirhouse.operators.profile import text_column_profile
from weirhouse.sources.tables import read_table
from weirhouse.storage import create_scratch_folder
from weirhouse.trade import layouts, records, reports


def trade_typed_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed silver table from all customs records."""
    return records.build_typed_table(
        _read_customs_records(spark, data_dir), create_scratch_folder(spark, "trade")
    )


def trade_district_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each customs record with its district."""
    lines = _read_customs_records(spark, data_dir).select(
        "month", "country", "code", "value", "region"
    )
    return reports.with_districts(lines)


def trade_monthly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trade balance by country and month."""
    return reports.monthly_balance(_read_customs_records(spark, data_dir))


def trade_top_commodities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five commodity headings by value for each country and direction."""
    return reports.top_commodities(_read_customs_records(spark, data_dir))


def trade_filtered_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the filtered extracts and return their monthly row counts."""
    return layouts.cut_extracts(
        _read_customs_records(spark, data_dir), create_scratch_folder(spark, "extracts")
    )


def trade_repartition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the skew of round-robin and hash partitioning across eight partitions."""
    return layouts.profile_partition_sizes(_read_customs_records(spark, data_dir))


def trade_column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's nulls, value range, length and approximate distinct count."""
    return text_column_profile(_read_customs_records(spark, data_dir))


def _read_customs_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customs_records")
