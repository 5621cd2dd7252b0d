"""Monitoring queries over the tables in a data directory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.monitoring.feeds import find_fetch_gaps, infer_schemas
from weirhouse.monitoring.loads import check_load_health
from weirhouse.operators.skew import hot_keys
from weirhouse.sources.tables import read_table

# The join and grouping key of each large table.
MONITORED_KEYS = {
    "card_transactions": "card_num",
    "application_snapshots": "product_id",
    "customs_records": "country",
}


def load_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing load dates and row count drops and spikes for each mart."""
    return check_load_health(read_table(spark, data_dir, "mart_load_log"))


def api_fetch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges missing from the daily feeds."""
    return find_fetch_gaps(read_table(spark, data_dir, "api_responses"))


def raw_json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the merged schema of each feed and topic."""
    responses = read_table(spark, data_dir, "api_responses")
    return infer_schemas(responses, read_table(spark, data_dir, "topic_messages"))


def hot_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hot keys that account for at least 1% of rows in each monitored key column."""
    reports = (
        hot_keys(read_table(spark, data_dir, table), key).withColumn(
            "key_column", F.lit(f"{table}.{key}")
        )
        for table, key in MONITORED_KEYS.items()
    )
    return reduce(DataFrame.union, reports)
