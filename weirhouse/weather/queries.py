"""Weather reports built from the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weirhouse.sources.tables import read_table
from weirhouse.weather.series import hourly_series


def weather_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly time series for each station."""
    return hourly_series(read_table(spark, data_dir, "api_responses"))
