"""Build the typed silver table of activities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.activities.records import FIELDS, explode_documents
from weirhouse.functions.parsing import parse_local_time
from weirhouse.sinks.files import Layout, overwrite_table
from weirhouse.sinks.warehouse import Warehouse
from weirhouse.sources.raw import read_documents


def to_silver(documents: DataFrame) -> DataFrame:
    """Flatten raw JSON arrays into one typed row per element, with units in the column names."""
    return explode_documents(documents, *FIELDS).select(
        F.col("id").alias("activity_id"),
        F.col("name").alias("activity_name"),
        F.nullif("sport_type", F.lit("")).alias("activity_type"),
        parse_local_time(F.col("start_date_local")).alias("start_datetime_local"),
        F.col("moving_time").alias("moving_time_local_sec"),
        F.col("elapsed_time").alias("elapsed_time_local_sec"),
        F.col("distance").alias("distance_meters"),
        F.col("total_elevation_gain").alias("elevation_gain_meters"),
        F.col("average_speed").alias("average_speed_mps"),
        F.col("max_speed").alias("max_speed_mps"),
        F.get("start_latlng", 0).alias("start_lat"),
        F.get("start_latlng", 1).alias("start_lon"),
        F.get("end_latlng", 0).alias("end_lat"),
        F.get("end_latlng", 1).alias("end_lon"),
        "map.summary_polyline",
        "has_heartrate",
        F.coalesce("device_name", F.lit("Unknown")).alias("device_name"),
        "kudos_count",
    )


def rebuild_lake_table(
    spark: SparkSession, raw_root: str, silver_path: str
) -> DataFrame:
    """Rebuild the silver lake table from all raw files, partitioned by activity type."""
    return overwrite_table(
        to_silver(read_documents(spark, raw_root)),
        silver_path,
        Layout(["activity_type"]),
    )


def build_silver(
    spark: SparkSession,
    raw_root: str,
    silver_path: str,
    warehouse: Warehouse,
    table: str,
) -> DataFrame:
    """Overwrite the silver table in both the lake and the warehouse."""
    silver = rebuild_lake_table(spark, raw_root, silver_path)
    warehouse.replace(silver, table)
    return silver
