"""Earthquake queries over the tables in a data directory, writing any output to scratch space."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from weirhouse.quakes import catalogue, regions
from weirhouse.sources.tables import read_table
from weirhouse.storage import create_scratch_folder


def quake_revision_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalogue with the latest revision of every event."""
    catalogue_path = create_scratch_folder(spark, "quake_catalogue")
    return catalogue.rebuild_catalogue(_responses(spark, data_dir), catalogue_path)


def quake_region_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard metrics per region and day."""
    return catalogue.compute_daily_stats(
        _responses(spark, data_dir), _regions(spark, data_dir)
    )


def quake_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every geolocated event with its sequence and that sequence's main shock."""
    return catalogue.find_sequences(_responses(spark, data_dir))


def quake_unmapped_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return places whose region cannot be resolved from the place text or the lookup table."""
    return regions.find_unmapped_places(
        _responses(spark, data_dir), _regions(spark, data_dir)
    )


def quake_region_model(
    spark: SparkSession, data_dir: str, test_from: date = date(2024, 7, 7)
) -> DataFrame:
    """Predict the region of every geolocated event from its coordinates."""
    return regions.predict_regions(_responses(spark, data_dir), test_from)


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def _regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "place_regions")
