"""Region lookup maintenance: find unmapped places and predict regions from coordinates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.text import comma_piece, normalize_text
from weirhouse.functions.times import utc_date
from weirhouse.operators.joins import lookup_join
from weirhouse.quakes import events
from weirhouse.sources.files import read_files
from weirhouse.sources.raw import read_documents
from weirhouse.sources.tables import SCHEMAS
from weirhouse.storage import materialize

# The finest grid has 2**10 cells around the equator, each about 40 km wide.
_GRID_LEVELS = 10
_CELL_COLUMNS = ["column", "row"]
_AREA_COLUMNS = ["level", "area_column", "area_row"]


def audit_regions(spark: SparkSession, raw_path: str, regions_path: str) -> DataFrame:
    """Left join raw events with no region in their place text to all matching lookup rows."""
    features = events.flatten(events.parse_features(read_documents(spark, raw_path)))
    events_without_region = features.filter(
        F.col("place").isNull() | ~F.col("place").contains(",")
    )
    regions = read_files(spark, [regions_path], SCHEMAS["place_regions"])
    return (
        events.with_place_hash(events_without_region)
        .join(regions, "place_hash", "left")
        .select(
            "id",
            events.event_timestamp().alias("time"),
            utc_date(events.event_timestamp()).alias("load_date"),
            F.trim("place").alias("place"),
            *events.MEASURES,
            "place_pattern",
            "region",
        )
    )


def find_unmapped_places(responses: DataFrame, regions: DataFrame) -> DataFrame:
    """Return places with no resolved region, as candidates for the lookup table.

    `pattern_listed` flags places that are in the lookup table but have a wrong hash or no region.
    """
    lookup_patterns = regions.select(
        normalize_text(F.col("place_pattern")), F.lit(True)
    ).distinct()
    return (
        events.latest_revisions(events.sightings(responses, "place", "magnitude"))
        .filter(~F.col("place").contains(","))
        .groupBy(normalize_text(F.col("place")).alias("place_key"))
        .agg(F.count("*").alias("events"), F.max("magnitude").alias("max_magnitude"))
        .withColumn("place_hash", F.md5("place_key"))
        .join(regions.filter(F.col("region").isNotNull()), "place_hash", "left_anti")
        .join(lookup_patterns.toDF("place_key", "pattern_listed"), "place_key", "left")
        .fillna(False, "pattern_listed")
    )


def predict_regions(responses: DataFrame, test_from: date) -> DataFrame:
    """Predict each event's region from its coordinates, using labels parsed from the place text.

    Labelled events with a request day before `test_from` form the training set; the remaining
    labelled events form the test set.
    """
    place = F.col("place")
    parsed_region = F.when(
        F.regexp_count(place, F.lit(",")) == 1, comma_piece(place, 1)
    )
    split = (
        F.when(F.col("text_region").isNull(), "unlabelled")
        .when(F.col("request_day") < test_from, "train")
        .otherwise("test")
    )
    event_revisions = events.sightings(
        responses, "request_day", "place", "longitude", "latitude"
    )
    geolocated = materialize(
        events.latest_revisions(event_revisions)
        .dropna(subset=["longitude", "latitude"])
        .withColumn("text_region", F.nullif(parsed_region, F.lit("")))
        .select("id", split.alias("split"), "text_region", *_grid_cell())
    )
    predictions = _assign_majority_region(
        geolocated.filter(F.col("split") == "train"),
        geolocated.select(_CELL_COLUMNS).distinct(),
    )
    return lookup_join(geolocated, predictions, _CELL_COLUMNS).drop(*_CELL_COLUMNS)


def _grid_cell() -> list[Column]:
    degrees = (F.col("longitude") + 180, F.col("latitude") + 90)
    grid_width = 2**_GRID_LEVELS
    return [
        F.pmod(F.floor(deg / 360 * grid_width), F.lit(grid_width)).alias(name)
        for deg, name in zip(degrees, _CELL_COLUMNS)
    ]


def _assign_majority_region(training_events: DataFrame, cells: DataFrame) -> DataFrame:
    """Assign each cell the most frequent region in the smallest enclosing area with training data.

    An area with no training data falls back to its eight neighbours, wrapping at the antimeridian.
    """
    offsets = F.lit([-1, 0, 1])
    areas_per_row = (2**_GRID_LEVELS / F.pow(F.lit(2), "level")).cast("bigint")
    is_same_area = (F.col("east") == 0) & (F.col("north") == 0)
    majority_regions = (
        _with_areas(training_events.groupBy(*_CELL_COLUMNS, "text_region").count())
        .groupBy(*_AREA_COLUMNS, "text_region")
        .agg(F.sum("count").alias("votes"))
        .withColumn("east", F.explode(offsets))
        .withColumn("north", F.explode(offsets))
        .groupBy(
            "level",
            F.pmod(F.col("area_column") + F.col("east"), areas_per_row).alias(
                "area_column"
            ),
            (F.col("area_row") + F.col("north")).alias("area_row"),
        )
        .agg(
            F.max(F.struct(is_same_area, "votes", "text_region"))["text_region"].alias(
                "winner"
            )
        )
    )
    return (
        lookup_join(_with_areas(cells), majority_regions, _AREA_COLUMNS, "inner")
        .groupBy(_CELL_COLUMNS)
        .agg(F.min_by("winner", "level").alias("predicted_region"))
    )


def _with_areas(cells: DataFrame) -> DataFrame:
    """Explode each cell into its enclosing area at every grid level, up to the whole globe."""
    area_width = F.pow(F.lit(2), "level")
    return cells.withColumn(
        "level", F.explode(F.lit(list(range(_GRID_LEVELS + 1))))
    ).withColumns(
        {f"area_{axis}": F.floor(F.col(axis) / area_width) for axis in _CELL_COLUMNS}
    )
