"""Parse GeoJSON feature collections into flat event rows and enrich them with regions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.text import comma_piece, normalized_hash
from weirhouse.functions.times import MILLIS, epoch_to_instant, utc_date
from weirhouse.operators.documents import with_json
from weirhouse.operators.joins import lookup_join
from weirhouse.operators.ranking import latest_per_key
from weirhouse.sources.responses import filter_successful_responses

FEED = "quakes"
REVISION_ORDER = ("updated", "response_id", "position")
MEASURES = ("magnitude", "felt", "tsunami", "url", "longitude", "latitude", "depth")

_COLLECTION_TYPE = """struct<features: array<struct<
    id: string,
    properties: struct<
        mag: double, place: string, time: bigint, updated: bigint, url: string,
        felt: bigint, tsunami: bigint>,
    geometry: struct<coordinates: array<double>>>>>"""


def parse_features(documents: DataFrame) -> DataFrame:
    """Replace `body` with its parsed `features` array, or null if malformed or missing."""
    parsed = with_json(documents, "collection", F.col("body"), _COLLECTION_TYPE)
    return parsed.withColumn("features", F.col("collection.features")).drop(
        "collection", "body"
    )


def flatten(collections: DataFrame) -> DataFrame:
    """Explode `features` into flat rows, keeping other columns. Times remain epoch milliseconds."""
    coordinates = F.col("feature.geometry.coordinates")
    return collections.select(
        "*", F.posexplode("features").alias("position", "feature")
    ).select(
        *collections.drop("features").columns,
        "position",
        "feature.id",
        *(
            f"feature.properties.{field}"
            for field in ("time", "updated", "place", "felt", "tsunami", "url")
        ),
        F.col("feature.properties.mag").alias("magnitude"),
        *(
            F.get(coordinates, i).alias(name)
            for i, name in enumerate(("longitude", "latitude", "depth"))
        ),
    )


def sightings(responses: DataFrame, *columns: str) -> DataFrame:
    """Extract one observation per feature with a non-null id from the successful responses.

    Returns `id`, the `REVISION_ORDER` columns and the requested `columns`.
    """
    features = flatten(parse_features(filter_successful_responses(responses, FEED)))
    return features.filter(F.col("id").isNotNull()).select(
        "id", *REVISION_ORDER, *columns
    )


def latest_revisions(sighted: DataFrame) -> DataFrame:
    """Return the latest revision of each event, even if an older revision was fetched later."""
    return latest_per_key(sighted, ["id"], REVISION_ORDER)


def event_timestamp() -> Column:
    """Return the event time as a timestamp with second precision."""
    return epoch_to_instant(F.col("time"), MILLIS)


def with_place_hash(events: DataFrame) -> DataFrame:
    """Add `place_hash`, the region lookup's join key, computed from the full `place` string."""
    return events.withColumn("place_hash", normalized_hash(F.col("place")))


def enrich(events: DataFrame, regions: DataFrame) -> DataFrame:
    """Add `ts`, its UTC `load_date` and `region`, and truncate `place` at its first comma.

    `region` comes from the lookup table, falling back to the second comma-separated part of `place`.
    """
    region_lookup = regions.groupBy("place_hash").agg(F.min("region").alias("region"))
    place = F.col("place")
    return lookup_join(
        with_place_hash(events), region_lookup, ["place_hash"]
    ).withColumns(
        {
            "ts": event_timestamp(),
            "load_date": utc_date(event_timestamp()),
            "region": F.coalesce("region", comma_piece(place, 1)),
            "place": comma_piece(place, 0),
        }
    )
