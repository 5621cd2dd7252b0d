"""The activity schema and parsers for API pages and topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.operators.changes import CHANGE_ORDER
from weirhouse.operators.documents import with_json
from weirhouse.operators.ranking import latest_per_key
from weirhouse.sources.responses import get_latest_pages, filter_successful_responses

FEED = "activities"
TOPIC = "activities"

FIELDS = {
    "id": "bigint",
    "name": "string",
    "sport_type": "string",
    "start_date_local": "string",
    "moving_time": "bigint",
    "elapsed_time": "bigint",
    "distance": "double",
    "total_elevation_gain": "double",
    "average_speed": "double",
    "max_speed": "double",
    "start_latlng": "array<double>",
    "end_latlng": "array<double>",
    "map": "struct<summary_polyline:string>",
    "has_heartrate": "boolean",
    "device_name": "string",
    "kudos_count": "bigint",
}


def activity_type(*fields: str) -> str:
    """Return the activity struct type pruned to `fields`, so the parser skips the rest."""
    return f"struct<{','.join(f'{name}:{FIELDS[name]}' for name in fields)}>"


def explode_latest_pages(responses: DataFrame, element_type: str) -> DataFrame:
    """Explode the latest successful response for each page into `position, element` rows.

    Bodies are parsed before deduplication, so only the required fields are shuffled.
    """
    successful = filter_successful_responses(responses, FEED)
    parsed = with_json(successful, "elements", F.col("body"), f"array<{element_type}>")
    pages = get_latest_pages(parsed, "elements")
    return pages.select(
        "*", F.posexplode("elements").alias("position", "element")
    ).drop("elements")


def latest_from_pages(responses: DataFrame, *fields: str) -> DataFrame:
    """Return the latest fetched `fields` per activity id, with the account and request day."""
    elements = explode_latest_pages(responses, activity_type("id", *fields))
    order = ["response_id", "position"]
    activities = elements.select("account_id", "request_day", *order, "element.*")
    return latest_per_key(
        activities.filter(F.col("id").isNotNull()), ["id"], order
    ).drop(*order)


def latest_from_topic(messages: DataFrame, *fields: str) -> DataFrame:
    """Return the latest published `fields` per activity id."""
    payload = F.col("msg_value").cast("string")
    parsed = with_json(messages, "element", payload, activity_type("id", *fields))
    activities = parsed.select(*CHANGE_ORDER, "element.*").filter(
        F.col("id").isNotNull()
    )
    return latest_per_key(activities, ["id"], CHANGE_ORDER).drop(*CHANGE_ORDER)


def explode_documents(documents: DataFrame, *fields: str) -> DataFrame:
    """Explode raw JSON arrays into rows of `fields`, skipping malformed documents."""
    parsed = with_json(
        documents, "elements", F.col("body"), f"array<{activity_type(*fields)}>"
    )
    return parsed.select(F.inline("elements"))
