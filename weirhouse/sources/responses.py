"""API feed settings and helpers for querying the response log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.operators.ranking import latest_per_key

# Feeds fetched by day, mapped to the time zone that defines their day boundaries.
FEED_TIMEZONES = {"quakes": "UTC", "activities": "Europe/Moscow"}

PAGE_KEY = ["account_id", "request_day", "page"]


def filter_successful_responses(responses: DataFrame, *feeds: str) -> DataFrame:
    """Return the HTTP 200 responses for the given feeds, including superseded ones."""
    return responses.filter(F.col("feed").isin(*feeds) & (F.col("http_status") == 200))


def get_latest_pages(responses: DataFrame, content_col: str = "body") -> DataFrame:
    """Return the key, `response_id` and content of each page's latest response within one feed."""
    pages = responses.select(*PAGE_KEY, "response_id", content_col)
    return latest_per_key(pages, PAGE_KEY, ["response_id"])
