"""Raw zone ingestion of payloads from feeds that are polled many times a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.times import second_start
from weirhouse.operators.documents import is_json_container
from weirhouse.operators.ranking import latest_per_key
from weirhouse.sinks.raw import land_documents
from weirhouse.sources.raw import read_documents
from weirhouse.sources.responses import filter_successful_responses

POLLED_FEEDS = ("weather", "repo_events")
CAPTURE_KEY = ["feed", "account_id", "captured_at"]

_CAPTURE_PATH_PATTERN = (
    r"/feed=([^/]+)/capture_date=([^/]+)/account_(-?\d+)_at_([\d-]+)\.json\z"
)


def read_captures(spark: SparkSession, raw_root: str) -> DataFrame:
    """Read all landed captures as `feed, account_id, captured_at, capture_date, body`."""
    feed, capture_date, account_id, capture_time = (
        F.regexp_extract("file", _CAPTURE_PATH_PATTERN, n) for n in range(1, 5)
    )
    captured_at = F.concat_ws(" ", capture_date, F.translate(capture_time, "-", ":"))
    return read_documents(spark, raw_root).select(
        feed.alias("feed"),
        account_id.cast("bigint").alias("account_id"),
        captured_at.cast("timestamp_ntz").alias("captured_at"),
        capture_date.cast("date").alias("capture_date"),
        "body",
    )


def land_captures(responses: DataFrame, raw_root: str) -> None:
    """Land well-formed payloads unchanged, keeping the latest per feed, account and second."""
    captures = (
        filter_successful_responses(responses, *POLLED_FEEDS)
        .filter(is_json_container(F.col("body")))
        .withColumn("captured_at", second_start(F.col("fetched_at")))
        .select(*CAPTURE_KEY, "response_id", "body")
    )
    latest_captures = latest_per_key(captures, CAPTURE_KEY, ["response_id"])
    # Hadoop paths cannot contain colons.
    date_and_time = F.split(
        F.translate(F.col("captured_at").cast("string"), ":", "-"), " "
    )
    path_parts = "feed", date_and_time[0], "account_id", date_and_time[1]
    file_path = F.format_string(
        "feed=%s/capture_date=%s/account_%s_at_%s.json", *path_parts
    )
    land_documents(latest_captures.withColumn("file", file_path), raw_root)
