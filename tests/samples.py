"""Test data builders and shared helpers. All data is synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.session import register_module_by_value
from weirhouse.sinks.files import append
from weirhouse.sources.api import NO_ANSWER, FetchPolicy, Response, Transport
from weirhouse.sources.tables import SCHEMAS, inline_table
from weirhouse.sources.topics import FileTopics

register_module_by_value(__name__)

NO_DELAY_POLICY = FetchPolicy(max_concurrency=2, max_retries=2, pause_seconds=0)


def july(day: int) -> date:
    return date(2024, 7, day)


def to_epoch_micros(timestamp: str) -> int:
    return int(datetime.fromisoformat(f"{timestamp}+00:00").timestamp()) * 1_000_000


def envelope(before: dict | None, after: dict | None, ts_ms: int = 0) -> str:
    op = "c" if before is None else "d" if after is None else "u"
    return json.dumps({"before": before, "after": after, "op": op, "ts_ms": ts_ms})


def messages(
    spark: SparkSession,
    topic: str,
    values: list[str | None],
    offset: int = 0,
    partition: int = 0,
) -> DataFrame:
    rows = [
        (
            topic,
            partition,
            offset + i,
            None,
            value and value.encode(),
            datetime(2024, 7, 1),
        )
        for i, value in enumerate(values)
    ]
    return inline_table(spark, rows, SCHEMAS["topic_messages"])


def append_messages(
    topics: FileTopics, topic: str, values: list[str | None], **position: int
) -> None:
    append(messages(topics.spark, topic, values, **position).coalesce(1), topics.path)


def make_responses(
    spark: SparkSession, feed: str, bodies: list[str | None], first_id: int = 0
):
    """Build a DataFrame of HTTP 200 responses, each with a distinct account ID."""
    rows = [
        (response_id, feed, response_id, july(1), 1, datetime(2024, 7, 2), 200, body)
        for response_id, body in enumerate(bodies, first_id)
    ]
    return inline_table(spark, rows, SCHEMAS["api_responses"])


def feature(
    event_id: str | None, coordinates: tuple = (1, 2, 3), **properties: object
) -> dict:
    return {
        "id": event_id,
        "properties": properties,
        "geometry": {"coordinates": coordinates},
    }


def collection(*features: dict) -> str:
    return json.dumps({"features": features})


class ScriptedTransport(Transport):
    """Stub transport mapping `(account, day of month, page)` to responses, one per attempt."""

    def __init__(self, script: dict) -> None:
        self.script = script

    def get(self, request, page, attempt):
        key = (request["account_id"], request["request_day"].day, page)
        responses = self.script.get(key, [(NO_ANSWER,)])
        return Response(*responses[min(attempt, len(responses) - 1)])


def failing_column(column: str) -> Column:
    """Return a column expression that fails any task that evaluates it."""
    return F.when(F.spark_partition_id() >= 0, F.raise_error("disk full")).otherwise(
        F.col(column)
    )


def list_data_files(directory: str) -> set[Path]:
    """Recursively list the data files in a directory, excluding checkpoints."""
    return {
        path
        for path in Path(directory).rglob("part-*")
        if "_checkpoint" not in path.parts
    }


def get_json_file_versions(directory: str) -> dict[str, int]:
    """Map each JSON file under a directory to its inode, which changes when the file is replaced."""
    return {
        str(f.relative_to(directory)): f.stat().st_ino
        for f in Path(directory).rglob("*.json")
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After `collect`, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
