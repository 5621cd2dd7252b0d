"""Backfill planning, topic replay and cursor recovery from the audit log."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.parsing import parse_date, parse_time
from weirhouse.plans.days import split_into_daily_windows
from weirhouse.sources.responses import FEED_TIMEZONES
from weirhouse.sources.topics import Topics


def plan_backfill(
    responses: DataFrame, end: date, timezones: Mapping[str, str] = FEED_TIMEZONES
) -> DataFrame:
    """Plan daily request windows per feed and account, from its first request date until `end`."""
    timezone = F.create_map(
        *(F.lit(part) for entry in timezones.items() for part in entry)
    )[F.col("feed")]
    accounts = (
        responses.filter(F.col("feed").isin(*timezones))
        .groupBy("feed", "account_id")
        .agg(F.min("request_day").alias("first_day"))
    )
    return split_into_daily_windows(
        accounts, F.col("first_day"), F.lit(end), timezone
    ).drop("first_day", "next_day")


def replay_period(topics: Topics, since: datetime, until: datetime) -> DataFrame:
    """Replay each partition's offset range for a period, with keys and values cast to strings.

    Message timestamps do not always increase with offsets, so a range can include messages from
    outside the period. Use `Topics.read` to specify explicit offsets instead.
    """
    return topics.read_period(since, until).select(
        "topic",
        "msg_partition",
        "msg_offset",
        "msg_time",
        F.col("msg_key").cast("string").alias("key_text"),
        F.col("msg_value").cast("string").alias("value_text"),
    )


def derive_cursor_updates(audit_entries: DataFrame) -> DataFrame:
    """Convert audit log entries to cursor updates, dropping those with null or invalid fields."""
    return audit_entries.select(
        F.col("datamart_name").alias("table_name"),
        parse_date(F.col("load_date")).alias("max_date"),
        parse_time(F.col("created_at")).alias("updated_at"),
    ).dropna()
