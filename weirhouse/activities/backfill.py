"""Backfill activities from the paginated, rate-limited API."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.activities.records import FEED
from weirhouse.operators.joins import lookup_join
from weirhouse.plans.days import split_into_daily_windows
from weirhouse.sinks.raw import land_pages
from weirhouse.sources.api import FetchPolicy, PaginationConfig, Transport, fetch_pages
from weirhouse.sources.responses import FEED_TIMEZONES
from weirhouse.storage import materialize

PAGE_SIZE = 100

_ACCOUNT_DAY_KEY = ["account_id", "request_day"]


def backfill_activities(
    transport: Transport,
    accounts: DataFrame,
    raw_root: str,
    start: date,
    end: date,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Fetch each account's activities for `[start, end)` and write complete days to the raw layer.

    Writing a day overwrites all existing pages for that account and day. Empty and failed days are
    skipped without blocking other days.
    Returns `account_id, request_day, outcome, pages, activities, throttled`.
    """
    requests_df = split_into_daily_windows(
        accounts, F.lit(start), F.lit(end), F.lit(FEED_TIMEZONES[FEED])
    )
    pages_df = materialize(
        fetch_pages(
            requests_df, transport, PaginationConfig(page_size=PAGE_SIZE), policy
        )
    )
    has_failed = F.count("records") < F.count("*")
    record_count = F.sum("records")
    outcome = (
        F.when(has_failed, "failed")
        .when(record_count == 0, "empty")
        .otherwise("landed")
    )
    outcomes_df = pages_df.groupBy(_ACCOUNT_DAY_KEY).agg(
        outcome.alias("outcome"),
        F.max("page").alias("pages"),
        F.when(has_failed, 0).otherwise(record_count).alias("activities"),
        F.sum("throttled").alias("throttled"),
    )
    complete_days_df = outcomes_df.filter(F.col("outcome") == "landed").select(
        _ACCOUNT_DAY_KEY
    )
    land_pages(
        lookup_join(pages_df, complete_days_df, _ACCOUNT_DAY_KEY, "left_semi"),
        raw_root,
        PAGE_SIZE,
    )
    return outcomes_df
