"""Incremental ingestion of daily feature collections, with one cursor per seismic network."""

from __future__ import annotations

import logging
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.times import timestamp_ntz_literal
from weirhouse.plans.cursors import CursorTable
from weirhouse.plans.days import split_into_daily_windows
from weirhouse.quakes.events import FEED, parse_features
from weirhouse.sinks.raw import land_pages
from weirhouse.sources.api import FetchPolicy, PaginationConfig, Transport, fetch_pages
from weirhouse.sources.raw import read_pages
from weirhouse.sources.responses import FEED_TIMEZONES
from weirhouse.storage import materialize

INITIAL_LOOKBACK = timedelta(days=7)

_PAGING = PaginationConfig(records_field="features")

_log = logging.getLogger(__name__)


def land_quakes(
    transport: Transport,
    accounts: DataFrame,
    raw_root: str,
    cursors: CursorTable,
    today: date,
    first_day: date | None = None,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Land each account's daily data from its cursor through yesterday, then advance the cursors.

    An account without a cursor starts at `first_day`, which defaults to a week ago. Accounts are
    fetched in parallel. Each stops at its first failed day, so its cursor never skips missing data.
    Returns the failed accounts: `account_id, failed_day, http_status`.
    """
    account_cursors = cursors.look_up(
        _with_cursor_name(accounts), first_day or today - INITIAL_LOOKBACK
    )
    requests = split_into_daily_windows(
        account_cursors, F.col("max_date"), F.lit(today), F.lit(FEED_TIMEZONES[FEED])
    )
    pages = materialize(
        fetch_pages(requests, transport, _PAGING, policy, stop_at_failure=True)
    )
    failed_accounts = _get_failed_fetches(pages)
    non_empty_pages = pages.filter(F.col("records") > 0)
    land_pages(non_empty_pages, raw_root)
    run_time = timestamp_ntz_literal(datetime.combine(today, time()))
    cursor_updates = _with_cursor_name(non_empty_pages).select(
        "table_name", "request_day", run_time
    )
    cursors.write(cursor_updates.toDF("table_name", "max_date", "updated_at"))
    if failure_count := failed_accounts.count():
        _log.warning("A failed day stopped %d accounts before %s", failure_count, today)
    return failed_accounts


def land_range(
    transport: Transport,
    accounts: DataFrame,
    raw_root: str,
    first_day: date,
    last_day: date,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Refetch a date range, ignoring the cursors, and return the failed fetches.

    Any well-formed collection, even an empty one, overwrites the data for its account and day.
    A failed fetch leaves that day unchanged and does not stop the remaining fetches.
    """
    end_exclusive = F.date_add(F.lit(last_day), 1)
    requests = split_into_daily_windows(
        accounts, F.lit(first_day), end_exclusive, F.lit(FEED_TIMEZONES[FEED])
    )
    pages = materialize(fetch_pages(requests, transport, _PAGING, policy))
    land_pages(pages.filter(F.col("records").isNotNull()), raw_root)
    if failure_count := _get_failed_fetches(pages).count():
        _log.warning("Could not fetch %d days of earthquakes", failure_count)
    return _get_failed_fetches(pages)


def landed_days(spark: SparkSession, raw_root: str, cursors: CursorTable) -> DataFrame:
    """List each raw document with its checksum, feature count and account cursor."""
    documents = read_pages(spark, raw_root).withColumn("body_md5", F.md5("body"))
    return cursors.look_up(_with_cursor_name(parse_features(documents))).select(
        "account_id",
        "request_day",
        "body_md5",
        F.array_size("features").alias("features"),
        F.col("max_date").alias("cursor_date"),
    )


def _get_failed_fetches(pages: DataFrame) -> DataFrame:
    failed_pages = pages.filter(F.col("records").isNull())
    return failed_pages.select(
        "account_id", F.col("request_day").alias("failed_day"), "http_status"
    )


def _with_cursor_name(accounts: DataFrame) -> DataFrame:
    """Add the `table_name` under which an account's cursor is stored."""
    return accounts.withColumn(
        "table_name", F.concat_ws("/", F.lit(FEED), "account_id")
    )
