"""Debit card mart: each card's daily issuance status and whether its first purchase was large."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.cards import feeds
from weirhouse.cards.feeds import (
    FEEDS,
    ORDERS,
    STATUSES,
    TRANSACTIONS,
    FeedFolder,
    FeedLines,
)
from weirhouse.operators.joins import lookup_join
from weirhouse.plans.days import count_rows_per_day
from weirhouse.sinks.audit import AuditLog
from weirhouse.sinks.files import Layout, truncate_partitions, overwrite_partitions
from weirhouse.sources.files import (
    csv_format,
    list_partition_dates,
    read_partitions,
    read_lake_table,
)
from weirhouse.sources.tables import as_struct
from weirhouse.storage import materialize

MART_NAME = "debit_cards"
MART_LAYOUT = Layout(["partition_date"], file_format=csv_format(","))

_SCHEMA = (
    "card_order_dt string, card_num string, cookie string, url string, transaction_level boolean, "
    "status_flag boolean, partition_date string, load_date string"
)
# Put the most selective key first: sorting is fastest when the first key's prefix differs.
_CARD_KEY = ["card_num", "load_date"]
_CARD_HASH_KEY = ["card_num_md5", "load_date"]
_STATUS_KEY = [*_CARD_KEY, "card_num_md5", "status"]
_ORDER_KEY = [*_CARD_HASH_KEY, "card_order_dt", "url", "cookie"]
_GRAIN = [*_CARD_KEY, "status", "card_order_dt", "url", "cookie"]


def is_first_transaction_large(event_time: Column) -> Column:
    """Return an aggregate that is true if any transaction at the earliest `event_time` is large.

    Rows with a null `event_time` are ignored. The result is null if no rows remain.
    """
    first_large_time = F.min(
        F.when(feeds.amount() > feeds.LARGE_AMOUNT_THRESHOLD, event_time)
    )
    return F.when(
        F.min(event_time).isNotNull(), first_large_time.eqNullSafe(F.min(event_time))
    )


def build_mart(lines: FeedLines) -> DataFrame:
    """Build the mart for all valid load dates, computing each day independently.

    Each card's earliest transactions of the day are inner-joined to that day's statuses on card
    number, then to its orders on card hash. The grain is one row per day, card, status and order.
    `transaction_level` is true if any of those transactions was large, and `status_flag` is true
    if the status is `ISSUED`.

    Each feed is aggregated map-side before the joins, so hot cards and heavily duplicated rows
    do not cause task skew.
    """
    first_transactions = (
        feeds.parse_valid_lines(lines.transactions, TRANSACTIONS, "time")
        .groupBy(_CARD_KEY)
        .agg(is_first_transaction_large(F.col("time")).alias("transaction_level"))
    )
    statuses = lines.statuses.select(_STATUS_KEY)
    orders = lines.orders.select(_ORDER_KEY)
    joined = _join_feeds(orders.distinct(), statuses.distinct(), first_transactions)
    return _select_mart_columns(joined.select(*_GRAIN, "transaction_level").distinct())


def read_mart(spark: SparkSession, lake_path: str) -> DataFrame:
    """Read all mart partitions with the declared schema."""
    return read_lake_table(spark, lake_path, _SCHEMA, MART_LAYOUT.file_format)


def read_mart_partitions(
    spark: SparkSession, lake_path: str, partition_dates: list[str]
) -> DataFrame:
    """Read the mart partitions for the given dates."""
    return read_partitions(
        spark,
        lake_path,
        "partition_date",
        partition_dates,
        _SCHEMA,
        MART_LAYOUT.file_format,
    )


def load_mart_days(
    folder: FeedFolder,
    lake_path: str,
    audit_log: AuditLog,
    run_time: datetime,
    first_day: date = date.min,
    last_day: date = date.max,
) -> None:
    """Load and audit each day in the range that has an order file, using only that day's files.

    By default the range starts at the earliest date in the order file names.
    """
    days = [day for day in folder.days(ORDERS) if first_day <= day <= last_day]
    row_counts = _overwrite_daily_partitions(
        build_mart(folder.on_time_lines(days)), lake_path, days
    )
    audit_log.record(MART_NAME, {day: row_counts.get(day, 0) for day in days}, run_time)


def backfill_mart(
    spark: SparkSession,
    orders_path: str,
    statuses_path: str,
    transactions_path: str,
    lake_path: str,
    first_day: date = date.min,
    last_day: date = date.max,
) -> None:
    """Rebuild a date range from the full feeds, including late rows. Other days are unchanged."""
    in_range = F.col("load_date").between(str(first_day), str(last_day))
    paths = (orders_path, statuses_path, transactions_path)
    feed_dfs = (feed.read(spark, [path], in_range) for feed, path in zip(FEEDS, paths))
    existing_days = list_partition_dates(spark, lake_path, "partition_date")
    days = [day for day in existing_days if first_day <= day <= last_day]
    _overwrite_daily_partitions(build_mart(FeedLines(*feed_dfs)), lake_path, days)


def restate_mart(
    lines: FeedLines, lake_path: str, audit_log: AuditLog, run_time: datetime
) -> DataFrame:
    """Overwrite and audit the days changed by late-arriving rows, and return a diff for every day.

    The daily load only reads rows delivered in the file for their load date. Relative to that
    load, late data can add rows (`added_rows`) or change `transaction_level` (`changed_rows`).
    """
    mart = materialize(_build_mart_with_on_time_level(lines))
    old_level = F.col("on_time_level")
    report = (
        mart.groupBy(F.col("load_date").cast("date"))
        .agg(
            F.count(old_level).alias("old_rows"),
            F.count("*").alias("new_rows"),
            F.count_if(old_level.isNull()).alias("added_rows"),
            F.count_if(old_level != F.col("transaction_level")).alias("changed_rows"),
        )
        .withColumn("restated", F.col("added_rows") + F.col("changed_rows") > 0)
    )
    restated_counts = dict(
        report.filter("restated").select("load_date", "new_rows").collect()
    )
    restated_rows = mart.filter(F.col("load_date").isin(*map(str, restated_counts)))
    overwrite_partitions(_select_mart_columns(restated_rows), lake_path, MART_LAYOUT)
    audit_log.record(MART_NAME, restated_counts, run_time)
    return report


def _build_mart_with_on_time_level(lines: FeedLines) -> DataFrame:
    """Build the full mart, setting `on_time_level` on rows that on-time data also produces."""
    event_time = F.col("time")
    first_transactions = (
        feeds.parse_valid_lines(lines.transactions, TRANSACTIONS, "time")
        .groupBy(_CARD_KEY)
        .agg(
            is_first_transaction_large(event_time).alias("transaction_level"),
            is_first_transaction_large(
                F.when(TRANSACTIONS.is_on_time(), event_time)
            ).alias("on_time_level"),
        )
    )
    statuses = lines.statuses.groupBy(_STATUS_KEY).agg(
        F.max(STATUSES.is_on_time()).alias("status_due")
    )
    orders = lines.orders.groupBy(_ORDER_KEY).agg(
        F.max(ORDERS.is_on_time()).alias("order_due")
    )
    on_time_level = F.when(
        F.col("status_due") & F.col("order_due"), F.col("on_time_level")
    )
    return (
        _join_feeds(orders, statuses, first_transactions)
        .groupBy(*_GRAIN, "transaction_level")
        .agg(F.max(on_time_level).alias("on_time_level"))
    )


def _join_feeds(
    orders: DataFrame, statuses: DataFrame, first_transactions: DataFrame
) -> DataFrame:
    valid_statuses = statuses.filter(feeds.load_day().isNotNull())
    return lookup_join(valid_statuses, first_transactions, _CARD_KEY, "inner").join(
        orders, _CARD_HASH_KEY
    )


def _select_mart_columns(df: DataFrame) -> DataFrame:
    enriched = df.withColumns(
        {"status_flag": feeds.is_issued(), "partition_date": df.load_date}
    )
    return enriched.select(as_struct(_SCHEMA).names)


def _overwrite_daily_partitions(
    mart: DataFrame, lake_path: str, days: list[date]
) -> dict[date, int]:
    """Overwrite partitions, truncate any of `days` with no rows left, and return daily counts."""
    mart = materialize(mart)
    row_counts = count_rows_per_day(mart, F.col("load_date").cast("date"))
    existing_days = list_partition_dates(mart.sparkSession, lake_path, "partition_date")
    overwrite_partitions(mart, lake_path, MART_LAYOUT)
    truncate_partitions(
        mart,
        lake_path,
        MART_LAYOUT,
        set(existing_days).intersection(days).difference(row_counts),
    )
    return row_counts
