"""Card queries that read tables from a data directory and write any output to scratch space."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from weirhouse.cards import identities, loads, mart, quality, usage
from weirhouse.cards.feeds import TRANSACTIONS, FeedLines
from weirhouse.sinks.audit import AuditLog
from weirhouse.sources.tables import read_table
from weirhouse.storage import create_scratch_folder


def debit_card_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart for all days from all feed rows, without writing it."""
    return mart.build_mart(FeedLines.from_tables(spark, data_dir))


def debit_card_mart_restatement(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2024, 7, 17, 12)
) -> DataFrame:
    """Count the mart rows added or changed by late-arriving data for each day."""
    scratch_dir = create_scratch_folder(spark, "restatement")
    lines = FeedLines.from_tables(spark, data_dir)
    audit_log = AuditLog(spark, f"{scratch_dir}/audit")
    return mart.restate_mart(lines, f"{scratch_dir}/mart", audit_log, run_time)


def transactions_load_audit(
    spark: SparkSession,
    data_dir: str,
    nightly_run: datetime = datetime(2024, 7, 16, 23),
    catch_up_run: datetime = datetime(2024, 7, 17, 12),
) -> DataFrame:
    """Return the audit log after a nightly load of on-time rows and a catch-up load of all rows."""
    scratch_dir = create_scratch_folder(spark, "transactions")
    transactions = read_table(spark, data_dir, TRANSACTIONS.table)
    lake_path = f"{scratch_dir}/lake"
    audit_log = AuditLog(spark, f"{scratch_dir}/audit")
    loads.load_transactions(
        transactions.filter(TRANSACTIONS.is_on_time()),
        lake_path,
        audit_log,
        nightly_run,
    )
    loads.load_transactions(transactions, lake_path, audit_log, catch_up_run)
    return audit_log.read()


def card_feed_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the three feed files have arrived for each day."""
    return quality.build_file_manifest(FeedLines.from_tables(spark, data_dir))


def card_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and quarantined rows per feed and file."""
    scratch_dir = create_scratch_folder(spark, "validation")
    lines = FeedLines.from_tables(spark, data_dir)
    return quality.validate_feeds(
        lines, f"{scratch_dir}/clean", f"{scratch_dir}/quarantine"
    )


def card_first_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's earliest transactions across its full history."""
    return usage.first_transactions(read_table(spark, data_dir, TRANSACTIONS.table))


def card_orders_with_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each order to its card's statuses."""
    lines = FeedLines.from_tables(spark, data_dir)
    return usage.orders_with_statuses(lines.orders, lines.statuses)


def card_status_at_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its card's status as of the transaction time."""
    lines = FeedLines.from_tables(spark, data_dir)
    return usage.status_at_transaction(lines.transactions, lines.statuses)


def card_order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel from order to large first purchase, per order page."""
    return usage.order_funnel(FeedLines.from_tables(spark, data_dir))


def card_cookie_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ordered card to its resolved identity."""
    return identities.resolve_cookie_identities(
        read_table(spark, data_dir, "card_orders")
    )


def card_amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of transaction amounts per load date."""
    return usage.amount_quantiles(read_table(spark, data_dir, TRANSACTIONS.table))


def card_rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's rolling 24-hour transaction count and spend at each transaction time."""
    return usage.rolling_spend(read_table(spark, data_dir, TRANSACTIONS.table))
