"""Credit jobs that read tables from a data directory and write to scratch directories."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from weirhouse.credit import approval, history, leads, summary
from weirhouse.operators.skew import aggregate_with_salt
from weirhouse.operators.snapshots import split_snapshots, get_latest_snapshot
from weirhouse.sources.tables import read_table
from weirhouse.sources.topics import FileTopics, open_archived_topics
from weirhouse.storage import create_scratch_folder


def applications_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each snapshot in turn and return the latest record for each application."""
    table_path = create_scratch_folder(spark, "applications")
    for snapshot_date, snapshot in split_snapshots(_read_applications(spark, data_dir)):
        history.merge_snapshot(snapshot, snapshot_date, table_path)
    return history.open_applications_table(spark, table_path).read()


def applications_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of all applications."""
    return history.rebuild_history(
        _read_applications(spark, data_dir), create_scratch_folder(spark, "history")
    )


def applications_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the changes between snapshots to a topic and read them back."""
    topics = FileTopics(spark, f"{create_scratch_folder(spark, 'change_feed')}/topics")
    history.publish_change_feed(
        _read_applications(spark, data_dir), topics, "applications"
    )
    return history.read_change_feed(topics, "applications")


def applications_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and deltas by product and status for each snapshot date."""
    totals_path = create_scratch_folder(spark, "totals")
    for snapshot_date, snapshot in split_snapshots(_read_applications(spark, data_dir)):
        summary.refresh_totals(snapshot, snapshot_date, totals_path)
    return summary.read_totals(spark, totals_path)


def applications_unmatched_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the applications and amounts that the summary drops because no product matches."""
    return summary.audit_unmatched_applications(
        _read_applications(spark, data_dir), _read_products(spark, data_dir)
    )


def applications_salted_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals by snapshot date, product and status with a two-stage salted aggregation."""
    group_keys = ["dt", "product_id", "status"]
    totals = aggregate_with_salt(
        _read_applications(spark, data_dir), group_keys, "app_id", "requested_amount"
    )
    return totals.toDF(*group_keys, "total_applications", "total_amount")


def credit_lead_changes_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all credit lead change events, with exact decimal amounts."""
    return leads.decode_leads(open_archived_topics(spark, data_dir).read(leads.TOPIC))


def lead_application_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead-to-application conversion by bank over a two-week window."""
    messages = open_archived_topics(spark, data_dir).read(leads.TOPIC)
    return leads.conversion_by_bank(messages, *_read_latest_snapshots(spark, data_dir))


def application_approval_model(
    spark: SparkSession, data_dir: str, test_start_date: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict the approval probability of every application.

    The model is trained on applications decided before `test_start_date`.
    """
    applications, products = _read_latest_snapshots(spark, data_dir)
    model_path = f"{create_scratch_folder(spark, 'approval')}/model"
    model = approval.train_approval_model(
        applications, products, model_path, test_start_date
    )
    return approval.score_applications(applications, products, model).select(
        "app_id",
        approval.approval_split(test_start_date).alias("split"),
        approval.approval_label().alias("label"),
        "approval_probability",
    )


def _read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "application_snapshots")


def _read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_snapshots")


def _read_latest_snapshots(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        get_latest_snapshot(reader(spark, data_dir))
        for reader in (_read_applications, _read_products)
    ]
