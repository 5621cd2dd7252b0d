"""Silver tables built from the daily bronze snapshots of applications and products."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.times import date_literal
from weirhouse.ingest.copies import SNAPSHOT_LAYOUT
from weirhouse.sinks.files import overwrite_partitions, overwrite_table
from weirhouse.sources.files import read_lake_table, read_snapshot
from weirhouse.sources.tables import SCHEMAS, as_struct
from weirhouse.storage import require_path

# Schemas of the tables under the bronze root, keyed by table name.
BRONZE_TABLES = {
    "applications": SCHEMAS["application_snapshots"],
    "products": SCHEMAS["product_snapshots"],
}

_MONEY_TYPE = "decimal(25,2)"
_TOTALS_SCHEMA = (
    f"dt date, product_id bigint, status string, total_applications bigint, total_amount {_MONEY_TYPE}, "
    f"applications_delta bigint, amount_delta {_MONEY_TYPE}"
)


def summarize(applications: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate applications by product, bank and status, dropping those with no matching product.

    Aggregates before the join, so a hot product key adds only a few rows to the shuffle.
    """
    return (
        _aggregate_totals(applications, "product_id", "status")
        .join(products, "product_id")
        .select(
            "product_id", "bank_name", "status", "total_applications", "total_amount"
        )
    )


def build_summary(spark: SparkSession, bronze_root: str, silver_path: str) -> DataFrame:
    """Overwrite the silver summary, reading only the latest snapshot of each table."""
    return overwrite_table(
        summarize(*_read_bronze_snapshots(spark, bronze_root, date.max)), silver_path
    )


def build_all_snapshots_summary(
    spark: SparkSession, bronze_root: str, silver_path: str
) -> DataFrame:
    """Overwrite the summary using all snapshots and only the lowest product ID per bank.

    Counts each application once per snapshot. Use it to reconcile silver data built that way.
    """
    applications, products = (
        read_lake_table(spark, require_path(spark, f"{bronze_root}/{table}"), schema)
        for table, schema in BRONZE_TABLES.items()
    )
    min_product_per_bank = products.groupBy("bank_name").agg(
        F.min("product_id").alias("product_id")
    )
    return overwrite_table(summarize(applications, min_product_per_bank), silver_path)


def applications_as_of(spark: SparkSession, bronze_root: str, day: date) -> DataFrame:
    """Left join applications to products, using the latest snapshots on or before `day`."""
    applications, products = _read_bronze_snapshots(spark, bronze_root, day)
    return applications.join(products.drop("dt"), "product_id", "left").select(
        "app_id",
        "product_id",
        "requested_amount",
        "status",
        "bank_name",
        "product_type",
        "interest_rate",
        "dt",
    )


def refresh_totals(snapshot: DataFrame, day: date, totals_path: str) -> None:
    """Write one day's totals by product and status, with deltas from the previous stored day.

    Reads only that day's snapshot and the stored totals. Rerunning a day is idempotent.
    """
    spark = snapshot.sparkSession
    group_keys = ["product_id", "status"]
    count = F.col("total_applications")
    amount = F.col("total_amount")
    current_totals = _aggregate_totals(snapshot, *group_keys).select(
        *group_keys, count, amount, count, amount
    )
    negated_previous_totals = (
        read_snapshot(spark, totals_path, _TOTALS_SCHEMA, as_of=day - timedelta(days=1))
        .filter(count > 0)
        .select(*group_keys, F.lit(0), F.lit(0), -count, -amount)
    )
    metric_fields = as_struct(_TOTALS_SCHEMA)[3:]
    totals = (
        current_totals.toDF(*group_keys, *metric_fields.names)
        .union(negated_previous_totals)
        .groupBy(*group_keys)
        .agg(
            *(
                F.zeroifnull(F.sum(f.name)).cast(f.dataType).alias(f.name)
                for f in metric_fields
            )
        )
    )
    overwrite_partitions(
        totals.withColumn("dt", date_literal(day)), totals_path, SNAPSHOT_LAYOUT
    )


def read_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """Read the stored totals and deltas for all dates."""
    return read_lake_table(spark, totals_path, _TOTALS_SCHEMA)


def audit_unmatched_applications(
    applications: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate application counts and amounts by snapshot date and product match status.

    The summary keeps only `matched` applications. The rest have a product ID that is null
    (`no_product`), found only in other snapshots (`other_day`) or never found (`unknown_product`).
    """
    same_day_products = products.select(
        "dt", "product_id", F.lit("matched").alias("same_day")
    )
    known_products = products.select(
        "product_id", F.lit("other_day").alias("any_day")
    ).distinct()
    unmatched_reason = F.when(F.col("product_id").isNull(), "no_product").otherwise(
        "unknown_product"
    )
    return (
        _aggregate_totals(applications, "dt", "product_id")
        .join(same_day_products, ["dt", "product_id"], "left")
        .join(known_products, "product_id", "left")
        .groupBy(
            "dt", F.coalesce("same_day", "any_day", unmatched_reason).alias("verdict")
        )
        .agg(
            F.sum("total_applications").alias("applications"),
            F.count("product_id").alias("products"),
            F.sum("total_amount").cast(_MONEY_TYPE).alias("total_amount"),
        )
    )


def _aggregate_totals(applications: DataFrame, *keys: str) -> DataFrame:
    return applications.groupBy(*keys).agg(
        F.count("*").alias("total_applications"),
        F.sum("requested_amount").alias("total_amount"),
    )


def _read_bronze_snapshots(
    spark: SparkSession, bronze_root: str, as_of: date
) -> list[DataFrame]:
    return [
        read_snapshot(
            spark, require_path(spark, f"{bronze_root}/{table}"), schema, as_of
        )
        for table, schema in BRONZE_TABLES.items()
    ]
