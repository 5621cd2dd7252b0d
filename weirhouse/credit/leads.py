"""Decode, replicate and aggregate credit lead CDC events, and match leads to applications."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirhouse.functions.decimals import decimal_from_base64
from weirhouse.functions.text import normalize_text
from weirhouse.functions.times import MICROS, MILLIS, epoch_to_wall_clock
from weirhouse.operators.changes import (
    CHANGE_ORDER,
    extract_after_images,
    changed_row,
    decode_changes,
    with_change_key,
)
from weirhouse.operators.joins import forward_interval_join
from weirhouse.operators.ranking import latest_per_key
from weirhouse.sources.topics import Topics
from weirhouse.storage import materialize
from weirhouse.streaming.dedup import deduplicate_messages
from weirhouse.streaming.rollup import RollupTable
from weirhouse.streaming.start import checkpoint_path, start_foreach_batch

TOPIC = "credit_leads"
CONVERSION_PERIOD = timedelta(days=14)

_ROW_TYPE = (
    "struct<id:bigint,user_id:bigint,bank_name:string,amount:string,status:string,"
    "updated_at:bigint>"
)
_REPLICA_SCHEMA = (
    "id bigint, user_id bigint, bank_name string, amount decimal(10,2), status string, "
    "updated_at timestamp_ntz, deleted boolean, msg_offset bigint, msg_partition int"
)
_MOVEMENTS_SCHEMA = (
    "change_date date, bank_name string, status string, leads_in bigint, leads_out bigint, "
    "net_amount decimal(20,2)"
)


def decode_leads(messages: DataFrame) -> DataFrame:
    """Decode each change event into a typed row with exact before and after amounts."""
    row = changed_row()
    return (
        decode_changes(messages, _ROW_TYPE)
        .filter(row.isNotNull())
        .select(
            "msg_partition",
            "msg_offset",
            "op",
            *(
                row[name].alias(name)
                for name in ("id", "user_id", "bank_name", "status")
            ),
            _parse_updated_at(row).alias("updated_at"),
            _decode_amount(F.col("before.amount")).alias("amount_before"),
            _decode_amount(F.col("after.amount")).alias("amount_after"),
        )
    )


def conversion_by_bank(
    messages: DataFrame, applications: DataFrame, products: DataFrame
) -> DataFrame:
    """Return leads, conversions within `CONVERSION_PERIOD` and average days to convert per bank.

    `applications` and `products` must each be a single snapshot.
    """
    bank = normalize_text(F.col("bank_name")).alias("bank")
    lead_day = (
        _parse_updated_at(F.col("first"))
        .cast("date")
        .cast("timestamp_ntz")
        .alias("lead_day")
    )
    lead_counts = materialize(
        extract_after_images(messages, _ROW_TYPE)
        .filter(F.col("after.id").isNotNull())
        .groupBy("after.id")
        .agg(F.min_by("after", F.struct(*CHANGE_ORDER)).alias("first"))
        .select("first.user_id", "first.bank_name", lead_day)
        .groupBy("user_id", bank, "lead_day")
        .agg(F.count("*").alias("leads"))
    )
    bank_applications = materialize(
        applications.select("user_id", "product_id", "created_date")
        .distinct()
        .join(products, "product_id")
        .select("user_id", bank, F.col("created_date").cast("timestamp_ntz"))
    )
    conversions = (
        forward_interval_join(
            lead_counts,
            bank_applications,
            ["user_id", "bank"],
            "lead_day",
            "created_date",
            CONVERSION_PERIOD,
        )
        .groupBy("user_id", "bank", "lead_day", F.col("leads").alias("converted"))
        .agg(
            F.min(F.datediff(F.to_date("created_date"), F.to_date("lead_day"))).alias(
                "days"
            )
        )
    )
    return (
        lead_counts.unionByName(conversions, allowMissingColumns=True)
        .groupBy("bank")
        .agg(
            F.sum("leads").alias("leads"),
            F.zeroifnull(F.sum("converted")).alias("converted"),
            (F.sum(F.col("days") * F.col("converted")) / F.sum("converted")).alias(
                "avg_days"
            ),
        )
    )


def stream_replica(
    topics: Topics, table_path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that upserts change events into the lead table replica.

    Deletes are stored as tombstones, so a late-arriving older change cannot restore a deleted row.
    """
    messages = topics.stream(TOPIC, checkpoint_path(table_path))
    changes = with_change_key(decode_changes(messages, _ROW_TYPE), "id").select(
        "id",
        "after.user_id",
        "after.bank_name",
        _decode_amount(F.col("after.amount")).alias("amount"),
        "after.status",
        _parse_updated_at(F.col("after")).alias("updated_at"),
        F.col("after").isNull().alias("deleted"),
        *CHANGE_ORDER,
    )
    table = _open_replica_table(changes.sparkSession, table_path)
    return start_foreach_batch(
        changes, "credit_lead_replica", table_path, table.merge, interval
    )


def read_replica(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the current leads from the replica, excluding tombstones."""
    return (
        _open_replica_table(spark, table_path)
        .read()
        .filter(~F.col("deleted"))
        .drop("deleted", *CHANGE_ORDER)
    )


def stream_bank_movements(
    topics: Topics, table_path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that aggregates daily lead movements by bank and status.

    Each after image adds a lead and each before image retracts one.
    """
    changes = decode_changes(
        topics.stream(TOPIC, checkpoint_path(table_path)), _ROW_TYPE
    )
    images = (
        F.col(image).dropFields("id", "user_id", "updated_at").alias(image)
        for image in ("before", "after")
    )
    change_date = (
        epoch_to_wall_clock(F.col("ts_ms"), MILLIS).cast("date").alias("change_date")
    )
    is_after_image = F.col("pos") == 1
    amount = F.col("amount")
    movements = (
        deduplicate_messages(
            changes.filter(changed_row().isNotNull()), change_date, *images
        )
        .select(
            "change_date",
            F.posexplode(F.array("before", "after")).alias("pos", "image"),
        )
        .filter(F.col("image").isNotNull())
        .withColumn("amount", F.zeroifnull(_decode_amount(F.col("image.amount"))))
        .select(
            "change_date",
            "image.bank_name",
            "image.status",
            is_after_image.cast("bigint").alias("leads_in"),
            (~is_after_image).cast("bigint").alias("leads_out"),
            F.when(is_after_image, amount).otherwise(-amount).alias("net_amount"),
        )
    )
    table = RollupTable(
        changes.sparkSession, table_path, _MOVEMENTS_SCHEMA, _aggregate_movements
    )
    return start_foreach_batch(
        movements, "credit_lead_movements", table_path, table.merge, interval
    )


def read_bank_movements(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the daily movements in lead counts and amounts by bank and status."""
    return RollupTable(
        spark, table_path, _MOVEMENTS_SCHEMA, _aggregate_movements
    ).read()


def _decode_amount(encoded: Column) -> Column:
    return decimal_from_base64(encoded, precision=10, scale=2)


def _parse_updated_at(image: Column) -> Column:
    return epoch_to_wall_clock(image["updated_at"], MICROS)


def _open_replica_table(spark: SparkSession, table_path: str) -> RollupTable:
    get_latest_changes = partial(latest_per_key, keys=["id"], order=CHANGE_ORDER)
    return RollupTable(spark, table_path, _REPLICA_SCHEMA, get_latest_changes)


def _aggregate_movements(movements: DataFrame) -> DataFrame:
    return movements.groupBy("change_date", "bank_name", "status").agg(
        F.sum("leads_in").alias("leads_in"),
        F.sum("leads_out").alias("leads_out"),
        F.sum("net_amount").cast("decimal(20,2)").alias("net_amount"),
    )
