"""Data quality checks for the card feeds: file arrival and row-level validation."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.cards import feeds
from weirhouse.cards.feeds import FEEDS, ORDERS, STATUSES, TRANSACTIONS, Feed, FeedLines
from weirhouse.functions.parsing import is_full_match
from weirhouse.functions.times import date_range_array
from weirhouse.operators.skew import repeat_rows
from weirhouse.session import run_concurrently
from weirhouse.sinks.files import overwrite_table
from weirhouse.storage import materialize

# Load start date to use until the first order file arrives.
DEFAULT_START = date(2024, 8, 1)


def build_file_manifest(lines: FeedLines) -> DataFrame:
    """Build a daily file arrival manifest, from the first order file to the last file of any feed.

    A day is `ready` once all three files have arrived. Only the `file_name` column is read.
    """
    flags = [f"has_{name}" for name in FeedLines._fields]
    file_date_dfs = [
        feed_df.select("file_name")
        .distinct()
        .select(feed.file_day().alias("file_date"), F.lit(flag).alias("flag"))
        for feed, feed_df, flag in zip(FEEDS, lines, flags)
    ]
    arrivals = materialize(
        reduce(DataFrame.union, file_date_dfs)
        .groupBy("file_date")
        .agg(*(F.bool_or(F.col("flag") == flag).alias(flag) for flag in flags))
    )
    first_order_date = F.min(F.when(F.col("has_orders"), F.col("file_date")))
    start = F.coalesce(first_order_date, F.lit(DEFAULT_START))
    end = F.date_add(F.greatest(F.max("file_date"), start), 1)
    return (
        arrivals.agg(
            start.alias("start_date"), date_range_array(start, end).alias("days")
        )
        .select(F.explode("days").alias("file_date"), "start_date")
        .join(arrivals, "file_date", "left")
        .fillna(False, flags)
        .withColumn("ready", F.least(*flags))
    )


def validate_line(feed: Feed) -> Column:
    """Return the first check a row fails, or `ok`. A null value fails its field's check."""
    card_is_valid = is_full_match(F.col("card_num"), r"\d{16}")
    key_is_valid, value_is_valid = {
        ORDERS: (is_full_match(F.col("card_num_md5"), "[0-9a-f]{32}"), F.lit(True)),
        STATUSES: (
            card_is_valid & (F.col("card_num_md5") == F.md5("card_num")),
            F.col("status").isin(feeds.ISSUED, feeds.NOT_ISSUED),
        ),
        TRANSACTIONS: (card_is_valid, feeds.amount().isNotNull()),
    }[feed]
    checks = {
        "bad_load_date": feeds.load_day().isNotNull(),
        "wrong_file": F.col("file_name").endswith(F.concat("load_date", F.lit(".csv"))),
        "bad_key": key_is_valid,
        "bad_time": feed.time().isNotNull(),
        "bad_value": value_is_valid,
    }
    failures = (
        F.when(is_valid, None).otherwise(verdict)
        for verdict, is_valid in checks.items()
    )
    return F.coalesce(*failures, F.lit("ok"))


def validate_feeds(
    lines: FeedLines, clean_root: str, quarantine_root: str
) -> DataFrame:
    """Write each feed's valid rows to a typed table and quarantine the rest.

    Valid rows are deduplicated, with the duplicates quarantined as `repeat`. Returns the number
    of rows written per feed, file and verdict.
    """

    def validate(feed: Feed) -> DataFrame:
        paths = (f"{root}/{feed.table}" for root in (clean_root, quarantine_root))
        return _validate_feed(feed, lines[FEEDS.index(feed)], *paths)

    results = reduce(
        DataFrame.union, run_concurrently(lines.orders.sparkSession, validate, FEEDS)
    )
    return results.groupBy("feed", "file_name", "verdict").agg(
        F.count("*").alias("line_count")
    )


def _validate_feed(
    feed: Feed, lines: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    column_types = {
        "load_date": "date",
        feed.time_column: "timestamp_ntz",
        "amount": "decimal(12,2)",
    }
    typed_row = F.struct(
        *(F.col(c).cast(column_types.get(c, "string")).alias(c) for c in lines.columns)
    )
    is_valid = F.col("verdict") == "ok"
    reject_count = F.col("count") - is_valid.cast("int")
    validated = materialize(
        lines.groupBy(lines.columns)
        .count()
        .withColumn("verdict", validate_line(feed))
        .select(
            F.when(is_valid, typed_row).alias("clean"),
            F.when(reject_count > 0, F.struct(*lines.columns)).alias("line"),
            F.when(is_valid, "repeat").otherwise(F.col("verdict")).alias("verdict"),
            reject_count.alias("rejects"),
        )
    )
    valid_rows = overwrite_table(
        validated.filter(F.col("clean").isNotNull()).select("clean.*"), clean_path
    )
    rejected_rows = overwrite_table(
        repeat_rows(validated.select("line.*", "verdict", "rejects"), "rejects"),
        quarantine_path,
    )
    return (
        rejected_rows.select("file_name", "verdict")
        .union(valid_rows.select("file_name", F.lit("ok")))
        .withColumn("feed", F.lit(feed.table))
    )
