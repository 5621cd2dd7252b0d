"""The three daily `;`-delimited feeds, read as strings so card numbers keep leading zeros."""

from __future__ import annotations

import re
from contextlib import suppress
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.parsing import parse_date, parse_decimal, parse_time
from weirhouse.session import run_concurrently
from weirhouse.sources.files import (
    FileFormat,
    csv_format,
    escape_glob,
    read_files,
    stream_files,
)
from weirhouse.sources.tables import SCHEMAS, read_table
from weirhouse.storage import list_names, require_path

# The two card status values, and the amount above which a transaction is considered large.
ISSUED = "выдана"
NOT_ISSUED = "не выдана"
LARGE_AMOUNT_THRESHOLD = 300

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class Feed:
    """A feed delivered as files named `<prefix><date>.csv`."""

    table: str
    prefix: str
    time_column: str

    @property
    def file_schema(self) -> str:
        """The DDL schema of the feed's CSV files."""
        return SCHEMAS[self.table].removesuffix(", file_name string")

    @property
    def name_pattern(self) -> str:
        """A regex that matches dated file names and captures the date."""
        return rf"{self.prefix}([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\.csv"

    def time(self) -> Column:
        """Parse the row's event time, returning null if it is invalid."""
        return parse_time(F.col(self.time_column))

    def file_day(self) -> Column:
        """Extract the date from `file_name`; null if it is not a dated file of this feed."""
        return parse_date(F.regexp_extract("file_name", rf"\A{self.name_pattern}\z", 1))

    def due_file(self) -> Column:
        """Return the expected file name for the row's `load_date`."""
        return F.concat(F.lit(self.prefix), "load_date", F.lit(".csv"))

    def is_on_time(self) -> Column:
        """Check whether the row arrived in the expected file for its `load_date`."""
        return F.col("file_name") == self.due_file()

    def read(
        self, spark: SparkSession, paths: list[str], where: Column | None = None
    ) -> DataFrame:
        """Read feed rows from the given files, directories or globs."""
        return read_files(spark, paths, self.file_schema, csv_format(";"), where)


ORDERS = Feed("card_orders", "cards_", "card_order_dt")
STATUSES = Feed("card_statuses", "cards_status_", "datetime")
TRANSACTIONS = Feed("card_transactions", "transactions_", "transaction_datetime")
FEEDS = (ORDERS, STATUSES, TRANSACTIONS)


class FeedLines(NamedTuple):
    """One DataFrame per feed, in the order of `FEEDS`."""

    orders: DataFrame
    statuses: DataFrame
    transactions: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> FeedLines:
        """Read the archived feed tables from `data_dir`, including each row's `file_name`."""
        return cls(*(read_table(spark, data_dir, feed.table) for feed in FEEDS))


@dataclass(frozen=True)
class FeedFolder:
    """The feed landing directory. A large file may arrive as a directory of part files."""

    spark: SparkSession
    path: str

    def days(self, feed: Feed) -> list[date]:
        """List the dates for which the feed has a file, in order."""
        days = []
        for name in list_names(self.spark, require_path(self.spark, self.path)):
            if match := re.fullmatch(feed.name_pattern, name):
                with suppress(ValueError):
                    days.append(date.fromisoformat(match[1]))
        return days

    def on_time_lines(self, days: list[date]) -> FeedLines:
        """Read rows for `days` whose load date matches the file date, skipping missing files."""
        return FeedLines(
            *run_concurrently(self.spark, partial(self._on_time, days=set(days)), FEEDS)
        )

    def arrivals(self, feed: Feed) -> DataFrame:
        """Stream `feed, path` for incoming status or transaction files, including undated ones.

        Streaming only the paths lets each micro-batch determine which files are splittable.
        """
        pattern = f"{self.path}/{feed.prefix}*.csv"
        files = stream_files(
            self.spark, pattern, _FILE_LISTING_SCHEMA, FileFormat("binaryFile")
        )
        return files.select(F.lit(feed.table).alias("feed"), "path")

    def arrived_lines(self, new_files: DataFrame, *feeds: Feed) -> list[DataFrame]:
        """Read the files listed in a micro-batch into one DataFrame per feed."""
        files = new_files.collect()
        return [
            feed.read(
                self.spark, [escape_glob(f.path) for f in files if f.feed == feed.table]
            )
            for feed in feeds
        ]

    def _on_time(self, feed: Feed, days: set[date]) -> DataFrame:
        paths = [
            f"{self.path}/{feed.prefix}{day}.csv"
            for day in self.days(feed)
            if day in days
        ]
        return feed.read(
            self.spark, paths, F.col("_metadata.file_path").contains(feed.due_file())
        )


def amount() -> Column:
    """Parse the transaction amount, returning null if it is invalid."""
    return parse_decimal(F.col("amount"), 12, 2)


def is_issued() -> Column:
    """Check whether the card status is `ISSUED`. Never returns null."""
    return F.col("status").eqNullSafe(ISSUED)


def load_day() -> Column:
    """Parse the row's business date, returning null if it is invalid."""
    return parse_date(F.col("load_date"))


def parse_valid_lines(df: DataFrame, feed: Feed, output_column: str) -> DataFrame:
    """Parse the event time into `output_column`; keep rows with a card number and a valid time."""
    # Using a generator makes Spark parse the time once instead of again for each filter on it.
    parsed = df.withColumn(output_column, F.explode(F.array(feed.time())))
    return parsed.filter(
        F.col("card_num").isNotNull() & F.col(output_column).isNotNull()
    )


def parse_valid_transactions(transactions: DataFrame) -> DataFrame:
    """Return the valid transactions as `card_num, transaction_time, amount`."""
    valid_df = parse_valid_lines(transactions, TRANSACTIONS, "transaction_time")
    return valid_df.select("card_num", "transaction_time", amount().alias("amount"))
