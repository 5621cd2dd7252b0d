"""Card order, issuance and usage analytics over the full history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.cards import feeds
from weirhouse.cards.feeds import STATUSES, TRANSACTIONS, FeedLines
from weirhouse.cards.mart import is_first_transaction_large
from weirhouse.functions.times import wall_clock_to_epoch
from weirhouse.operators.joins import (
    as_of_join,
    first_rows_per_key,
    lookup_join,
    many_to_many_left_join,
)
from weirhouse.operators.skew import is_hot_key

_DAY_SECONDS = 86_400


def first_transactions(transactions: DataFrame) -> DataFrame:
    """Return each card's earliest transactions, including ties."""
    valid_transactions = feeds.parse_valid_lines(
        transactions, TRANSACTIONS, "transaction_time"
    )
    earliest_transactions = first_rows_per_key(
        valid_transactions.select(
            "card_num", "transaction_time", "amount", "load_date"
        ),
        keys=["card_num"],
        order="transaction_time",
        hot=is_hot_key(transactions, ["card_num"]),
    )
    return earliest_transactions.withColumn("amount", feeds.amount())


def orders_with_statuses(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Left-join each order to all status rows for its card. Unmatched orders appear once."""
    card_statuses = statuses.select(
        "card_num_md5", "card_num", "status", F.col("datetime").alias("status_datetime")
    )
    return many_to_many_left_join(
        orders.drop("file_name"), card_statuses, ["card_num_md5"]
    )


def status_at_transaction(transactions: DataFrame, statuses: DataFrame) -> DataFrame:
    """Join each transaction to its card's status as of the transaction time.

    Rows where `issued` is false indicate spending on a card that should not have been in use.
    """
    valid_statuses = feeds.parse_valid_lines(statuses, STATUSES, "status_time")
    return as_of_join(
        feeds.parse_valid_transactions(transactions),
        valid_statuses.select("card_num", "status_time", "status"),
        key="card_num",
        event_time="transaction_time",
        state_time="status_time",
        hot=is_hot_key(transactions, ["card_num"]),
    ).select(
        "card_num",
        "transaction_time",
        "amount",
        "status",
        "status_time",
        feeds.is_issued().alias("issued"),
    )


def rolling_spend(transactions: DataFrame) -> DataFrame:
    """Compute each card's rolling 24-hour transaction count and spend at each transaction time.

    Transactions exactly 24 hours earlier are excluded, and unparseable amounts count as 0. Each
    timestamp emits a window entry event and an expiry event one day later, so running sums
    partitioned by card and day are sufficient. Even for a hot card, a window partition holds at
    most two rows per second.
    """
    window_events = (
        feeds.parse_valid_transactions(transactions)
        .groupBy("card_num", "transaction_time")
        .agg(F.count("*").alias("lines"), F.zeroifnull(F.sum("amount")).alias("amount"))
        .withColumn("leaves", F.explode(F.lit([0, 1])))
    )
    epoch_seconds = (
        wall_clock_to_epoch(F.col("transaction_time")) + F.col("leaves") * _DAY_SECONDS
    )
    day_window = Window.partitionBy("card_num", "day")

    def rolling_sum(column_name: str) -> Column:
        expiring_value = F.col(column_name) * F.col("leaves")
        running_delta = F.sum(F.col(column_name) - 2 * expiring_value).over(
            day_window.orderBy("second")
        )
        return F.sum(expiring_value).over(day_window) + running_delta

    return (
        window_events.withColumns(
            {"second": epoch_seconds, "day": F.floor(epoch_seconds / _DAY_SECONDS)}
        )
        .withColumn("transactions_24h", rolling_sum("lines"))
        .withColumn("amount_24h", rolling_sum("amount").cast("decimal(22,2)"))
        .filter("leaves = 0")
        .select("card_num", "transaction_time", "transactions_24h", "amount_24h")
    )


def order_funnel(lines: FeedLines) -> DataFrame:
    """Count cards ordered, issued, used, and with a large first transaction, per order page.

    A page is a URL without its query string and fragment. Each funnel stage counts distinct cards
    that also reached the previous stage.
    """
    first_transaction_flags = (
        feeds.parse_valid_lines(lines.transactions, TRANSACTIONS, "time")
        .groupBy("card_num")
        .agg(is_first_transaction_large(F.col("time")).alias("large"))
    )
    issued_cards = lines.statuses.filter(feeds.is_issued()).select(
        "card_num_md5", "card_num"
    )
    funnel_flags = (
        lookup_join(issued_cards.distinct(), first_transaction_flags, ["card_num"])
        .groupBy("card_num_md5")
        .agg(F.max("large").alias("large"), F.lit(True).alias("issued"))
    )
    page = F.substring_index(F.substring_index("url", "?", 1), "#", 1).alias("page")
    ordered_cards = (
        lines.orders.select(page, "card_num_md5")
        .dropna(subset="card_num_md5")
        .distinct()
    )
    return (
        lookup_join(ordered_cards, funnel_flags, ["card_num_md5"])
        .groupBy("page")
        .agg(
            F.count("*").alias("ordered"),
            F.count("issued").alias("issued"),
            F.count("large").alias("used"),
            F.count_if("large").alias("over_300"),
        )
    )


def amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Compute total and large transaction counts and approximate percentiles per load date.

    Each percentile is an actual amount from that date, with a rank error of at most about 0.05%.
    """
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return (
        transactions.select("load_date", feeds.amount().alias("amount"))
        .groupBy("load_date")
        .agg(
            F.count("amount").alias("transactions"),
            F.count_if(F.col("amount") > feeds.LARGE_AMOUNT_THRESHOLD).alias(
                "over_300"
            ),
            F.percentile_approx("amount", list(percentiles.values()), 2_000).alias(
                "estimates"
            ),
        )
        .select(
            feeds.load_day().alias("load_date"),
            "transactions",
            "over_300",
            *(
                F.get("estimates", index).alias(name)
                for index, name in enumerate(percentiles)
            ),
        )
        .dropna()
    )
