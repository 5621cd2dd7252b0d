"""Streaming queries on the card feeds. Rows are never dropped for arriving late."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirhouse.cards import feeds
from weirhouse.cards.feeds import STATUSES, TRANSACTIONS, FeedFolder
from weirhouse.operators.joins import forward_interval_join
from weirhouse.plans.days import with_adjacent_days
from weirhouse.sinks.files import Layout, overwrite_partitions
from weirhouse.sources.files import list_partition_dates, read_files, read_lake_table
from weirhouse.sources.tables import as_struct
from weirhouse.storage import exists
from weirhouse.streaming.rollup import RollupTable
from weirhouse.streaming.start import append_batch, checkpoint_path, start_foreach_batch

ACTIVATION_PERIOD = timedelta(minutes=30)

_FIRST_USE_SCHEMA = "card_num string, first_time timestamp_ntz, first_amount decimal(12,2), transactions bigint"
_EVENT_HISTORY_SCHEMA = (
    "is_issue boolean, day date, card_num string, time timestamp_ntz, amount decimal(12,2), "
    "batch bigint"
)
_EVENT_HISTORY_LAYOUT = Layout(["day", "batch"])
_ACTIVATIONS_SCHEMA = (
    "card_num string, issued_at timestamp_ntz, transaction_time timestamp_ntz, "
    "delay_seconds bigint, amount decimal(12,2)"
)


def stream_first_transactions(
    folder: FeedFolder, table_path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each card's first transaction, replacing it if an earlier one arrives late."""
    table = RollupTable(
        folder.spark, table_path, _FIRST_USE_SCHEMA, _aggregate_first_use
    )

    def merge_batch(new_files: DataFrame, batch_id: int) -> None:
        (raw_df,) = folder.arrived_lines(new_files, TRANSACTIONS)
        candidates = feeds.parse_valid_transactions(raw_df).toDF(
            "card_num", "first_time", "first_amount"
        )
        table.merge(candidates.withColumn("transactions", F.lit(1)), batch_id)

    files = folder.arrivals(TRANSACTIONS)
    return start_foreach_batch(
        files, "card_first_transactions", table_path, merge_batch, interval
    )


def read_first_transactions(spark: SparkSession, table_path: str) -> DataFrame:
    """Read each card's first transaction time, largest amount at that time and total count."""
    is_large = (F.col("first_amount") > feeds.LARGE_AMOUNT_THRESHOLD).eqNullSafe(True)
    cards = RollupTable(
        spark, table_path, _FIRST_USE_SCHEMA, _aggregate_first_use
    ).read()
    level = is_large.alias("transaction_level")
    return cards.select("card_num", "first_time", "first_amount", level, "transactions")


def stream_activations(
    folder: FeedFolder, matches_path: str, interval: str | None = None
) -> StreamingQuery:
    """Append transactions made within `ACTIVATION_PERIOD` after issuance, in any arrival order.

    Events can be arbitrarily late, so state can never be evicted. Instead of using a state store,
    the event history is kept next to the checkpoint as Parquet partitioned by day. Each micro-batch
    reads only the partitions for its own days and the adjacent ones.
    """
    history_path = f"{checkpoint_path(matches_path)}/seen"

    def match_batch(new_files: DataFrame, batch_id: int) -> None:
        events = _union_issues_and_transactions(
            *folder.arrived_lines(new_files, STATUSES, TRANSACTIONS)
        )
        overwrite_partitions(
            events.withColumn("batch", F.lit(batch_id)),
            history_path,
            _EVENT_HISTORY_LAYOUT,
        )
        candidates = _read_candidate_events(folder.spark, history_path, batch_id)
        append_batch(
            _find_new_activations(candidates, batch_id), batch_id, matches_path
        )

    files = folder.arrivals(STATUSES).union(folder.arrivals(TRANSACTIONS))
    return start_foreach_batch(
        files, "card_activations", matches_path, match_batch, interval
    )


def read_activations(spark: SparkSession, matches_path: str) -> DataFrame:
    """Read all issuance-transaction pairs matched so far."""
    return read_lake_table(spark, matches_path, _ACTIVATIONS_SCHEMA)


def _aggregate_first_use(candidates: DataFrame) -> DataFrame:
    amount = F.col("first_amount")
    return candidates.groupBy("card_num").agg(
        F.min("first_time").alias("first_time"),
        F.min_by(amount, F.struct("first_time", amount.isNull(), -amount)).alias(
            "first_amount"
        ),
        F.sum("transactions").alias("transactions"),
    )


def _union_issues_and_transactions(
    statuses: DataFrame, transactions: DataFrame
) -> DataFrame:
    issuances = feeds.parse_valid_lines(
        statuses.filter(feeds.is_issued()), STATUSES, "time"
    )
    valid_txns = feeds.parse_valid_transactions(transactions).toDF(
        "card_num", "time", "amount"
    )
    return (
        issuances.select(F.lit(True).alias("is_issue"), "card_num", "time")
        .unionByName(
            valid_txns.withColumn("is_issue", F.lit(False)), allowMissingColumns=True
        )
        .withColumn("day", F.to_date("time"))
    )


def _read_candidate_events(
    spark: SparkSession, history_path: str, batch_id: int
) -> DataFrame:
    """Read events from all batches in the day partitions that could match this batch's events."""
    paths = {
        day: f"{history_path}/day={day}"
        for day in list_partition_dates(spark, history_path, "day")
    }
    batch_days = [
        day for day, path in paths.items() if exists(spark, f"{path}/batch={batch_id}")
    ]
    candidate_paths = [
        paths[day] for day in with_adjacent_days(batch_days) if day in paths
    ]
    return read_files(
        spark, candidate_paths, _EVENT_HISTORY_SCHEMA, basePath=history_path
    )


def _find_new_activations(history: DataFrame, batch_id: int) -> DataFrame:
    """Find pairs whose later-arriving event is in this batch, without rejoining earlier pairs."""
    issuances = (
        history.filter("is_issue")
        .groupBy("card_num", F.col("time").alias("issued_at"))
        .agg(F.min("batch").alias("issue_batch"))
    )
    txns = history.filter(~F.col("is_issue")).withColumnRenamed(
        "time", "transaction_time"
    )

    def join_events(issuance_df: DataFrame, txn_df: DataFrame) -> DataFrame:
        time_columns = "issued_at", "transaction_time"
        joined = forward_interval_join(
            issuance_df, txn_df, ["card_num"], *time_columns, ACTIVATION_PERIOD
        )
        return joined.select(as_struct(_ACTIVATIONS_SCHEMA).names)

    new_issuances = issuances.filter(F.col("issue_batch") == batch_id)
    is_new = F.col("batch") == batch_id
    matches = join_events(issuances, txns.filter(is_new))
    return (
        matches.union(join_events(new_issuances, txns.filter(~is_new)))
        if batch_id
        else matches
    )
