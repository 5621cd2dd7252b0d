"""Order status transition metrics and delivery probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.times import MICROS
from weirhouse.operators.changes import deduplicate_changes
from weirhouse.operators.markov import compute_hitting_probabilities
from weirhouse.orders.changes import decode_order_changes


def aggregate_status_transitions(messages: DataFrame) -> DataFrame:
    """Aggregate update counts and wait times for each status transition."""
    updates = deduplicate_changes(
        decode_order_changes(messages).filter(
            F.col("before").isNotNull() & F.col("after").isNotNull()
        ),
        F.col("before.status").alias("from_status"),
        F.col("after.status").alias("to_status"),
        F.try_subtract("after.ts", "before.ts").alias("wait"),
    )
    return updates.groupBy("from_status", "to_status").agg(
        F.count("*").alias("updates"),
        F.count("wait").alias("timed"),
        (F.avg("wait") / MICROS).alias("avg_wait_seconds"),
        (F.max("wait") / MICROS).alias("max_wait_seconds"),
    )


def compute_delivery_probabilities(orders: DataFrame, messages: DataFrame) -> DataFrame:
    """Estimate each row's probability of eventual delivery, assuming past transition rates hold.

    Observed transitions form a Markov chain with `delivered` and `cancelled` as absorbing states.
    """
    transitions = (
        aggregate_status_transitions(messages)
        .select("from_status", "to_status", "updates")
        .toDF("source", "target", "moves")
        .filter((F.col("source") != F.col("target")) & (F.col("source") != "cancelled"))
    )
    probabilities = compute_hitting_probabilities(transitions, goal="delivered").toDF(
        "status", "delivery_probability"
    )
    return (
        orders.join(probabilities, "status", "left")
        .select("id", "status", "delivery_probability")
        .fillna(0.0, "delivery_probability")
    )
