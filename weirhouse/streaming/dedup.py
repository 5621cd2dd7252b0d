"""Streaming deduplication of redelivered messages, however late they arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.text import digest


def deduplicate_messages(messages: DataFrame, *columns: str | Column) -> DataFrame:
    """Emit a message's decoded `columns` only in the micro-batch where its value is first seen.

    `dropDuplicates` would shuffle every duplicate of a value to one task, whereas an aggregation
    combines them before the shuffle. A value is new if its first and last batch times are equal.
    Use the result in update output mode.
    """
    decoded = messages.select(digest(F.col("msg_value")).alias("_digest"), *columns)
    return (
        decoded.withColumn("_batch_time", F.current_timestamp())
        .groupBy(decoded.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_digest", "_is_new")
    )
