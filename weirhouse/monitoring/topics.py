"""Streaming metrics for each topic partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirhouse.functions.times import MILLIS, hour_start, wall_clock_to_epoch
from weirhouse.operators.documents import with_json
from weirhouse.sources.topics import Topics
from weirhouse.streaming.rollup import RollupTable
from weirhouse.streaming.start import checkpoint_path, start_foreach_batch

_SCHEMA = (
    "topic string, msg_partition int, hour_start timestamp_ntz, messages bigint, "
    "first_offset bigint, last_offset bigint, value_bytes bigint, unreadable bigint, "
    "max_delay_ms bigint"
)


def stream_progress(
    topics: Topics, table_path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly metrics for all topics. Late messages update the hour they belong to."""
    messages = topics.stream(None, checkpoint_path(table_path))
    sent_ms = wall_clock_to_epoch(F.col("msg_time"), MILLIS)
    parsed = with_json(
        messages, "value", F.col("msg_value").cast("string"), "struct<ts_ms:bigint>"
    )
    metrics = parsed.select(
        "topic",
        "msg_partition",
        hour_start(F.col("msg_time")).alias("hour_start"),
        F.lit(1).alias("messages"),
        F.col("msg_offset").alias("first_offset"),
        F.col("msg_offset").alias("last_offset"),
        F.zeroifnull(F.length("msg_value")).alias("value_bytes"),
        F.col("value").isNull().cast("int").alias("unreadable"),
        F.try_subtract(sent_ms, "value.ts_ms").alias("max_delay_ms"),
    )
    table = RollupTable(metrics.sparkSession, table_path, _SCHEMA, _aggregate_metrics)
    return start_foreach_batch(
        metrics, "topic_progress", table_path, table.merge, interval
    )


def read_progress(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the stored volume, offsets, parse failure count and delay per partition and hour."""
    return RollupTable(spark, table_path, _SCHEMA, _aggregate_metrics).read()


def _aggregate_metrics(figures: DataFrame) -> DataFrame:
    aggregations = {
        "messages": F.sum,
        "first_offset": F.min,
        "last_offset": F.max,
        "value_bytes": F.sum,
        "unreadable": F.sum,
        "max_delay_ms": F.max,
    }
    return figures.groupBy("topic", "msg_partition", "hour_start").agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
    )
