"""Offset lookups for topic partitions."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.times import timestamp_ntz_literal

PARTITION_KEY = ["topic", "msg_partition"]

Offsets = Mapping[tuple[str, int], int]


def get_offsets_for_times(messages: DataFrame, *timestamps: datetime) -> list[Offsets]:
    """For each timestamp, return every partition's earliest offset sent at or after it, if any.

    All timestamps are resolved in a single scan that collects one row per topic partition.
    """
    min_offset_exprs = (
        F.min(
            F.when(
                F.col("msg_time") >= timestamp_ntz_literal(timestamp),
                F.col("msg_offset"),
            )
        )
        for timestamp in timestamps
    )
    rows = messages.groupBy(PARTITION_KEY).agg(F.array(*min_offset_exprs)).collect()
    return [
        {
            (topic, partition): offsets[index]
            for topic, partition, offsets in rows
            if offsets[index] is not None
        }
        for index in range(len(timestamps))
    ]
