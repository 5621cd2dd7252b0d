"""Publish activities to a topic and dump that topic to raw files."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.activities.records import TOPIC, activity_type, explode_latest_pages
from weirhouse.operators.documents import is_json_object, with_json
from weirhouse.sinks.files import Layout, overwrite_partitions
from weirhouse.sources.files import FileFormat
from weirhouse.sources.topics import Topics
from weirhouse.storage import cached

_ONE_ARRAY_PER_FILE = Layout(
    ["run_date"], file_format=FileFormat("text"), rebalance=False, rows_per_file=1
)

_log = logging.getLogger(__name__)


def publish_activities(
    responses: DataFrame, topics: Topics, topic: str = TOPIC
) -> None:
    """Publish each fetched activity, with all its fields, as one message keyed by its id."""
    # Read elements as strings to preserve their JSON, including unknown fields and nulls.
    raw_activities = explode_latest_pages(responses, "string")
    parsed = with_json(
        raw_activities, "activity", F.col("element"), activity_type("id")
    )
    messages = parsed.select(
        F.col("activity.id").cast("string").alias("msg_key"),
        F.when(F.col("activity").isNull(), "{}")
        .otherwise(F.col("element"))
        .alias("msg_value"),
    )
    topics.publish(messages, topic)


def dump_topic(
    topics: Topics,
    run_date: date,
    raw_root: str,
    topic: str = TOPIC,
    offsets_per_file: int = 10_000,
    bytes_per_file: int = 32 << 20,
) -> DataFrame:
    """Write an entire topic as JSON array files, overwriting the `run_date` partition.

    Each file covers one offset range of a topic partition and rolls over at about `bytes_per_file`.
    Nothing is written if there are no valid messages. Returns the malformed messages.
    """
    payload = F.col("msg_value").cast("string")
    messages = topics.read(topic).withColumn("readable", is_json_object(payload))
    entry = F.when(F.col("readable"), F.struct("msg_offset", payload.alias("text")))
    sorted_payloads = F.sort_array(F.collect_list(entry))["text"]
    range_window = Window.partitionBy("msg_partition", "range").orderBy("msg_offset")
    part_index = F.floor(
        F.sum(F.octet_length("msg_value")).over(range_window) / bytes_per_file
    )
    with_range = messages.withColumn(
        "range", F.floor(F.col("msg_offset") / offsets_per_file)
    )
    with_part = with_range.withColumn("part", part_index)
    files = with_part.groupBy("msg_partition", "range", "part").agg(
        F.concat(F.lit("["), F.array_join(sorted_payloads, ","), F.lit("]")).alias(
            "body"
        ),
        F.count_if("readable").alias("dumped"),
        F.count_if(~F.col("readable")).alias("unreadable"),
    )
    with cached(files):
        valid_count, malformed_count = files.agg(
            F.sum("dumped"), F.sum("unreadable")
        ).first()
        if valid_count:
            arrays = files.filter("dumped > 0").select(
                "body", F.lit(run_date).alias("run_date")
            )
            overwrite_partitions(arrays, raw_root, _ONE_ARRAY_PER_FILE)
    if malformed_count:
        _log.warning(
            "Left out %d unreadable messages of topic %s", malformed_count, topic
        )
    return messages.filter(~F.col("readable")).select(
        "msg_partition", "msg_offset", "msg_value"
    )
