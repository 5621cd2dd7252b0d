"""Stream order row versions from the CDC topic into the data lake, and compact them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirhouse.functions.times import MICROS, epoch_to_instant, utc_date
from weirhouse.operators.skew import salt
from weirhouse.orders.changes import TOPIC, extract_order_after_images
from weirhouse.sinks.files import Layout, overwrite_table
from weirhouse.sources.files import read_lake_table
from weirhouse.sources.topics import StartingPosition, Topics
from weirhouse.storage import paths_overlap, require_path
from weirhouse.streaming.start import checkpoint_path, start_append_stream

_LAKE_SCHEMA = (
    "id bigint, order_id bigint, status string, ts_utc timestamp, event_date date"
)
_OFFSETS_PER_WRITER = 1_000_000


def extract_row_versions(messages: DataFrame, writers_per_date: int = 16) -> DataFrame:
    """Return the after image of each insert and update, skipping deletes and corrupt messages.

    Late data puts many dates into every task, so rows are repartitioned by date. Salting by offset
    range spreads a skewed date across up to `writers_per_date` tasks.
    """
    ts_utc = epoch_to_instant(F.col("ts"), MICROS)
    writer_salt = salt(
        writers_per_date, F.floor(F.col("msg_offset") / _OFFSETS_PER_WRITER)
    )
    return (
        extract_order_after_images(messages)
        .withColumns({"ts_utc": ts_utc, "event_date": utc_date(ts_utc)})
        .repartition("event_date", writer_salt)
        .select("id", "order_id", "status", "ts_utc", "event_date")
    )


def get_trial_path(lake_path: str) -> str:
    """Return the output path for a trial run with a message limit.

    A streaming output directory is tied to one checkpoint. If trial and full runs shared it, the
    full run would treat the trial's batch IDs as already committed and skip those batches.
    """
    return f"{lake_path.rstrip('/')}_trial"


def stream_to_lake(
    topics: Topics,
    lake_path: str,
    topic: str = TOPIC,
    starting: StartingPosition = "earliest",
    message_limit: int | None = None,
    interval: str | None = None,
    writers_per_date: int = 16,
) -> StreamingQuery:
    """Append row versions to date partitions exactly once, resuming from the checkpoint.

    `message_limit` caps the messages processed over the query's lifetime, across restarts, and
    redirects the output and checkpoint to `get_trial_path(lake_path)`. Each micro-batch adds at
    most `writers_per_date` files to a date partition.
    """
    is_trial = message_limit is not None
    path, query_name = (
        (get_trial_path(lake_path), f"{topic}_trial")
        if is_trial
        else (lake_path, topic)
    )
    messages = topics.stream(topic, checkpoint_path(path), starting)
    if is_trial:
        messages = messages.limit(message_limit)
    row_versions = extract_row_versions(messages, writers_per_date)
    return start_append_stream(row_versions, query_name, path, ["event_date"], interval)


def read_order_lake(spark: SparkSession, lake_path: str) -> DataFrame:
    """Read the rows committed by the streaming query."""
    return read_lake_table(spark, lake_path, _LAKE_SCHEMA)


def compact_lake(spark: SparkSession, lake_path: str, compact_path: str) -> DataFrame:
    """Write a deduplicated copy as a few sorted files per date, with row counts in `copies`."""
    if paths_overlap(spark, lake_path, compact_path):
        raise ValueError("The compacted lake must lie apart from the stream's folder.")
    row_versions = read_order_lake(spark, require_path(spark, lake_path))
    deduplicated = row_versions.groupBy(row_versions.columns).agg(
        F.count("*").alias("copies")
    )
    return overwrite_table(
        deduplicated, compact_path, Layout(["event_date"], sort_by=["id"])
    )
