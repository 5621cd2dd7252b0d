"""Message topics backed by Kafka or by a Parquet archive.

Both return the columns `topic, msg_partition, msg_offset, msg_key, msg_value, msg_time`.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Literal, Protocol, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.times import MICROS, MILLIS, epoch_to_wall_clock
from weirhouse.plans.offsets import PARTITION_KEY, Offsets, get_offsets_for_times
from weirhouse.sinks.versions import commit_folder, is_committed
from weirhouse.sources.files import read_lake_table, stream_files
from weirhouse.sources.tables import SCHEMAS, inline_table, table_path
from weirhouse.storage import exists, make_folder, require_path

StartingPosition = Literal["earliest", "latest"]

_MESSAGE_SCHEMA = SCHEMAS["topic_messages"]
_OFFSET_BOUNDS_SCHEMA = "topic string, msg_partition int, bound bigint"
_KAFKA_LATEST = -1
_MIN_OFFSET = -(2**63)
_MESSAGES_PER_BATCH = str(1_000_000_000)
# Lets multiple tasks read a hot topic partition in parallel.
_MESSAGES_PER_TASK = str(1_000_000)


class Topics(Protocol):
    """A source and sink of keyed messages. A `topic` of `None` means all topics."""

    def read(
        self,
        topic: str | None = None,
        start: Offsets | None = None,
        end: Offsets | None = None,
    ) -> DataFrame:
        """Read messages as a batch. By default, topics are read in full.

        If `start` is given, only its partitions are read, from `start` (inclusive) to `end`
        (exclusive). Partitions missing from `end` are read through the latest message.
        """

    def read_period(self, since: datetime, until: datetime) -> DataFrame:
        """Read all partitions between the first offsets at or after `since` and `until` (UTC)."""

    def stream(
        self,
        topic: str | None,
        checkpoint: str,
        starting: StartingPosition = "earliest",
    ) -> DataFrame:
        """Subscribe for the query that owns `checkpoint`. `starting` is ignored on restarts."""

    def in_offset_order(self, batch: DataFrame, processed: Offsets) -> DataFrame:
        """Return all messages after the `processed` offsets, through the end of the micro-batch."""

    def publish(self, messages: DataFrame, topic: str) -> None:
        """Publish `msg_key` and `msg_value` as bytes, blocking until all are acknowledged."""


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(
        self,
        topic: str | None = None,
        start: Offsets | None = None,
        end: Offsets | None = None,
    ) -> DataFrame:
        _validate_offset_range(start, end)
        if start is not None and not start:
            return inline_table(self.spark, [], _MESSAGE_SCHEMA)
        options = (
            self.subscription(topic)
            if start is None
            else self.assignment(start, end or {})
        )
        return _filter_by_topic(self._read(options), topic)

    def read_period(self, since: datetime, until: datetime) -> DataFrame:
        return self._read({**self.subscription(None), **self.period(since, until)})

    def stream(
        self,
        topic: str | None,
        checkpoint: str,
        starting: StartingPosition = "earliest",
    ) -> DataFrame:
        stream_options = {
            "startingOffsets": starting,
            "maxOffsetsPerTrigger": _MESSAGES_PER_BATCH,
        }
        options = {**stream_options, **self._connection, **self.subscription(topic)}
        return self.from_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def in_offset_order(self, batch: DataFrame, processed: Offsets) -> DataFrame:
        return batch

    def publish(self, messages: DataFrame, topic: str) -> None:
        records = messages.select(
            F.col("msg_key").cast("binary").alias("key"),
            F.col("msg_value").cast("binary").alias("value"),
        )
        producer_options = {
            "kafka.acks": "all",
            "kafka.retries": "3",
            **self._connection,
        }
        records.write.format("kafka").options(**producer_options).save(topic=topic)

    @staticmethod
    def subscription(topic: str | None) -> dict[str, str]:
        """Return connector options that subscribe to one topic, or to all non-internal topics."""
        return {"subscribe": topic} if topic else {"subscribePattern": "(?!__).*"}

    @staticmethod
    def assignment(start: Offsets, end: Offsets) -> dict[str, str]:
        """Return connector options that select an offset range for each partition in `start`."""
        starts = defaultdict(dict)
        ends = defaultdict(dict)
        for (topic, partition), offset in start.items():
            starts[topic][partition] = offset
            ends[topic][partition] = end.get((topic, partition), _KAFKA_LATEST)
        return {
            "assign": json.dumps(
                {topic: list(offsets) for topic, offsets in starts.items()}
            ),
            "startingOffsets": json.dumps(starts),
            "endingOffsets": json.dumps(ends),
        }

    @staticmethod
    def period(since: datetime, until: datetime) -> dict[str, str]:
        """Return connector options that resolve a time range using the brokers' time index."""
        start, end = (
            int(t.replace(tzinfo=UTC).timestamp() * MILLIS) for t in (since, until)
        )
        return {
            "startingTimestamp": str(start),
            "endingTimestamp": str(end),
            "startingOffsetsByTimestampStrategy": "latest",
        }

    @staticmethod
    def from_records(records: DataFrame) -> DataFrame:
        """Convert Kafka connector records to the message schema."""
        return records.select(
            "topic",
            *(
                F.col(name).alias(f"msg_{name}")
                for name in ("partition", "offset", "key", "value")
            ),
            epoch_to_wall_clock(F.unix_micros("timestamp"), MICROS).alias("msg_time"),
        )

    def _read(self, options: Mapping[str, str]) -> DataFrame:
        reader = self.spark.read.format("kafka").options(**self._connection, **options)
        return self.from_records(reader.load())

    @property
    def _connection(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "maxRecordsPerPartition": _MESSAGES_PER_TASK,
            **self.options,
        }


@dataclass(frozen=True)
class FileTopics:
    """Topics archived as Parquet files, for replays and for running without a broker."""

    spark: SparkSession
    path: str
    partitions: int = 8

    def read(
        self,
        topic: str | None = None,
        start: Offsets | None = None,
        end: Offsets | None = None,
    ) -> DataFrame:
        _validate_offset_range(start, end)
        archive = read_lake_table(
            self.spark, require_path(self.spark, self.path), _MESSAGE_SCHEMA
        )
        messages = _filter_by_topic(archive, topic)
        if start is None:
            return messages
        offset_ranges = inline_table(
            self.spark,
            [
                (*partition, first, (end or {}).get(partition))
                for partition, first in start.items()
            ],
            "topic string, msg_partition int, first bigint, end bigint",
        )
        offset = F.col("msg_offset")
        return (
            messages.filter(offset >= min(start.values(), default=0))
            .join(offset_ranges, PARTITION_KEY)
            .filter(
                (offset >= F.col("first"))
                & (F.col("end").isNull() | (offset < F.col("end")))
            )
            .select(messages.columns)
        )

    def read_period(self, since: datetime, until: datetime) -> DataFrame:
        start, end = get_offsets_for_times(self.read(), since, until)
        return self.read(start=start, end=end)

    def stream(
        self,
        topic: str | None,
        checkpoint: str,
        starting: StartingPosition = "earliest",
    ) -> DataFrame:
        if starting not in get_args(StartingPosition):
            raise ValueError(f"Unknown starting position: {starting!r}")
        messages = _filter_by_topic(
            stream_files(self.spark, self.path, _MESSAGE_SCHEMA), topic
        )
        bounds_path = f"{checkpoint}/backlog"
        if not is_committed(self.spark, bounds_path):
            if starting == "earliest" or exists(self.spark, f"{checkpoint}/metadata"):
                return messages
            bounds = (
                self.read(topic)
                .groupBy(PARTITION_KEY)
                .agg(F.max("msg_offset").alias("bound"))
            )
            commit_folder(bounds, bounds_path)
        return (
            messages.join(
                read_lake_table(self.spark, bounds_path, _OFFSET_BOUNDS_SCHEMA),
                PARTITION_KEY,
                "left",
            )
            .filter(F.col("bound").isNull() | (F.col("msg_offset") > F.col("bound")))
            .select(messages.columns)
        )

    def in_offset_order(self, batch: DataFrame, processed: Offsets) -> DataFrame:
        """Re-read by offset, as files are batched by age and later ones may hold lower offsets."""
        max_offsets = batch.groupBy(PARTITION_KEY).agg(F.max("msg_offset")).collect()
        end = {
            (topic, partition): offset + 1 for topic, partition, offset in max_offsets
        }
        start = {
            key: processed[key] + 1 if key in processed else _MIN_OFFSET for key in end
        }
        return self.read(start=start, end=end)

    def publish(self, messages: DataFrame, topic: str) -> None:
        """Append messages with non-contiguous offsets that preserve row order within each task."""
        make_folder(self.spark, self.path)
        last_offset = self.read(topic).agg(F.max("msg_offset")).first()[0] or 0
        with_offsets = messages.withColumn(
            "offset", F.monotonically_increasing_id() + last_offset + 1
        )
        routing_key = F.coalesce(
            F.col("msg_key").cast("string"), F.col("offset").cast("string")
        )
        with_offsets.select(
            F.lit(topic).alias("topic"),
            F.pmod(F.hash(routing_key), F.lit(self.partitions)).alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("msg_key").cast("binary"),
            F.col("msg_value").cast("binary"),
            epoch_to_wall_clock(F.unix_micros(F.current_timestamp()), MICROS).alias(
                "msg_time"
            ),
        ).write.mode("append").parquet(self.path)


def open_archived_topics(spark: SparkSession, data_dir: str) -> FileTopics:
    """Open the topic archive in `data_dir`."""
    return FileTopics(spark, table_path(data_dir, "topic_messages"))


def _filter_by_topic(messages: DataFrame, topic: str | None) -> DataFrame:
    return messages if topic is None else messages.filter(F.col("topic") == topic)


def _validate_offset_range(start: Offsets | None, end: Offsets | None) -> None:
    if start is None and end is not None:
        raise ValueError(
            "End offsets need start offsets, which name the partitions to read."
        )
