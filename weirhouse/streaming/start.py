"""Helpers for starting named, checkpointed streaming queries.

Every stream takes a trigger `interval` such as `"1 minute"`. Without one, it processes all
available data and then stops, which suits scheduled runs.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from weirhouse.sinks.versions import commit_folder

# Keep state on disk rather than on the heap, and skip the extra lookups for row count metrics.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def checkpoint_path(path: str) -> str:
    """Return the checkpoint location, nested in the output `path` so the two stay together."""
    return f"{path}/_checkpoint"


def start_append_stream(
    df: DataFrame,
    name: str,
    path: str,
    partition_cols: Sequence[str],
    interval: str | None = None,
) -> StreamingQuery:
    """Append a stream to partitioned Parquet exactly once."""
    writer = (
        df.writeStream.format("parquet")
        .partitionBy(*partition_cols)
        .option("path", path)
    )
    return _start(writer, name, path, interval)


def start_foreach_batch(
    df: DataFrame,
    name: str,
    path: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and its ID. A batch may replay after a crash."""
    writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
    with _temporary_conf_defaults(df.sparkSession, _STATE_STORE_CONF):
        return _start(writer, name, path, interval)


def append_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Append a micro-batch to a Parquet log in its own folder, so replays are idempotent."""
    commit_folder(df, f"{path}/batch={batch_id}")


def _start(
    writer: DataStreamWriter, name: str, path: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # The suffix lets one session run the same job for several outputs.
    named_writer = writer.queryName(f"{name}_{zlib.crc32(path.encode()):08x}")
    return named_writer.trigger(**trigger).start(
        checkpointLocation=checkpoint_path(path)
    )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query keeps those it starts with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
