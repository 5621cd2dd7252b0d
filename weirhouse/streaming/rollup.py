"""A persistent rollup table, updated incrementally from a stream's micro-batches."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weirhouse.sinks.versions import (
    commit_folder,
    iter_committed_numbers,
    list_folder_numbers,
)
from weirhouse.sources.files import read_files


@dataclass(frozen=True)
class RollupTable:
    """A table aggregated by `combine`, such as sums per key or the latest row per key.

    `combine` must preserve the schema and give the same result however its input is batched. Each
    batch is aggregated into its own Parquet folder, so merge cost scales with the batch rather than
    the table; folders are merged on read. When a generation of folders is full, the next batch
    compacts it into the first folder of a new one. Earlier generations are not read again.
    """

    spark: SparkSession
    path: str
    schema: str | StructType
    combine: Callable[[DataFrame], DataFrame]
    batches_per_generation: int = 32

    def merge(self, df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the table. Replaying the latest batch is idempotent."""
        generation, folders = self._live_folders(before=batch_id)
        if len(folders) >= self.batches_per_generation:
            generation = batch_id
            df = df.unionByName(read_files(self.spark, folders, self.schema))
        commit_folder(
            self.combine(df), f"{self.path}/generation={generation}/batch={batch_id}"
        )

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the table's current state, or its state prior to batch ID `before`."""
        _, folders = self._live_folders(before)
        df = read_files(self.spark, folders, self.schema)
        return self.combine(df) if len(folders) > 1 else df

    def _live_folders(self, before: float) -> tuple[int, list[str]]:
        for generation in list_folder_numbers(self.spark, self.path, "generation"):
            parent = f"{self.path}/generation={generation}"
            batch_ids = [
                n
                for n in iter_committed_numbers(self.spark, parent, "batch")
                if n < before
            ]
            if batch_ids:
                return generation, [f"{parent}/batch={n}" for n in batch_ids]
        return 0, []
