"""Parquet tables versioned as full snapshots, so a failed write never affects readers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weirhouse.sinks.files import overwrite
from weirhouse.sources.files import read_files
from weirhouse.sources.tables import as_struct
from weirhouse.storage import exists, list_partition_values, touch

_COMMIT_MARKER = "_COMMITTED"


def commit_folder(df: DataFrame, folder: str) -> None:
    """Write a Parquet folder, then add its commit marker."""
    overwrite(df, folder)
    touch(df.sparkSession, f"{folder}/{_COMMIT_MARKER}")


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether `commit_folder` finished writing a folder."""
    return exists(spark, f"{folder}/{_COMMIT_MARKER}")


def list_folder_numbers(
    spark: SparkSession, path: str, partition_column: str
) -> list[int]:
    """List the numbers of the `<partition_column>=<n>` folders under a path, in descending order."""
    return sorted(
        map(int, list_partition_values(spark, path, partition_column)), reverse=True
    )


def iter_committed_numbers(
    spark: SparkSession, path: str, partition_column: str
) -> Iterator[int]:
    """Yield the numbers of the committed `<partition_column>=<n>` folders, in descending order."""
    numbers = list_folder_numbers(spark, path, partition_column)
    return (
        number
        for number in numbers
        if is_committed(spark, f"{path}/{partition_column}={number}")
    )


def get_current_version_path(spark: SparkSession, path: str) -> str | None:
    """Return the path of the latest committed version, or None if there is none."""
    version = next(iter_committed_numbers(spark, path, "version"), None)
    return None if version is None else f"{path}/version={version}"


@dataclass(frozen=True)
class VersionedTable:
    """A table that reads from its latest committed `version=<n>` folder.

    Earlier versions are never modified or deleted; expire them with a storage retention policy.
    """

    spark: SparkSession
    path: str
    schema: str | StructType

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if nothing has been committed."""
        version_path = get_current_version_path(self.spark, self.path)
        return read_files(
            self.spark, [version_path] if version_path else [], self.schema
        )

    def commit(self, df: DataFrame) -> DataFrame:
        """Commit and return the next version, which may be derived from the current one."""
        next_version = (
            max(list_folder_numbers(self.spark, self.path, "version"), default=0) + 1
        )
        commit_folder(
            df.select(as_struct(self.schema).names),
            f"{self.path}/version={next_version}",
        )
        return self.read()
