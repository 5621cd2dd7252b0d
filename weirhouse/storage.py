"""Folder listings and shared scratch space on any Hadoop-compatible file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Maps each DataFrame returned by `materialize` to its scratch folder.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a URI."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return an input path, raising if it is missing so it is not mistaken for an empty table."""
    if not exists(spark, path):
        raise FileNotFoundError(f"The input {path} does not exist.")
    return path


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it is missing, so that an output exists even when it has no rows."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def paths_overlap(spark: SparkSession, path_a: str, path_b: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    resolved = (get_fs_and_path(spark, path) for path in (path_a, path_b))
    outer, inner = sorted(
        (f"{fs.makeQualified(hadoop_path)}/" for fs, hadoop_path in resolved), key=len
    )
    return inner.startswith(outer)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return partition values from `column=value` folder names, without opening any files."""
    prefix = f"{column}="
    return [
        name[len(prefix) :]
        for name in list_names(spark, folder)
        if name.startswith(prefix)
    ]


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder shared by all executors. It is deleted when the application exits."""
    folder = f"{_get_scratch_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared scratch space and return a DataFrame that reads it back.

    This truncates lineage in a way that survives executor loss, and gives Spark accurate size
    statistics.
    """
    folder = create_scratch_folder(df.sparkSession, "step")
    df.write.parquet(f"{folder}/rows")
    materialized = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
    _materialized_paths[materialized] = folder
    return materialized


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the scratch files of materialized DataFrames that will not be read again.

    Only folders created by `materialize` in this run are deleted; other DataFrames are ignored.
    """
    for df in dfs:
        if folder := _materialized_paths.pop(df, None):
            fs, hadoop_path = get_fs_and_path(df.sparkSession, folder)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def cached(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK
) -> Iterator[DataFrame]:
    """Persist `df` for reuse across actions, and unpersist it on exit."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="weirhouse-"))
    return sc.getCheckpointDir()
