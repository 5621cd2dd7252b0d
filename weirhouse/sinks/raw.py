"""Writers that land raw documents as individually named files.

Spark's writers cannot set file names, so tasks write through PyArrow, which supports local and
mounted disks, HDFS, S3 and Google Cloud Storage. Each file is written atomically, and task retries
are idempotent.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.session import register_module_by_value
from weirhouse.sources.raw import page_file_path
from weirhouse.storage import get_fs_and_path, make_folder

register_module_by_value(__name__)

OpenStore = Callable[[], tuple[fs.FileSystem, str]]


def land_documents(documents: DataFrame, raw_root: str) -> None:
    """Write each `body` to its `file` under `raw_root`, overwriting only that file."""
    _write_documents(documents.select("file", "body"), raw_root)


def land_pages(pages: DataFrame, raw_root: str, page_size: int | None = None) -> None:
    """Write each `body` to the file identified by its `account_id, request_day, page`.

    If `page_size` is set, a page with fewer `records` is the last page for its day. Any later
    pages left by a previous fetch are stale and are overwritten with empty arrays.
    """
    columns = [page_file_path(F.col("page")).alias("file"), "body"]
    if page_size is not None:
        stale_path_template = F.when(
            F.col("records") < page_size, page_file_path(F.lit("{}"))
        )
        columns += ["page", stale_path_template.alias("later_pages")]
    _write_documents(pages.select(columns), raw_root)


def make_store_opener(spark: SparkSession, path: str) -> OpenStore:
    """Return a function that tasks call to resolve a Spark path to a PyArrow filesystem and path."""
    filesystem, hadoop_path = get_fs_and_path(spark, path)
    endpoint = filesystem.getConf().get("fs.s3a.endpoint")
    return partial(_open_store, str(filesystem.makeQualified(hadoop_path)), endpoint)


def _write_documents(documents: DataFrame, raw_root: str) -> None:
    make_folder(documents.sparkSession, raw_root)
    write_partition = partial(
        _write_batches, make_store_opener(documents.sparkSession, raw_root)
    )
    documents.mapInArrow(write_partition, "file string").write.save(
        format="noop", mode="append"
    )


def _write_batches(
    open_store: OpenStore, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = open_store()
    for batch in batches:
        for document in batch.to_pylist():
            _write_atomically(
                filesystem, f"{root}/{document['file']}", document["body"] or ""
            )
            for page in (
                count(document["page"] + 1) if document.get("later_pages") else ()
            ):
                stale_path = f"{root}/{document['later_pages'].format(page)}"
                if not filesystem.get_file_info(stale_path).is_file:
                    break
                _write_atomically(filesystem, stale_path, "[]")
        yield batch.select(["file"])


def _open_store(uri: str, endpoint: str | None) -> tuple[fs.FileSystem, str]:
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    if scheme == "s3a":
        return fs.S3FileSystem(endpoint_override=endpoint), path.lstrip("/")
    return fs.FileSystem.from_uri(uri)


def _write_atomically(filesystem: fs.FileSystem, path: str, text: str) -> None:
    """Write a file atomically, by renaming a hidden temporary file on local disks and HDFS.

    Object stores only expose completed uploads, so they are written to directly.
    """
    parent_dir = path.rpartition("/")[0]
    is_hierarchical = filesystem.type_name in ("local", "hdfs")
    write_path = f"{parent_dir}/.{uuid.uuid4().hex}" if is_hierarchical else path
    if is_hierarchical:
        filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(write_path) as stream:
        stream.write(text.encode())
    if is_hierarchical:
        filesystem.move(write_path, path)
