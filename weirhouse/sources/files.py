"""File formats and data lake readers that use explicit schemas."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirhouse.sources.tables import as_struct, inline_table
from weirhouse.storage import exists, list_partition_values

_MAX_BATCH_BYTES = 512 * 1024**3


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with its read and write options."""

    name: str
    read_options: Mapping[str, str | bool] = field(default_factory=dict)
    write_options: Mapping[str, str | bool] = field(default_factory=dict)


PARQUET = FileFormat("parquet", write_options={"compression": "snappy"})


def csv_format(separator: str, header: bool = True) -> FileFormat:
    """Return a CSV format that round-trips whitespace, quotes, newlines, empty strings and nulls.

    The header, if any, is validated against the declared schema.
    """
    common_options = {
        "sep": separator,
        "header": header,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    # With a null sentinel that never occurs in text, an empty field is null but a quoted "" is not.
    read_options = {"nullValue": "\uffff", "enforceSchema": not header}
    return FileFormat("csv", {**common_options, **read_options}, common_options)


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: str | StructType,
    file_format: FileFormat = PARQUET,
    where: Column | None = None,
    **options: str,
) -> DataFrame:
    """Read files, folders or globs, all of which must exist. Empty `paths` returns no rows.

    CSV files are split across tasks unless they contain multiline quoted fields. A first pass,
    itself splittable, detects those files. The `where` filter may reference `_metadata`.
    """
    if not paths:
        return inline_table(spark, [], schema)

    def scan(**parser_options: bool) -> DataFrame:
        read_options = {**file_format.read_options, **options, **parser_options}
        df = spark.read.load(list(paths), file_format.name, schema, **read_options)
        return df if where is None else df.filter(where)

    is_csv = file_format.name == "csv"
    if not is_csv or not (
        multiline_files := _find_multiline_files(spark, paths, file_format)
    ):
        return scan()
    is_multiline = F.col("_metadata.file_path").isin(multiline_files)
    return scan().filter(~is_multiline).union(scan(multiLine=True).filter(is_multiline))


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    file_format: FileFormat = PARQUET,
) -> DataFrame:
    """Stream files from a folder or glob as they arrive, in size-limited micro-batches."""
    reader = spark.readStream.format(file_format.name).options(
        **file_format.read_options
    )
    return (
        reader.option("maxBytesPerTrigger", _MAX_BATCH_BYTES).schema(schema).load(path)
    )


def read_lake_table(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    file_format: FileFormat = PARQUET,
) -> DataFrame:
    """Read a lake table, treating a missing one as empty. `schema` includes partition columns."""
    paths = [path] if exists(spark, path) else []
    return read_files(spark, paths, schema, file_format).select(as_struct(schema).names)


def read_partitions(
    spark: SparkSession,
    path: str,
    column: str,
    values: Iterable[object],
    schema: str | StructType,
    file_format: FileFormat = PARQUET,
) -> DataFrame:
    """Read the requested `column=value` partitions that exist, without listing files in others."""
    existing = sorted(
        set(map(str, values)).intersection(list_partition_values(spark, path, column))
    )
    partition_paths = [escape_glob(f"{path}/{column}={value}") for value in existing]
    df = read_files(spark, partition_paths, schema, file_format, basePath=path)
    return df.select(as_struct(schema).names)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def list_partition_dates(
    spark: SparkSession, path: str, column: str = "dt"
) -> list[date]:
    """Return a lake table's partition dates in ascending order."""
    return sorted(map(date.fromisoformat, list_partition_values(spark, path, column)))


def read_snapshot(
    spark: SparkSession, path: str, schema: str | StructType, as_of: date = date.max
) -> DataFrame:
    """Read the latest `dt` partition on or before `as_of`, or return no rows if there is none."""
    days = [day for day in list_partition_dates(spark, path) if day <= as_of]
    return read_partitions(spark, path, "dt", days[-1:], schema)


def _find_multiline_files(
    spark: SparkSession, paths: Sequence[str], file_format: FileFormat
) -> list[str]:
    """Return the paths of CSV files that have a newline inside a quoted field."""
    separator = re.escape(file_format.read_options["sep"])
    quoted_prefix = '"(?:[^"]++|"")*+'
    field = f'(?:{quoted_prefix}"|(?!"))[^{separator}]*+'
    line = F.col("value")
    has_open_quote = line.contains('"') & line.rlike(
        rf"\A(?:{field}{separator})*+{quoted_prefix}\z"
    )
    lines = spark.read.text(list(paths), recursiveFileLookup=True).filter(
        has_open_quote
    )
    return [
        path for (path,) in lines.select("_metadata.file_path").distinct().collect()
    ]
