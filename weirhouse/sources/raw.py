"""Raw JSON documents: one plain file per API response, stored verbatim.

The request key is encoded in the file path, so any JSON reader can open a document, each one can be
overwritten independently, and a load lists only the folders for the days it needs.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.sources.tables import inline_table
from weirhouse.storage import list_names, require_path

_DAY_FOLDER_PATTERN = r"(?:request_day=)?(\d{4})[/-](\d\d)[/-](\d\d)"
_PAGE_FILE_PATTERN = r"/account_(-?\d+)_page_(-?\d+)\.json\z"


def read_documents(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively read all documents under folders or globs as `file, modified, body` rows.

    By default Spark starts a task for every few dozen small files, which costs far more than
    reading them. The scan is therefore coalesced to one task per shuffle partition or core.
    """
    if not paths:
        return inline_table(spark, [], "file string, modified timestamp, body string")
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    body = F.col("content").cast("string")
    # The text reader is several times slower to open a file, but it handles compressed files.
    if not files.filter(~F.col("_metadata.file_name").endswith(".json")).isEmpty():
        files = spark.read.text(list(paths), wholetext=True, recursiveFileLookup=True)
        body = F.col("value")
    documents = files.select(
        "_metadata.file_path", "_metadata.file_modification_time", body
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return documents.toDF("file", "modified", "body").coalesce(num_tasks)


def list_documents(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list documents as `file, modified, size` rows, without reading their content."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files.select("path", "modificationTime", "length").toDF(
        "file", "modified", "size"
    )


def day_path() -> Column:
    """Format `request_day` as a `YYYY/MM/DD` folder path."""
    return F.translate(F.col("request_day").cast("string"), "-", "/")


def page_file_path(page: Column) -> Column:
    """Build a page's file path, relative to the raw root, from `account_id` and `request_day`."""
    return F.format_string("%s/account_%s_page_%s.json", day_path(), "account_id", page)


def read_pages(
    spark: SparkSession, raw_root: str, days: list[date] | None = None
) -> DataFrame:
    """Read documents for `days` (default: all) as `account_id, page, request_day, file, body` rows.

    `account_id` and `page` are null for files named by other tools, such as `data.json`.
    """
    folders = list_day_folders(spark, raw_root)
    target_days = set(folders.values() if days is None else days)
    documents = read_documents(
        spark, *(path for path, day in folders.items() if day in target_days)
    )
    day = F.regexp_replace("file", rf"\A.*/{_DAY_FOLDER_PATTERN}/.*\z", "$1-$2-$3")
    return documents.select(
        F.regexp_extract("file", _PAGE_FILE_PATTERN, 1)
        .try_cast("bigint")
        .alias("account_id"),
        F.regexp_extract("file", _PAGE_FILE_PATTERN, 2).try_cast("int").alias("page"),
        day.cast("date").alias("request_day"),
        "file",
        "body",
    )


def list_day_folders(spark: SparkSession, raw_root: str) -> dict[str, date]:
    """Map each `YYYY/MM/DD` or `request_day=YYYY-MM-DD` folder under `raw_root` to its date.

    Raises if the root is missing or has an unexpected entry, so no data file is silently skipped.
    """
    require_path(spark, raw_root)
    day_folders, pending = {}, [""]
    while pending:
        parent = pending.pop()
        for name in list_names(spark, f"{raw_root}/{parent}"):
            if date_match := re.fullmatch(_DAY_FOLDER_PATTERN, parent + name):
                day_folders[f"{raw_root}/{parent}{name}"] = date(
                    *map(int, date_match.groups())
                )
            elif re.fullmatch(r"\d{4}(/\d\d)?", parent + name):
                pending.append(f"{parent}{name}/")
            elif not name.startswith(("_", ".")):
                raise ValueError(f"{raw_root}/{parent}{name} is not a day folder.")
    return day_folders


def list_landed_days(
    spark: SparkSession, raw_root: str, start: date, end: date
) -> list[date]:
    """Return the sorted days from `start` to `end`, inclusive, that have a raw folder."""
    return sorted(
        {
            day
            for day in list_day_folders(spark, raw_root).values()
            if start <= day <= end
        }
    )
