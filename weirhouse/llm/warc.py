"""Reader and writer for WARC 1.1 archives of HTTP response and revisit records.

Records are rows of `RECORD_SCHEMA`. `page_id` is stored in the extension field `WARC-Page-ID`. A
revisit has no payload; its `refers_to` fields identify the response that contains it.
"""

from __future__ import annotations

import base64
import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from weirhouse.session import run_concurrently
from weirhouse.storage import (
    list_names,
    get_fs_and_path,
    materialize,
    release_materialized,
)

# Maps column names to the WARC header fields that store them.
_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "digest": "WARC-Payload-Digest",
    "refers_to_id": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}
RECORD_SCHEMA = pa.schema(
    {"page_id": pa.int64()}
    | dict.fromkeys(_FIELDS, pa.string())
    | {"http_head": pa.binary(), "payload": pa.binary()}
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_FIELD = re.compile(r"[\x00-\x20\x7f]")
_END_OF_HEAD = re.compile(rb"\r?\n\r?\n")
_BATCH_BYTES = 4 << 20
_GZIP_MEMBER_SCHEMA = pa.schema({"member": pa.binary(), "last_byte": pa.int32()})


def write_archives(
    records: DataFrame, path: str, records_per_file: int = 10_000
) -> None:
    """Write records to `.warc.gz` files in a new directory, one gzip member per record.

    Uses Spark's text writer, so any Hadoop file system works and a failed task leaves no partial
    file. The writer requires a line separator, so each member's last byte (the most significant
    byte of its uncompressed size) serves as one. That byte is nonzero for records of 16 MB or more,
    which require a second pass over `records` and are written to separate files.
    """

    def write_members(members: DataFrame, last_byte: int, mode: str) -> None:
        df = members.where(F.col("last_byte") == last_byte).select(
            F.col("member").cast("string")
        )
        writer = df.write.mode(mode).option("maxRecordsPerFile", records_per_file)
        writer.text(path, "none", lineSep=chr(last_byte))

    members = records.select(*RECORD_SCHEMA.names).mapInArrow(
        _serialize_batches, from_arrow_schema(_GZIP_MEMBER_SCHEMA)
    )
    observation = Observation()
    write_members(
        members.observe(observation, F.collect_set("last_byte").alias("last_bytes")),
        0,
        "error",
    )
    if nonzero_last_bytes := set(observation.get["last_bytes"]) - {0}:
        large_members = materialize(members.where("last_byte != 0"))
        for last_byte in nonzero_last_bytes:
            write_members(large_members, last_byte, "append")
        release_materialized(large_members)
    spark = records.sparkSession

    def rename_to_warc(name: str) -> None:
        filesystem, source = get_fs_and_path(spark, f"{path}/{name}.txt")
        if not filesystem.rename(
            source, get_fs_and_path(spark, f"{path}/{name}.warc.gz")[1]
        ):
            raise OSError(f"Could not rename {source}.")

    part_files = [name for name in list_names(spark, path) if name.endswith(".txt")]
    run_concurrently(
        spark, rename_to_warc, [name.removesuffix(".txt") for name in part_files]
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read response and revisit records from plain or gzipped archives, without splitting files.

    Other record types are skipped, and a corrupt archive raises an error. `digest` is the hex SHA-1
    declared in the header. If `WARC-Page-ID` is missing, `page_id` is a hash of the record id.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    records = files.select("content").mapInArrow(
        _parse_batches, from_arrow_schema(RECORD_SCHEMA)
    )
    return records.withColumn("page_id", F.coalesce("page_id", F.xxhash64("record_id")))


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            members = [
                _to_gzip_member(_serialize_record(row))
                for row in batch.slice(start, 500).to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(members, _GZIP_MEMBER_SCHEMA)


def _serialize_record(record: dict) -> bytes:
    block = record["http_head"] + (record["payload"] or b"")
    digest = base64.b32encode(bytes.fromhex(record["digest"] or "")).decode()
    fields = {name: record[column] for column, name in _FIELDS.items()} | {
        "WARC-Payload-Digest": f"sha1:{digest}" if digest else None,
        "WARC-Profile": (
            _REVISIT_PROFILE if record["record_type"] == "revisit" else None
        ),
        "WARC-Page-ID": record["page_id"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {_UNSAFE_IN_FIELD.sub(lambda match: quote(match[0]), str(value))}\r\n"
        for name, value in fields.items()
        if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _to_gzip_member(record: bytes) -> dict:
    member = zlib.compress(record, level=4, wbits=31)
    return {"member": member[:-1], "last_byte": member[-1]}


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for content in (file.as_py() for batch in batches for file in batch["content"]):
        stream = io.BytesIO(content)
        for row in _parse_records(
            gzip.open(stream) if content.startswith(b"\x1f\x8b") else stream
        ):
            rows.append(row)
            buffered_bytes += 1024 + len(row["payload"] or b"")
            if buffered_bytes > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {line[:40]!r}.")
        fields = _parse_fields(stream)
        length = int(fields["content-length"])
        if len(block := stream.read(length)) != length:
            raise ValueError("The archive ends inside a record.")
        row = {column: fields.get(name.lower()) for column, name in _FIELDS.items()}
        if row["record_type"] in ("response", "revisit"):
            end_of_head = block.startswith(b"HTTP/") and _END_OF_HEAD.search(block)
            payload_start = end_of_head.end() if end_of_head else 0
            yield row | {
                "page_id": (
                    int(fields["warc-page-id"]) if "warc-page-id" in fields else None
                ),
                "digest": _hex_digest(row["digest"] or ""),
                "http_head": block[:payload_start],
                "payload": (
                    block[payload_start:] if row["record_type"] == "response" else None
                ),
            }


def _parse_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if name and line[0] in " \t":
            fields[name] += " " + line.strip(" \t")
        else:
            raw_name, _, value = line.partition(":")
            fields[name := raw_name.lower()] = value.strip(" \t")
    return fields


def _hex_digest(field: str) -> str | None:
    algorithm, _, value = field.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        value.lower()
        if len(value) == 40
        else base64.b32decode(value, casefold=True).hex()
    )
