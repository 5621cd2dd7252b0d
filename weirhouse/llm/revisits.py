"""Deduplicate crawl payloads with WARC revisit records, and resolve revisits to their payloads.

Only headers are shuffled by payload digest. The maximum page id is partially aggregated before the
shuffle, so a payload shared by most pages does not cause partition skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.llm.corpus import (
    broadcast_if_small,
    materialize_to_scratch,
    deduplicate_by_key,
)
from weirhouse.llm.warc import RECORD_SCHEMA, read_archives, write_archives
from weirhouse.operators.joins import lookup_join

_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_UUID_PATTERN = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"


def build_captures(pages: DataFrame, crawled_at: datetime) -> DataFrame:
    """Convert `page_id, url, html` rows to captures: `page_id, url, date, http_head, payload`.

    A null `html` becomes an empty payload, and a null or empty `url` becomes `urn:page:<page_id>`.
    Rows with a null id are dropped; duplicate ids keep the row with the greatest `html`. Other
    columns are ignored. A naive `crawled_at` is treated as UTC.
    """
    crawled_at_utc = crawled_at.astimezone(UTC) if crawled_at.tzinfo else crawled_at
    payload = F.coalesce("html", F.lit("")).cast("binary")
    url = F.coalesce(
        F.nullif("url", F.lit("")), F.concat(F.lit("urn:page:"), "page_id")
    )
    http_head = F.concat(F.lit(_HTTP_HEAD), F.octet_length(payload), F.lit("\r\n\r\n"))
    return deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select(
        F.col("page_id").cast("bigint"),
        url.alias("url"),
        F.lit(f"{crawled_at_utc:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        http_head.cast("binary").alias("http_head"),
        payload.alias("payload"),
    )


def deduplicate(captures: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Build a WARC record with new headers for each capture, deduplicating payloads.

    Among captures sharing a payload of at least `min_bytes`, the highest `page_id` becomes the
    response and the rest become revisits. Smaller payloads are always stored as responses.
    """
    id_hash = F.md5(F.concat_ws(" ", "page_id", "date", "url"))
    record_id = F.regexp_replace(id_hash, _UUID_PATTERN, "<urn:uuid:$1-$2-3$3-8$4-$5>")
    records = captures.select(
        "page_id", "url", "date", "http_head", "payload"
    ).withColumns({"record_id": record_id, "digest": F.sha1("payload")})
    headers = materialize_to_scratch(
        records.withColumn("size", F.octet_length("payload"))
        .filter(F.col("size") >= min_bytes)
        .drop("http_head", "payload")
    )
    originals = (
        headers.groupBy("digest", "size")
        .agg(
            F.max(F.struct("page_id", "record_id", "url", "date")).alias("original"),
            F.count("*"),
        )
        .filter(F.col("count(1)") > 1)
    )
    references = materialize_to_scratch(
        lookup_join(headers, originals, ["digest", "size"], "inner")
        .filter("page_id != original.page_id")
        .select("page_id", "original.record_id", "original.url", "original.date")
        .toDF("page_id", "refers_to_id", "refers_to_url", "refers_to_date")
    )
    references = broadcast_if_small(references, 160 + F.octet_length("refers_to_url"))
    is_response = F.col("refers_to_id").isNull()
    return (
        records.join(references, "page_id", "left")
        .withColumn("record_type", F.when(is_response, "response").otherwise("revisit"))
        .withColumn("payload", F.when(is_response, F.col("payload")))
        .select(*RECORD_SCHEMA.names)
    )


def resolve_revisits(
    records: DataFrame, restore_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Copy `restore_cols` from each revisit's response, and add that page id as `refers_to`.

    The response is matched on `refers_to_id`, falling back to the highest page id with the same
    digest. Unmatched revisits get nulls. `records` is read several times, so materialize it first.
    """
    is_revisit = F.col("record_type") == "revisit"
    responses = records.filter(~is_revisit)
    pages_by_record_id = responses.groupBy(
        F.col("record_id").alias("refers_to_id")
    ).agg(F.max("page_id").alias("named_page"))
    pages_by_digest = responses.groupBy("digest").agg(
        F.max("page_id").alias("equal_page")
    )
    revisits = lookup_join(records.filter(is_revisit), pages_by_digest, ["digest"])
    revisits = materialize_to_scratch(
        lookup_join(revisits, pages_by_record_id, ["refers_to_id"])
        .withColumn("refers_to", F.coalesce("named_page", "equal_page"))
        .drop("named_page", "equal_page", *restore_cols)
    )
    response_contents = (
        responses.select(F.col("page_id").alias("refers_to"), *restore_cols)
        .join(revisits.select("refers_to").distinct(), "refers_to", "left_semi")
        .groupBy("refers_to")
        .agg(F.max(F.struct(*restore_cols)).alias("content"))
        .select("refers_to", "content.*")
    )
    resolved = lookup_join(revisits, response_contents, ["refers_to"])
    return responses.unionByName(resolved, allowMissingColumns=True)


def deduplicate_archives(
    spark: SparkSession, source_path: str, target_path: str, min_bytes: int = 1000
) -> None:
    """Rewrite archives to a new directory, storing each payload of at least `min_bytes` once.

    Duplicate records are written once. Revisits with no matching response are copied unchanged.
    """
    records = deduplicate_by_key(
        materialize_to_scratch(read_archives(spark, source_path)),
        "record_id",
        "payload",
    )
    if not records.groupBy("page_id").count().filter("count > 1").isEmpty():
        raise ValueError("Different records of these archives have the same page id.")
    resolved = resolve_revisits(records)
    unmatched_revisits = resolved.filter("payload IS NULL").select(*RECORD_SCHEMA.names)
    deduplicated = deduplicate(resolved.filter("payload IS NOT NULL"), min_bytes)
    write_archives(deduplicated.union(unmatched_revisits), target_path)
