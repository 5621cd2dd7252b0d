"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirhouse.operators.joins import lookup_join
from weirhouse.session import with_settings
from weirhouse.storage import materialize

BROADCAST_BYTES = 32 << 20
SPANS_TYPE = "array<struct<start: int, stop: int>>"
# Arrow batches are held off-heap, with one copy in the JVM and one in the Python worker.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest `content_col` value for each non-null key.

    If the keys are already unique, the content is not shuffled.
    """
    valid_rows = df.filter(F.col(key).isNotNull())
    if valid_rows.select(key).groupBy(key).count().filter("count > 1").isEmpty():
        return valid_rows
    return (
        valid_rows.select(F.struct("*").alias("row"))
        .groupBy(F.col("row")[key])
        .agg(
            F.max_by(
                "row", F.struct(F.col("row")[content_col], F.to_json("row"))
            ).alias("row")
        )
        .select("row.*")
    )


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Return one `doc_id, text` row per ID, with null text as empty and invalid UTF-8 replaced."""
    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return deduplicate_by_key(
        docs.select(F.col("doc_id").cast("bigint"), text.alias("text"))
    )


def materialize_to_scratch(
    df: DataFrame, settings: Mapping[str, str] = SMALL_BATCH_CONF
) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage, then clean up its shuffle files."""
    with with_settings(df.sparkSession, {**_SHUFFLE_CLEANUP_CONF, **settings}):
        return materialize(df)


def broadcast_if_small(df: DataFrame, row_bytes: Column | int = 32) -> DataFrame:
    """Add a broadcast hint if a materialized DataFrame's estimated size fits `BROADCAST_BYTES`."""
    estimated_bytes = df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(df) if estimated_bytes <= BROADCAST_BYTES else df


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join `docs` to the materialized `excluded_docs` on `doc_id`, preserving its columns."""
    ids = broadcast_if_small(excluded_docs.select("doc_id")).alias("dropped")
    return docs.alias("docs").join(
        ids, F.expr("docs.doc_id = dropped.doc_id"), "left_anti"
    )


def group_identical_texts(texts: DataFrame) -> DataFrame:
    """Group exact duplicates and materialize `doc_id, n_bytes, first_id, copies`.

    `first_id` is the minimum ID in the document's group, and `copies` is the group size.
    """
    digests = materialize_to_scratch(
        texts.select(
            "doc_id",
            F.octet_length("text").alias("n_bytes"),
            F.unhex(F.sha2("text", 256)).alias("digest"),
        )
    )
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    return materialize_to_scratch(
        lookup_join(digests, groups, ["digest"], "inner").drop("digest")
    )


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent half-open `start, stop` intervals into `spans` per `doc_id`."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("after_gap", F.col("start") > prev_max_stop)
        .withColumn("span", F.count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "stop")))
            .cast(SPANS_TYPE)
            .alias("spans")
        )
    )


def with_spans(texts: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add a `spans` column of merged intervals, with an empty array for documents without any."""
    # Force a sort-merge join: Spark chooses broadcasts by file size, which underestimates these
    # arrays by 20x.
    spans = materialize_to_scratch(merge_intervals(intervals)).hint("merge")
    return texts.join(spans, "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", F.array().cast(SPANS_TYPE))
    )


def total_span_length(spans_col: str) -> Column:
    """Return the total length of an array of spans, or 0 if the array is null."""
    zero = F.lit(0).cast("bigint")
    total = F.aggregate(
        spans_col, zero, lambda acc, span: acc + span["stop"] - span["start"]
    )
    return F.coalesce(total, zero)


def compute_shard_count(spark: SparkSession, total: int | None, shard_size: int) -> int:
    """Return the shard count for a target `shard_size`, scaled up to 8x to use idle cores."""
    min_shards = max(1, math.ceil((total or 0) / shard_size))
    return max(
        min_shards,
        min(8 * (total or 0) // shard_size, spark.sparkContext.defaultParallelism),
    )
