"""Report queries that run each corpus operator on the tables in a data directory."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.llm.class_model import train_class_model
from weirhouse.llm.corpus import total_span_length, materialize_to_scratch
from weirhouse.llm.decontamination import find_contamination
from weirhouse.llm.exact_duplicates import find_exact_duplicates
from weirhouse.llm.near_duplicates import cluster_near_duplicates
from weirhouse.llm.packing import pack_documents, explode_pieces
from weirhouse.llm.repeated_lines import remove_repeated_lines
from weirhouse.llm.repeated_substrings import remove_repeated_substrings
from weirhouse.llm.revisits import deduplicate, build_captures, resolve_revisits
from weirhouse.llm.token_counts import longest_prefix_within, prefix_token_counts
from weirhouse.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from weirhouse.llm.warc import read_archives, write_archives
from weirhouse.sources.tables import read_table
from weirhouse.storage import create_scratch_folder


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _length("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        _length("near_item_ids").alias("n_near_items"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur earlier in the corpus, individually or in runs of any length.

    Line-level winnowing finds duplicate runs of three or more lines, counted in `n_in_runs`.
    Word-level winnowing finds the shorter duplicates among the remaining lines.
    """
    docs = read_table(spark, data_dir, "documents")
    return remove_repeated_lines(
        docs, min_lines=3, gram_lines=2, shorter_too=True
    ).select(
        "doc_id",
        "n_lines",
        "n_removed",
        _length("spans").alias("n_runs"),
        "text",
        "n_in_runs",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based language model trained on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(10) == 0
    model = train_class_model(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings that occur more than once."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        total_span_length("spans").alias("n_removed"),
        _length("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to deduplicated WARC archives, then read them back and list the records."""
    path = f"{create_scratch_folder(spark, 'crawl')}/archives"
    captures = build_captures(read_table(spark, data_dir, "pages"), datetime.now(UTC))
    write_archives(deduplicate(captures), path)
    payload_stats = {
        "payload_bytes": F.octet_length("payload").cast("bigint"),
        "payload_digest": F.sha1("payload"),
    }
    headers = materialize_to_scratch(
        read_archives(spark, path)
        .withColumns(payload_stats)
        .drop("http_head", "payload")
    )
    return resolve_revisits(headers, list(payload_stats)).select(
        "page_id", *payload_stats, "record_type", "refers_to"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and report the position of each piece."""
    return explode_pieces(
        pack_documents(read_table(spark, data_dir, "documents"))
    ).drop("ids")


def token_counts(spark: SparkSession, data_dir: str, limit: int = 2048) -> DataFrame:
    """Report each document's token count and how many characters fit within `limit` tokens."""
    return prefix_token_counts(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
        longest_prefix_within(limit).alias("chars_within_limit"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to an exact-duplicate group."""
    groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_lexicon(spark, data_dir)).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        F.col("toxic").cast("int").alias("predicted"),
        _length("hits").alias("n_hits"),
    )


def train_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train a toxicity lexicon on the labels in `data_dir`, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    return learn_lexicon(read_table(spark, data_dir, "documents"), train_labels)


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _is_holdout() -> Column:
    return _assign_fold(3) == 1


def _length(column: str) -> Column:
    return F.size(column).cast("bigint")
