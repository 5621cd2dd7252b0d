"""Exact deduplication using a cuckoo filter index, with matches verified on the full text.

Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated as
empty. Only digests are indexed, and a text is shuffled only if its digest is an index hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.llm.corpus import (
    broadcast_if_small,
    select_document_texts,
    materialize_to_scratch,
)
from weirhouse.llm.cuckoo import DigestIndex
from weirhouse.operators.joins import lookup_join

# Single spaces are not matched, which avoids nearly all replacements.
_ODD_SPACING = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def find_exact_duplicates(docs: DataFrame, shard_size: int = 50_000) -> DataFrame:
    """Return `keep_id, group_size, kept, digest` per document, keeping each group's lowest ID.

    `digest` is the binary SHA-256 of the normalized text. Null and empty texts form one duplicate
    group, and whitespace-only texts form another.
    """
    texts = select_document_texts(docs)
    digests = _digests(texts)
    _, hits = DigestIndex.empty(docs.sparkSession, shard_size).insert(digests)
    candidates = materialize_to_scratch(_get_matched_contents(texts, digests, hits))
    groups = candidates.groupBy("digest", "content").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    verified = lookup_join(candidates, groups, ["digest", "content"], "inner")
    keep_id = F.coalesce("keep_id", "doc_id")
    return digests.join(verified.drop("digest", "content"), "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "digest",
    )


def compute_text_digests(docs: DataFrame) -> DataFrame:
    """Materialize `doc_id, digest` for insertion into or deletion from a `DigestIndex`."""
    return _digests(select_document_texts(docs))


def find_indexed_duplicates(
    batch: DataFrame, index: DigestIndex, corpus: DataFrame, corpus_digests: DataFrame
) -> DataFrame:
    """Return `doc_id, keep_id` for batch documents that already exist in an indexed corpus.

    `keep_id` is the lowest corpus ID with the same text. Deleted digests are ignored.
    """
    texts = select_document_texts(batch)
    digests = _digests(texts)
    active_hits = materialize_to_scratch(
        index.digests().join(index.probe(digests), "digest", "left_semi")
    )
    originals = (
        _get_matched_contents(
            select_document_texts(corpus), corpus_digests, active_hits
        )
        .groupBy("digest", "content")
        .agg(F.min("doc_id").alias("keep_id"))
    )
    duplicates = lookup_join(
        _get_matched_contents(texts, digests, active_hits),
        originals,
        ["digest", "content"],
        "inner",
    )
    return duplicates.select("doc_id", "keep_id")


def _normalize_text() -> Column:
    return F.regexp_replace("text", _ODD_SPACING, " ")


def _digests(texts: DataFrame) -> DataFrame:
    return materialize_to_scratch(
        texts.select("doc_id", F.unhex(F.sha2(_normalize_text(), 256)).alias("digest"))
    )


def _get_matched_contents(
    texts: DataFrame, digests: DataFrame, hits: DataFrame
) -> DataFrame:
    """Return `doc_id, digest, content` for documents whose digest is in `hits`."""
    matched_digests = broadcast_if_small(
        materialize_to_scratch(digests.join(hits, "digest", "left_semi")), 80
    )
    return texts.join(matched_digests, "doc_id").select(
        "doc_id", "digest", _normalize_text().alias("content")
    )
