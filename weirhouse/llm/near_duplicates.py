"""Near-duplicate document clustering using weighted MinHash over TF-IDF shingles.

TF-IDF alone would miss the most duplicated texts: the more near duplicates a text has, the lower
the weight of their shared shingles relative to each copy's edits. Texts are therefore also sampled
and compared by raw shingle counts, which are corpus-independent. Each weighting scheme uses
separate buckets.

Texts whose signatures match across a full band share an LSH bucket. Buckets are never expanded into
all pairs. Each member is compared with one pivot, which resolves a typical near-duplicate bucket.

Buckets that still span multiple clusters are resolved exactly by prefix filtering (Xiao et al.,
"Efficient similarity joins for near duplicate detection", 2008): similar texts must share one of
their rarest shingles, with enough suffix weight remaining. On completion, any two texts in a bucket
are either in the same cluster or known to be below the similarity threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.llm.batches import mix64
from weirhouse.llm.corpus import (
    select_document_texts,
    materialize_to_scratch,
    group_identical_texts,
    exclude_documents,
)
from weirhouse.llm.shingles import ENTRY_DTYPE, build_shingle_vectors
from weirhouse.llm.weighted_minhash import draw_consistent_samples, overlap
from weirhouse.operators.components import connected_components, with_component
from weirhouse.operators.joins import lookup_join
from weirhouse.sources.tables import as_struct
from weirhouse.storage import release_materialized

# Bucket member schema. `shared` is an upper bound on the weighted overlap with another member.
# Members with the same `previous` need not be compared in this bucket.
_MEMBER = "doc_id bigint, by_rarity boolean, total double, shared double, previous bigint, bucket bigint"
_VECTOR_KEY = ["doc_id", "by_rarity"]
_PIVOTS = 1024
_TIER_RATIO = 1.005
# Floating-point sums depend on order; this tolerance keeps pairs exactly at the threshold.
_ROUNDING = 1e-9


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    bands: int = 28,
    band_samples: int = 5,
) -> DataFrame:
    """Return `class_id, class_size, kept` per document; a cluster's lowest ID labels it and is kept.

    Two texts share an edge if the weighted Jaccard similarity of their TF-IDF or shingle count
    vectors is at least `threshold`; `build_shingle_vectors` computes both over all distinct texts.
    Clusters are the connected components. Every edge is verified on the full vectors. With the
    default bands, the false negative rate is 1 in 70,000 at 0.8 and 1 in 10 million at 0.85.

    Identical texts always share a cluster; null is treated as empty. Texts without words match
    only identical texts.
    """
    texts = select_document_texts(docs)
    groups = group_identical_texts(texts)
    is_original = F.col("doc_id") == F.col("first_id")
    n_texts, n_bytes = (
        groups.filter(is_original).agg(F.count("*"), F.sum("n_bytes")).first()
    )
    min_similarity = threshold * (1 - _ROUNDING)
    vectors = materialize_to_scratch(
        build_shingle_vectors(
            exclude_documents(texts, groups.filter(~is_original)),
            n_texts,
            n_bytes,
            shingle_size,
        )
        # Prune texts with too much weight in unique shingles to ever reach the threshold.
        .filter(
            (F.col("shared") > 0) & (F.col("shared") >= min_similarity * F.col("total"))
        )
    )
    members = vectors.mapInArrow(
        partial(_assign_lsh_buckets, bands=bands, band_samples=band_samples), _MEMBER
    )
    labelled = with_component(
        groups,
        "first_id",
        _find_bucket_components(
            materialize_to_scratch(members), vectors, min_similarity
        ),
    )
    clusters = labelled.groupBy("component").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")
    )
    return lookup_join(labelled, clusters, ["component"], "inner").select(
        "doc_id",
        "class_id",
        "class_size",
        (F.col("doc_id") == F.col("class_id")).alias("kept"),
    )


def _find_bucket_components(
    members: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return connected components (`node, component`) of all similar pairs that share a bucket."""

    def find_edges(marked_members: DataFrame) -> DataFrame:
        return materialize_to_scratch(
            _verify_pairs(
                _generate_candidate_pairs(marked_members, threshold), vectors, threshold
            )
        )

    members = materialize_to_scratch(_with_first_pivots(members))
    edges = find_edges(members)
    components = connected_components(edges)
    unresolved_keys = (
        _get_unresolved_members(members.filter("NOT is_pivot"), components)
        .select(_VECTOR_KEY)
        .distinct()
    )
    pending = materialize_to_scratch(
        vectors.join(unresolved_keys, _VECTOR_KEY).mapInArrow(
            partial(_assign_prefix_buckets, threshold=threshold), _MEMBER
        )
    )
    # Pivots are dropped after each iteration. Clusters already merged are not compared again.
    n_pivots = _PIVOTS
    while not (
        members := materialize_to_scratch(
            _mark_pivots(_get_unresolved_members(pending, components), n_pivots)
        )
    ).isEmpty():
        if not (new_edges := find_edges(members)).isEmpty():
            edges = edges.union(new_edges)
            release_materialized(components)
            components = connected_components(edges)
        pending = members.filter("NOT is_pivot")
        n_pivots = 16 * n_pivots
    return components


def _with_first_pivots(members: DataFrame) -> DataFrame:
    """Mark the member with the highest shared weight ratio as each non-singleton bucket's pivot."""
    pivot_priority = F.struct(F.col("shared") / F.col("total"), "shared", "doc_id")
    pivots = (
        members.groupBy("bucket")
        .agg(
            F.max_by("doc_id", pivot_priority).alias("pivot_id"),
            F.count("*").alias("size"),
        )
        .filter("size > 1")
    )
    return lookup_join(members, pivots, ["bucket"], "inner").select(
        *members.columns,
        F.col("doc_id").alias("component"),
        (F.col("doc_id") == F.col("pivot_id")).alias("is_pivot"),
    )


def _get_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    `largest` is the bucket's largest component and `outsiders` counts the members not in it.
    """
    members = with_component(
        members.select(as_struct(_MEMBER).names), "doc_id", components
    )
    unresolved_buckets = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("component", F.struct("count", "component")).alias("largest"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .filter("outsiders > 0")
    )
    return lookup_join(members, unresolved_buckets, ["bucket"], "inner")


def _mark_pivots(members: DataFrame, n_pivots: int) -> DataFrame:
    """Mark about `n_pivots` members outside each bucket's largest component as pivots.

    Sampling hashes `doc_id`, so a text has the same priority in all its buckets.
    """
    hash_fraction = F.xxhash64("doc_id") / 2.0**64 + 0.5
    is_outside_largest = F.col("component") != F.col("largest")
    return members.withColumn(
        "is_pivot",
        is_outside_largest & (hash_fraction * F.col("outsiders") <= n_pivots),
    )


def _generate_candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Pair pivots with bucket members from other components, pruning by weight bounds."""
    pivot = F.col("pivot")
    return (
        _join_to_pivots(members, threshold)
        .filter(F.col("component") != pivot["component"])
        .filter(F.col("previous") != pivot["previous"])
        .filter(~F.col("is_pivot") | (F.col("doc_id") < pivot["doc_id"]))
        .filter(_may_match_pivot(threshold))
        .select(
            F.col("doc_id").alias("source"),
            pivot["doc_id"].alias("target"),
            "by_rarity",
        )
        .distinct()
    )


def _join_to_pivots(members: DataFrame, threshold: float) -> DataFrame:
    """Join members to each `pivot` in their bucket that could match their total-weight tier.

    A pivot with too many unique edits to match any copy in a tier is pruned before the member join.
    """
    members = members.withColumn("tier", F.floor(F.log(_TIER_RATIO, "total")))
    tiers = members.groupBy("bucket", "tier").agg(
        F.min("total").alias("total"), F.max("shared").alias("shared")
    )
    pivots = members.filter("is_pivot").select(
        "bucket",
        F.struct("doc_id", "component", "total", "shared", "previous").alias("pivot"),
    )
    candidate_tiers = tiers.join(pivots, "bucket").filter(_may_match_pivot(threshold))
    return members.join(
        candidate_tiers.select("bucket", "tier", "pivot"), ["bucket", "tier"]
    )


def _may_match_pivot(threshold: float) -> Column:
    max_overlap = F.least("shared", "pivot.shared")
    return max_overlap >= threshold * (
        F.col("total") + F.col("pivot.total") - max_overlap
    )


def _verify_pairs(pairs: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    for side in ("source", "target"):
        side_vectors = vectors.select(*_VECTOR_KEY, "total", "vector")
        join_keys = [side, "by_rarity"]
        pairs = pairs.join(
            side_vectors.toDF(*join_keys, f"{side}_total", f"{side}_vector"), join_keys
        )
    overlap_weight = F.arrow_udf(_compute_overlaps, "double")(
        "source_vector", "target_vector"
    )
    total_weight = F.col("source_total") + F.col("target_total")
    return pairs.filter(
        overlap_weight >= total_weight * threshold / (1 + threshold)
    ).select("source", "target")


def _compute_overlaps(ones: pa.Array, others: pa.Array) -> pa.Array:
    sides = (
        [np.frombuffer(row.as_buffer(), ENTRY_DTYPE) for row in side]
        for side in (ones, others)
    )
    return pa.array(map(overlap, *sides), pa.float64())


def _assign_lsh_buckets(
    batches: Iterator[pa.RecordBatch], bands: int, band_samples: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Shingles unique to a text are collapsed into a single synthetic feature for sampling.
        unique_features = mix64(batch["doc_id"].to_numpy().view(np.uint64))
        unique_weights = batch["total"].to_numpy() - batch["shared"].to_numpy()
        signatures = np.empty((len(batch), bands * band_samples), np.uint64)
        for row, vector in enumerate(batch["vector"]):
            entries = np.frombuffer(vector.as_buffer(), ENTRY_DTYPE)
            features = entries["shingle"]
            weights = entries["weight"]
            if unique_weights[row] > 0:
                features = np.append(features, unique_features[row])
                weights = np.append(weights, unique_weights[row])
            signatures[row] = draw_consistent_samples(
                features, weights, bands * band_samples
            )
        by_rarity = batch["by_rarity"].to_numpy(zero_copy_only=False)
        buckets = (
            (bands * by_rarity[:, None] + np.arange(bands)).astype(np.uint64).ravel()
        )
        for sample in signatures.reshape(-1, band_samples).T:
            buckets = mix64(buckets + sample)
        members = batch.drop_columns("vector").take(
            np.repeat(np.arange(len(batch)), bands)
        )
        members = members.append_column("previous", members["doc_id"])
        yield members.append_column("bucket", pa.array(buckets.view(np.int64)))


def _assign_prefix_buckets(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Bucket each text by every shingle that could be the rarest it shares with a similar text."""
    for batch in filter(len, batches):
        members = []
        columns = batch.drop_columns("shared").to_pydict().values()
        for doc_id, by_rarity, total, vector in zip(*columns):
            entries = np.frombuffer(vector, ENTRY_DTYPE)
            entries = entries[np.argsort(entries["texts"], kind="stable")]
            suffix_weights = entries["weight"][::-1].cumsum()[::-1]
            prefix_len = np.count_nonzero(suffix_weights >= threshold * total)
            bucket_keys = np.append(
                doc_id, entries["shingle"][:prefix_len].astype(np.int64) ^ by_rarity
            )
            doc_columns = (
                np.full(prefix_len, doc_id),
                np.full(prefix_len, by_rarity),
                np.full(prefix_len, total),
            )
            members.append(
                (
                    *doc_columns,
                    suffix_weights[:prefix_len],
                    bucket_keys[:-1],
                    bucket_keys[1:],
                )
            )
        names = [*_VECTOR_KEY, "total", "shared", "previous", "bucket"]
        yield pa.record_batch(
            [np.concatenate(column) for column in zip(*members)], names
        )
