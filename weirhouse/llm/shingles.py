"""Build count and TF-IDF vectors of word shingles using corpus-wide document frequencies.

Texts are partitioned into blocks of a few megabytes. Each block emits one partial count per
distinct shingle and receives totals only for shingles found in multiple texts. A very common
shingle therefore costs one record per block, and the many unique shingles are never shuffled back.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from weirhouse.llm.batches import (
    PACKED_SCHEMA,
    split_bytes,
    mix64,
    lengths_to_offsets,
    pack,
    ranges,
    split_words,
    unpack_records,
)
from weirhouse.llm.corpus import compute_shard_count
from weirhouse.operators.skew import salt

ENTRY_DTYPE = np.dtype([("shingle", "<u8"), ("weight", "<f8"), ("texts", "<f4")])
_PARTIAL_COUNT_DTYPE = np.dtype([("shingle", "u8"), ("texts", "u4"), ("block", "u4")])
_TOTAL_COUNT_DTYPE = np.dtype([("shingle", "u8"), ("texts", "i8")])
_BLOCK_BYTES = 6 << 20


class _ShingleCounts(NamedTuple):
    """Sparse shingle counts, sorted by row and then by code.

    Shingle `shingles[codes[i]]` occurs `repeats[i]` times in text `rows[i]`.
    """

    shingles: np.ndarray
    rows: np.ndarray
    codes: np.ndarray
    repeats: np.ndarray


def build_shingle_vectors(
    texts: DataFrame, n_texts: int, n_bytes: int, shingle_size: int
) -> DataFrame:
    """Build weighted shingle vectors for a corpus of known size.

    A shingle is `shingle_size` consecutive lowercased, whitespace-separated words, or all the words
    of a shorter text. Returns two `doc_id, by_rarity, total, shared, vector` rows per text. One
    uses raw counts as weights; the `by_rarity` row uses TF-IDF, multiplying each count by
    `1 + ln((1 + n_texts) / (1 + document frequency))`. `vector` holds sorted `ENTRY_DTYPE` records
    for the shingles that also occur in another text, and `shared` is the sum of their weights.
    The remaining shingles cannot match anything, so they contribute only to `total`.
    """
    n_blocks = compute_shard_count(texts.sparkSession, n_bytes, _BLOCK_BYTES)
    blocked_texts = texts.withColumn("block", salt(n_blocks, "doc_id"))
    doc_freqs = (
        blocked_texts.groupBy("block")
        .applyInArrow(
            lambda block: _count_partial_doc_frequencies(block, shingle_size, n_blocks),
            PACKED_SCHEMA,
        )
        .groupBy("shard")
        .applyInArrow(_merge_doc_frequencies, PACKED_SCHEMA)
    )
    return (
        blocked_texts.groupBy("block")
        .cogroup(doc_freqs.groupBy("shard"))
        .applyInArrow(
            lambda block, packed_totals: _compute_tfidf_weights(
                block, packed_totals, shingle_size, n_texts
            ),
            "doc_id bigint, by_rarity boolean, total double, shared double, vector binary",
        )
    )


def _count_shingles(block: pa.Table, shingle_size: int) -> _ShingleCounts:
    words = split_words(pc.utf8_lower(block["text"].combine_chunks()))
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]
    n_words = np.diff(words.offsets)
    # Pad short, non-empty texts so that they produce exactly one shingle.
    padding = np.where(n_words > 0, np.maximum(shingle_size - n_words, 0), 0)
    word_hashes = np.insert(word_hashes, np.repeat(words.offsets[1:], padding), 0)
    n_shingles = np.maximum(n_words + padding - shingle_size + 1, 0)
    rolling_hashes = word_hashes
    for offset in range(1, shingle_size):
        rolling_hashes = mix64(rolling_hashes[:-1]) + word_hashes[offset:]
    shingle_hashes = mix64(
        rolling_hashes[ranges(lengths_to_offsets(n_words + padding)[:-1], n_shingles)]
    )
    shingles, codes = np.unique(shingle_hashes, return_inverse=True)
    rows = np.repeat(np.arange(len(block)), n_shingles)
    pairs, term_freqs = np.unique(rows << 32 | codes, return_counts=True)
    return _ShingleCounts(shingles, pairs >> 32, pairs & 0xFFFFFFFF, term_freqs)


def _count_partial_doc_frequencies(
    block: pa.Table, shingle_size: int, n_shards: int
) -> pa.Table:
    counts = _count_shingles(block, shingle_size)
    shard_ids = (counts.shingles >> 32) * n_shards >> 32
    block_id = block["block"][0].as_py()
    return pack(
        shard_ids,
        _PARTIAL_COUNT_DTYPE,
        counts.shingles,
        np.bincount(counts.codes),
        block_id,
    )


def _merge_doc_frequencies(rows: pa.Table) -> pa.Table:
    partials = unpack_records(rows, _PARTIAL_COUNT_DTYPE)
    codes = np.unique(partials["shingle"], return_inverse=True)[1]
    totals = np.bincount(codes, partials["texts"])[codes]
    is_shared = totals > 1
    return pack(
        partials["block"][is_shared],
        _TOTAL_COUNT_DTYPE,
        partials["shingle"][is_shared],
        totals[is_shared],
    )


def _compute_tfidf_weights(
    block: pa.Table, packed_totals: pa.Table, shingle_size: int, n_texts: int
) -> pa.Table:
    counts = _count_shingles(block, shingle_size)
    totals = unpack_records(packed_totals, _TOTAL_COUNT_DTYPE)
    doc_freqs = np.ones(len(counts.shingles))
    doc_freqs[np.searchsorted(counts.shingles, totals["shingle"])] = totals["texts"]
    idf = (1 + np.log((1 + n_texts) / (1 + doc_freqs)))[counts.codes]
    is_shared = (doc_freqs > 1)[counts.codes]
    rows = counts.rows[is_shared]
    codes = counts.codes[is_shared]

    def build_vectors(weights: np.ndarray, is_tfidf: bool) -> pa.Table:
        entries = np.empty(len(rows), ENTRY_DTYPE)
        entries["shingle"], entries["weight"] = (
            counts.shingles[codes],
            weights[is_shared],
        )
        entries["texts"] = doc_freqs[codes]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "by_rarity": np.full(len(block), is_tfidf),
                "total": pa.array(
                    np.bincount(counts.rows, weights, len(block)), pa.float64()
                ),
                "shared": pa.array(
                    np.bincount(rows, weights[is_shared], len(block)), pa.float64()
                ),
                "vector": split_bytes(
                    entries, lengths_to_offsets(np.bincount(rows, minlength=len(block)))
                ),
            }
        )

    count_vectors = build_vectors(counts.repeats, False)
    tfidf_vectors = build_vectors(counts.repeats * idf, True)
    return pa.concat_tables([count_vectors, tfidf_vectors])
