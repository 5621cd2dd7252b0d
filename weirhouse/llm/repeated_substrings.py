"""Remove all occurrences of long duplicate substrings using suffix buckets.

A window is the first `length` bytes of a suffix. Windows are first bucketed by their minimizer (the
q-gram with the smallest hash), so identical windows share a bucket. Adjacent windows usually do
too, and are shuffled as one text segment. Spark filters out buckets whose q-gram occurs only once,
which covers most of a corpus, and distributes the rest across tasks, where
`compute_bucket_pointers` refines them by exact byte comparison to the full window length.

A bucket too large for one task is split into parts. Each part emits one 128-bit fingerprint per
distinct window, and a second shuffle groups these to find duplicates across parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.llm.batches import (
    PACKED_SCHEMA,
    flatten_to_bytes,
    pack,
    ranges,
    find_run_starts,
    slice_text_batches,
    unpack_records,
)
from weirhouse.llm.corpus import (
    select_document_texts,
    compute_shard_count,
    materialize_to_scratch,
    group_identical_texts,
    with_spans,
    exclude_documents,
)
from weirhouse.llm.suffix_buckets import compute_bucket_pointers
from weirhouse.operators.joins import lookup_join
from weirhouse.operators.skew import salt
from weirhouse.storage import release_materialized

_INTERVAL_SCHEMA = "doc_id bigint, start int, stop int"
_WINDOW_DTYPE = np.dtype(
    [("high", "u8"), ("low", "u8"), ("doc_id", "i8"), ("start", "i4")]
)
# Odd multipliers for the two independent rolling hashes.
_HASH_MULTIPLIERS = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_SHARD_BYTES = 1 << 20
_SHARD_WINDOWS = 1 << 20
# Number of positions hashed per batch, sized to keep the arrays in the CPU cache.
_HASH_BATCH_SIZE = 1 << 15


def remove_repeated_substrings(
    docs: DataFrame, length: int = 200, max_bucket_size: int = 4_000
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that occurs more than once.

    Texts are compared as UTF-8 bytes. A match never crosses a document boundary, but may repeat
    within one document and may overlap itself. All occurrences are removed, so no tie-breaking is
    needed. Returns `doc_id, n_bytes, spans, kept`, where `spans` holds the maximal removed byte
    ranges and `kept` the remaining bytes. Removal may split a multi-byte character. Texts shorter
    than `length`, including null and empty ones, are left unchanged.

    Buckets larger than `max_bucket_size` are split; this does not affect the result.
    """
    texts = select_document_texts(docs)
    long_texts = texts.filter(F.octet_length("text") >= length)
    groups = group_identical_texts(long_texts)
    # Exact duplicates are removed in full. One copy is still searched, as other texts may quote it.
    full_doc_spans = groups.filter("copies > 1").selectExpr(
        "doc_id", "0 AS start", "n_bytes AS stop"
    )
    distinct_texts = exclude_documents(long_texts, groups.filter("doc_id != first_id"))
    segments = _find_candidate_segments(distinct_texts, length, max_bucket_size)
    annotated = with_spans(
        texts,
        _find_duplicate_intervals(texts, segments, length).unionByName(full_doc_spans),
    )
    spans_type = annotated.schema["spans"].dataType.simpleString()
    return annotated.mapInArrow(
        _remove_spans, f"doc_id bigint, n_bytes bigint, spans {spans_type}, kept binary"
    )


def _find_candidate_segments(
    texts: DataFrame, length: int, max_bucket_size: int
) -> DataFrame:
    """Materialize segments whose minimizer repeats, with their bucket's split count in `parts`."""
    segments = materialize_to_scratch(
        texts.mapInArrow(
            partial(_split_into_segments, length=length),
            "bucket bigint, doc_id bigint, start int, stop int, grams int",
        )
    )
    candidate_buckets = (
        segments.groupBy("bucket")
        .agg(
            F.sum("grams").alias("grams"),
            F.ceil(F.count("*") / max_bucket_size).alias("parts"),
        )
        .filter("grams > 1")
    )
    candidates = materialize_to_scratch(
        lookup_join(
            segments.drop("grams"), candidate_buckets.drop("grams"), ["bucket"], "inner"
        )
    )
    release_materialized(segments)
    return candidates


def _find_duplicate_intervals(
    texts: DataFrame, segments: DataFrame, length: int
) -> DataFrame:
    """Return the byte intervals covered by duplicate windows in `segments`."""
    size = F.col("stop") - F.col("start")
    is_split = F.col("parts") > 1
    n_bytes, n_split_windows = segments.agg(
        F.sum(size), F.sum(F.when(is_split, size - length + 1))
    ).first()
    n_shards = compute_shard_count(texts.sparkSession, n_bytes, _SHARD_BYTES)
    n_merge_shards = compute_shard_count(
        texts.sparkSession, n_split_windows, _SHARD_WINDOWS
    )
    part = F.pmod(F.xxhash64("doc_id", "start"), "parts")
    shard = salt(n_shards, "bucket", part).alias("shard")
    segments_by_doc = segments.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "stop", shard, is_split.alias("split"))).alias(
            "stretches"
        )
    )
    shard_results = materialize_to_scratch(
        texts.join(segments_by_doc, "doc_id")
        .mapInArrow(
            _extract_segments,
            "shard int, split boolean, doc_id long, start int, data binary",
        )
        .groupBy("shard")
        .applyInArrow(
            lambda rows: _find_shard_duplicates(rows, length, n_merge_shards),
            f"{_INTERVAL_SCHEMA}, {PACKED_SCHEMA}",
        )
    )
    cross_shard_spans = (
        shard_results.select("shard", "records")
        .filter("shard IS NOT NULL")
        .groupBy("shard")
        .applyInArrow(
            lambda rows: _find_cross_shard_duplicates(rows, length), _INTERVAL_SCHEMA
        )
    )
    return (
        shard_results.filter("shard IS NULL")
        .select(*cross_shard_spans.columns)
        .union(cross_shard_spans)
    )


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into segments of windows that share a minimizer, and count its occurrences."""
    for batch in slice_text_batches(batches):
        data, offsets = flatten_to_bytes(batch["text"])
        boundaries, hashes = _find_minimizers(data, length)
        starts = np.sort(np.concatenate([boundaries, offsets[:-1]]))
        rows = np.searchsorted(offsets, starts, "right") - 1
        stops = np.minimum(
            np.append(starts[1:], len(data)) + length - 1, offsets[rows + 1]
        )
        starts, stops, rows = (
            column[stops - starts >= length] for column in (starts, stops, rows)
        )
        buckets = hashes[np.searchsorted(boundaries, starts, "right") - 1]
        # Periodic text selects the same minimizer repeatedly, so merge those adjacent segments.
        run_starts = find_run_starts(rows, buckets, starts // length)
        gram_counts = np.diff(run_starts, append=len(starts))
        doc_offsets = offsets[rows[run_starts]]
        yield pa.record_batch(
            {
                "bucket": buckets[run_starts].view(np.int64),
                "doc_id": batch["doc_id"].take(rows[run_starts]),
                "start": (starts[run_starts] - doc_offsets).astype(np.int32),
                "stop": (stops[run_starts + gram_counts - 1] - doc_offsets).astype(
                    np.int32
                ),
                "grams": gram_counts.astype(np.int32),
            }
        )


def _find_minimizers(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions where the minimizer occurrence may change, and their hashes."""
    gram_size = max(1, length // 3)
    boundaries, minima = [], []
    for batch_start in range(0, len(data) - length + 1, _HASH_BATCH_SIZE):
        min_hashes = hashes = _rolling_hashes(
            data[batch_start:][: _HASH_BATCH_SIZE + length - 1], gram_size
        )
        for step in _doubling_steps(1, length - gram_size + 1):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        is_boundary = np.ones(len(min_hashes), bool)
        is_boundary[1:] = (min_hashes[1:] != min_hashes[:-1]) | (
            hashes[: len(min_hashes) - 1] == min_hashes[:-1]
        )
        positions = np.flatnonzero(is_boundary)
        boundaries.append(batch_start + positions)
        minima.append(min_hashes[positions])
    return np.concatenate(boundaries), np.concatenate(minima)


def _rolling_hashes(
    data: np.ndarray, width: int, multiplier: int = _HASH_MULTIPLIERS[0]
) -> np.ndarray:
    """Hash every complete `width`-byte window of `data`."""
    initial_width = min(8, width)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    hashes = np.ndarray(len(data) - initial_width + 1, "<u8", padded, strides=1) << (
        64 - 8 * initial_width
    )
    for step in _doubling_steps(initial_width, width):
        hashes *= multiplier
        hashes ^= hashes >> 32
        hashes = hashes[:-step] * multiplier + hashes[step:]
    return hashes * multiplier


def _doubling_steps(current_width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a window to `target_width`, at most doubling it each step."""
    while current_width < target_width:
        yield (step := min(current_width, target_width - current_width))
        current_width += step


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        texts = batch["text"].cast(pa.binary()).to_pylist()
        rows = pc.list_parent_indices(batch["stretches"])
        starts, stops, shards, is_split = batch["stretches"].flatten().flatten()
        segment_bounds = zip(
            *(column.to_numpy().tolist() for column in (rows, starts, stops))
        )
        data = pa.array(
            [texts[row][start:stop] for row, start, stop in segment_bounds], pa.binary()
        )
        yield pa.record_batch(
            [shards, is_split, batch["doc_id"].take(rows), starts, data],
            ["shard", "split", "doc_id", "start", "data"],
        )


def _find_shard_duplicates(
    segments: pa.Table, length: int, n_merge_shards: int
) -> pa.Table:
    """Return a shard's duplicate intervals and packed window fingerprints for its split buckets."""
    encoded = segments["data"].combine_chunks().dictionary_encode()
    data, offsets = flatten_to_bytes(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    window_counts = np.diff(offsets)[codes] - length + 1
    suffixes = ranges(offsets[codes], window_counts)
    doc_ids = np.repeat(segments["doc_id"].to_numpy(), window_counts)
    starts = ranges(segments["start"].to_numpy(), window_counts)
    buckets = compute_bucket_pointers(data, length)[suffixes]
    is_duplicate = np.bincount(buckets)[buckets] > 1

    split_idx = np.flatnonzero(np.repeat(segments["split"].to_numpy(), window_counts))
    distinct_idx = split_idx[np.unique(buckets[split_idx], return_index=True)[1]]
    high = low = np.zeros(0, np.uint64)
    if len(distinct_idx):
        high, low = (
            _rolling_hashes(data, length, multiplier)[suffixes[distinct_idx]]
            for multiplier in _HASH_MULTIPLIERS
        )
    packed = pack(
        (high >> 32) % n_merge_shards,
        _WINDOW_DTYPE,
        high,
        low,
        doc_ids[distinct_idx],
        starts[distinct_idx],
    )
    intervals = _merge_consecutive_windows(
        doc_ids[is_duplicate], starts[is_duplicate], length
    )
    return pa.concat_tables([intervals, packed], promote_options="default")


def _find_cross_shard_duplicates(rows: pa.Table, length: int) -> pa.Table:
    """Return the intervals of windows whose fingerprint was emitted by more than one shard."""
    windows = unpack_records(rows, _WINDOW_DTYPE)
    order = np.lexsort([windows["low"], windows["high"]])
    counts = np.diff(
        find_run_starts(windows["high"][order], windows["low"][order]),
        append=len(order),
    )
    duplicates = np.sort(
        windows[order[np.repeat(counts > 1, counts)]], order=["doc_id", "start"]
    )
    return _merge_consecutive_windows(duplicates["doc_id"], duplicates["start"], length)


def _merge_consecutive_windows(
    doc_ids: np.ndarray, starts: np.ndarray, length: int
) -> pa.Table:
    """Merge each run of consecutive windows into a single interval."""
    run_starts = find_run_starts(doc_ids, starts - np.arange(len(starts)))
    stops = starts[run_starts] + np.diff(run_starts, append=len(starts)) + length - 1
    columns = [
        doc_ids[run_starts],
        starts[run_starts].astype(np.int32),
        stops.astype(np.int32),
    ]
    return pa.table(columns, ["doc_id", "start", "stop"])


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        texts = batch["text"].cast(pa.binary())
        cleaned = []
        for text, spans in zip(texts.to_pylist(), batch["spans"].to_pylist()):
            bounds = [
                0,
                *(bound for span in spans for bound in span.values()),
                len(text),
            ]
            cleaned.append(
                b"".join(
                    text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
                )
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                "spans": batch["spans"],
                "kept": pa.array(cleaned, pa.binary()),
            }
        )
