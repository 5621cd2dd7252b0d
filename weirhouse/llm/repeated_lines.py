"""Deduplicate runs of lines across a corpus using winnowing.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting",
2003. The minimum hash in each window of consecutive line n-grams is selected as a fingerprint.
Identical runs are guaranteed to share one, so only positions with a shared fingerprint are
compared. Duplicates too short to fill a window are found the same way from a line's word n-grams.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.llm.batches import (
    flatten_to_bytes,
    mix64,
    lengths_to_offsets,
    ranges,
    find_run_starts,
)
from weirhouse.llm.corpus import (
    total_span_length,
    select_document_texts,
    merge_intervals,
    materialize_to_scratch,
    with_spans,
)
from weirhouse.operators.joins import lookup_join

_BLANKS = " \t\v\f\r"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, gram_lines: int = 1, shorter_too: bool = False
) -> DataFrame:
    """Remove each run of at least `min_lines` lines that also starts at an earlier position.

    Positions are ordered by `doc_id`, then line number, so there are no ties and the first
    occurrence of every line is kept. Lines are split on line feeds and trimmed before comparison.
    Blank lines are ignored when matching, but are removed if inside a duplicate run. Returns
    `doc_id, text, n_lines, n_removed, spans`, where `text` is the remaining text and `spans` holds
    the removed zero-based line ranges. Null or empty text counts as one blank line and stays empty.

    By default a run is a single line, fingerprinted by word-level winnowing. This removes
    duplicates of any length and keeps blank lines. A larger `min_lines` keeps shorter duplicates.
    A smaller `gram_lines` yields fewer fingerprints but more false-positive candidates, without
    changing the result.

    With `shorter_too`, word-level winnowing also removes shorter duplicates from the remaining
    lines. An extra `n_in_runs` column then counts the lines removed as part of full-length runs.
    """
    if not 1 <= gram_lines <= min_lines:
        raise ValueError("gram_lines must lie between 1 and min_lines.")
    texts = select_document_texts(docs)
    fingerprints = (
        winnow(texts, min_lines, gram_lines) if min_lines > 1 else winnow_words(texts)
    )
    duplicates = _find_duplicate_runs(fingerprints, min_lines)
    extra_cols = []
    if shorter_too:
        run_spans = materialize_to_scratch(merge_intervals(duplicates))
        duplicates = run_spans.select("doc_id", F.inline("spans"))
        duplicates = duplicates.union(
            _find_duplicate_runs(_exclude_spans(winnow_words(texts), duplicates), 1)
        )
        run_lengths = run_spans.select(
            "doc_id", total_span_length("spans").alias("n_in_runs")
        )
        texts = texts.join(run_lengths.hint("merge"), "doc_id", "left").fillna(
            0, "n_in_runs"
        )
        extra_cols = ["n_in_runs"]
    return with_spans(texts, duplicates).select(
        "doc_id",
        F.arrow_udf(_delete_lines, "string")("text", "spans").alias("text"),
        F.size(F.split("text", "\n")).cast("bigint").alias("n_lines"),
        total_span_length("spans").alias("n_removed"),
        "spans",
        *extra_cols,
    )


def winnow(texts: DataFrame, min_lines: int, gram_lines: int) -> DataFrame:
    """Select the minimum-hash line n-gram in each window, as `doc_id, fingerprint, around`.

    `around` lists `line, hash` for the lines of every `min_lines`-line run containing the n-gram.
    """
    max_offset = min_lines - gram_lines
    doc_window = Window.partitionBy("doc_id").orderBy("line")
    gram_hash = F.xxhash64(
        *(F.lead("hash", offset).over(doc_window) for offset in range(gram_lines))
    )
    is_full_window = F.lead("hash", min_lines - 1).over(doc_window).isNotNull()
    window_min = F.min(F.struct("fingerprint", "line")).over(
        doc_window.rowsBetween(0, max_offset)
    )
    selected_lines = F.collect_list("pick").over(doc_window.rowsBetween(-max_offset, 0))
    context_window = doc_window.rowsBetween(-max_offset, min_lines - 1)
    return (
        _hash_lines(texts)
        .withColumn("fingerprint", gram_hash)
        .withColumn("pick", F.when(is_full_window, window_min["line"]))
        .withColumn(
            "around", F.collect_list(F.struct("line", "hash")).over(context_window)
        )
        .withColumn("picked", F.array_contains(selected_lines, F.col("line")))
        .filter("picked")
        .select("doc_id", "fingerprint", "around")
    )


def winnow_words(texts: DataFrame, gram_words: int = 5, window: int = 32) -> DataFrame:
    """Fingerprint each line with the minimum hash of every `window` consecutive word n-grams.

    Returns `doc_id, line, fingerprint, around`, where `around` lists `line, hash` for that line
    only. A line shorter than an n-gram or a window is treated as a complete one, so identical
    lines of any length share a fingerprint.
    """
    minima_udf = F.arrow_udf(
        lambda lines: _compute_window_minima(lines, gram_words, window), "array<bigint>"
    )
    return _hash_lines(texts).select(
        "doc_id",
        "line",
        F.explode(minima_udf("content")).alias("fingerprint"),
        F.array(F.struct("line", "hash")).alias("around"),
    )


def _compute_window_minima(lines: pa.Array, gram_words: int, window: int) -> pa.Array:
    """Return each line's window minima, collapsing adjacent duplicates. Lines must not be blank."""
    words = pc.ascii_split_whitespace(lines)
    word_hashes = _hash_words(words.flatten())
    gram_hashes, offsets = _reduce_sliding_windows(
        np.add, word_hashes, words.offsets.to_numpy(), gram_words
    )
    minima, offsets = _reduce_sliding_windows(np.minimum, gram_hashes, offsets, window)
    run_starts = find_run_starts(
        np.repeat(np.arange(len(lines)), np.diff(offsets)), minima
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(run_starts, offsets), minima[run_starts].view(np.int64)
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word's length and first eight bytes. Collisions only add extra candidates."""
    data, offsets = flatten_to_bytes(words)
    lengths = np.diff(offsets).astype(np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    prefixes = np.ndarray(len(data), "<u8", padded, strides=1)[offsets[:-1]]
    return mix64((prefixes << (64 - 8 * np.minimum(lengths, 8))) + lengths)


def _reduce_sliding_windows(
    reducer: np.ufunc, values: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each list over sliding windows of `length` values. A shorter list is one window."""
    window_counts = np.maximum(np.diff(offsets) - length + 1, 1)
    starts = ranges(offsets[:-1], window_counts)
    stops = np.minimum(starts + length, np.repeat(offsets[1:], window_counts))
    bounds = np.column_stack([starts, stops]).ravel()
    return reducer.reduceat(values, bounds[:-1])[::2], lengths_to_offsets(window_counts)


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return `doc_id, line, content, hash` for each non-blank line."""
    return (
        texts.select(
            "doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content")
        )
        .withColumn("content", F.btrim("content", F.lit(_BLANKS)))
        .filter("content != ''")
        .withColumn("hash", F.xxhash64("content"))
    )


def _find_duplicate_runs(fingerprints: DataFrame, min_lines: int) -> DataFrame:
    """Find duplicate `min_lines`-line runs from shared fingerprints, as `doc_id, start, stop`."""
    fingerprints = materialize_to_scratch(
        fingerprints.select("doc_id", "fingerprint", "around")
    )
    shared_fingerprints = (
        fingerprints.groupBy("fingerprint").count().filter("count > 1")
    )
    candidates = lookup_join(
        fingerprints, shared_fingerprints, ["fingerprint"], "left_semi"
    )
    return _drop_first_occurrences(_extend(candidates, min_lines))


def _extend(fingerprints: DataFrame, min_lines: int) -> DataFrame:
    """Expand each fingerprint into every run of `min_lines` lines that contains it.

    Matching positions get the same `run` key, which avoids pairwise comparison. A longer match
    appears as a chain of these runs.
    """
    start_positions = F.sequence(F.lit(1), F.size("around") - min_lines + 1)
    return (
        fingerprints.withColumn("first", F.explode(start_positions))
        .withColumn("lines", F.slice("around", F.col("first"), min_lines))
        .select(
            "doc_id",
            F.array_min("lines.line").alias("start"),
            (F.array_max("lines.line") + 1).alias("stop"),
            F.col("lines.hash").alias("run"),
        )
    )


def _exclude_spans(lines: DataFrame, spans: DataFrame) -> DataFrame:
    """Drop rows whose `doc_id, line` falls within any `doc_id, start, stop` span."""
    covered = spans.select(
        "doc_id", F.explode(F.sequence("start", F.col("stop") - 1)).alias("line")
    )
    return lines.join(covered.hint("merge"), ["doc_id", "line"], "left_anti")


def _drop_first_occurrences(runs: DataFrame) -> DataFrame:
    """Return `doc_id, start, stop` for every occurrence of a `run` except the first."""
    position = F.struct("doc_id", "start")
    first_positions = runs.groupBy("run").agg(F.min(position).alias("first"))
    duplicates = lookup_join(runs, first_positions, ["run"], "inner").filter(
        position > F.col("first")
    )
    return duplicates.select("doc_id", "start", "stop")


def _delete_lines(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    def remove_spans(text: str, spans: list[dict]) -> str:
        removed_lines = {
            line for span in spans for line in range(span["start"], span["stop"])
        }
        lines = enumerate(text.split("\n"))
        return "\n".join(
            content for line, content in lines if line not in removed_lines
        )

    cleaned = (
        remove_spans(text.as_py(), spans.as_py())
        for text, spans in zip(texts, span_lists)
    )
    return pa.array(cleaned, pa.string())
