"""Arrow and NumPy helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PACKED_SCHEMA = "shard int, records binary"


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: text `i` is `distinct[codes[offsets[i] : offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `target_bytes` of `text`."""
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
        for start, stop in pairwise(
            [*find_run_starts(end_offsets // target_bytes), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def free_unused_memory() -> None:
    """Release unused memory held by the Arrow and NumPy allocators to the OS."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` at the given element offsets into a binary array, without copying it."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array) -> EncodedWords:
    """Tokenize texts on ASCII whitespace and dictionary-encode the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_nonempty).dictionary_encode()
    offsets = lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()]
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of each row where any column changes value."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def pack(
    shard_ids: np.ndarray, dtype: np.dtype, *columns: np.ndarray | int
) -> pa.Table:
    """Partition small records by shard and serialize them into one `PACKED_SCHEMA` row per shard.

    Each row is byte-transposed: the first byte of every record, then the second, and so on. This
    improves shuffle compression, since sorted or small numbers share their high-order bytes.
    """
    records = np.empty(len(shard_ids), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    starts = find_run_starts(shard_ids[order])
    byte_matrix = records.view(np.uint8).reshape(-1, dtype.itemsize).take(order, axis=0)
    rows = [
        byte_matrix[start:stop].T.tobytes()
        for start, stop in pairwise([*starts, len(order)])
    ]
    unique_shard_ids = pa.array(shard_ids[order[starts]], pa.int32())
    return pa.table({"shard": unique_shard_ids, "records": pa.array(rows, pa.binary())})


def rebatch_by_size(table: pa.Table, target_bytes: int = 1 << 20) -> pa.Table:
    """Split a table into batches of about `target_bytes`; the executor reads one at a time."""
    rows_per_batch = max(
        1, len(table) * target_bytes // max(table.nbytes, target_bytes)
    )
    return pa.Table.from_batches(table.to_batches(rows_per_batch), table.schema)


def unpack_records(rows: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Deserialize `PACKED_SCHEMA` rows into an array of records."""
    width = dtype.itemsize
    parts = [
        np.frombuffer(row.as_buffer(), np.uint8).reshape(width, -1)
        for row in rows["records"]
    ]
    records = np.empty(sum(part.shape[1] for part in parts), dtype)
    if parts:
        np.concatenate(
            [part.T for part in parts], out=records.view(np.uint8).reshape(-1, width)
        )
    return records
