"""Packing tokenized documents into training sequences using best-fit decreasing.

Based on Ding et al., "Fewer truncations improve language modeling", 2024. Documents are partitioned
by ID into shards of a few hundred sequences, which are packed independently. This requires one
shuffle, adds about half a sequence of padding per shard, and is independent of input partitioning.
"""

from __future__ import annotations

import math
from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weirhouse.llm.batches import split_bytes, lengths_to_offsets, ranges
from weirhouse.llm.corpus import select_document_texts
from weirhouse.llm.tokenization import (
    PLAIN_CHUNK_PATTERN,
    ChunkCache,
    read_tokenizer_definition,
    to_byte_level,
)
from weirhouse.operators.skew import salt

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, offset bigint"
)
# Shards in the same task share a cache of encoded words.
_SHARDS_PER_TASK = 40


def pack_documents(
    docs: DataFrame,
    window: int = 4096,
    eos_id: int = 2,
    pad_id: int = 0,
    tokenizer_path: str | None = None,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Pack all documents into sequences: `sequence_id, n_tokens, ids, pieces`.

    `eos_id` is appended to each document, so a null or empty text yields one token. Only documents
    longer than `window` are split, into full windows and a remainder. Pieces of equal length are
    placed in document ID order. `ids` holds little-endian unsigned 32-bit integers, padded to
    `window` with `pad_id` unless the token count is a power of two. `pieces` lists
    `doc_id, start, length, doc_tokens, offset`, locating each piece in its document and sequence.
    Sequence IDs are unique but not consecutive.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer_definition = sc.broadcast(read_tokenizer_definition(tokenizer_path))
    packer = _ShardPacker(tokenizer_definition, window, eos_id, pad_id)
    texts = select_document_texts(docs)
    n_bytes = texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    n_shards = math.ceil(n_bytes / shard_bytes)
    n_tasks = max(
        math.ceil(n_shards / _SHARDS_PER_TASK), min(n_shards, sc.defaultParallelism)
    )
    return (
        texts.withColumn("shard", salt(n_shards, "doc_id"))
        .repartitionById(n_tasks, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: packer.pack(shard),
            f"sequence_id bigint, n_tokens bigint, ids binary, pieces array<struct<{_PIECE_SCHEMA}>>",
        )
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its token `ids` and their checksum."""
    first_byte = (F.col("offset") * 4 + 1).cast("int")
    n_bytes = (F.col("length") * 4).cast("int")
    return (
        sequences.select("sequence_id", "ids", F.inline("pieces"))
        .withColumn("ids", F.substring("ids", first_byte, n_bytes))
        .select(
            "doc_id",
            "start",
            "length",
            F.crc32("ids").alias("ids_crc32"),
            "doc_tokens",
            "sequence_id",
            "offset",
            "ids",
        )
    )


def pack_best_fit(lengths: Sequence[int], window: int) -> Iterator[tuple[int, int]]:
    """Assign each piece to the fullest sequence it fits in, yielding (sequence index, offset)."""
    open_sequences = _CapacityTree(window)
    n_sequences = 0
    for length in lengths:
        if capacity := open_sequences.tightest(length):
            sequence_idx = open_sequences.take(capacity)
        else:
            sequence_idx = n_sequences
            capacity = window
            n_sequences = n_sequences + 1
        if capacity > length:
            open_sequences.put(capacity - length, sequence_idx)
        yield sequence_idx, window - capacity


class _CapacityTree:
    """A max segment tree over open sequences, with one leaf per remaining capacity."""

    def __init__(self, window: int):
        self._leaves = 1 << (window - 1).bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._sequences = defaultdict(list)

    def tightest(self, length: int) -> int:
        """Return the smallest available capacity of at least `length`, or 0 if there is none."""
        if self._greatest[1] < length:
            return 0
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        return node - self._leaves

    def put(self, capacity: int, sequence_idx: int) -> None:
        self._sequences[capacity].append(sequence_idx)
        self._update(capacity)

    def take(self, capacity: int) -> int:
        sequence_idx = self._sequences[capacity].pop()
        self._update(capacity)
        return sequence_idx

    def _update(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._greatest[node] = capacity if self._sequences[capacity] else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )


@dataclass
class _ShardPacker:
    definition: Broadcast
    window: int
    end_id: int
    pad_id: int

    @cached_property
    def _encoder(self) -> ChunkCache:
        tokenizer = Tokenizer.from_str(self.definition.value)
        tokenize_word = tokenizer.model.tokenize

        def encode(chunk: str) -> bytes:
            if plain_match := PLAIN_CHUNK_PATTERN.fullmatch(chunk):
                ids = [
                    token.id
                    for token in tokenize_word(to_byte_level(plain_match[2].lower()))
                ]
            else:
                ids = tokenizer.encode(chunk, add_special_tokens=False).ids
            return array("I", ids).tobytes()

        return ChunkCache(encode, "uint32")

    def pack(self, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        ids, doc_offsets = self._encoder.apply(shard["text"].combine_chunks())
        ids = np.insert(ids, doc_offsets[1:], self.end_id)
        doc_tokens = np.diff(doc_offsets) + 1

        piece_counts = -(-doc_tokens // self.window)
        rows = np.repeat(np.arange(len(shard)), piece_counts)
        starts = ranges(np.zeros_like(piece_counts), piece_counts) * self.window
        lengths = np.minimum(doc_tokens[rows] - starts, self.window)
        longest_first = np.argsort(-lengths, kind="stable")
        rows, starts, lengths = (
            column[longest_first] for column in (rows, starts, lengths)
        )
        sequence_indices, offsets = np.array(
            list(pack_best_fit(lengths.tolist(), self.window))
        ).T

        n_tokens = np.bincount(sequence_indices, lengths).astype(np.int64)
        sequence_offsets = lengths_to_offsets(
            np.where(n_tokens & (n_tokens - 1), self.window, n_tokens)
        )
        packed = np.full(sequence_offsets[-1], self.pad_id, "<u4")
        source_offsets = lengths_to_offsets(doc_tokens)[rows] + starts
        for source, target, length in zip(
            source_offsets, sequence_offsets[sequence_indices] + offsets, lengths
        ):
            packed[target : target + length] = ids[source : source + length]
        pieces = pa.StructArray.from_arrays(
            [
                shard["doc_id"].to_numpy()[rows],
                starts,
                lengths,
                doc_tokens[rows],
                offsets,
            ],
            ["doc_id", "start", "length", "doc_tokens", "offset"],
        ).take(np.argsort(sequence_indices, kind="stable"))
        list_offsets = lengths_to_offsets(np.bincount(sequence_indices)).astype(
            np.int32
        )
        return pa.table(
            {
                "sequence_id": (shard["shard"][0].as_py() << 32)
                + np.arange(len(n_tokens)),
                "n_tokens": n_tokens,
                "ids": split_bytes(packed, sequence_offsets),
                "pieces": pa.ListArray.from_arrays(list_offsets, pieces),
            }
        )
