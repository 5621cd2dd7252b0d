"""End-of-word BPE tokenization, run once per distinct word instead of once per occurrence.

The tokenizer is a `tokenizers` JSON file that applies NFC normalisation and lowercasing, drops
whitespace and adds an end-of-word suffix. No token spans whitespace or joins a letter to
punctuation, so text can be split at those boundaries into chunks that are encoded independently.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weirhouse.llm.batches import split_bytes, flatten_to_bytes

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# The pre-tokenizer pattern a tokenizer must use for chunked encoding to be safe.
_PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Optional whitespace followed by Latin-1 letters: a single word that normalisation only lowercases.
PLAIN_CHUNK_PATTERN = re.compile("([ \t-\r]*)([A-Za-zÀ-ÖØ-öø-ÿ]+)")

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = {
    byte: 0x100 + rank for rank, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read and validate tokenizer JSON, by default `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    text = Path(path).read_text(encoding="utf-8")
    match json.loads(text):
        case {
            "model": {"type": "BPE", "end_of_word_suffix": "</w>"},
            "normalizer": {
                "normalizers": [
                    {"type": "NFC"},
                    {"content": " "},
                    {"type": "Lowercase"},
                ]
            },
            "pre_tokenizer": {
                "pretokenizers": [
                    {"pattern": {"Regex": split_pattern}},
                    {"type": "ByteLevel"},
                ]
            },
        } if (
            split_pattern == _PRETOKENIZER_PATTERN
        ):
            return text
    raise ValueError(
        f"{path} is not a lower-casing byte-level BPE tokenizer with word ends."
    )


def to_byte_level(word: str) -> str:
    """Convert a word to its byte-level vocabulary form, one character per UTF-8 byte."""
    return (
        word
        if word.isascii()
        else word.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
    )


class ChunkCache:
    """Maps text chunks to arrays, caching the result of `compute` for each distinct chunk.

    Cache misses are computed in sorted order. When the cache exceeds `capacity` bytes, the newer
    half is evicted, since frequent chunks tend to be seen early.
    """

    def __init__(
        self, compute: Callable[[str], bytes], dtype: str, capacity: int = 32 << 20
    ):
        self._compute = compute
        self._dtype = np.dtype(dtype)
        self._capacity = capacity
        self._chunks = self._results = pa.array([], pa.binary())

    def apply(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated results for all chunks and the offsets delimiting each text."""
        while self._chunks.nbytes + self._results.nbytes > self._capacity:
            half = len(self._chunks) // 2
            self._chunks, self._results = self._chunks[:half], self._results[:half]
        chunks, first_chunk_indices = _split_chunks(texts)
        encoded = chunks.dictionary_encode()
        cache_indices = self._places(encoded.dictionary)
        data, offsets = flatten_to_bytes(
            self._results.take(cache_indices).take(encoded.indices)
        )
        return (
            data.view(self._dtype),
            offsets[first_chunk_indices] // self._dtype.itemsize,
        )

    def _places(self, distinct_chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each chunk, computing and inserting any that are missing."""
        input_indices = (
            pc.index_in(self._chunks, distinct_chunks).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        missing = np.flatnonzero(cache_indices < 0)
        missing = missing[pc.sort_indices(distinct_chunks.take(missing)).to_numpy()]
        cache_indices[missing] = len(self._chunks) + np.arange(len(missing))
        new_chunks = distinct_chunks.take(missing)
        results = map(
            self._compute, new_chunks.cast(pa.string()).to_numpy(zero_copy_only=False)
        )
        self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        self._results = pa.concat_arrays(
            [self._results, pa.array(results, pa.binary())]
        )
        return cache_indices


def _split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before whitespace, and between a letter and a full stop or comma.

    Returns the chunks and the index of each text's first chunk. Word-initial capitals are
    lowercased, as the tokenizer would do, to reduce the number of distinct chunks.
    """
    data, offsets = flatten_to_bytes(texts)
    data = np.concatenate([data, np.zeros(3, np.uint8)])
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = is_space[1:] & ~is_space[:-1]
    punctuation_indices = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[punctuation_indices] = _IS_LETTER[data[punctuation_indices - 1]]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    # A combining accent after the initial letter may compose with only one of its cases.
    initials = (
        bounds[
            is_space[bounds] & _IS_LETTER[data[bounds + 1]] & (data[bounds + 2] < 0x80)
        ]
        + 1
    )
    data[initials] |= 0x20
    return split_bytes(data, bounds), np.searchsorted(bounds, offsets)
