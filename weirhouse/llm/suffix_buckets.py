"""Sort suffixes to a fixed depth using bucket-pointer refinement.

Based on Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction", 2007.
"""

from __future__ import annotations

import numpy as np

from weirhouse.llm.batches import find_run_starts


def compute_bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the end index of each suffix's bucket in a suffix array sorted to `depth` bytes.

    For suffixes of at least `depth` bytes, comparing pointers is equivalent to comparing their
    first `depth` bytes. Suffixes are initially bucketed by their first 8 bytes. Buckets with
    multiple suffixes are then sorted by the pointers at later offsets. Each pass reuses the
    previous pass's pointers, so the sorted depth grows geometrically. Singleton buckets are skipped
    in later passes.
    """
    sorted_depth = min(8, depth)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    keys = np.ndarray(len(data), ">u8", padded, strides=1) >> (64 - 8 * sorted_depth)
    pointers = np.zeros(len(data) + depth, np.int32)
    pointer_bits = len(data).bit_length()
    suffixes = slots = np.arange(len(data))
    while len(suffixes):
        order = np.argsort(keys)
        suffixes = suffixes[order]
        bucket_starts = find_run_starts(keys[order])
        bucket_sizes = np.diff(bucket_starts, append=len(suffixes))
        pointers[suffixes] = np.repeat(
            slots[bucket_starts] + bucket_sizes, bucket_sizes
        )
        if sorted_depth == depth:
            break
        needs_refinement = np.repeat(bucket_sizes > 1, bucket_sizes)
        suffixes = suffixes[needs_refinement]
        slots = slots[needs_refinement]
        keys = pointers[suffixes].astype(np.int64)
        offset = 0
        for _ in range(63 // pointer_bits - 1):
            offset = min(offset + sorted_depth, depth - sorted_depth)
            keys = keys << pointer_bits | pointers[offset:][suffixes]
        sorted_depth += offset
    return pointers[: len(data)]
