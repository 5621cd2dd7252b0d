"""Weighted MinHash: samples whose collision probability equals the weighted Jaccard similarity.

Based on Ioffe, "Improved consistent sampling, weighted minhash and L1 sketching", 2010.
"""

from __future__ import annotations

import numpy as np

from weirhouse.llm.batches import mix64

_FEATURE_BATCH_SIZE = 256


def draw_consistent_samples(
    features: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Draw `n_samples` samples, as 64-bit hashes, from 64-bit features with positive weights."""
    samples = np.zeros(n_samples, np.uint64)
    min_ranks = np.full(n_samples, np.inf)
    sample_indices = np.arange(n_samples)
    for start in range(0, len(features), _FEATURE_BATCH_SIZE):
        batch = slice(start, start + _FEATURE_BATCH_SIZE)
        step, cost, phase = _draw_random_variables(features[batch], n_samples)
        levels = np.floor(
            np.log(weights[batch, None]).astype(np.float32) / step + phase
        )
        ranks = np.log(cost) - step * (levels - phase + 1)
        min_indices = ranks.argmin(axis=0)
        level_bits = (
            levels[min_indices, sample_indices].astype(np.int64).view(np.uint64)
        )
        is_new_min = ranks[min_indices, sample_indices] < min_ranks
        samples[is_new_min] = mix64(features[batch][min_indices] + mix64(level_bits))[
            is_new_min
        ]
        min_ranks[is_new_min] = ranks[min_indices, sample_indices][is_new_min]
    return samples


def overlap(one: np.ndarray, other: np.ndarray) -> float:
    """Sum the minimum weight per shingle of two sorted, non-empty `shingle, weight` vectors."""
    aligned = other[np.searchsorted(other["shingle"][:-1], one["shingle"])]
    min_weights = np.minimum(one["weight"], aligned["weight"])
    return float(min_weights[one["shingle"] == aligned["shingle"]].sum())


def _draw_random_variables(
    features: np.ndarray, n_samples: int
) -> tuple[np.ndarray, ...]:
    """Draw two Gamma(2, 1) variables and one uniform, deterministic per feature and sample."""
    seeds = mix64(np.arange(1, 5 * n_samples // 4 + 2, dtype=np.uint64))
    bits = mix64(features[:, None] ^ seeds).view(np.uint16)[:, : 5 * n_samples]
    uniform = np.hsplit((bits + np.float32(0.5)) / np.float32(1 << 16), 5)
    return (
        -np.log(uniform[0] * uniform[1]),
        -np.log(uniform[2] * uniform[3]),
        uniform[4],
    )
