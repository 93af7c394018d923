"""Keyed pseudorandom permutations of 0..n-1, computed for any single index."""

from __future__ import annotations

import numpy as np

from campusflow.llm.words import mix, seeds

ROUNDS = 6


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where each index of ``0..size-1`` goes.

    A Feistel network permutes the next even power of two; an index that
    lands outside is sent through again until it is inside (cycle-walking),
    four times on average at most. Different keys give unrelated orders, and
    no table of the order is ever built."""
    half = max(1, (max(0, int(size) - 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    rounds = seeds(ROUNDS, key % (1 << 40))
    out = np.asarray(index).astype(np.uint64)
    outside = np.arange(len(out))
    while len(outside):
        left, right = out[outside] >> shift, out[outside] & mask
        for factor in rounds:
            left, right = right, left ^ (mix(right + factor) & mask)
        out[outside] = (left << shift) | right
        outside = outside[out[outside] >= size]
    return out.astype(np.int64)
