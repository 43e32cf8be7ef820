"""Anchors: positions of a byte string that any long enough repeat of it has in common."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Random value of each byte, so that texts of few letters hash as well as others.
BYTES = np.random.default_rng(17).integers(0, 2**64, 256, dtype=np.uint64)
#: Low bits that hold the position when equal hashes are compared: the leftmost wins.
PLACE = np.uint64((1 << 28) - 1)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class Hashed:
    """A byte string with the hash of each of its substrings at hand."""

    def __init__(self, data: bytes):
        size = 1 << max(12, len(data).bit_length())
        self.back = _powers(INVERSE, size)
        mixed = BYTES[np.frombuffer(data, np.uint8)] * _powers(BASE, size)[: len(data)]
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed)))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the substrings from each start to each end."""
        h = (self.sums[end] - self.sums[start]) * self.back[start]
        h ^= h >> np.uint64(32)
        return h * np.uint64(0xD6E8FEB86659FD93)


def anchors(text: Hashed, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(anchor, first, last)``: every substring of ``length`` bytes belongs to one anchor.

    The anchor of a substring is the start of those ``length // 2`` bytes in it
    whose hash is lowest, so equal substrings have it at the same place. The
    substrings of an anchor start at ``first`` to ``last``.
    """
    half = length // 2
    n = len(text.sums) - half
    span, width = length - half + 1, 1
    if n < span:
        return (np.empty(0, np.int64),) * 3
    at = np.arange(n)
    low = (text.of(at, at + half) & ~PLACE) | at.astype(np.uint64)
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < span:
        low = np.minimum(low[: len(low) - (span - width)], low[span - width :])
    chosen = (low & PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
    return chosen[first], first, np.append(first[1:], len(chosen)) - 1
