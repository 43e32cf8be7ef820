"""Hashed word features and FTRL-proximal logistic regression on them."""

from __future__ import annotations

import numpy as np
import xxhash

#: Everything in ASCII but letters and digits separates words.
SPACED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
PAIR, SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def features(text: str | None, bits: int) -> np.ndarray:
    """Buckets (0 to 2**bits - 1, repeats included) of a text's words, word pairs and pairs that skip a word."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").translate(SPACED).split()
    digest = xxhash.xxh3_64_intdigest
    h = np.fromiter(map(digest, words), np.uint64, len(words))
    pairs, skips = h[:-1] * PAIR + h[1:], h[:-2] * SKIP + h[2:]
    return (np.concatenate([h, pairs * SKIP, skips * PAIR]) >> np.uint64(64 - bits)).astype(np.int64)


def fit(
    rows: list[np.ndarray],
    labels: np.ndarray,
    bits: int,
    epochs: int = 5,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 4.0,
    l2: float = 0.1,
) -> tuple[float, np.ndarray, np.ndarray]:
    """``(bias, buckets, weights)``: only buckets that L1 left with a weight are returned.

    Each row is the distinct buckets of a text. Every coordinate has its own
    learning rate, from the gradients it has seen. The bias is the log odds of
    the labels, so without any rows the score is low.
    """
    odds = (labels.sum() + 0.1) / (len(labels) - labels.sum() + 0.9)
    bias, bias_seen = float(np.log(odds)), 0.0
    z, seen = np.zeros(1 << bits), np.zeros(1 << bits)

    def weights(i):
        size = np.maximum(np.abs(z[i]) - l1, 0)
        return -np.sign(z[i]) * size / ((beta + np.sqrt(seen[i])) / alpha + l2)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for r in order.permutation(len(rows)):
            i = rows[r]
            w = weights(i)
            error = 1 / (1 + np.exp(-np.clip(bias + w.sum(), -30, 30))) - labels[r]
            rate = (np.sqrt(seen[i] + error**2) - np.sqrt(seen[i])) / alpha
            z[i] += error - rate * w
            seen[i] += error**2
            bias_seen += error**2
            bias -= alpha * error / (beta + np.sqrt(bias_seen))
    w = weights(slice(None))
    kept = np.flatnonzero(w)
    return bias, kept, w[kept]
