"""SimHash fingerprints of whole texts over word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash

#: Most ones that a byte can count.
LANE = 255
#: Shingles whose hashes are tallied at once; bounds memory for very long texts.
BLOCK = LANE << 8


def _hashes(words: list[bytes], size: int) -> Iterator[np.ndarray]:
    """XXH64 (seed 42) of every space-joined shingle, in blocks of raw hash bytes."""
    digest = xxhash.xxh64_intdigest
    if len(words) <= size:
        yield np.array([digest(b" ".join(words), 42)], dtype="<u8")
        return
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    joined = b" ".join(words)
    first, last = starts[: len(words) - size + 1], ends[size - 1 :] - 1
    for at in range(0, len(first), BLOCK):
        spans = zip(first[at : at + BLOCK].tolist(), last[at : at + BLOCK].tolist())
        yield np.array([digest(joined[a:b], 42) for a, b in spans], dtype="<u8")


def _count_ones(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set, lowest bit first."""
    padded = np.zeros(-(-len(hashes) // LANE) * LANE, dtype="<u8")
    padded[: len(hashes)] = hashes
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little")
    # eight one-byte counters are added at a time; none passes LANE
    lanes = bits.view(np.uint64).reshape(-1, LANE, 8).sum(axis=1, dtype=np.uint64)
    return lanes.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)


def fingerprint(text: str | None, size: int = 4) -> int:
    """Signed 64-bit SimHash of one text: a bit is 1 if set in over half of the shingle hashes.

    A-Z are lower-cased and words are runs of characters other than ASCII
    whitespace. A text of fewer than ``size`` words is one shingle; a text
    without words (or a null) has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    ones, total = np.zeros(64, dtype=np.int64), 0
    for block in _hashes(words, size):
        ones += _count_ones(block)
        total += len(block)
    packed = np.packbits(2 * ones > total, bitorder="little")
    return int(packed.view("<i8")[0])


def fingerprints(texts: pd.Series, size: int) -> pd.Series:
    """Fingerprints of a batch of texts."""
    return pd.Series([fingerprint(t, size) for t in texts], dtype="int64")
