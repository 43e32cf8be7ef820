"""Text classes from averaged subword embeddings: hashed features, training and class sums of a text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: ASCII letters in lower case; all other ASCII becomes a space. Bytes of other letters stay.
LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
SIZES = (3, 4)
#: Bytes looked at together, so that long texts need no more memory than short ones.
STEP = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def buckets(text: str, bits: int) -> Iterator[np.ndarray]:
    """Hashes (0 to 2**bits - 1, repeats included) of all strings of 3 and 4 bytes in a text, in parts.

    The text is read in lower case; white space, digits and marks become
    spaces, which may only stand at either end of a string.
    """
    data = b" ".join(text.lower().encode("utf-8", "surrogatepass").translate(LETTERS).split())
    whole = np.frombuffer(b" " + data + b" ", np.uint8)
    for at in range(0, len(whole), STEP):
        part = whole[at : at + STEP + max(SIZES) - 1].astype(np.uint64)
        inner = np.append(part[1:-1] == 32, True)
        for size in SIZES:
            count = min(STEP, len(part) - size + 1)
            if count <= 0:
                continue
            key = np.full(count, size, np.uint64)
            split = np.zeros(count, bool)
            for k in range(size):
                key = (key << np.uint64(8)) | part[k : k + count]
            for k in range(size - 2):
                split |= inner[k : k + count]
            yield ((key[~split] * MIX) >> np.uint64(64 - bits)).astype(np.int32)


def class_sums(text: str, table: np.ndarray) -> np.ndarray:
    """Mean of the rows of ``table`` (buckets x classes) over all subwords of a text; zeros without any."""
    bits = len(table).bit_length() - 1
    total, count = np.zeros(table.shape[1]), 0
    for found in buckets(text, bits):
        total += table[found].sum(axis=0, dtype=float)
        count += len(found)
    return total / max(count, 1)


def fit(
    rows: list[np.ndarray], labels: np.ndarray, classes: int, bits: int, size: int = 12, epochs: int = 4, rate: float = 0.5
) -> np.ndarray:
    """Class weights of each bucket, ``(2**bits, classes)``, by stochastic gradient descent.

    The embeddings of a row's subwords are averaged, and a linear softmax over
    the average gives its class. Since both steps are linear before the softmax, the
    product of embeddings and output weights is all that scoring needs.
    """
    random = np.random.default_rng(0)
    inner = random.uniform(-1 / size, 1 / size, (1 << bits, size)).astype(np.float32)
    outer = np.zeros((size, classes), np.float32)
    examples = [(u, (n / n.sum()).astype(np.float32)) for u, n in (np.unique(r, return_counts=True) for r in rows)]
    steps, done = epochs * len(rows), 0
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            found, share = examples[i]
            mean = share @ inner[found]
            sums = mean @ outer
            error = np.exp(sums - sums.max())
            error /= error.sum()
            error[labels[i]] -= 1
            error *= rate * (1 - done / steps)
            back = outer @ error
            outer -= np.outer(mean, error)
            # a subword's share of the average shrinks with the length of the text; its step does not
            inner[found] -= np.outer(share / share.max(), back)
            done += 1
    return inner @ outer
