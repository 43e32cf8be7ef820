"""Passages that repeat across the corpus wherever lines begin and end.

A passage can be shared by texts whose lines differ: inside a longer line, or
over many short ones. Texts are therefore also compared as runs of words.
Among all blocks of neighbouring start words, the one with the smallest hash is
taken, so texts that share enough words in a row take the same block there.
Blocks repeat if their words are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import join_dimension
from .paragraphs import SHINGLE, mixed, repeated_paragraphs, word_hashes
from .store import stored

#: Rows handed over at once, about.
ROWS = 50_000


def _slid(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest of each ``size`` neighbours, by doubling the width."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def chosen(blocks: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest hash of every ``window`` neighbours, and the first and last place."""
    keep = np.zeros(len(blocks), bool)
    keep[[0, -1]] = True
    if len(blocks) >= window:
        low = _slid(blocks, window, np.minimum)
        edge = np.zeros(window - 1, blocks.dtype)
        keep |= _slid(np.concatenate([edge, low, edge]), window, np.maximum) == blocks
    return np.flatnonzero(keep)


def _cut(batches: Iterator[pa.RecordBatch], min_words: int, length: int) -> Iterator[pa.RecordBatch]:
    """``(doc_id, paragraph, last, first_word, cluster)`` of the chosen blocks of each text."""
    offsets = [*range(0, min_words - SHINGLE, SHINGLE), min_words - SHINGLE]
    for batch in batches:
        held, rows = [], 0
        for row, text in enumerate(batch.column("text")):
            hashes, sizes = word_hashes((text.as_py() or "").split("\n"))
            if len(hashes) < min_words:
                continue
            blocks = mixed(mixed(hashes, range(SHINGLE)), offsets)
            at = chosen(blocks, length - min_words + 1)
            ends = np.cumsum(sizes)
            line = np.searchsorted(ends, at, side="right")
            last = np.searchsorted(ends, at + min_words - 1, side="right")
            held.append((np.full(len(at), row), line, last, at - (ends - sizes)[line], blocks[at].view(np.int64)))
            rows += len(at)
            if rows >= ROWS:
                yield _table(batch, held)
                held, rows = [], 0
        if held:
            yield _table(batch, held)


def _table(batch: pa.RecordBatch, held: list[tuple]) -> pa.RecordBatch:
    row, *places, cluster = map(np.concatenate, zip(*held))
    columns = [batch.column("doc_id").take(pa.array(row)), *(pa.array(x, pa.int32()) for x in places), pa.array(cluster)]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "paragraph", "last", "first_word", "cluster"])


def repeated_passages(docs: DataFrame, min_words: int = 30, similarity: float = 0.8, length: int = 50) -> DataFrame:
    """``(doc_id, paragraph, first_word, n_words, cluster, removed)`` of all that repeats.

    Repeated paragraphs come first, as whole lines (``first_word`` is 0). In the
    text that is left without the removed ones, blocks of ``min_words`` words
    follow, which may overlap and go on over the next lines; ``paragraph`` and
    ``first_word`` are where they begin. Any ``length`` words in a row that two
    places of that text share contain such a block; case doesn't count. The
    first block of each cluster stays, so what is removed is still elsewhere.
    """
    if length < min_words:
        raise ValueError("a passage is at least as long as a block")
    whole = stored(repeated_paragraphs(docs, min_words, similarity), "repeated-lines")
    cut = lambda batches: _cut(batches, min_words, length)
    schema = "doc_id bigint, paragraph int, last int, first_word int, cluster bigint"
    found = stored(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, schema), "blocks")
    often = stored(found.groupBy("cluster").agg(F.count("*").alias("n")).where("n > 1").select("cluster"), "repeated-blocks")
    left = join_dimension(found, often, "cluster", "inner")
    # a removed line has at least as many words as a block, so a block that touches one begins or ends in it
    gone = whole.where("removed").select(F.col("doc_id").alias("d"), F.col("paragraph").alias("p"))
    for line in ("paragraph", "last"):
        left = left.join(gone, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col(line) == F.col("p")), "left_anti")
    left = stored(left.drop("last"), "left-blocks")
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "paragraph", "first_word")
    kept = left.groupBy("cluster").agg(F.min(place).alias("kept"), F.count("*").alias("n")).where("n > 1")
    parts = join_dimension(left, stored(kept, "kept-blocks"), "cluster", "inner")
    columns = ["doc_id", "paragraph", "first_word", "n_words", "cluster", "removed"]
    parts = parts.withColumns({"n_words": F.lit(min_words), "removed": place != F.col("kept")})
    return whole.withColumn("first_word", F.lit(0)).select(columns).union(parts.select(columns))
