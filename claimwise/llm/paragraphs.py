"""Paragraphs that repeat across the corpus, exactly or nearly.

Each paragraph (a line of the text) of enough words gets a MinHash signature of
its five-word shingles, cut into bands. Paragraphs that collide in a band are
candidates; they are linked to one paragraph of the band, not to each other, so
a passage with many copies costs one link each. Candidate groups are then
verified by the exact Jaccard similarity of the shingle sets, and what is
linked forms a cluster, of which one occurrence stays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import join_dimension
from .components import connected_components
from .store import stored

#: 16 bands of 4 hashes: a pair at similarity 0.8 collides with probability 0.9998.
BANDS, ROWS = 16, 4
SHINGLE = 5
MIXERS = np.random.default_rng(11).integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


#: Words hashed at once.
BLOCK = 1 << 20


def word_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all lines, and the number of words in each; case doesn't count."""
    words = [t.lower().encode("utf-8", "surrogatepass").split() for t in lines]
    sizes = np.array([len(w) for w in words])
    return np.fromiter((xxhash.xxh3_64_intdigest(x) for w in words for x in w), np.uint64, sizes.sum()), sizes


def mixed(h: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """One hash for each place of ``h``, of the values at these offsets from it."""
    n = len(h) - offsets[-1]
    out = np.zeros(n, np.uint64)
    for k in offsets:
        out = (out ^ h[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def _shingles(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the five-word shingles of all lines, and where each line's begin."""
    h, sizes = word_hashes(lines)
    out = mixed(h, range(SHINGLE))
    line = np.repeat(np.arange(len(lines)), sizes)
    sizes = sizes - SHINGLE + 1
    return out[line[: len(out)] == line[SHINGLE - 1 :]], np.cumsum(sizes) - sizes


def _blocks(lines: list[str]) -> Iterator[list[str]]:
    """The lines in runs of about BLOCK characters."""
    block, size = [], 0
    for t in lines:
        block.append(t)
        size += len(t)
        if size > BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def bands(lines: list[str]) -> np.ndarray:
    """One hash for each band of each line's MinHash signature; lines have at least SHINGLE words."""
    out = []
    for block in _blocks(lines):
        mine, starts = _shingles(block)
        keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(block), 1))
        for k, mixer in enumerate(MIXERS):
            column = keys[:, k // ROWS]
            column ^= np.minimum.reduceat(mine * mixer >> np.uint64(11), starts)
            column *= np.uint64(0xC2B2AE3D27D4EB4F)
            column ^= column >> np.uint64(31)
        out.append(keys.view(np.int64))
    return np.concatenate(out) if out else np.empty((0, BANDS), np.int64)


def link_similar(sets: list[np.ndarray], similarity: float) -> list[int]:
    """Cluster number of each set: linked directly or over others by Jaccard of at least ``similarity``.

    A cluster grows by one member at a time. Sets similar to it share all but a
    few of its values, so only those are compared that hold one of its rarest
    values: the work grows with the sets, not with the pairs of a large group.
    """
    sizes, cluster = np.array([len(s) for s in sets]), np.full(len(sets), -1)
    values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, owners, waiting = values[order], owners[order], len(sets)
    indexed = waiting
    for first in range(len(sets)):
        if cluster[first] >= 0:
            continue
        cluster[first], queue, waiting = first, [first], waiting - 1
        while queue and waiting:
            if 2 * waiting < indexed:  # forget the sets that have their cluster
                kept = cluster[owners] < 0
                values, owners, indexed = values[kept], owners[kept], waiting
            one = sets[queue.pop()]
            low, high = (np.searchsorted(values, one, side) for side in ("left", "right"))
            spare = len(one) - math.ceil(similarity * len(one) - 1e-6)  # values that a similar set may lack
            rarest = np.argsort(high - low, kind="stable")[: spare + 1]
            found = np.unique(np.concatenate([owners[low[k] : high[k]] for k in rarest]))
            found = found[cluster[found] < 0]
            if not len(found):
                continue
            starts = np.cumsum(sizes[found]) - sizes[found]
            shared = np.add.reduceat(np.isin(np.concatenate([sets[i] for i in found]), one), starts, dtype=int)
            near = found[shared >= similarity * (sizes[found] + len(one) - shared)]
            cluster[near] = first
            waiting -= len(near)
            queue += near.tolist()
    return cluster.tolist()


def _verify(batches: Iterator[pd.DataFrame], similarity: float) -> Iterator[pd.DataFrame]:
    """``(key, cluster)`` of candidate groups that come sorted by their root."""
    root, keys, sets = None, [], []

    def group() -> pd.DataFrame:
        found = link_similar(sets, similarity) if sets else []
        return pd.DataFrame({"key": keys, "cluster": [keys[c] for c in found]}, dtype="int64")

    for batch in batches:
        hashed = (np.split(h, starts[1:]) for h, starts in map(_shingles, _blocks(batch["line"].tolist())))
        for r, k, shingles in zip(batch["root"], batch["key"], chain.from_iterable(hashed)):
            if r != root:
                yield group()
                root, keys, sets = r, [], []
            keys.append(k)
            sets.append(np.unique(shingles))
    yield group()


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """``(doc_id, paragraph, key, n_words, line)`` for every line of enough words."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "line"))
    lines = lines.withColumn("n_words", F.regexp_count("line", F.lit(r"\S+")))
    return lines.where(F.col("n_words") >= min_words).withColumn("key", F.xxhash64("line"))


def repeated_paragraphs(docs: DataFrame, min_words: int = 30, similarity: float = 0.8) -> DataFrame:
    """``(doc_id, paragraph, n_words, cluster, removed)`` for each occurrence of a repeated paragraph.

    ``paragraph`` is the line's number in its text. In each cluster the
    occurrence with the smallest doc_id and line stays (null ids come last) and
    the others are ``removed``. Paragraphs that occur once are not returned;
    null and empty texts have none. ``min_words`` is at least five.
    """
    if min_words < SHINGLE:
        raise ValueError(f"paragraphs need at least {SHINGLE} words")

    @F.pandas_udf("array<bigint>")
    def banded(lines: pd.Series) -> pd.Series:
        return pd.Series(list(bands(lines.tolist())), dtype=object, index=lines.index)

    lines = _lines(docs, min_words)
    seen = stored(lines.withColumn("bands", banded("line")).drop("line"), "paragraphs")
    postings = seen.select("key", F.explode("bands").alias("band")).distinct()
    hubs = postings.groupBy("band").agg(F.min("key").alias("hub"), F.count("*").alias("n")).where("n > 1")
    links = postings.join(hubs, "band").where("key <> hub").select(F.col("key").alias("a"), F.col("hub").alias("b"))
    stars = connected_components(links)
    roots = stars.select(F.col("node").alias("key"), "root").union(stars.select("root", "root").distinct())
    texts = join_dimension(lines.select("key", "line"), stored(roots, "candidates"), "key", "inner").dropDuplicates(["key"])
    groups = texts.select("root", "key", "line").repartition("root").sortWithinPartitions("root", "key")
    verify = lambda batches: _verify(batches, similarity)
    linked = stored(groups.mapInPandas(verify, "key bigint, cluster bigint"), "verified")
    named = seen.drop("bands").join(linked, "key", "left").withColumn("cluster", F.coalesce("cluster", "key"))
    named = stored(named, "clustered")
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "paragraph")
    kept = named.groupBy("cluster").agg(F.min(place).alias("kept"), F.count("*").alias("n")).where("n > 1")
    out = named.join(kept, "cluster")
    return out.select("doc_id", "paragraph", "n_words", "cluster", (place != F.col("kept")).alias("removed"))
