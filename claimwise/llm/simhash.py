"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint is eight positional bytes. Two fingerprints that differ in at
most four bits share at least four of them, so they meet in the posting lists
of an inverted index over byte positions. Lists of single bytes would hold one
256th of the corpus each; here a posting is three positional bytes, chosen so
that any four shared bytes contain one of the twenty triples. In each list the
shared positional bytes of a pair are tallied, pairs below the guaranteed
minimum are dropped, and the rest are verified by their bit distance.

Equal fingerprints are indexed once, and a task reduces the links it finds to
one per fingerprint, so large groups of copies never turn into pairs of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components, local_stars
from .simhash_bits import fingerprints
from .store import stored

BYTES = 8
#: From this many fingerprints on, a posting list is linked through shared neighbours instead of pair by pair.
LONG_LIST = 1024
#: Neighbours held in memory at once.
HELD = 1 << 22


def byte_triples() -> list[tuple[int, ...]]:
    """Twenty triples of byte positions; any four positions contain at least one of them.

    Positions fall into three classes; a triple lies within one class or takes
    two positions of a class and one of the next.
    """
    kind = [0, 0, 0, 1, 1, 1, 2, 2]
    wanted = []
    for t in combinations(range(BYTES), 3):
        counts = [sum(kind[p] == c for p in t) for c in range(3)]
        if 3 in counts or any(counts[c] == 2 and counts[(c + 1) % 3] == 1 for c in range(3)):
            wanted.append(t)
    return wanted


def _short_lists(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked pairs within runs of equal keys, one distance in the run at a time."""
    at, step = np.arange(len(keys)), 1
    while len(at := at[at + step < len(keys)]) and len(at := at[keys[at] == keys[at + step]]):
        differ = prints[at] ^ prints[at + step]
        shared = (differ.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
        close = at[(shared >= BYTES - max_bits) & (np.bitwise_count(differ) <= max_bits)]
        yield prints[close], prints[close + step]
        step += 1


def _long_list(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within one long list in time linear in its length.

    Two fingerprints differ in at most ``max_bits`` bits exactly if flipping up
    to half as many bits of each can make them equal, so each is linked to the
    first fingerprint that reaches the same flipped value.
    """
    free = [b for b in range(64) if np.any((prints ^ prints[0]) >> np.uint64(b) & np.uint64(1))]
    flips = [sum(1 << b for b in c) for n in range(max_bits // 2 + 1) for c in combinations(free, n)]
    flips = np.array(flips, dtype=np.uint64)
    parts = -(-len(flips) * len(prints) // HELD)
    for part in range(parts):
        reached, owner = [], []
        for at in range(0, len(prints), max(1, HELD // len(flips))):
            some = prints[at : at + max(1, HELD // len(flips))]
            value = (some[:, None] ^ flips[None, :]).ravel()
            mine = np.flatnonzero((value * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts) == part)
            reached.append(value[mine])
            owner.append(some[mine // len(flips)])
        value, who = np.concatenate(reached), np.concatenate(owner)
        order = np.argsort(value, kind="stable")
        value, who = value[order], who[order]
        first = np.concatenate(([True], value[1:] != value[:-1]))
        hub = who[np.maximum.accumulate(np.where(first, np.arange(len(value)), 0))]
        yield local_stars(who[~first], hub[~first])


def _linked(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> pd.DataFrame:
    """One link per fingerprint for whole posting lists, given in key order."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    short = np.repeat(sizes < LONG_LIST, sizes)
    found = list(_short_lists(keys[short], prints[short], max_bits))
    for s, n in zip(starts[sizes >= LONG_LIST], sizes[sizes >= LONG_LIST]):
        found += _long_list(prints[s : s + n], max_bits)
    if not found:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    a, b = local_stars(*(np.concatenate(x) for x in zip(*found)))
    return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})


def _read_lists(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links of the posting lists in one task, whose rows come sorted by key."""
    keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in batches:
        keys = np.concatenate([keys, batch["key"].to_numpy(np.int64)])
        prints = np.concatenate([prints, batch["print"].to_numpy(np.int64).view(np.uint64)])
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last list may go on
        if cut:
            yield _linked(keys[:cut], prints[:cut], max_bits)
            keys, prints = keys[cut:], prints[cut:]
    if len(keys):
        yield _linked(keys, prints, max_bits)


def link_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints at ``max_bits`` (0, 2 or 4) or fewer bits.

    The links span the same components as all close pairs would.
    """
    if max_bits not in (0, 2, 4):
        raise ValueError("max_bits must be 0, 2 or 4")
    byte = lambda p: F.shiftright("print", 8 * p).bitwiseAND(F.lit(255))
    triples = [
        F.lit(n << 24) + F.shiftleft(byte(a), 16) + F.shiftleft(byte(b), 8) + byte(c)
        for n, (a, b, c) in enumerate(byte_triples())
    ]
    postings = prints.select(F.explode(F.array(*triples)).alias("key"), "print")
    dealt = postings.repartition("key").sortWithinPartitions("key")
    return dealt.mapInPandas(lambda batches: _read_lists(batches, max_bits), "a bigint, b bigint")


def _simhash(shingle: int):
    """Column function giving the fingerprint of a text."""

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return fingerprints(texts, shingle)

    return simhash


def _components(rows: DataFrame, max_bits: int) -> DataFrame:
    """``(print, component_id)`` for each distinct fingerprint of ``rows (id, print)``: the smallest id in reach."""
    first = stored(rows.groupBy("print").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = connected_components(link_fingerprints(first.select("print"), max_bits))
    joined = first.join(roots.withColumnRenamed("node", "print"), "print", "left")
    joined = joined.select("print", "first", F.coalesce("root", "print").alias("root"))
    smallest = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    return joined.join(smallest, "root").select("print", "component_id")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs (doc_id, text)``.

    ``fingerprint`` is 16 hexadecimal digits; ``component_id`` is the smallest
    doc_id that can be reached over links of close fingerprints. Null texts and
    texts without words have fingerprint zero and are linked like any other;
    null ids take part but name no component, unless all its ids are null.
    """
    rows = stored(docs.select(F.col("doc_id").alias("id"), _simhash(shingle)("text").alias("print")), "fingerprints")
    named = rows.join(_components(rows, max_bits), "print")
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return named.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each group of near duplicates, its columns as they were.

    The one with the smallest doc_id stays; null ids come last, and among rows
    that repeat an id any one may stay.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "doc_id", "text")
    packed = packed.select("doc", "doc_id", _simhash(shingle)("text").alias("print"))
    packed = stored(packed.withColumn("row", F.monotonically_increasing_id()), "fingerprinted-documents")
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")
    rows = packed.select(order.alias("id"), "print")
    named = rows.join(_components(rows, max_bits), "print")
    lost = named.where("id.row <> component_id.row").select("id.row")
    return packed.join(stored(lost, "near-duplicates"), "row", "left_anti").select("doc.*")
