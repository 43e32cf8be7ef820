"""Removal of long byte strings that occur more than once in the corpus.

Every string of the given length belongs to an anchor, a position that its own
bytes determine, so equal strings meet under equal anchors. Only anchors that
occur more than once matter. Equal surroundings of an anchor count as one piece.
Pieces are brought together by anchor, two copies of those that occur more often,
and a suffix array of each shard shows which of their strings are equal. What
holds for a piece holds wherever it occurs. No pairs are formed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import join_dimension
from .anchors import Hashed, anchors
from .store import stored
from .suffixes import joined, repeated

#: Pieces in one suffix array, about; small arrays stay in the processor's cache.
SHARD = 2_000
#: Most different pieces of one anchor that a suffix array takes; the strings of an anchor with more are counted by hash.
TOGETHER = 8_000


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _gather(parts: Iterator[dict]) -> Iterator[pd.DataFrame]:
    """Put the few rows of each text together: handing over a table costs more than most texts do."""
    held, rows = [], 0
    for part in parts:
        held.append(part)
        rows += len(next(iter(part.values())))
        if rows >= TOGETHER:
            yield pd.DataFrame({name: np.concatenate([p[name] for p in held]) for name in part})
            held, rows = [], 0
    if held:
        yield pd.DataFrame({name: np.concatenate([p[name] for p in held]) for name in held[0]})


def _find_anchors(batches: Iterator[pd.DataFrame], length: int) -> Iterator[dict]:
    """``(key, row, anchor, piece, first, last)`` of every anchor; ``piece`` is the hash of all its strings as one."""
    for batch in batches:
        for key, row, text in zip(batch["key"], batch["row"], batch["text"]):
            data = Hashed(_bytes(text))
            at, first, last = anchors(data, length)
            if len(at):
                anchor, piece = data.of(at, at + length // 2), data.of(first, last + length)
                columns = {"anchor": anchor.view(np.int64), "piece": piece.view(np.int64), "first": first, "last": last}
                yield {"key": np.full(len(at), key), "row": np.full(len(at), row), **columns}


def _cut(batches: Iterator[pd.DataFrame], *names: str) -> Iterator[tuple[bytes, list, dict]]:
    """Each text with its listed pieces and these fields of them; a copy in the same task is left out."""
    seen = set()
    for batch in batches:
        for row, text, pieces in zip(batch["row"], batch["text"], batch["pieces"]):
            if row not in seen:
                seen.add(row)
                yield _bytes(text), pieces, {name: np.array([p[name] for p in pieces]) for name in names}


def _cut_pieces(batches: Iterator[pd.DataFrame], length: int) -> Iterator[dict]:
    """The bytes of each listed piece of a text."""
    for data, pieces, columns in _cut(batches, "anchor", "piece", "twice"):
        cut = np.empty(len(pieces), object)
        cut[:] = [data[p["first"] : p["last"] + length] for p in pieces]
        yield {**columns, "data": cut}


def _cut_strings(batches: Iterator[pd.DataFrame], length: int) -> Iterator[dict]:
    """The hash of each string in the listed pieces of a text."""
    for data, pieces, columns in _cut(batches, "anchor", "piece", "twice"):
        sizes = [p["last"] - p["first"] + 1 for p in pieces]
        start = np.concatenate([np.arange(n) for n in sizes])
        at = start + np.repeat([p["first"] for p in pieces], sizes)
        value = Hashed(data).of(at, at + length).view(np.int64)
        yield {"value": value, "start": start, **{name: np.repeat(x, sizes) for name, x in columns.items()}}


def _runs(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers."""
    new = np.flatnonzero(np.diff(places) != 1)
    return places[np.concatenate(([0], new + 1))], places[np.append(new, len(places) - 1)]


def _compare(pieces: pd.DataFrame, length: int) -> pd.DataFrame:
    """``(anchor, piece, start, end)``: where a piece has strings that are repeated in it, in others or in its copy."""
    offsets = np.append(0, np.cumsum(pieces["data"].map(len) + 1))  # a mark follows each piece
    found = repeated(joined([*pieces["data"], *pieces["data"][pieces["twice"]]]), length)
    found = found[found < offsets[-1]]  # the copies come last
    if not len(found):
        return pd.DataFrame({name: [] for name in ("anchor", "piece", "start", "end")}, dtype="int64")
    first, last = _runs(found)
    owner = np.searchsorted(offsets, first, side="right") - 1
    names = {name: pieces[name].to_numpy()[owner] for name in ("anchor", "piece")}
    return pd.DataFrame({**names, "start": first - offsets[owner], "end": last - offsets[owner] + length})


def _compare_pieces(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Compare pieces that come sorted by anchor, many anchors at a time."""
    held = pd.DataFrame()
    for batch in batches:
        rows = pd.concat([held, batch], ignore_index=True)
        going_on = rows["anchor"] == rows["anchor"].iloc[-1]  # its other pieces may follow
        held, rows = rows[going_on], rows[~going_on]
        first = rows.index.to_series().groupby(rows["anchor"]).transform("min")
        for _, shard in rows.groupby(first // SHARD):
            yield _compare(shard, length)
    if len(held):
        yield _compare(held, length)


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut the listed byte ranges out of each text."""
    for batch in batches:
        out = []
        for doc_id, text, ranges in zip(batch["doc_id"], batch["text"], batch["ranges"]):
            data, kept, end = _bytes(text), [], 0
            ranges = ranges if ranges is not None else ()
            for r in ranges:
                kept.append(data[end : r["start"]])
                end = r["end"]
            kept = b"".join([*kept, data[end:]])
            out.append((doc_id, len(data), len(data) - len(kept), len(ranges), kept))
        yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _with_lists(texts: DataFrame, lists: DataFrame, on: str, how: str) -> DataFrame:
    """Join texts with a list for each; the lists are broadcast only if they have few elements in all."""
    elements = lists.agg(F.coalesce(F.sum(F.size(lists.columns[-1])), F.lit(0))).first()[0]
    return join_dimension(texts, lists, on, how, small_rows=elements)


def repeated_ranges(texts: DataFrame, length: int) -> DataFrame:
    """``(key, ranges)``: byte ranges of ``texts (key, row, text)`` covered by strings that also start elsewhere.

    Equal texts have the same ``key``; ``row`` tells them apart.
    """
    find = lambda batches: _gather(_find_anchors(batches, length))
    found = texts.mapInPandas(find, "key bigint, row bigint, anchor bigint, piece bigint, first int, last int")
    found = stored(found, "anchors")
    often = stored(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "repeated-anchors")
    found = stored(join_dimension(found, often, "anchor", "inner"), "shared-anchors")

    place = F.struct("row", "first", "last")
    pieces = found.groupBy("anchor", "piece").agg((F.count("*") > 1).alias("twice"), F.min(place).alias("at"))
    pieces = stored(pieces.select("anchor", "piece", "twice", "at.*"), "pieces")
    crowds = pieces.groupBy("anchor").agg(F.count("*").alias("m")).where(F.col("m") > TOGETHER)
    pieces = join_dimension(pieces, stored(crowds, "crowds"), "anchor")
    listed = pieces.groupBy("row", F.col("m").isNotNull().alias("crowded"))
    listed = listed.agg(F.collect_list(F.struct("anchor", "piece", "first", "last", "twice")).alias("pieces"))
    listed = stored(listed, "listed-pieces")
    texts = texts.select("row", "text")
    cut = _with_lists(texts, listed.where("not crowded").drop("crowded"), "row", "inner").mapInPandas(
        lambda batches: _gather(_cut_pieces(batches, length)),
        "anchor bigint, piece bigint, twice boolean, data binary",
    )
    dealt = cut.repartition("anchor").sortWithinPartitions("anchor")
    part = "anchor bigint, piece bigint, start int, end int"
    parts = dealt.mapInPandas(lambda batches: _compare_pieces(batches, length), part)

    # No task could hold all pieces of a crowded anchor, so their strings are counted
    strings = _with_lists(texts, listed.where("crowded").drop("crowded"), "row", "inner").mapInPandas(
        lambda batches: _gather(_cut_strings(batches, length)),
        "value bigint, start int, anchor bigint, piece bigint, twice boolean",
    )
    strings = stored(strings, "crowded-strings")
    string = ["anchor", "piece", "start"]
    once = strings.groupBy("value").agg(F.count("*").alias("n"), *[F.first(c).alias(c) for c in string]).where("n = 1")
    again = strings.where("not twice").join(once, string, "left_anti").select(*string, F.col("start") + length)
    whole = pieces.where("m is not null and twice").select("anchor", "piece", F.lit(0), F.col("last") - F.col("first") + length)

    parts = stored(parts.union(again).union(whole), "repeated-parts")
    ranges = found.join(parts, ["anchor", "piece"])
    ranges = ranges.select("key", (F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("end")).alias("end"))
    # Ranges that overlap or touch become one, so that a text's list is as long as what is kept between them
    before = Window.partitionBy("key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.distinct().withColumn("new", F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True)))
    upto = Window.partitionBy("key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    ranges = ranges.withColumn("span", F.count_if("new").over(upto)).groupBy("key", "span")
    ranges = ranges.agg(F.min("start").alias("start"), F.max("end").alias("end")).groupBy("key")
    return stored(ranges.agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges")), "ranges")


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every document.

    A byte is removed if a string of ``length`` bytes around it also starts at
    another place, in the same document or any other row. All strings are
    judged on the input. ``kept`` are the remaining bytes; null texts are empty.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("key"), F.xxhash64("doc_id", "text").alias("row"))
    ranges = repeated_ranges(texts.where(F.octet_length("text") >= length).select("key", "row", "text"), length)
    # ids travel as text: pandas would turn integers beside nulls into floating point
    wanted = _with_lists(texts, ranges, "key", "left").select(F.col("doc_id").cast("string"), "text", "ranges")
    left = wanted.mapInPandas(_remove, "doc_id string, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return left.withColumn("doc_id", F.col("doc_id").cast("bigint"))
