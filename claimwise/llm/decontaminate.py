"""Documents that contain benchmark items, also with their passages reordered.

The benchmark is the query set: it is taken in slices of bounded size, and each
slice is searched for in all documents. Shared runs of words seed a match, and
greedy string tiling then measures how much of the item the document covers.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tiling import Benchmark

#: Bytes of benchmark text that are sent to the tasks at once.
SLICE = 8 << 20


def benchmark_slices(items: DataFrame, least: int, coverage: float) -> Iterator[Benchmark]:
    """The items ``(item_id, text)`` as searchable sets of about SLICE bytes each."""
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + total // SLICE
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    for n in range(parts):
        yield Benchmark(items.where(part == n).select(F.col("item_id").cast("string"), "text").toLocalIterator(), least, coverage)


def leaks(docs: DataFrame, items: DataFrame, least: int = 5, coverage: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, coverage, tiles)`` for each item that a document leaks.

    An item is leaked if runs of ``least`` or more words of the document, in any
    order, cover at least ``coverage`` of its words. Shorter items must occur as
    a whole. Case and punctuation don't count. Null and empty texts, on either
    side, match nothing; a repeated row is reported as often as it occurs.
    """
    found = None
    for benchmark in benchmark_slices(items, least, coverage):

        def search(batches: Iterator[pd.DataFrame], benchmark=benchmark) -> Iterator[pd.DataFrame]:
            for batch in batches:
                hits = [(d, *hit) for d, t in zip(batch["doc_id"], batch["text"]) for hit in benchmark.find(t)]
                yield pd.DataFrame(hits, columns=["doc_id", "item_id", "coverage", "tiles"])

        # ids travel as text: pandas would turn integers beside nulls into floating point
        part = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
            search, "doc_id string, item_id string, coverage double, tiles int"
        )
        part = part.withColumns({c: F.col(c).cast("bigint") for c in ("doc_id", "item_id")})
        found = part if found is None else found.union(part)
    return found


def _clean(benchmark: Benchmark):
    """Column function telling whether a text leaks no item of the benchmark."""

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([not benchmark.find(t) for t in texts], dtype=bool)

    return clean


def drop_leaks(docs: DataFrame, items: DataFrame, least: int = 5, coverage: float = 0.8) -> DataFrame:
    """The documents that leak no benchmark item, with their columns as they were.

    Null and empty texts leak nothing and stay; rows that repeat are judged alike.
    """
    for benchmark in benchmark_slices(items, least, coverage):
        docs = docs.where(_clean(benchmark)("text"))
    return docs
