"""Texts in which the same few words repeat over and over: where, and what is left with one copy of each.

Words are separated by ASCII white space and compared exactly.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import lyndon

RESULT = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def collapse(text: str | None, shortest: int, exponent: int) -> tuple[int, list[tuple[int, int, int]], str]:
    """Number of words, the runs, and the words outside of any run's repetitions joined by one space."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    numbers: dict[bytes, int] = {}
    letters = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    found = lyndon.runs(letters, shortest, exponent)
    kept = np.ones(len(words), bool)
    for start, length, period in found:
        kept[start + period : start + length] = False
    return len(words), found, b" ".join(itertools.compress(words, kept)).decode("utf-8", "surrogatepass")


def _column(shortest: int, exponent: int):
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    names = ("start", "length", "period")

    @F.arrow_udf(RESULT)
    def repeats(texts: pa.Array) -> pa.Array:
        counts, runs, kept = [], [], []
        for text in texts:
            n, found, collapsed = collapse(text.as_py(), shortest, exponent)
            counts.append(n)
            runs.append([dict(zip(names, r)) for r in found])
            kept.append(collapsed)
        columns = [pa.array(counts, pa.int64()), pa.array(runs, pa.list_(run)), pa.array(kept, pa.string())]
        return pa.StructArray.from_arrays(columns, ["n_words", "runs", "collapsed"])

    return repeats


def periodic_runs(docs: DataFrame, shortest: int = 6, exponent: int = 4) -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)`` for every row of ``docs (doc_id, text)``.

    ``runs`` lists each stretch of at least ``shortest`` words that repeats its
    first ``period`` words ``exponent`` times or more and that no neighbouring
    word extends, by start, then period. ``collapsed`` is the text without the
    words that any run repeats after its first period. Null and empty texts have
    no words and no runs; other columns are not read, and repeated rows and null
    ids are returned as they come. One task reads each text whole.
    """
    found = docs.select("doc_id", _column(shortest, exponent)("text").alias("found"))
    return found.select("doc_id", "found.*")


def run_summary(found: DataFrame) -> DataFrame:
    """One row per text of ``periodic_runs``: number of runs, the longest one, and digests of the runs and of what is left."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    # the longest run; of equal ones the first, then the one of smaller period
    longest = "array_min(transform(runs, r -> named_struct('shorter', -r.length, 'start', r.start, 'period', r.period)))"
    best = found.withColumn("best", F.expr(longest))
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        (-F.col("best.shorter")).alias("length"),
        "best.period",
        F.expr("-1000 * best.shorter div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
