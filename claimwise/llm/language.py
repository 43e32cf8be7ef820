"""Language of each document, learned from documents whose language is known.

A linear softmax over averaged subword embeddings is trained on pieces of a
bounded sample, the same number of documents for every language. A second
sample sets how far its probabilities can be trusted, and below which one a
prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import subwords
from .store import stored

BITS = 16
#: Documents of each language to learn from, about; a fifth of them only calibrates.
SAMPLE = 2_500
#: Words of the pieces cut from each document, so that short texts are learned as well as long ones.
PIECES = (1, 3, 10, 30, 100)
UNKNOWN = "und"
NONE = np.empty(0, np.int32)


def held_out(doc_id: str = "doc_id"):
    """Documents kept for testing: a fifth, by the checksum of the id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def has_letters(text: str = "text"):
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Subwords of a few pieces of each document, whose places depend on the text alone."""
    for batch in batches:
        langs, found = [], []
        for lang, text in zip(batch["lang"], batch["text"]):
            words = text.split()
            place = np.random.default_rng(len(text))
            for size in PIECES:
                at = int(place.integers(0, max(1, len(words) - size + 1)))
                rows = np.concatenate([NONE, *subwords.buckets(" ".join(words[at : at + size]), BITS)])
                if len(rows):
                    langs.append(lang)
                    found.append(rows)
        yield pd.DataFrame({"lang": langs, "buckets": found})


def _fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Weights of each language over all buckets, from all rows of one task."""
    rows, names = [], []
    for batch in batches:
        rows += [np.asarray(b, np.int32) for b in batch["buckets"]]
        names += batch["lang"].tolist()
    if not rows:
        return
    langs, labels = np.unique(np.array(names, object), return_inverse=True)
    table = subwords.fit(rows, labels, len(langs), BITS)
    yield pd.DataFrame({"lang": langs, "weights": [w.astype("<f4").tobytes() for w in table.T]})


def _sums(table: np.ndarray):
    @F.pandas_udf("array<double>")
    def sums(texts: pd.Series) -> pd.Series:
        return pd.Series([subwords.class_sums(t, table) for t in texts])

    return sums


def calibrate(sums: np.ndarray, labels: np.ndarray, precision: float) -> tuple[float, float]:
    """``(scale, threshold)``: what to multiply class sums by, and the least probability to accept.

    The scale makes the known classes most likely; at or above the threshold, at least
    ``precision`` of the predictions are right. If no threshold does, nothing is accepted.
    """
    if not len(labels):
        return 1.0, 0.0

    def chances(scale: float) -> np.ndarray:
        powers = np.exp(scale * (sums - sums.max(axis=1, keepdims=True)))
        return powers / powers.sum(axis=1, keepdims=True)

    rows = np.arange(len(labels))
    scale = min(np.geomspace(0.05, 20, 61), key=lambda s: -np.log(chances(s)[rows, labels] + 1e-12).mean())
    best = chances(scale)
    top, right = best.max(axis=1), best.argmax(axis=1) == labels
    order = np.argsort(-top, kind="stable")
    enough = np.cumsum(right[order]) >= precision * np.arange(1, len(order) + 1)
    last = np.flatnonzero(enough & np.append(top[order][1:] < top[order][:-1], True))
    return float(scale), float(top[order][last[-1]]) if len(last) else 2.0


def train(docs: DataFrame, sample: int = SAMPLE, precision: float = 0.99) -> tuple[list[str], np.ndarray, float, float]:
    """Languages, weights of the buckets, scale and threshold, from documents that are not held out."""
    usable = docs.select("doc_id", "lang", "text").where(F.col("lang").isNotNull() & ~held_out())
    counts = usable.groupBy("lang").agg((F.lit(float(sample)) / F.count("*")).alias("share"))
    mixed = F.xxhash64("doc_id")
    draw = F.pmod(mixed, F.lit(1 << 20)) / (1 << 20)
    chosen = usable.where(has_letters()).join(F.broadcast(counts), "lang").where(draw < F.col("share"))
    checks = (F.pmod(F.shiftright(mixed, 20), F.lit(5)) == 0).alias("checks")
    chosen = stored(chosen.select("lang", "text", checks), "language-sample")

    pieces = chosen.where("not checks").select("lang", "text").mapInPandas(_pieces, "lang string, buckets array<int>")
    ordered = pieces.repartition(1).sortWithinPartitions(F.xxhash64("lang", "buckets"))
    model = ordered.mapInPandas(_fit, "lang string, weights binary").collect()
    langs = [row["lang"] for row in model]
    if not langs:
        return [], np.zeros((1 << BITS, 0), np.float32), 1.0, 0.0
    table = np.ascontiguousarray(np.array([np.frombuffer(row["weights"], "<f4") for row in model]).T)

    known = chosen.where("checks").select("lang", _sums(table)("text").alias("sums")).collect()
    known = [row for row in known if row["lang"] in langs]
    sums = np.array([row["sums"] for row in known]).reshape(-1, len(langs))
    return langs, table, *calibrate(sums, np.array([langs.index(row["lang"]) for row in known], int), precision)


def identify(docs: DataFrame, sample: int = SAMPLE, precision: float = 0.99) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score, accepted)`` for every row of ``docs (doc_id, text, lang)``.

    ``score`` is the calibrated probability of ``lang_pred``; ``accepted`` says whether it is so high that
    ``precision`` of such predictions are right. Null texts and texts without a letter are
    ``und`` with score 0 and never accepted, as is every text if no language is known.
    Predictions read the text alone. Rows that repeat an id or a text are learned
    from as often as they occur; null ids are never held out nor learned from.
    """
    langs, table, scale, threshold = train(docs, sample, precision)

    @F.pandas_udf("best int, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        best, score = [], []
        for text in texts:
            sums = scale * subwords.class_sums(text, table)
            best.append(int(sums.argmax()))
            score.append(float(1 / np.exp(sums - sums.max()).sum()))
        return pd.DataFrame({"best": best, "score": score})

    readable = has_letters() if langs else F.lit(False)
    names = F.array(*[F.lit(lang) for lang in langs or [UNKNOWN]])
    found = docs.select("doc_id", held_out().alias("held_out"), readable.alias("readable"), F.coalesce("text", F.lit("")).alias("text"))
    if langs:
        found = found.withColumn("found", predict("text"))
    else:
        found = found.withColumn("found", F.struct(F.lit(0).alias("best"), F.lit(0.0).alias("score")))
    return found.select(
        "doc_id",
        "held_out",
        F.when(F.col("readable"), names[F.col("found.best")]).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("readable"), F.col("found.score")).otherwise(0.0).alias("score"),
        (F.col("readable") & (F.col("found.score") >= threshold)).alias("accepted"),
    )
