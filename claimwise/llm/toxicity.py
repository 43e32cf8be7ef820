"""Toxicity scores from a sparse linear model over hashed words, pairs and skip-grams.

The model is fitted on a bounded sample of labelled documents; L1 leaves few
weights, which are small enough to send to every task that scores the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import ftrl

BITS = 22
#: Labelled documents to learn from, about; more are sampled down to this by a hash of their id.
SAMPLE = 15_000


def held_out(doc_id: str = "doc_id"):
    """Documents whose labels are kept for testing: a quarter, by the checksum of the id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [np.unique(ftrl.features(t, BITS)) for t in batch["text"]]
        yield pd.DataFrame({"toxic": batch["toxic"], "buckets": rows})


def _fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The model of all rows of one task: the bias as bucket -1, then the weights."""
    rows, labels = [], []
    for batch in batches:
        rows += [np.asarray(b, np.int32) for b in batch["buckets"]]
        labels += batch["toxic"].tolist()
    if not rows:
        return
    often = np.bincount(np.concatenate(rows), minlength=1 << BITS) > 2  # one or two documents teach nothing
    bias, buckets, weights = ftrl.fit([r[often[r]] for r in rows], np.array(labels, float), BITS)
    yield pd.DataFrame({"bucket": np.append(-1, buckets), "weight": np.append(bias, weights)})


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> dict[int, float]:
    """Weights by bucket, learned from labelled documents that are not held out.

    Null labels and ids are passed over; a repeated label counts as often as it occurs.
    """
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    share = sample / max(usable.count(), 1)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    # about `sample` ids and labels: small enough to broadcast at any size of the corpus
    chosen = usable.where(draw < share).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    rows = rows.mapInPandas(_features, "toxic int, buckets array<int>")
    model = rows.repartition(1).sortWithinPartitions(F.xxhash64("toxic", "buckets")).mapInPandas(_fit, "bucket int, weight double")
    return dict(map(tuple, model.collect()))


def score(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every document, from its text alone.

    Null and empty texts get the score of a text without any telling word; if
    there are no labels, every score is low.
    """
    model = train(docs, labels)
    bias = model.pop(-1, float(np.log(0.1 / 0.9)))
    buckets = np.array(sorted(model), np.int64)
    weights = np.array([model[b] for b in buckets.tolist()])

    @F.pandas_udf("double")
    def toxic(texts: pd.Series) -> pd.Series:
        table = np.zeros(1 << BITS)
        table[buckets] = weights
        found = (ftrl.features(t, BITS) for t in texts)
        sums = [bias + table[np.unique(b[table[b] != 0])].sum() for b in found]
        return pd.Series(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    scored = docs.select("doc_id", held_out().alias("held_out"), toxic("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
