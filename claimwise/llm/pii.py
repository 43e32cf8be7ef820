"""Personal data in documents: formally proven spans, and more that boosted trees find alike.

Wide patterns propose everything that might be personal data. What a formal
check proves (a valid card number, a complete address) is kept. Gradient-boosted
trees learn to tell it from what is clearly something else (dates, amounts,
parts of names) by format and surroundings, without the marks that the checks
go by. Candidates that are neither are open: they are added where the trees'
score reaches the threshold at which, on labelled candidates of their kind held
out from training, nearly all are proven. Candidates may overlap until then.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .pii_spans import KINDS, Span, candidates, proven, settled
from .store import stored

#: Candidates to learn from, about.
SAMPLE = 20_000

SPAN = "start int, kind int, end int"
FOUND = f"doc_id bigint, base array<struct<{SPAN}>>, wide array<struct<{SPAN}, label double, features array<double>>>"
_SPAN = [("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]
_WIDE = [*_SPAN, ("label", pa.float64()), ("features", pa.list_(pa.float64()))]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        base, wide = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            spans = proven(text)
            base.append([s._asdict() for s in spans])
            found = candidates(text, spans)
            wide.append([s._asdict() | {"label": y, "features": x} for s, y, x in found])
        columns = [batch.column("doc_id"), pa.array(base, pa.list_(pa.struct(_SPAN))), pa.array(wide, pa.list_(pa.struct(_WIDE)))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "base", "wide"])


def _thresholds(scored: DataFrame, precision: float) -> dict[int, float]:
    """By kind, the lowest score of 0.5 or more from which on at least ``precision`` of the labelled candidates are proven, if any."""
    bins = scored.groupBy("kind", F.floor(F.col("p") * 100).alias("bin")).agg(F.count("*").alias("n"), F.sum("label").alias("y"))
    bins, lowest = bins.collect(), {}  # at most 101 rows a kind
    for kind in {b.kind for b in bins}:
        for least in range(100, 49, -1):
            above = [b for b in bins if b.kind == kind and b.bin >= least]
            total = sum(b.n for b in above)
            if total >= 20 and sum(b.y for b in above) >= precision * total:
                lowest[kind] = least / 100
    return lowest


def _settle(spans):
    return settled([(s.p, Span(s.start, s.kind, s.end)) for s in spans])


def _added(found: DataFrame, precision: float) -> DataFrame | None:
    """``(row, added)``: the spans that the trees add to each document."""
    wide = found.where(F.size("wide") > 0).select("row", F.explode("wide").alias("w")).select("row", "w.*")
    wide = stored(wide.withColumn("fold", F.pmod(F.xxhash64("row"), F.lit(4))), "candidates")
    labelled = wide.where("label is not null")
    counts = labelled.where("fold > 0").agg(F.count("*").alias("n"), F.sum("label").alias("y")).first()
    if not counts.n or counts.y in (0, counts.n):
        return None
    share = SAMPLE / counts.n
    learn = labelled.where((F.col("fold") > 0) & (F.pmod(F.xxhash64("row", "start", "end"), F.lit(1 << 20)) < share * (1 << 20)))
    trees = GBTClassifier(labelCol="label", featuresCol="x", maxIter=10, maxDepth=4, seed=7)
    vector = array_to_vector("features").alias("x")
    model = trees.fit(learn.select("label", vector))
    score = lambda rows: model.transform(rows.select("*", vector)).withColumn("p", vector_to_array("probability")[1])
    lowest = _thresholds(score(labelled.where("fold = 0")), precision)
    if not lowest:
        return None
    enough = F.lit(False)
    for kind, p in lowest.items():
        enough |= (F.col("kind") == kind) & (F.col("p") >= p)
    chosen = score(wide.where("label is null")).where(enough)
    spans = chosen.groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end", "p")).alias("spans"))
    return spans.select("row", F.udf(_settle, f"array<struct<{SPAN}>>")("spans").alias("added"))


def _written(spans: Column) -> Column:
    """``kind:start:end`` of each span, by start and kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    one = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(F.sort_array(spans), one), ",")


def personal_data(docs: DataFrame, precision: float = 0.98) -> DataFrame:
    """Counts and positions of personal data in every document.

    ``n_<kind>`` and ``base_sha256`` are of the proven spans alone; ``spans``
    also has the ones that the trees add, which never overlap a proven one.
    Positions are code points, with the end exclusive. Null texts are empty;
    without candidates of both labels, nothing is added.
    """
    found = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_scan, FOUND)
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "personal-data")
    added = _added(found, precision)
    none = F.array().cast(f"array<struct<{SPAN}>>")
    out = found.withColumn("added", none) if added is None else found.join(added, "row", "left")
    kinds = F.transform("base", lambda s: s["kind"])
    left = [F.size(kinds) - F.size(F.array_remove(kinds, k)) for k in range(len(KINDS))]
    counts = [n.cast("long").alias(f"n_{name}") for n, name in zip(left, KINDS)]
    everything = F.concat("base", F.coalesce("added", none))
    digest = F.sha2(_written(F.col("base")).cast("binary"), 256)
    return out.select("doc_id", *counts, digest.alias("base_sha256"), _written(everything).alias("spans"))
