"""Sampling a corpus so that its token shares by source, language and topic meet given targets.

Token weights are raked: the weights of every (source, language, topic) cell
are scaled to each attribute's targets in turn until all three hold together
(iterative proportional fitting). Documents are then kept with a probability
in proportion to their cell's weight per token, by a hash of the document, so
a rerun keeps the same ones.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import join_dimension, with_row
from .store import stored

log = logging.getLogger("claimwise")

ATTRIBUTES = ("source", "lang", "topic")

#: Topic by the vocabulary of the text; the first that matches counts.
TOPICS = {
    "legal": r"(?i)\b(licen[cs]ed?|copyright|warranty)\b",
    "technical": r"(?i)\b(password|token|version|https?)\b",
    "contact": r"@",
}


def topic_of(text: str = "text") -> Column:
    """Topic of a whole text; ``general`` if none matches or the text is null."""
    topic = F.lit("general")
    for name, pattern in reversed(TOPICS.items()):
        topic = F.when(F.col(text).rlike(pattern), name).otherwise(topic)
    return topic


def described(docs: DataFrame) -> DataFrame:
    """Documents with ``__topic``, ``__tokens`` (words) and ``__draw`` (uniform in 0 to 1, fixed by id and text)."""
    draw = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")
    return docs.withColumns({"__topic": topic_of(), "__tokens": tokens, "__draw": draw})


def _add_targets(cells: DataFrame, attribute: str, given: Mapping[str, float] | None, temperature: float) -> DataFrame:
    """Add ``t_<attribute>``, the share of all tokens that the cell's value should have.

    Without given targets each value's share is raised to ``temperature``,
    which lifts rare values. Given weights are for the values they name; all
    others get none.
    """
    margin = cells.groupBy(attribute).agg(F.sum("tokens").alias("w"))
    if given is None:
        margin = margin.withColumn("w", F.pow("w", F.lit(temperature)))
    else:
        weights = F.create_map(*[F.lit(x) for pair in given.items() for x in pair])
        margin = margin.withColumn("w", F.coalesce(F.try_element_at(weights, F.col(attribute)), F.lit(0.0)))
    margin = with_row(margin, margin.agg(F.sum("w").alias("all")))
    share = margin.select(F.col(attribute).alias("v"), F.try_divide("w", "all").alias(f"t_{attribute}"))
    return cells.join(share, cells[attribute].eqNullSafe(share.v)).drop("v")


def rake(
    docs: DataFrame,
    targets: Mapping[str, Mapping[str, float]] | None = None,
    temperature: float = 0.95,
    tolerance: float = 1e-4,
    max_sweeps: int = 50,
) -> DataFrame:
    """``(source, lang, topic, weight, rate)`` of each cell of described documents.

    ``weight`` is the cell's raked tokens per token it has; ``rate`` is the
    weight over the largest one. Sweeps end when every scaling factor is within
    ``tolerance`` of 1. If targets contradict each other (a value with a target
    whose cells are all ruled out), the last sweep stands.
    """
    names = [F.col("source"), F.col("lang"), F.col("__topic").alias("topic")]
    cells = docs.select(*names, "__tokens").groupBy(*ATTRIBUTES).agg(F.sum("__tokens").alias("tokens"))
    cells = stored(cells.where("tokens > 0"), "cells")
    fitted = cells.withColumn("w", F.col("tokens").cast("double"))
    for a in ATTRIBUTES:
        fitted = _add_targets(fitted, a, (targets or {}).get(a), temperature)
    fitted = stored(with_row(fitted, cells.agg(F.sum("tokens").alias("all"))), "raked")
    for _ in range(max_sweeps):
        off = F.lit(0.0)
        for a in ATTRIBUTES:
            sums = fitted.groupBy(F.col(a).alias("v")).agg(F.sum("w").alias("s"))
            fitted = fitted.join(sums, fitted[a].eqNullSafe(sums.v)).drop("v")
            factor = F.coalesce(F.try_divide(F.col(f"t_{a}") * F.col("all"), "s"), F.lit(1.0))
            fitted = fitted.withColumn(f"f_{a}", factor).drop("s").withColumn("w", F.col("w") * F.col(f"f_{a}"))
            off = F.greatest(off, F.abs(F.col(f"f_{a}") - 1))
        fitted = stored(fitted.withColumn("off", F.when(F.col("w") > 0, off)).drop(*[f"f_{a}" for a in ATTRIBUTES]), "raked")
        worst = fitted.agg(F.max("off")).first()[0]
        fitted = fitted.drop("off")
        if worst is None or worst < tolerance:
            break
    else:
        log.warning("targets not met after %d sweeps: the last factors were off by %.2g", max_sweeps, worst)
    fitted = fitted.select(*ATTRIBUTES, (F.col("w") / F.col("tokens")).alias("weight"))
    top = fitted.agg(F.max("weight").alias("top"))
    return with_row(fitted, top).select(*ATTRIBUTES, "weight", F.try_divide("weight", "top").alias("rate"))


def _with_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``__weight`` and ``__rate`` to described documents; documents without words have rate 1."""
    cells = stored(rates.select(F.struct(*ATTRIBUTES).alias("__cell"), F.struct("weight", "rate").alias("__r")), "rates")
    cell = F.struct(F.col("source"), F.col("lang"), F.col("__topic").alias("topic"))
    joined = join_dimension(docs, cells, cell.eqNullSafe(F.col("__cell")))
    values = {"__weight": F.col("__r.weight"), "__rate": F.coalesce("__r.rate", F.lit(1.0))}
    return joined.withColumns(values).drop("__cell", "__r")


def mixture(docs: DataFrame, **options) -> DataFrame:
    """Every document with its cell, weight, probability to be kept, and whether it is ``sampled``."""
    slim = described(docs.select("doc_id", "source", "lang", "text")).drop("text")
    slim = stored(slim, "described")
    out = _with_rates(slim, rake(slim, **options))
    return out.select(
        "doc_id",
        "source",
        "lang",
        F.col("__topic").alias("topic"),
        F.col("__tokens").alias("n_tokens"),
        F.col("__weight").alias("weight"),
        F.col("__rate").alias("probability"),
        (F.col("__draw") < F.col("__rate")).alias("sampled"),
    )


def sample_mixture(docs: DataFrame, **options) -> DataFrame:
    """The sampled documents, with their columns as they were, whatever they are called.

    Rows that repeat an id and a text are kept or left out together; documents without words
    (null texts included) are kept. Null sources and languages are values like any other.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "doc_id", "source", "lang", "text")
    wide = described(packed)
    return _with_rates(wide, rake(wide, **options)).where("__draw < __rate").select("doc.*")
