"""Quality rules judged per document and per host.

Every document is measured over its whole text with Spark's own functions.
Failures of each rule are then counted per host, the host's rate is shrunk
towards the corpus by an empirical beta prior (so a host with few documents
is not judged by chance), and hosts whose rate stays high lose all their
documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import join_dimension, with_row
from .store import stored

BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

#: Rules whose failures are counted by host, over the fields of the measures.
HOST_RULES = {
    "base": "base_failed",
    "symbols": "10 * n_symbols > n_words",
    "lines": "10 * n_dup_lines > 3 * n_lines",
}


def _repeated_words(grams: Column) -> Column:
    """Words inside windows of three that occur twice or more, from the windows' hashes in order."""
    placed = F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(s: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
        twice = F.filter(s, lambda x, k: same(x, k - 1) | same(x, k + 1))
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
        step = lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(F.lit(3), p - a["last"])).alias("n"))
        return F.aggregate(F.sort_array(twice["i"]), start, step, lambda a: a["n"])

    once = F.size(F.array_distinct(grams)) == F.size(grams)
    return F.when(once, 0).otherwise(F.transform(F.array(placed), covered)[0])


def measure(docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """Add the struct column ``into`` with the measures of each whole text.

    n_words, word_chars, n_symbols, n_lines (lines with a word), n_dup_lines
    (such lines equal to an earlier one), n_repeat_words, and base_failed: under
    50 words, or over half of them in repeated windows. A null text has no words.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    out = docs.withColumns(
        {
            "__words": F.array_remove(F.split(whole, BLANKS), ""),
            "__lines": F.filter(F.split(whole, "\n"), lambda x: x.rlike(WORD)),
        }
    )
    words = F.col("__words")
    window = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    grams = F.when(F.size(words) > 2, F.transform(F.sequence(F.lit(0), F.size(words) - 3), window))
    out = out.withColumn("__grams", F.coalesce(grams, F.array().cast("array<bigint>")))
    out = out.withColumn("__repeat", _repeated_words(F.col("__grams")))
    n_words, repeat = F.size(words), F.col("__repeat")
    fields = {
        "n_words": n_words,
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)),
        "n_lines": F.size("__lines"),
        "n_dup_lines": F.size("__lines") - F.size(F.array_distinct("__lines")),
        "n_repeat_words": repeat,
    }
    measures = [c.cast("long").alias(n) for n, c in fields.items()]
    failed = (n_words < 50) | (100 * repeat.cast("long") > 50 * n_words)
    return out.withColumn(into, F.struct(*measures, failed.alias("base_failed"))).drop(
        "__words", "__lines", "__grams", "__repeat"
    )


def host_verdicts(measured: DataFrame, host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """One row per host: documents, shrunk failure rate of each rule, and ``rejected``.

    The prior's mean is the corpus rate of the rule, its weight the number of
    documents at which the spread between hosts equals chance (method of
    moments). A null host counts as one host of its own.
    """
    flags = {r: F.sum(F.expr(f"({e})").cast("int")).alias(f"f_{r}") for r, e in HOST_RULES.items()}
    hosts = measured.select(F.col(host).alias("host"), "quality.*").groupBy("host")
    hosts = stored(hosts.agg(F.count("*").alias("n_docs"), *flags.values()), "hosts")
    totals = hosts.agg(F.sum("n_docs").alias("n_all"), *[(F.sum(f"f_{r}") / F.sum("n_docs")).alias(f"m_{r}") for r in flags])
    hosts = with_row(hosts, totals)
    spread = []
    for r in flags:
        m, n = F.col(f"m_{r}"), F.col("n_docs")
        between = F.avg(F.pow(F.col(f"f_{r}") / n - m, 2) - m * (1 - m) / n)
        spread.append(between.alias(f"v_{r}"))
    hosts = with_row(hosts, hosts.agg(*spread))
    rates = {}
    for r in flags:
        m, v = F.col(f"m_{r}"), F.greatest(F.col(f"v_{r}"), F.lit(1e-9))
        weight = F.greatest(m * (1 - m) / v - 1, F.lit(1.0))
        rates[f"{r}_rate"] = (F.col(f"f_{r}") + m * weight) / (F.col("n_docs") + weight)
    high = F.greatest(*rates.values(), F.lit(0.0)) > max_rate
    return hosts.select("host", "n_docs", *[c.alias(n) for n, c in rates.items()], high.alias("rejected"))


def judge(measured: DataFrame, host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """Add ``__kept`` to documents with measures: false if the document or its host fails.

    ``measured`` is read twice (hosts, then documents), so pass a stored table.
    """
    bad = host_verdicts(measured, host, max_rate).where("rejected").select(F.col("host").alias("__host"))
    bad = stored(bad.withColumn("__bad", F.lit(True)), "rejected-hosts")
    out = join_dimension(measured, bad, F.col(host).eqNullSafe(F.col("__host")))
    kept = ~F.col("quality.base_failed") & F.col("__bad").isNull()
    return out.withColumn("__kept", kept).drop("__host", "__bad")


def quality_report(docs: DataFrame, doc_id: str = "doc_id", host: str = "source") -> DataFrame:
    """Measures and verdict of every document (repeated rows and ids are each reported)."""
    slim = measure(docs.select(F.col(doc_id).alias("doc_id"), F.col(host).alias("source"), "text"))
    judged = judge(stored(slim.drop("text"), "measures"))
    return judged.select("doc_id", "source", "quality.*", F.col("__kept").alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns as they were."""
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "source", "text")
    judged = judge(stored(measure(packed).drop("text"), "measured-documents"))
    return judged.where("__kept").select("doc.*")
