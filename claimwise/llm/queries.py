"""Corpus jobs over a folder of tables; each takes ``(spark, data_dir)`` and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    decontaminate,
    language,
    mixing,
    passages,
    phrases,
    pii,
    quality_rules,
    sharding,
    simhash,
    substrings,
    toxicity,
    warc,
)
from .store import documents


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(documents(spark, data_dir), shingle=4, max_bits=4)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it and its host pass."""
    return quality_rules.quality_report(documents(spark, data_dir))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of each item they cover."""
    return decontaminate.leaks(documents(spark, data_dir), documents(spark, data_dir, "benchmark"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, probability and sampling decision of every document for the balanced mixture."""
    return mixing.mixture(documents(spark, data_dir))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document among 40 shards of near equal size."""
    return sharding.shard_table(documents(spark, data_dir), shards=40)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC files and report each record as read back from them."""
    return warc.read_archives(*warc.write_archives(documents(spark, data_dir, "pages")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that are not held out."""
    return toxicity.score(documents(spark, data_dir), documents(spark, data_dir, "labels"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    return pii.personal_data(documents(spark, data_dir))


def near_repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every occurrence of a paragraph or passage that repeats in the corpus, and whether it is removed."""
    return passages.repeated_passages(documents(spark, data_dir))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the byte strings of 400 that repeat in the corpus."""
    out = substrings.remove_repeats(documents(spark, data_dir), length=400)
    return out.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    return language.identify(documents(spark, data_dir))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(documents(spark, data_dir), at_least=10, best=2000)
