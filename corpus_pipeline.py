"""The corpus pipeline: documents are filtered, deduplicated, decontaminated, mixed and dealt into shards.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps.
Its result is written as Parquet in the shared folder and read again as the
next stage's input, so a failed run can be followed stage by stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimwise.llm import decontaminate, mixing, quality_rules, sharding, simhash
from claimwise.llm.store import documents, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, or whose host does."""
    return quality_rules.keep_good(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints differ in few bits."""
    return simhash.keep_one_of_each(docs, shingle=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain items of the benchmark."""
    return decontaminate.drop_leaks(docs, documents(spark, data_dir, "benchmark"))


def sample_to_target_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics have their target weights."""
    return mixing.sample_mixture(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard of each document."""
    return sharding.with_shards(docs, shards=40)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("target mixture", sample_to_target_mixture),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the sharded corpus."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
