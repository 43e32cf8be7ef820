"""Staging jobs: raw shards to service lines, baselines, proxy and the line fact.

Each ``*_job(spark, data_dir)`` reads the tables of ``data_dir`` and returns
its result as a DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import monday_of, safe_ratio
from ..functions.rules import LISTED_CODES
from ..operators import baseline as bl
from ..operators import fact as fa
from ..operators import lines as ln
from ..session import new_run_dir
from ..sources.readers import RAW_CLAIM_SCHEMA
from ..sources.sinks import write_table
from .context import claims_run

log = logging.getLogger("claimwise")


def _doubles(df: DataFrame, cols) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in cols})


def ingest_carrier_claims_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both shards against the declared schema and write one raw claims table.

    Every delivered record is kept (copies and re-deliveries included) and
    tagged with its shard; nothing is trimmed or re-typed beyond the schema.
    """
    run = claims_run(spark, data_dir)
    raw = run.inputs.claims(spark, with_shard=True)
    # Every input file belongs to one shard, so each task already writes one
    # file of its split's size: no rebalance shuffle of the raw feed.
    stored = write_table(raw, f"{new_run_dir(spark, 'raw')}/raw_claims", partition_by="shard", cluster=False)
    counts = stored.groupBy("shard").count().collect()  # one row per shard
    for row in counts:
        log.info("raw claims shard %s: %d rows", row["shard"], row["count"])
    return stored.select(*RAW_CLAIM_SCHEMA.fieldNames(), "shard")


def claim_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = claims_run(spark, data_dir)
    return _doubles(run.lines, ln.AMOUNT_COLUMNS)


def enriched_claim_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = claims_run(spark, data_dir)
    return _doubles(
        run.enriched.select(
            "clm_id",
            "line_num",
            "svc_month",
            "payer_allowed_line",
            "observed_payer_paid_line",
            "recoupment_amt",
            "is_denial_rate",
            "is_comparable",
            "is_benefits_exhausted",
            "is_msp_cob",
            "is_unknown_prcsg",
            "is_excluded",
            "eligible_for_denial_proxy",
            "prcsg_bucket",
        ),
        ["payer_allowed_line", "observed_payer_paid_line", "recoupment_amt"],
    )


def procedure_allowed_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = claims_run(spark, data_dir)
    return _doubles(run.baseline, ["median_payer_allowed"]).select(
        "hcpcs_cd", "median_payer_allowed", "n_lines", "is_supported"
    )


def approx_procedure_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = claims_run(spark, data_dir)
    return _doubles(bl.approx_procedure_baseline(run.enriched), ["approx_median_payer_allowed"])


def fallback_allowed_baselines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = claims_run(spark, data_dir)
    return _doubles(bl.fallback_baselines(run.baseline, run.cfg), ["expected_payer_allowed"])


def denied_line_proxy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = claims_run(spark, data_dir)
    with_proxy = bl.attach_proxy(run.enriched, run.baseline, run.cfg, run.baseline_rows)
    return bl.denied_line_proxy(with_proxy)


def build_line_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole staging run; the fact is written by service month."""
    return fa.published_fact(claims_run(spark, data_dir).fact)


def unknown_code_share(lines: DataFrame) -> DataFrame:
    """Weekly share of lines whose processing code is NULL or not listed."""
    unknown = F.col("line_prcsg_ind_cd").isNull() | ~F.col("line_prcsg_ind_cd").isin(LISTED_CODES)
    return (
        lines.groupBy(monday_of("svc_dt").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(unknown).alias("n_unknown"))
        .withColumn("unknown_share", safe_ratio("n_unknown", "n_lines"))
    )


def unknown_code_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unknown_code_share(claims_run(spark, data_dir).lines)


def duplicate_line_keys(lines: DataFrame) -> DataFrame:
    """Line keys delivered more than once, with the number of distinct versions.

    Partial aggregation first collapses exact copies per (key, version); the
    second aggregation then counts versions per key.
    """
    key = ["desynpuf_id", "clm_id", "line_num"]
    version = [c for c in lines.columns if c not in key]
    per_version = lines.groupBy(*key, *version).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_version.groupBy(*key)
        .agg(F.sum("_n").alias("n_copies"), F.count(F.lit(1)).alias("n_distinct_versions"))
        .filter(F.col("n_copies") > 1)
    )


def duplicate_line_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_line_keys(claims_run(spark, data_dir).lines)
