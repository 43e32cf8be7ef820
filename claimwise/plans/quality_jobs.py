"""Data-quality jobs: each check on its own, the run receipt and the whole suite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as qc
from ..operators.lines import LINE_KEY
from ..sources.sinks import write_table
from .context import ClaimsRun, claims_run
from .staging_jobs import duplicate_line_keys


def cob_leakage_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return qc.cob_leakage_check(claims_run(spark, data_dir).fact)


def maturity_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = claims_run(spark, data_dir)
    return qc.maturity_check(run.weekly, run.as_of, run.cfg)


def drivers_present_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = claims_run(spark, data_dir)
    return qc.drivers_present_check(run.weekly, run.workqueue)


def workqueue_identity_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return qc.workqueue_identity_check(claims_run(spark, data_dir).workqueue)


def claim_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return qc.claim_sample(claims_run(spark, data_dir).workqueue)


def claim_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = claims_run(spark, data_dir)
    return qc.claim_reconciliation(run.workqueue, run.fact)


def overview_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = claims_run(spark, data_dir)
    return qc.overview_checks(run.overview, run.complete)


def trend_series_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = claims_run(spark, data_dir)
    return qc.trend_series_check(run.weekly, run.complete, run.cfg)


def weekly_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = claims_run(spark, data_dir)
    return qc.weekly_reconciliation(run.fact, run.complete, run.as_of, run.cfg)


def data_receipt_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = claims_run(spark, data_dir)
    return qc.data_receipt(run.fact, run.workqueue, run.complete, run.overview, duplicate_line_keys(run.fact.select(*LINE_KEY)))


def quality_results(run: ClaimsRun) -> DataFrame:
    """All checks of a run as ``(check, violations, passed)``."""
    return qc.quality_suite(
        [
            qc.cob_leakage_check(run.fact),
            qc.overview_checks(run.overview, run.complete),
            qc.trend_series_check(run.weekly, run.complete, run.cfg),
        ],
        {
            "maturity": qc.maturity_check(run.weekly, run.as_of, run.cfg),
            "drivers_present": qc.drivers_present_check(run.weekly, run.workqueue),
            "identities": qc.workqueue_identity_check(run.workqueue),
            "claim_reconciliation": qc.claim_reconciliation(run.workqueue, run.fact),
            "weekly_reconciliation": qc.weekly_reconciliation(run.fact, run.complete, run.as_of, run.cfg),
        },
    )


def claims_quality_suite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole quality run: results written as a table; the run fails if any check fails."""
    run = claims_run(spark, data_dir)
    stored = write_table(quality_results(run), f"{run.run_dir}/quality_results")
    failed = [r["check"] for r in stored.filter(~F.col("passed")).select("check").collect()]
    if failed:
        raise qc.QualityCheckFailed(f"failed checks: {', '.join(sorted(failed))}")
    return stored
