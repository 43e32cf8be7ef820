"""Claim work-queue jobs: the claim mart and the queues read from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import claims as cl
from .context import claims_run


def claim_workqueue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The claim work queue, written as a table and read back."""
    run = claims_run(spark, data_dir)
    return cl.money_as_double(run.workqueue, cl.WORKQUEUE_MONEY)


def claim_explanations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.claim_explanations(claims_run(spark, data_dir).workqueue)


def top_at_risk_claims_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = claims_run(spark, data_dir)
    return cl.top_at_risk_claims(run.workqueue, run.cfg.queue_size)


def queue_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = claims_run(spark, data_dir)
    return cl.queue_value(cl.top_at_risk_claims(run.workqueue, run.cfg.queue_size), run.cfg.recovery_factor)


def daily_worklist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = claims_run(spark, data_dir)
    return cl.daily_worklist(run.workqueue, run.as_of, run.cfg.daily_capacity)
