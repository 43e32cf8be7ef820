"""Jobs for the work-queue programs and monitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import claims as cl
from ..operators import denials as dn
from ..operators import experiment as ex
from ..operators import members as mb
from ..operators import programs as pg
from .context import claims_run


def queue_roi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = claims_run(spark, data_dir)
    worklist = cl.daily_worklist(run.workqueue, run.as_of, run.cfg.daily_capacity)
    return pg.queue_roi(worklist, touch_minutes=run.cfg.touch_minutes)


def triage_vs_fifo_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = claims_run(spark, data_dir)
    return ex.triage_vs_fifo(run.workqueue, run.outcomes_or_empty, run.as_of, cfg=run.cfg)


def queue_success_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = claims_run(spark, data_dir)
    queue = dn.recovery_workqueue(run.current, run.cfg.queue_size)
    return pg.queue_success_metrics(queue, run.workqueue, run.outcomes_or_empty, run.as_of, run.cfg)


def integrity_monitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = claims_run(spark, data_dir)
    return pg.integrity_monitors(run.enriched, run.cfg)


def denial_recurrence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.denial_recurrence(claims_run(spark, data_dir).fact)


def member_cohort_denials_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = claims_run(spark, data_dir)
    return mb.member_cohort_denials(run.workqueue, run.inputs.members(spark), run.as_of, run.cfg)
