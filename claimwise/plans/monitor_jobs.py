"""Monitoring jobs: policy drift, confirmed shifts, redelivered records, proxy error, rolling prices and active members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import baseline as bl
from ..operators import denials as dn
from ..operators import edits as ed
from ..operators import lines as ln
from ..operators import monitors as mo
from ..operators import outcomes as oc
from ..operators import summaries as sm
from ..operators import weekly as wk
from ..session import cut_lineage
from .context import ClaimsRun, claims_run


def denial_policy_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.denial_policy_drift(claims_run(spark, data_dir).fact)


def shift_confirmation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = claims_run(spark, data_dir)
    return mo.shift_confirmation(run.complete, run.cfg)


def denial_rate_shift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = claims_run(spark, data_dir)
    return mo.denial_rate_shift(run.fact, run.complete, run.as_of, run.cfg)


def proxy_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = claims_run(spark, data_dir)
    return mo.proxy_backtest(bl.priced_lines(run.fact), run.cfg)


def recovery_calibration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every denied claim of the work queue, of any age, against its latest outcome."""
    run = claims_run(spark, data_dir)
    scored = dn.score_candidates(dn.denial_candidates(run.workqueue), run.as_of)
    return oc.recovery_calibration(scored, oc.latest_outcomes(oc.clean_outcomes(run.outcomes_or_empty)))


def redelivery_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly KPIs twice: on all records, and on one of each set of copies, medians and proxies computed anew."""
    run = claims_run(spark, data_dir)
    once = ClaimsRun(spark, data_dir, run.as_of, run.cfg, run.inputs.fmt)
    repeated = cut_lineage(mo.repeated_prints(run.wide))
    once.enriched = once.table("lines", ln.enriched_claim_lines(mo.one_of_each_record(run.wide, repeated)))
    lines = [wk.mature_lines(r.fact_rows, run.as_of, run.cfg) for r in (run, once)]
    return mo.redelivery_impact(run.weekly, lines[0], once.weekly, lines[1])


def rolling_code_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One price summary per code and month is stored; the rolling years come from these alone."""
    run = claims_run(spark, data_dir)
    return sm.rolling_code_prices(run.table("monthly_prices", sm.monthly_prices(run.fact)))


def active_members_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary per week is stored; all periods come from these alone."""
    run = claims_run(spark, data_dir)
    return sm.active_members(run.table("weekly_members", sm.weekly_members(run.fact, run.as_of, run.cfg)))


def presubmit_edits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed edits of every claim; a summary per edit is stored beside them as ``presubmit_summary``."""
    run = claims_run(spark, data_dir)
    found = ed.presubmit_edits(run.wide, run.inputs.members(spark), run.workqueue, run.cfg)
    edits = run.table("presubmit_edits", found)
    run.table("presubmit_summary", ed.edit_summary(edits)).createOrReplaceTempView("presubmit_summary")
    return edits
