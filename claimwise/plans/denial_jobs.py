"""Denial report jobs: triage, prevention, root cause and recovery, with their exports.

All four reports share one scored table per run. Summaries, queues and
comparisons are small aggregates of it; the whole-report jobs export them as
CSV with a header into the run's folder.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ClaimsConfig
from ..operators import denials as dn
from ..operators import outcomes as oc
from ..operators import root_cause as rc
from ..session import cut_lineage
from ..sources.sinks import export_csv
from .context import ClaimsRun, claims_run, run_from_stored_workqueue


def _doubles(df: DataFrame, cols) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in cols if c in df.columns})


# ---- scoring ------------------------------------------------------------
def scored_denials_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = claims_run(spark, data_dir)
    return _doubles(run.scored.select(*dn.SCORED_COLUMNS), dn.SCORED_MONEY)


def current_and_prior_weeks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = claims_run(spark, data_dir)
    if run.scored.isEmpty():
        raise ValueError("no scored denials: cannot pick a current week")
    return run.split.select("desynpuf_id", "clm_id", "week_key", "period")


# ---- triage --------------------------------------------------------------
def triage_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = claims_run(spark, data_dir)
    return dn.triage_summary(run.current, run.cfg.summary_limit)


def triage_workqueue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = claims_run(spark, data_dir)
    return dn.triage_workqueue(run.current, run.cfg.queue_size)


def bucket_week_deltas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dn.bucket_week_deltas(claims_run(spark, data_dir).split)


def top_bucket_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dn.top_bucket_overlap(claims_run(spark, data_dir).split)


def triage_scenarios_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dn.triage_scenarios(triage_summary_job(spark, data_dir))


def unclassified_drilldown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dn.unclassified_drilldown(triage_summary_job(spark, data_dir))


def denials_triage_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole triage run: summary, routed queue and week stability exported with headers."""
    run = claims_run(spark, data_dir)
    run.require_candidates()
    out = run.export_dir("triage")
    summary = dn.triage_summary(run.current, run.cfg.summary_limit)
    queue = dn.triage_workqueue(run.current, run.cfg.queue_size)
    export_csv(summary, f"{out}/triage_summary", ["rank"])
    export_csv(queue, f"{out}/triage_workqueue", ["rank"])
    export_csv(dn.bucket_week_deltas(run.split), f"{out}/bucket_week_deltas", ["denial_bucket"])
    return queue.select("rank", "clm_id", "denial_bucket", "priority_score", "owner")


# ---- prevention ----------------------------------------------------------
def prevention_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = claims_run(spark, data_dir)
    return dn.prevention_summary(run.current, run.cfg.summary_limit)


def prevention_scenarios_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dn.prevention_scenarios(prevention_summary_job(spark, data_dir))


def prevention_levers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dn.prevention_levers(prevention_summary_job(spark, data_dir))


def denials_prevention_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole prevention run: exposure summary, week comparison, scenarios and levers."""
    run = claims_run(spark, data_dir)
    run.require_candidates()
    out = run.export_dir("prevention")
    summary = dn.prevention_summary(run.current, run.cfg.summary_limit)
    export_csv(summary, f"{out}/prevention_summary", ["rank"])
    export_csv(dn.bucket_week_deltas(run.split), f"{out}/bucket_week_deltas", ["denial_bucket"])
    export_csv(
        dn.top_bucket_overlap(run.split).filter(F.col("mode") == "prevention"), f"{out}/stability", ["mode"]
    )
    export_csv(dn.prevention_scenarios(summary), f"{out}/prevention_scenarios", ["rank"])
    export_csv(dn.prevention_levers(summary), f"{out}/prevention_levers", ["rank"])
    return summary.select("rank", "denial_bucket", "denial_reason", "prevented_exposure_proxy")


# ---- root cause ----------------------------------------------------------
def _rci(run: ClaimsRun):
    patterns = rc.root_cause_patterns(run.current)
    summary = rc.root_cause_summary(run.current, run.cfg.summary_limit)
    top = rc.top_patterns(patterns, summary, run.cfg.patterns_per_bucket)
    tickets = rc.ticket_pack(patterns, run.cfg.tickets)
    return patterns, summary, top, tickets


def root_cause_patterns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rci(claims_run(spark, data_dir))[0]


def root_cause_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rci(claims_run(spark, data_dir))[1]


def top_patterns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rci(claims_run(spark, data_dir))[2]


def ticket_pack_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rci(claims_run(spark, data_dir))[3]


def owner_workload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = claims_run(spark, data_dir)
    patterns, _, _, tickets = _rci(run)
    queue = dn.triage_workqueue(run.current, run.cfg.queue_size)
    return rc.owner_workload(queue, patterns, tickets)


def action_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.action_rollup(_rci(claims_run(spark, data_dir))[2]).select(
        "action_category", "denied_amount_sum", "n_patterns", "category_rank", "has_upstream_fix"
    )


def pattern_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    patterns, summary, _, _ = _rci(claims_run(spark, data_dir))
    return rc.pattern_mix(patterns, summary)


def evidence_checklist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.evidence_checklist(_rci(claims_run(spark, data_dir))[2])


def top_n_with_other_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.top_n_with_other(_rci(claims_run(spark, data_dir))[1])


def denials_rci_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole root-cause run: bucket summary, top patterns and tickets exported with headers."""
    run = claims_run(spark, data_dir)
    run.require_candidates()
    out = run.export_dir("rci")
    patterns, summary, top, tickets = _rci(run)
    export_csv(summary, f"{out}/root_cause_summary", ["rank"])
    export_csv(top, f"{out}/top_patterns", ["bucket_rank", "pattern_rank"])
    export_csv(tickets, f"{out}/ticket_pack", ["ticket_rank"])
    return tickets.select("ticket_rank", "denial_bucket", "pattern_text", "denied_amount_sum")


# ---- recovery --------------------------------------------------------------
def recovery_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = claims_run(spark, data_dir)
    return dn.recovery_summary(run.current, run.cfg.summary_limit)


def recovery_workqueue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = claims_run(spark, data_dir)
    return dn.recovery_workqueue(run.current, run.cfg.queue_size).drop("next_action", "evidence")


def recovery_stability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dn.recovery_stability(claims_run(spark, data_dir).split)


def aging_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dn.aging_bands(claims_run(spark, data_dir).current)


def load_recovery_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned outcomes, latest row per claim; without an outcome file, a warning and no rows."""
    run = claims_run(spark, data_dir)
    return _doubles(oc.latest_outcomes(oc.clean_outcomes(run.outcomes_or_empty)), ["realized_recovery_amt"])


def _recovery(run: ClaimsRun):
    queue = dn.recovery_workqueue(run.current, run.cfg.queue_size)
    joined = oc.queue_outcomes(queue, run.outcomes_raw, run.as_of)
    summary = dn.recovery_summary(run.current, run.cfg.summary_limit)
    if run.outcomes_raw is None:
        metrics = None
    else:
        n_rows = run.outcomes_raw.agg(F.count(F.lit(1)).alias("n_outcome_rows"))
        metrics = oc.outcome_metrics(joined, summary, n_rows, run.cfg.outcome_window_days)
    return queue, joined, summary, metrics


def queue_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recovery(claims_run(spark, data_dir))[1]


def outcome_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = _recovery(claims_run(spark, data_dir))[3]
    if metrics is None:
        raise ValueError("no outcome table")
    return metrics


def opportunity_sizing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    queue, joined, _, _ = _recovery(claims_run(spark, data_dir))
    return oc.opportunity_sizing(queue, joined)


def capacity_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = claims_run(spark, data_dir)
    queue, joined, _, metrics = _recovery(run)
    return oc.capacity_plan(queue, joined, metrics, run.cfg)


def impact_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = claims_run(spark, data_dir)
    _, _, summary, metrics = _recovery(run)
    return oc.impact_summary(summary, dn.top_bucket_overlap(run.split), metrics, run.cfg.evidence_min_matches)


def denials_recovery_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole recovery run: six tables exported; works without an outcome table."""
    run = claims_run(spark, data_dir)
    run.require_candidates()
    out = run.export_dir("recovery")
    queue, joined, summary, _ = _recovery(run)
    export_csv(summary, f"{out}/recovery_summary", ["rank"])
    export_csv(queue, f"{out}/recovery_workqueue", ["rank"])
    export_csv(dn.aging_bands(run.current), f"{out}/aging_bands", ["band_order"])
    export_csv(dn.recovery_stability(run.split), f"{out}/recovery_stability", ["current_rank", "denial_bucket"])
    export_csv(joined, f"{out}/queue_outcomes", ["rank"])
    export_csv(oc.opportunity_sizing(queue, joined), f"{out}/opportunity_sizing", ["denial_bucket"])
    return joined.select("rank", "clm_id", "denial_bucket", "denied_amount", "is_recovered")


# ---- all reports -------------------------------------------------------------
def _weekly_exports(run: ClaimsRun) -> list[tuple[str, str, DataFrame, list[str]]]:
    """Every table of the four weekly reports: report, export, rows and their order."""
    cfg = run.cfg
    triage = dn.triage_workqueue(run.current, cfg.queue_size)
    queue, joined, summary, metrics = _recovery(run)
    patterns, buckets, top, tickets = _rci(run)
    impact = oc.impact_summary(summary, dn.top_bucket_overlap(run.split), metrics, cfg.evidence_min_matches)
    return [
        ("triage", "triage_summary", dn.triage_summary(run.current, cfg.summary_limit), ["rank"]),
        ("triage", "triage_workqueue", triage, ["rank"]),
        ("triage", "bucket_week_deltas", dn.bucket_week_deltas(run.split), ["denial_bucket"]),
        ("recovery", "recovery_summary", summary, ["rank"]),
        ("recovery", "recovery_workqueue", queue, ["rank"]),
        ("recovery", "aging_bands", dn.aging_bands(run.current), ["band_order"]),
        ("recovery", "recovery_stability", dn.recovery_stability(run.split), ["current_rank", "denial_bucket"]),
        ("recovery", "queue_outcomes", joined, ["rank"]),
        ("recovery", "opportunity_sizing", oc.opportunity_sizing(queue, joined), ["denial_bucket"]),
        ("recovery", "capacity_plan", oc.capacity_plan(queue, joined, metrics, cfg), []),
        ("recovery", "impact_summary", impact, []),
        ("prevention", "prevention_summary", dn.prevention_summary(run.current, cfg.summary_limit), ["rank"]),
        ("rci", "root_cause_summary", buckets, ["rank"]),
        ("rci", "top_patterns", top, ["bucket_rank", "pattern_rank"]),
        ("rci", "ticket_pack", tickets, ["ticket_rank"]),
        ("rci", "action_rollup", rc.action_rollup(top), ["category_rank"]),
        ("rci", "owner_workload", rc.owner_workload(triage, patterns, tickets), ["owner"]),
    ]


def weekly_denial_reports(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date | None = None,
    cfg: ClaimsConfig = ClaimsConfig(),
    denied_only: bool = True,
    export_dir: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """All four weekly denial reports in one run; one row per exported table.

    The run starts from the stored claim work queue. ``cfg`` holds the sizes, windows and
    the minute budget; with ``denied_only`` the group 'Allowed' alone does not make a claim a
    denial. Tables are exported as CSV with a header below ``export_dir``, by default a folder of
    this run. Without outcome records the recovery report has no resolutions; without any denied claim the run fails.
    """
    run = run_from_stored_workqueue(spark, data_dir, as_of, cfg, fmt)
    run.scored = run.table("scored_denials", dn.scored_denials(run.workqueue, run.as_of, cfg, denied_only))
    if run.scored.isEmpty():
        raise ValueError("no denial candidates in the claim work queue")
    rows = []
    for report, name, table, order in _weekly_exports(run):
        table = cut_lineage(table)
        export_csv(table, f"{export_dir or run.run_dir + '/exports'}/{report}/{name}", order)
        amount = next((c for c in ("denied_amount", "denied_amount_sum") if c in table.columns), None)
        total = F.coalesce(F.sum(amount), F.lit(0.0)) if amount else F.lit(None)
        sums = [F.count(F.lit(1)).alias("n_rows"), total.cast("double").alias("denied_amount_sum")]
        rows.append(table.agg(*sums).select(F.lit(report).alias("report"), F.lit(name).alias("export"), "*"))
    return reduce(DataFrame.unionByName, rows)


def weekly_denial_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_denial_reports(spark, data_dir)
