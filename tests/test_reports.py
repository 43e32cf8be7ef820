"""All weekly denial reports in one run, from a stored work queue, and the streaming weekly trend."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from claimwise.config import ClaimsConfig
from claimwise.plans import context, denial_jobs

SINGLE = {
    "triage_summary": denial_jobs.triage_summary_job,
    "triage_workqueue": denial_jobs.triage_workqueue_job,
    "bucket_week_deltas": denial_jobs.bucket_week_deltas_job,
    "recovery_summary": denial_jobs.recovery_summary_job,
    "aging_bands": denial_jobs.aging_bands_job,
    "recovery_stability": denial_jobs.recovery_stability_job,
    "queue_outcomes": denial_jobs.queue_outcomes_job,
    "opportunity_sizing": denial_jobs.opportunity_sizing_job,
    "capacity_plan": denial_jobs.capacity_plan_job,
    "impact_summary": denial_jobs.impact_summary_job,
    "prevention_summary": denial_jobs.prevention_summary_job,
    "root_cause_summary": denial_jobs.root_cause_summary_job,
    "top_patterns": denial_jobs.top_patterns_job,
    "ticket_pack": denial_jobs.ticket_pack_job,
    "owner_workload": denial_jobs.owner_workload_job,
}


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def test_exports_equal_the_single_queries(spark, sf, tmp_path):
    report = denial_jobs.weekly_denial_reports(spark, sf, denied_only=False, export_dir=str(tmp_path)).collect()
    assert len({(r["report"], r["export"]) for r in report}) == len(report) == 17
    for r in report:
        export = spark.read.option("header", True).csv(f"{tmp_path}/{r['report']}/{r['export']}")
        assert export.count() == r["n_rows"]
        if r["export"] in SINGLE:
            single = SINGLE[r["export"]](spark, sf)
            assert export.columns == single.columns
            assert r["n_rows"] == single.count()
            amount = {"denied_amount", "denied_amount_sum"} & set(single.columns)
            total = single.agg(F.sum(amount.pop())).first()[0] if amount else None
            assert r["denied_amount_sum"] == (total if total is None else pytest.approx(total))


def test_parameters_and_stored_queue_are_used(spark, sf, monkeypatch):
    denial_jobs.weekly_denial_reports(spark, sf).count()
    monkeypatch.setattr(context, "claims_run", lambda *a, **k: pytest.fail("the stored queue was not used"))
    small = denial_jobs.weekly_denial_reports(spark, sf, cfg=ClaimsConfig(queue_size=3, tickets=2))
    rows = {r["export"]: r["n_rows"] for r in small.collect()}
    assert rows["triage_workqueue"] == rows["recovery_workqueue"] == 3 and rows["ticket_pack"] == 2


def test_denied_only_leaves_out_merely_allowed_claims(spark, sf):
    from claimwise.operators.denials import denial_candidates

    queue = context.claims_run(spark, sf).workqueue
    merely = "top_denial_group = 'Allowed' and top_denial_prcsg is null and not p_denial > 0"
    assert denial_candidates(queue).where(merely).count() > 0 == denial_candidates(queue, denied_only=True).where(merely).count()


SINGLE_REPORTS = [
    (denial_jobs.denials_triage_report_job, "triage", {"triage_summary", "triage_workqueue", "bucket_week_deltas"}),
    (
        denial_jobs.denials_prevention_report_job,
        "prevention",
        {"prevention_summary", "bucket_week_deltas", "stability", "prevention_scenarios", "prevention_levers"},
    ),
    (denial_jobs.denials_rci_report_job, "rci", {"root_cause_summary", "top_patterns", "ticket_pack"}),
    (
        denial_jobs.denials_recovery_report_job,
        "recovery",
        {"recovery_summary", "recovery_workqueue", "aging_bands", "recovery_stability", "queue_outcomes", "opportunity_sizing"},
    ),
]


@pytest.mark.parametrize("job,report,exports", SINGLE_REPORTS, ids=[r[1] for r in SINGLE_REPORTS])
def test_single_report_exports_its_tables(spark, sf, job, report, exports):
    rows = job(spark, sf).collect()
    folder = context.claims_run(spark, sf).export_dir(report)
    assert set(os.listdir(folder)) == exports
    tables = {name: spark.read.option("header", True).csv(f"{folder}/{name}") for name in exports}
    assert all(table.count() > 0 for table in tables.values())
    main = next(t for t in tables.values() if set(rows[0].asDict()) <= set(t.columns) and t.count() == len(rows))
    key = rows[0].__fields__[0]
    assert {r[key] for r in main.collect()} == {str(r[key]) for r in rows}


def test_levers_and_pattern_mix_follow_the_summaries(spark, sf):
    levers = denial_jobs.prevention_levers_job(spark, sf).collect()
    top = denial_jobs.prevention_summary_job(spark, sf).where("rank <= 2").collect()
    assert sorted((r["rank"], r["denial_bucket"]) for r in levers) == sorted((r["rank"], r["denial_bucket"]) for r in top)
    assert all(value is not None for r in levers for value in r)
    mix = denial_jobs.pattern_mix_job(spark, sf)
    first = {r["denial_bucket"] for r in denial_jobs.root_cause_summary_job(spark, sf).where("rank <= 2").collect()}
    assert {r["denial_bucket"] for r in mix.collect()} <= first
