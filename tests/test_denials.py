"""Denial reports and recovery outcomes against independent SQL."""

from __future__ import annotations

import os

import pytest

from claimwise.operators import denials_sql as q
from claimwise.plans import denial_jobs as dj

from .oracle import assert_same_rows, duck

CASES = [
    (dj.scored_denials_job, q.SCORED_DENIALS_SQL),
    (dj.current_and_prior_weeks_job, q.CURRENT_AND_PRIOR_WEEKS_SQL),
    (dj.triage_summary_job, q.TRIAGE_SUMMARY_SQL),
    (dj.triage_workqueue_job, q.TRIAGE_WORKQUEUE_SQL),
    (dj.bucket_week_deltas_job, q.BUCKET_WEEK_DELTAS_SQL),
    (dj.top_bucket_overlap_job, q.TOP_BUCKET_OVERLAP_SQL),
    (dj.triage_scenarios_job, q.TRIAGE_SCENARIOS_SQL),
    (dj.unclassified_drilldown_job, q.UNCLASSIFIED_DRILLDOWN_SQL),
    (dj.prevention_summary_job, q.PREVENTION_SUMMARY_SQL),
    (dj.prevention_scenarios_job, q.PREVENTION_SCENARIOS_SQL),
    (dj.recovery_summary_job, q.RECOVERY_SUMMARY_SQL),
    (dj.recovery_workqueue_job, q.RECOVERY_WORKQUEUE_SQL),
    (dj.recovery_stability_job, q.RECOVERY_STABILITY_SQL),
    (dj.aging_bands_job, q.AGING_BANDS_SQL),
    (dj.root_cause_patterns_job, q.ROOT_CAUSE_PATTERNS_SQL),
    (dj.root_cause_summary_job, q.ROOT_CAUSE_SUMMARY_SQL),
    (dj.top_patterns_job, q.TOP_PATTERNS_SQL),
    (dj.ticket_pack_job, q.TICKET_PACK_SQL),
    (dj.owner_workload_job, q.OWNER_WORKLOAD_SQL),
    (dj.action_rollup_job, q.ACTION_ROLLUP_SQL),
    (dj.evidence_checklist_job, q.EVIDENCE_CHECKLIST_SQL),
    (dj.top_n_with_other_job, q.TOP_N_WITH_OTHER_SQL),
    (dj.load_recovery_outcomes_job, q.LOAD_RECOVERY_OUTCOMES_SQL),
    (dj.queue_outcomes_job, q.QUEUE_OUTCOMES_SQL),
    (dj.outcome_metrics_job, q.OUTCOME_METRICS_SQL),
    (dj.opportunity_sizing_job, q.OPPORTUNITY_SIZING_SQL),
    (dj.capacity_plan_job, q.CAPACITY_PLAN_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "sf0.001"])
def sf(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_denial_report_matches_sql(spark, sf, job, sql):
    assert_same_rows(job(spark, sf), duck(sf), sql)
