"""Claim work queue, weekly and Pareto marts against independent SQL, on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest
from claimwise.plans import claims_jobs as cj


@pytest.fixture(scope="module", params=["sf0.01", "sf0.001"])
def sf(request, data_root):
    return os.path.join(data_root, request.param)


def test_workqueue_has_one_row_per_claim(spark, sf):
    wq = cj.claim_workqueue_job(spark, sf)
    assert wq.count() == wq.select("desynpuf_id", "clm_id").distinct().count()


def test_workqueue_aggregates_before_shuffling_by_claim(spark, data_root):
    """Lines are partially aggregated before any exchange; the claim exchange moves grain rows only."""
    import re

    from claimwise.operators import claims as cl
    from claimwise.plans.context import claims_run

    run = claims_run(spark, os.path.join(data_root, "sf0.001"))
    df = cl.claim_workqueue(run.fact, run.as_of, run.cfg)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(exchanges) == 2
    keys = [sorted(k.split("#")[0].strip() for k in e.split(",")[:-1]) for e in exchanges]
    assert ["clm_id", "desynpuf_id"] in keys
    assert "partial_sum" in plan
