"""Staging results against independent SQL, on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from claimwise.operators import staging_sql as q
from claimwise.plans import staging_jobs as sj

from .oracle import assert_same_rows, duck

CASES = [
    (sj.claim_lines_job, q.CLAIM_LINES_SQL),
    (sj.enriched_claim_lines_job, q.ENRICHED_CLAIM_LINES_SQL),
    (sj.procedure_allowed_baseline_job, q.PROCEDURE_BASELINE_SQL),
    (sj.fallback_allowed_baselines_job, q.FALLBACK_BASELINES_SQL),
    (sj.denied_line_proxy_job, q.DENIED_LINE_PROXY_SQL),
    (sj.build_line_fact_job, q.LINE_FACT_SQL),
    (sj.unknown_code_share_job, q.UNKNOWN_CODE_SHARE_SQL),
    (sj.duplicate_line_keys_job, q.DUPLICATE_LINE_KEYS_SQL),
    (sj.ingest_carrier_claims_job, q.INGEST_CARRIER_CLAIMS_SQL),
]


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_staging_matches_sql(spark, sf, job, sql):
    df = job(spark, sf)
    assert_same_rows(df, duck(sf), sql)


def test_approx_baseline_rank_error(spark, sf):
    """The approximate median's rank lies within 1% of n of the exact median position."""
    from pyspark.sql import functions as F

    from claimwise.operators import baseline as bl
    from claimwise.plans.context import claims_run

    run = claims_run(spark, sf)
    approx = bl.approx_procedure_baseline(run.enriched)
    priced = bl.priced_lines(run.enriched).select("hcpcs_cd", "payer_allowed_line")
    j = priced.join(approx, "hcpcs_cd")
    stats = j.groupBy("hcpcs_cd", "n_lines", "approx_median_payer_allowed").agg(
        F.count_if(F.col("payer_allowed_line") < F.col("approx_median_payer_allowed")).alias("below"),
        F.count_if(F.col("payer_allowed_line") <= F.col("approx_median_payer_allowed")).alias("upto"),
    )
    bad = stats.filter(
        (F.col("upto") == F.col("below"))  # not an input value
        | (F.col("below") + 1 > F.ceil(F.col("n_lines") / 2) + F.ceil(F.col("n_lines") * 0.01))
        | (F.col("upto") < F.ceil(F.col("n_lines") / 2) - F.ceil(F.col("n_lines") * 0.01))
    )
    assert bad.count() == 0
