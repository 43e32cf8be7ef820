"""Data-quality checks: agreement with SQL on real tables, and each check catching a planted fault."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from claimwise.operators import quality as qc
from claimwise.operators import quality_sql as q
from claimwise.plans import quality_jobs as qj

from .oracle import assert_same_rows, duck

CASES = [
    (qj.cob_leakage_check_job, q.COB_LEAKAGE_CHECK_SQL),
    (qj.claim_sample_job, q.CLAIM_SAMPLE_SQL),
    (qj.maturity_check_job, q.MATURITY_CHECK_SQL),
    (qj.workqueue_identity_check_job, q.WORKQUEUE_IDENTITY_CHECK_SQL),
    (qj.drivers_present_check_job, q.DRIVERS_PRESENT_CHECK_SQL),
    (qj.data_receipt_job, q.DATA_RECEIPT_SQL),
]


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_matches_sql(spark, sf, job, sql):
    assert_same_rows(job(spark, sf), duck(sf), sql)


def test_suite_passes_on_clean_run(spark, sf):
    out = qj.claims_quality_suite_job(spark, sf)
    assert out.filter(~F.col("passed")).count() == 0
    assert out.count() == 19


def test_reconciliations_empty_on_clean_run(spark, sf):
    assert qj.claim_reconciliation_job(spark, sf).count() == 0
    assert qj.weekly_reconciliation_job(spark, sf).count() == 0


def test_overview_check_catches_wrong_arrow(spark, sf):
    from claimwise.plans.context import claims_run

    run = claims_run(spark, sf)
    flipped = F.translate("at_risk_wow_label", "▲▼", "▼▲")
    for label, violations in ((F.col("at_risk_wow_label"), 0), (flipped, 1), (F.lit("—"), 1), (F.lit(None).cast("string"), 1)):
        checks = qc.overview_checks(run.overview.withColumn("at_risk_wow_label", label), run.complete)
        assert {r["check"]: r["violations"] for r in checks.collect()} == {
            "one_row": 0,
            "anchor": 0,
            "kpis_present": 0,
            "deltas_iff_prior": 0,
            "wow_rate": 0,
            "arrow_signs": violations,
            "mix_flag_valid": 0,
        }


def test_trend_check_catches_each_fault(spark, sf):
    from claimwise.plans.context import claims_run

    run = claims_run(spark, sf)
    weekly, complete = run.weekly, run.complete
    inside = complete.where("in_last_52_complete_weeks").agg(F.max("week_start")).first()[0]
    there = F.col("week_start") == F.lit(inside)

    def found(weekly, complete):
        return {r["check"]: r["violations"] for r in qc.trend_series_check(weekly, complete).collect() if r["violations"]}

    assert found(weekly, complete) == {}
    for ratio in ("denial_rate", "allowed_per_claim", "proxy_pct_allowed"):
        assert found(weekly.withColumn(ratio, F.when(~there, F.col(ratio))), complete) == {"ratios_present": 1}
    more = F.when(there, F.col("payer_allowed_amt") + 1).otherwise(F.col("payer_allowed_amt"))
    assert found(weekly.withColumn("payer_allowed_amt", more), complete) == {"measures_equal": 1}
    high = F.when(there, F.lit(1e6)).otherwise(F.col("trailing_median_n_claims"))
    assert found(weekly, complete.withColumn("trailing_median_n_claims", high)) == {"threshold": 1}
    assert found(weekly, complete.withColumn("in_last_52_complete_weeks", there)) == {"flagged_weeks": 1}


def test_identity_check_catches_broken_gap(spark, sf):
    from claimwise.plans.context import claims_run

    wq = claims_run(spark, sf).workqueue
    broken = wq.withColumn(
        "payer_yield_gap_amt",
        F.when(F.col("clm_id") == F.lit(wq.first()["clm_id"]), F.col("payer_yield_gap_amt") + 5).otherwise(
            F.col("payer_yield_gap_amt")
        ),
    )
    assert qc.workqueue_identity_check(broken).count() >= 1


def test_reconciliation_catches_damaged_mart(spark, sf):
    from claimwise.plans.context import claims_run

    run = claims_run(spark, sf)
    damaged = run.workqueue.withColumn("payer_allowed_amt", F.col("payer_allowed_amt") + 1)
    out = qc.claim_reconciliation(damaged, run.fact)
    assert out.filter(F.col("measure") == "allowed").count() == qc.claim_sample(run.workqueue).filter(
        F.col("clm_id").isNotNull()
    ).join(run.workqueue.filter(F.col("payer_allowed_amt").isNotNull()), ["desynpuf_id", "clm_id"]).count()


def test_weekly_reconciliation_catches_damaged_week(spark, sf):
    from claimwise.plans.context import claims_run

    run = claims_run(spark, sf)
    first = run.complete.agg(F.min("week_start")).first()[0]
    damaged = run.complete.withColumn(
        "payer_allowed_amt",
        F.when(F.col("week_start") == F.lit(first), F.col("payer_allowed_amt") + 10).otherwise(F.col("payer_allowed_amt")),
    )
    out = qc.weekly_reconciliation(run.fact, damaged, run.as_of, run.cfg)
    assert out.filter((F.col("week_start") == F.lit(first)) & (F.col("measure") == "allowed")).count() == 1
    assert out.filter("is_max").count() >= 1


def test_leakage_check_catches_msp_in_denials(spark):
    df = spark.createDataFrame(
        [(True, True, True), (True, False, False), (False, True, True), (None, None, None)],
        "is_msp_cob boolean, is_denial_rate boolean, is_comparable boolean",
    )
    got = {r["check"]: r["violations"] for r in qc.cob_leakage_check(df).collect()}
    assert got == {"msp_in_denials": 1, "msp_in_comparable": 1, "msp_not_excluded_total": 2}


def test_maturity_check_catches_immature_week(spark):
    weekly = spark.createDataFrame([(dt.date(2024, 4, 1),), (dt.date(2024, 1, 1),)], "week_start date")
    out = qc.maturity_check(weekly, dt.date(2024, 5, 1)).collect()
    assert [r["week_start"] for r in out] == [dt.date(2024, 4, 1)]


def test_drivers_check_treats_na_as_missing(spark):
    weekly = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 10.0, "N/A", "A1"), (dt.date(2024, 1, 8), 10.0, "X", "A1"), (dt.date(2024, 1, 15), 0.0, None, None)],
        "week_start date, denied_potential_allowed_proxy_amt double, top1_denial_group string, top1_hcpcs string",
    )
    wq = spark.createDataFrame(
        [("C1", 5.0, None), ("C2", 5.0, "Noncovered")], "clm_id string, denied_potential_allowed_proxy_amt double, top_denial_group string"
    )
    out = qc.drivers_present_check(weekly, wq).collect()
    assert sorted((r["kind"], r["week_start"], r["clm_id"]) for r in out) == [
        ("claim", None, "C1"),
        ("week", dt.date(2024, 1, 1), None),
    ]


def test_suite_fails_run_on_violation(spark):
    bad = spark.createDataFrame([("x", 2)], "check string, violations long")
    ok = spark.createDataFrame([("msp_not_excluded_total", 9)], "check string, violations long")
    out = qc.quality_suite([bad, ok], {})
    assert {r["check"]: r["passed"] for r in out.collect()} == {"x": False, "msp_not_excluded_total": True}


def test_sample_is_about_one_in_modulus(spark, sf):
    from claimwise.plans.context import claims_run

    wq = claims_run(spark, sf).workqueue
    n, k = wq.count(), qc.claim_sample(wq, 10).count()
    assert 0.05 * n < k < 0.15 * n
