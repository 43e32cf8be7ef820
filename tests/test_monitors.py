"""Monitors against reference SQL, exact counts and ranks, and small feeds the tests build."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from claimwise.operators import monitors as mo
from claimwise.operators import monitors_sql as q
from claimwise.operators import summaries as sm
from claimwise.plans import monitor_jobs as mj
from claimwise.plans.context import claims_run

from .oracle import assert_same_rows, duck

CASES = [
    (mj.denial_policy_drift_job, q.DENIAL_POLICY_DRIFT_SQL),
    (mj.shift_confirmation_job, q.SHIFT_CONFIRMATION_SQL),
    (mj.denial_rate_shift_job, q.DENIAL_RATE_SHIFT_SQL),
    (mj.proxy_backtest_job, q.PROXY_BACKTEST_SQL),
    (mj.recovery_calibration_job, q.RECOVERY_CALIBRATION_SQL),
    (mj.presubmit_edits_job, q.PRESUBMIT_EDITS_SQL),
]


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_monitor_matches_sql(spark, sf, job, sql):
    assert_same_rows(job(spark, sf), duck(sf), sql)


def test_edit_summary_adds_up(spark, sf):
    edits = mj.presubmit_edits_job(spark, sf)
    summary = {r["edit"]: r for r in spark.table("presubmit_summary").collect()}
    assert sum(r["n_claims"] for r in summary.values()) == edits.count()
    denied = edits.where("edit = 'NO_PART_B' and p_denial > 0").count()
    assert summary["NO_PART_B"]["n_denied_claims"] == denied > 0


def test_copies_are_found_by_all_columns(spark):
    rows = [("m", "1", None, 5.0), ("m", "1", None, 5.0), ("m", "1", 5, None), ("m", "1", 5, None), ("m", "1 ", 5, None), ("m", "2", None, None)]
    wide = spark.createDataFrame(rows * 1 + [("m", "2", None, None)] * 500, "member string, claim string, a long, b double")
    got = [tuple(r) for r in mo.one_of_each_record(wide).collect()]
    assert sorted(got, key=repr) == sorted(set(rows), key=repr)


def test_redelivery_changes_nothing_without_copies(spark, data_root, tmp_path):
    small = os.path.join(data_root, "sf0.001")
    both = claims_run(spark, small).inputs.claims(spark).dropDuplicates()
    both.write.parquet(f"{tmp_path}/carrier_claims_a.parquet")
    both.limit(0).write.parquet(f"{tmp_path}/carrier_claims_b.parquet")
    spark.read.parquet(f"{small}/processing_codes.parquet").write.parquet(f"{tmp_path}/processing_codes.parquet")
    clean = {r["week_start"]: r for r in mj.redelivery_impact_job(spark, str(tmp_path)).collect()}
    measures = ["payer_allowed_amt", "observed_paid_amt", "at_risk_amt", "denial_rate"]
    for row in clean.values():
        assert row["n_extra_lines"] == 0
        assert all(row[f"{m}_all"] == row[f"{m}_once"] for m in measures)
    found = mj.redelivery_impact_job(spark, small).collect()
    assert sum(r["n_extra_lines"] for r in found) > 0
    assert all(r[f"{m}_once"] == clean[r["week_start"]][f"{m}_all"] for r in found for m in measures)


def test_merged_prices_keep_their_rank(spark, sf):
    lines = claims_run(spark, sf).fact.where("payer_allowed_line > 0 and hcpcs_cd is not null")
    amounts = {}
    for r in lines.select("hcpcs_cd", "svc_month", F.col("payer_allowed_line").cast("double").alias("x")).collect():
        amounts.setdefault(r["hcpcs_cd"], []).append((r["svc_month"].year * 12 + r["svc_month"].month, r["x"]))
    rows = mj.rolling_code_prices_job(spark, sf).collect()
    assert len(rows) == lines.select("hcpcs_cd", "svc_month").distinct().count()
    for r in rows:
        month = r["svc_month"].year * 12 + r["svc_month"].month
        for back, n, median in ((0, r["n_lines"], r["approx_median"]), (12, r["prior_n_lines"], r["prior_approx_median"])):
            found = [x for m, x in amounts[r["hcpcs_cd"]] if month - back - 12 < m <= month - back]
            assert n == len(found)
            if found:
                low, high = sum(x < median for x in found) + 1, sum(x <= median for x in found)
                middle, slack = -(-n // 2), -(-n // 100)
                assert low - slack <= middle <= high + slack and median in found
            else:
                assert median is None and r["change_pct"] is None


def test_active_members_near_exact_counts(spark, sf):
    run = claims_run(spark, sf)
    weeks = {}
    for r in mo.mature_lines(run.fact, run.as_of).select("week_start", "desynpuf_id", "clm_id").distinct().collect():
        weeks.setdefault(r["week_start"], set()).add((r["desynpuf_id"], r["clm_id"]))
    rows = mj.active_members_job(spark, sf).collect()
    assert len(rows) == 3 * len(weeks)
    for r in rows:
        first = r["week_start"] - dt.timedelta(days=7 * (r["window_weeks"] - 1))
        claims = set().union(*(ids for week, ids in weeks.items() if first <= week <= r["week_start"]))
        members = {m for m, _ in claims}
        assert abs(r["approx_n_claims"] - len(claims)) <= 0.04 * len(claims)
        assert abs(r["approx_n_members"] - len(members)) <= 0.04 * len(members)
    assert sm.active_members(sm.weekly_members(run.fact.limit(0), run.as_of)).count() == 0
