"""Triage against first-in-first-out on claims made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from claimwise.operators import experiment as ex

AS_OF = dt.date(2024, 6, 1)
CLAIMS = "desynpuf_id string, clm_id string, at_risk_amt double, aging_days long, top_denial_group string, top_hcpcs string"
OUTCOMES = (
    "claim_id string, resolution_status string, resolution_type string, resolved_date string, "
    "realized_recovery_amt string, notes string"
)


def claims(n=900):
    rng = random.Random(4)
    hcpcs = lambda: rng.choice(["99213", "99214", "90801", "J1100", None])
    rows = [(f"M{i % 7}", f"C{i:04d}", float(rng.randrange(1, 400)), rng.randrange(60, 240), None, hcpcs()) for i in range(n)]
    never = [("M1", "YOUNG", 900.0, 59, None, "99213"), ("M1", "MSP", 900.0, 90, "MSP/COB", "99213"), ("M1", "NONE", 0.0, 90, None, None)]
    return rows + never


def test_both_arms_work_the_same_strata_in_their_own_order(spark):
    rows = claims()
    worked = ex.assigned_claims(spark.createDataFrame(rows, CLAIMS), AS_OF, 200).collect()
    mix = {arm: Counter((r.svc_month, r.code_group) for r in worked if r.arm == arm) for arm in ex.ARMS}
    assert mix["triage"] == mix["fifo"] and 150 < sum(mix["fifo"].values()) <= 200
    assert not {"YOUNG", "MSP", "NONE"} & {r.clm_id for r in worked}

    # every claim's arm, seen by working all of them
    everyone = ex.assigned_claims(spark.createDataFrame(rows, CLAIMS), AS_OF, 10_000).collect()
    known = {r[1]: r for r in rows}
    groups = defaultdict(list)
    for r in everyone:
        groups[r.arm, r.svc_month, r.code_group].append(known[r.clm_id])
    chosen = {r.clm_id for r in worked}
    for (arm, *_), members in groups.items():
        value = 2 if arm == "triage" else 3
        taken = [m[value] for m in members if m[1] in chosen]
        left = [m[value] for m in members if m[1] not in chosen]
        # the smaller arm is seen whole; of the larger one, those seen come first too
        assert not taken or not left or min(taken) >= max(left)


def test_values_and_intervals(spark):
    rows = claims()
    # outcomes close the gap of claims with much at risk, and a quarter of the others' gap
    outcomes = [(r[1], "RECOVERED" if r[2] > 200 else "pending", "APPEAL", "2024-06-10", str(r[2] if r[2] > 200 else r[2] / 4), None) for r in rows]
    wq, outs = spark.createDataFrame(rows, CLAIMS), spark.createDataFrame(outcomes, OUTCOMES)
    found = ex.triage_vs_fifo(wq, outs, AS_OF, capacity=200)
    got = {(r.arm, r.measure): r for r in found.collect()}
    worked = ex.assigned_claims(wq, AS_OF, 200).collect()
    for arm in ex.ARMS:
        risk = [r.at_risk_amt for r in worked if r.arm == arm]
        mean = sum(1 if x > 200 else round(round(x / 4, 2) / x, 8) for x in risk) / len(risk)
        assert got[arm, "gap_closure"].value == pytest.approx(mean, abs=1e-4)
        assert got[arm, "closed"].value == pytest.approx(sum(x > 200 for x in risk) / len(risk))
        assert got[arm, "closed"].n_worked == len(risk)
        # near the normal interval of a share
        p = got[arm, "closed"].value
        half = 1.96 * (p * (1 - p) / len(risk)) ** 0.5
        assert got[arm, "closed"].high - got[arm, "closed"].low == pytest.approx(2 * half, rel=0.25)
    gain = got["difference", "closed"]
    assert gain.value == pytest.approx(got["triage", "closed"].value - got["fifo", "closed"].value)
    assert 0 < gain.low < gain.value < gain.high

    again = ex.triage_vs_fifo(wq.repartition(5, "at_risk_amt"), outs.repartition(3), AS_OF, capacity=200)
    assert {(r.arm, r.measure): r for r in again.collect()} == got


def test_no_claims_or_outcomes(spark):
    none = spark.createDataFrame([], OUTCOMES)
    got = ex.triage_vs_fifo(spark.createDataFrame(claims(50), CLAIMS), none, AS_OF, capacity=20).collect()
    assert {r.value for r in got} == {0.0}
    assert ex.triage_vs_fifo(spark.createDataFrame([], CLAIMS), none, AS_OF).count() == 0
