"""Hand-checkable cases with known answers, on rows built here (made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimwise.config import ClaimsConfig
from claimwise.operators import claims as cl
from claimwise.operators import denials as dn
from claimwise.operators import fact as fa
from claimwise.operators import lines as ln
from claimwise.operators import quality as qc
from claimwise.operators import weekly as wk
from claimwise.plans.staging_jobs import unknown_code_share
from claimwise.sources.readers import PROCESSING_CODE_SCHEMA

LINE_SCHEMA = (
    "desynpuf_id string, clm_id string, line_num int, svc_dt date, hcpcs_cd string, line_prcsg_ind_cd string, "
    "allowed_amt decimal(18,2), deductible_amt decimal(18,2), coinsurance_amt decimal(18,2), "
    "nch_pmt_amt decimal(18,2), primary_payer_paid_amt decimal(18,2)"
)


def _d(x):
    return Decimal(str(x))


@pytest.fixture(scope="module")
def codes(spark):
    rows = [
        ("A", "ALLOWED", "Allowed", "Allowed", "None - claim allowed", False, False),
        ("C", "DENIAL", "Noncovered", "Preventable", "Coverage verification / ABN workflow", True, False),
        ("D", "DENIAL", "Other Denial", "Preventable", "Specialist review", True, False),
        ("S", "MSP_COB", "MSP/COB", "Coordination of Benefits", "Route to COB specialist", False, False),
        ("M", "ADMIN", "Administrative", "Administrative", "Duplicate - exclude", False, False),
        ("B", "BENEFITS_EXHAUSTED", "Benefits Exhausted", "Administrative", "Track separately", False, True),
    ]
    return spark.createDataFrame(rows, PROCESSING_CODE_SCHEMA)


def test_six_lines_reach_all_three_proxy_tiers(spark, codes):
    day = dt.date
    rows = [
        ("A1", "C100", 1, day(2024, 1, 2), "A1234", "A", 120, 20, 10, 70, 10),
        ("A1", "C100", 2, day(2024, 1, 2), "A1234", "C", 0, 0, 0, 0, 0),
        ("A1", "C100", 3, day(2024, 1, 3), "B5678", "C", 0, 0, 0, 0, 0),
        ("B2", "C200", 1, day(2024, 1, 10), "C9999", "C", 0, 0, 0, 0, 0),
        ("B2", "C200", 2, day(2024, 1, 10), "C9999", "A", 150, 30, 20, 90, -5),
        ("B2", "C200", 3, day(2024, 1, 11), "D1111", "A", 80, 0, 0, 60, 0),
    ]
    lines = spark.createDataFrame([r[:6] + tuple(_d(x) for x in r[6:]) for r in rows], LINE_SCHEMA)
    # The baseline is supplied, as a frozen baseline would be.
    baseline = spark.createDataFrame(
        [("A1234", _d(85), 150, True), ("B5600", _d(60), 120, True), ("C9999", _d(40), 10, False)],
        "hcpcs_cd string, median_payer_allowed decimal(18,2), n_lines long, is_supported boolean",
    )
    fact = fa.line_fact(ln.enrich_lines(lines), codes, baseline)
    proxy = {
        (r["clm_id"], r["line_num"]): (float(r["denied_expected_allowed_line"]), r["expected_source"])
        for r in fact.filter("eligible_for_denial_proxy").collect()
    }
    assert proxy == {("C100", 2): (85.0, "HCPCS"), ("C100", 3): (60.0, "HCPCS3"), ("C200", 1): (60.0, "GLOBAL")}
    wq = {r["clm_id"]: r for r in cl.claim_workqueue(fact, dt.date(2024, 2, 1)).collect()}
    c100, c200 = wq["C100"], wq["C200"]
    assert (float(c100["payer_allowed_amt"]), float(c100["observed_paid_amt"])) == (90.0, 80.0)
    assert (float(c100["payer_yield_gap_amt"]), float(c100["denied_potential_allowed_proxy_amt"])) == (10.0, 145.0)
    assert float(c100["at_risk_amt"]) == 155.0 and c100["p_denial"] == pytest.approx(2 / 3)
    assert (c100["top_hcpcs"], c100["top_denial_group"]) == ("A1234", "Noncovered")
    assert (float(c200["payer_allowed_amt"]), float(c200["observed_paid_amt"])) == (180.0, 150.0)
    assert (float(c200["payer_yield_gap_amt"]), float(c200["recoupment_amt"])) == (30.0, 5.0)
    assert float(c200["at_risk_amt"]) == 90.0 and c200["p_denial"] == pytest.approx(1 / 3)
    assert (c200["top_hcpcs"], c200["top_denial_group"]) == ("C9999", "Noncovered")


def test_null_amounts_keep_a_denied_line_out_of_the_proxy(spark, codes):
    """A NULL part leaves payer-allowed NULL, so the line is not proxy-eligible."""
    rows = [("M", "C1", 1, dt.date(2024, 1, 2), "A1234", "C", None, _d(0), _d(0), _d(0), _d(0))]
    lines = ln.enrich_lines(spark.createDataFrame(rows, LINE_SCHEMA)).first()
    assert lines["payer_allowed_line"] is None and lines["eligible_for_denial_proxy"] is False


def test_code_flags_for_null_unknown_and_symbol_codes(spark):
    rows = [("M", "C1", i + 1, dt.date(2024, 1, 2), "X", c, _d(1), _d(0), _d(0), _d(1), _d(0))
            for i, c in enumerate([None, "12", "H", "#", "S", "C"])]
    got = {r["line_prcsg_ind_cd"]: r for r in ln.enrich_lines(spark.createDataFrame(rows, LINE_SCHEMA)).collect()}
    assert got[None]["is_excluded"] is True and got[None]["is_denial_rate"] is None and got[None]["prcsg_bucket"] == "OTHER"
    assert got["12"]["is_unknown_prcsg"] is True and got["12"]["prcsg_bucket"] == "UNKNOWN"
    assert got["H"]["is_excluded"] is True
    assert got["#"]["is_msp_cob"] is True and got["#"]["is_excluded"] is False
    assert got["S"]["prcsg_bucket"] == "MSP_COB" and got["C"]["prcsg_bucket"] == "DENIAL"


def test_slot_rules_dates_and_negative_only_slots(spark):
    """Date 0 falls back to the from-date, 20100230 is invalid, and a code-less negative-only slot is dropped."""
    from claimwise.sources.readers import RAW_CLAIM_SCHEMA

    base = {f.name: None for f in RAW_CLAIM_SCHEMA.fields}
    r1 = dict(base, desynpuf_id="M", clm_id="1", clm_from_dt=20100105, clm_thru_dt=0,
              hcpcs_cd_1="99213", line_prcsg_ind_cd_1="A", line_alowd_chrg_amt_1=10.0,
              line_nch_pmt_amt_2=-4.0, line_alowd_chrg_amt_13=3.0)
    r2 = dict(base, desynpuf_id="M", clm_id="2", clm_from_dt=20100230, clm_thru_dt=20100230, hcpcs_cd_1="99213")
    wide = spark.createDataFrame([r1, r2], RAW_CLAIM_SCHEMA)
    got = sorted((r["clm_id"], r["line_num"], r["svc_dt"]) for r in ln.claim_lines(wide).collect())
    assert got == [("1", 1, dt.date(2010, 1, 5)), ("1", 13, dt.date(2010, 1, 5))]


def test_published_denial_rate_case(spark, codes):
    """12 weekly Tuesdays of 80 A, 10 C, 5 S, 3 M, 1 B, 1 NULL; as-of 2024-05-01."""
    mix = [("A", 80), ("C", 10), ("S", 5), ("M", 3), ("B", 1), (None, 1)]
    rows = []
    for w in range(12):
        day = dt.date(2024, 1, 2) + dt.timedelta(weeks=w)
        n = 0
        for code, k in mix:
            for _ in range(k):
                n += 1
                rows.append((f"M{n}", f"W{w}C{n}", 1, day, "A1234", code, _d(100), _d(0), _d(0), _d(80), _d(0)))
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    enriched = ln.enrich_lines(lines)
    baseline = spark.createDataFrame(
        [("A1234", _d(100), 960, True)], "hcpcs_cd string, median_payer_allowed decimal(18,2), n_lines long, is_supported boolean"
    )
    fact = fa.line_fact(enriched, codes, baseline)
    weekly = wk.weekly_exec_kpis(fact, dt.date(2024, 5, 1), ClaimsConfig())
    rates = [r["denial_rate"] for r in weekly.collect()]
    assert len(rates) == 9 and all(r == pytest.approx(10 / 90) for r in rates)
    shares = [r["unknown_share"] for r in unknown_code_share(lines).collect()]
    assert len(shares) == 12 and all(s == pytest.approx(0.01) for s in shares)
    leak = {r["check"]: r["violations"] for r in qc.cob_leakage_check(enriched).collect()}
    assert leak["msp_in_denials"] == 0 and leak["msp_in_comparable"] == 0


def test_published_score_examples(spark):
    """Other Denial, $6,550, older than 90 days: triage 3,930; recovery 1,965."""
    df = spark.createDataFrame([("OTHER_PROXY", 120, _d(6550))], "b string, aging long, amt decimal(18,2)")
    r = df.select(
        (F.col("amt") * dn.bucket_weight(F.col("b"))).alias("p"),
        (F.col("amt") * dn.bucket_weight(F.col("b")) * dn.time_weight(F.col("aging"))).alias("r"),
    ).first()
    assert float(r["p"]) == 3930.0 and float(r["r"]) == 1965.0


def test_time_weight_edges(spark):
    df = spark.createDataFrame([(a,) for a in (30, 31, 60, 61, 90, 91, 10001, -3)], "aging long")
    got = [float(r[0]) for r in df.select(dn.time_weight(F.col("aging"))).collect()]
    assert got == [1.0, 0.9, 0.9, 0.75, 0.75, 0.5, 0.5, 1.0]


def test_keyword_rules_reach_every_bucket(spark):
    cases = {
        "Noncovered|Coverage verification / ABN workflow|C": "AUTH_ELIG",
        "Bundled / No Pay|Modifier / bundling guardrails|Z": "CODING_DOC",
        "Late|File the appeal|X": "TIMELY_FILING",
        "Dup claim|Void|M": "DUPLICATE",
        "Contract rate|Review|X": "CONTRACTUAL",
        "Other Denial|Specialist review|D": "OTHER_PROXY",
    }
    rows = [tuple(k.split("|")) for k in cases]
    df = spark.createDataFrame(rows, "top_denial_group string, top_next_best_action string, top_denial_prcsg string")
    got = {
        f"{r['top_denial_group']}|{r['top_next_best_action']}|{r['top_denial_prcsg']}": r["denial_bucket"]
        for r in dn.classify_denials(df).collect()
    }
    assert got == cases


def test_top_bucket_overlap_modes_differ(spark):
    """With no prior week, only the recovery rule (zero scores admitted) still finds prior buckets."""
    rows = [
        ("M1", "C1", "CODING_DOC", "current", _d(50), _d(50)),
        ("M2", "C2", "AUTH_ELIG", "current", _d(30), _d(30)),
        ("M3", "C3", "OTHER_PROXY", "current", _d(6), _d(6)),
    ]
    split = spark.createDataFrame(
        rows,
        "desynpuf_id string, clm_id string, denial_bucket string, period string, "
        "priority_score decimal(18,2), recovery_score decimal(18,2)",
    )
    got = {r["mode"]: (r["overlap"], r["stability"]) for r in dn.top_bucket_overlap(split).collect()}
    assert got["triage"] == (0, "LOW")
    assert got["prevention"] == (0, "LOW")
    assert got["recovery"] == (2, "HIGH")  # zero-filled prior ranks by bucket name: AUTH_ELIG, CODING_DOC


def test_prevention_takes_prior_pair_in_current_order(spark):
    rows = [
        ("a", "1", "CODING_DOC", "current", _d(50)), ("b", "2", "AUTH_ELIG", "current", _d(40)),
        ("c", "3", "OTHER_PROXY", "current", _d(30)),
        ("d", "4", "OTHER_PROXY", "prior", _d(90)), ("e", "5", "AUTH_ELIG", "prior", _d(80)),
        ("f", "6", "CODING_DOC", "prior", _d(1)),
    ]
    split = spark.createDataFrame(
        [r + (r[4],) for r in rows],
        "desynpuf_id string, clm_id string, denial_bucket string, period string, "
        "priority_score decimal(18,2), recovery_score decimal(18,2)",
    )
    got = {r["mode"]: r["overlap"] for r in dn.top_bucket_overlap(split).collect()}
    # triage: current {CODING_DOC, AUTH_ELIG} vs prior {OTHER_PROXY, AUTH_ELIG} -> 1
    # prevention: prior pair in current order with prior > 0 -> {CODING_DOC, AUTH_ELIG} -> 2
    assert got["triage"] == 1 and got["prevention"] == 2


def test_hot_claim_delivered_many_times_scales_money_and_keeps_drivers(spark, codes):
    """One claim repeated 600 times across 16 partitions: money x600, same ratio and drivers, others unchanged."""
    day = dt.date
    hot = [
        ("H1", "C900", 1, day(2024, 1, 2), "A1234", "A", 120, 20, 10, 70, 10),
        ("H1", "C900", 2, day(2024, 1, 2), "A1234", "C", 0, 0, 0, 0, 0),
        ("H1", "C900", 3, day(2024, 1, 3), None, "D", 0, 0, 0, 0, 0),
    ]
    others = [
        ("B2", "C200", 1, day(2024, 1, 10), "C9999", "C", 0, 0, 0, 0, 0),
        ("B2", "C200", 2, day(2024, 1, 10), "C9999", "A", 150, 30, 20, 90, -5),
        ("E5", "C500", 1, day(2024, 1, 12), "D1111", None, 40, 0, 0, 40, 0),
    ]
    baseline = spark.createDataFrame(
        [("A1234", _d(85), 150, True), ("C9999", _d(40), 10, False)],
        "hcpcs_cd string, median_payer_allowed decimal(18,2), n_lines long, is_supported boolean",
    )

    def queue(rows, copies):
        data = [r[:6] + tuple(_d(x) for x in r[6:]) for r in rows]
        lines = spark.createDataFrame(data * copies, LINE_SCHEMA).repartition(16)
        fact = fa.line_fact(ln.enrich_lines(lines), codes, baseline)
        return {r["clm_id"]: r for r in cl.claim_workqueue(fact, dt.date(2024, 2, 1)).collect()}

    once = queue(hot + others, 1)
    many = queue(hot * 600 + others, 1)
    money = ["payer_allowed_amt", "observed_paid_amt", "payer_yield_gap_amt", "recoupment_amt",
             "denied_potential_allowed_proxy_amt", "at_risk_amt"]
    for c in money:
        assert many["C900"][c] == once["C900"][c] * 600
    same = ["p_denial", "aging_days", "top_hcpcs", "top_denial_prcsg", "top_denial_group", "top_next_best_action"]
    for c in same:
        assert many["C900"][c] == once["C900"][c]
    for clm in ("C200", "C500"):
        assert many[clm] == once[clm]
