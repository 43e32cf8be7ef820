"""Reference SQL (DuckDB dialect) for the claim work queue and the weekly and Pareto marts.

Written independently of the DataFrame code; tests run both and compare.
``MART_CTES`` extends the staging chain with the marts.
"""

from __future__ import annotations

from .staging_sql import with_ctes
from .weekly import DEFINITIONS, WOW_LABELS


def _top(name: str, key: str, value: str, where: str = "TRUE", alias: str | None = None) -> str:
    return f"""{name} AS (
  SELECT desynpuf_id, clm_id, {key} AS {alias or key} FROM (
    SELECT desynpuf_id, clm_id, {key}, row_number() OVER (
      PARTITION BY desynpuf_id, clm_id ORDER BY t DESC NULLS LAST, {key} ASC NULLS LAST) AS rn
    FROM (SELECT desynpuf_id, clm_id, {key}, SUM({value}) AS t FROM fact WHERE {where} GROUP BY 1, 2, 3))
  WHERE rn = 1)"""


def _driver_cols() -> str:
    out = []
    for dim in ("denial_group", "next_best_action", "hcpcs"):
        for k in (1, 2, 3):
            out.append(
                f"COALESCE(MAX(CASE WHEN r.dim = '{dim}' AND r.rk = {k} THEN r.value END), 'N/A') AS top{k}_{dim}"
            )
    return ",\n    ".join(out)


MART_CTES = f"""
wq_tot AS (
  SELECT desynpuf_id, clm_id, SUM(payer_allowed_line) AS a, SUM(observed_payer_paid_line) AS p,
         SUM(recoupment_amt) AS r, COALESCE(SUM(denied_expected_allowed_line), 0) AS d,
         COUNT(*) FILTER (WHERE is_denial_rate) AS nd, COUNT(*) FILTER (WHERE is_comparable) AS nc,
         MIN(svc_dt) AS first_dt
  FROM fact GROUP BY 1, 2
),
{_top("wq_code", "hcpcs_cd", "at_risk_line", alias="top_hcpcs")},
{_top("wq_prcsg", "line_prcsg_ind_cd", "denied_expected_allowed_line", "is_denial_rate", "top_denial_prcsg")},
wq_pair AS (
  SELECT desynpuf_id, clm_id, denial_group AS top_denial_group, next_best_action AS top_next_best_action FROM (
    SELECT *, row_number() OVER (PARTITION BY desynpuf_id, clm_id
                                 ORDER BY t DESC NULLS LAST, denial_group, next_best_action) AS rn
    FROM (SELECT desynpuf_id, clm_id, denial_group, next_best_action, SUM(at_risk_line) AS t FROM fact
          WHERE denial_group IS NOT NULL AND next_best_action IS NOT NULL GROUP BY 1, 2, 3, 4))
  WHERE rn = 1
),
workqueue AS (
  SELECT t.desynpuf_id, t.clm_id, t.a AS payer_allowed_amt, t.p AS observed_paid_amt,
         CASE WHEN t.a - t.p < 0 THEN 0 ELSE t.a - t.p END AS payer_yield_gap_amt,
         t.r AS recoupment_amt, t.d AS denied_potential_allowed_proxy_amt,
         (CASE WHEN t.a - t.p < 0 THEN 0 ELSE t.a - t.p END) + t.d AS at_risk_amt,
         CASE WHEN t.nc = 0 THEN NULL ELSE t.nd::DOUBLE / t.nc END AS p_denial,
         CAST((SELECT as_of FROM params) - t.first_dt AS BIGINT) AS aging_days,
         c.top_hcpcs, pr.top_denial_prcsg, pa.top_denial_group, pa.top_next_best_action
  FROM wq_tot t
  LEFT JOIN wq_code c USING (desynpuf_id, clm_id)
  LEFT JOIN wq_prcsg pr USING (desynpuf_id, clm_id)
  LEFT JOIN wq_pair pa USING (desynpuf_id, clm_id)
),
mature AS (
  SELECT f.*, CAST(date_trunc('week', f.svc_dt) AS DATE) AS week_start
  FROM fact f WHERE f.svc_dt <= (SELECT as_of FROM params) - 60
),
claim_weeks AS (
  SELECT week_start, desynpuf_id, clm_id, SUM(payer_allowed_line) AS a, SUM(observed_payer_paid_line) AS p,
         SUM(recoupment_amt) AS r, SUM(denied_expected_allowed_line) AS d,
         COUNT(*) FILTER (WHERE is_denial_rate) AS nd, COUNT(*) FILTER (WHERE is_comparable) AS nc
  FROM mature GROUP BY 1, 2, 3
),
weekly0 AS (
  SELECT week_start, COUNT(*)::BIGINT AS n_claims, SUM(a) AS payer_allowed_amt, SUM(p) AS observed_paid_amt,
         SUM(r) AS recoupment_amt, COALESCE(SUM(d), 0) AS denied_potential_allowed_proxy_amt,
         SUM(nd)::BIGINT AS n_denial_lines, SUM(nc)::BIGINT AS n_comparable_lines
  FROM claim_weeks GROUP BY 1
),
weekly AS (
  SELECT *,
    CASE WHEN payer_allowed_amt - observed_paid_amt < 0 THEN 0 ELSE payer_allowed_amt - observed_paid_amt END
      AS payer_yield_gap_amt,
    CASE WHEN observed_paid_amt - payer_allowed_amt < 0 THEN 0 ELSE observed_paid_amt - payer_allowed_amt END
      AS overpay_amt,
    (CASE WHEN payer_allowed_amt - observed_paid_amt < 0 THEN 0 ELSE payer_allowed_amt - observed_paid_amt END)
      + denied_potential_allowed_proxy_amt AS at_risk_amt,
    n_denial_lines::DOUBLE / NULLIF(n_comparable_lines, 0) AS denial_rate,
    payer_allowed_amt::DOUBLE / NULLIF(n_claims, 0) AS allowed_per_claim,
    (CASE WHEN payer_allowed_amt - observed_paid_amt < 0 THEN 0 ELSE payer_allowed_amt - observed_paid_amt END)::DOUBLE
      / NULLIF(payer_allowed_amt::DOUBLE, 0) AS yield_gap_pct_allowed,
    (denied_potential_allowed_proxy_amt * 1000)::DOUBLE / NULLIF(n_claims, 0) AS proxy_per_1k_claims,
    denied_potential_allowed_proxy_amt::DOUBLE / NULLIF(payer_allowed_amt::DOUBLE, 0) AS proxy_pct_allowed,
    60::BIGINT AS maturity_days
  FROM weekly0
),
drv AS (
  SELECT week_start, 'denial_group' AS dim, denial_group AS value, at_risk_line FROM mature WHERE denial_group IS NOT NULL
  UNION ALL
  SELECT week_start, 'next_best_action', next_best_action, at_risk_line FROM mature WHERE next_best_action IS NOT NULL
  UNION ALL
  SELECT week_start, 'hcpcs', hcpcs_cd, at_risk_line FROM mature WHERE hcpcs_cd IS NOT NULL
),
drv_rk AS (
  SELECT *, row_number() OVER (PARTITION BY week_start, dim ORDER BY total DESC NULLS LAST, value) AS rk
  FROM (SELECT week_start, dim, value, SUM(at_risk_line) AS total FROM drv GROUP BY 1, 2, 3)
),
drivers AS (
  SELECT w.week_start,
    {_driver_cols()}
  FROM weekly w LEFT JOIN drv_rk r ON r.week_start = w.week_start AND r.rk <= 3
  GROUP BY w.week_start
),
trail AS (
  SELECT a.week_start, quantile_disc(b.n_claims, 0.5) AS med
  FROM weekly a JOIN weekly b ON b.week_start >= a.week_start - 56 AND b.week_start < a.week_start
  GROUP BY a.week_start
),
complete1 AS (
  SELECT w.*, CAST(t.med AS DOUBLE) AS trailing_median_n_claims,
         CASE WHEN t.med IS NULL THEN TRUE ELSE w.n_claims >= 0.7 * t.med END AS is_complete_week
  FROM weekly w LEFT JOIN trail t USING (week_start)
),
complete AS (
  SELECT c.*, l.latest AS latest_complete_week_start,
         COALESCE(c.is_complete_week AND c.week_start >= l.latest - 364, FALSE) AS in_last_52_complete_weeks
  FROM complete1 c, (SELECT MAX(week_start) FILTER (WHERE is_complete_week) AS latest FROM complete1) l
),
cw AS (SELECT * FROM complete WHERE is_complete_week),
wow AS (
  SELECT week_start, lag(week_start) OVER w AS prior_complete_week_start,
    CAST((payer_yield_gap_amt - lag(payer_yield_gap_amt) OVER w) / 1000 AS DOUBLE) AS wow_yield_gap_amt_k,
    CAST((denied_potential_allowed_proxy_amt - lag(denied_potential_allowed_proxy_amt) OVER w) / 1000 AS DOUBLE)
      AS wow_denied_proxy_amt_k,
    CAST((payer_allowed_amt - lag(payer_allowed_amt) OVER w) / 1000 AS DOUBLE) AS wow_payer_allowed_amt_k,
    CAST((observed_paid_amt - lag(observed_paid_amt) OVER w) / 1000 AS DOUBLE) AS wow_observed_paid_amt_k,
    CAST((recoupment_amt - lag(recoupment_amt) OVER w) / 1000 AS DOUBLE) AS wow_recoupment_amt_k,
    CAST((at_risk_amt - lag(at_risk_amt) OVER w) / 1000 AS DOUBLE) AS wow_at_risk_amt_k,
    (denial_rate - lag(denial_rate) OVER w) * 100 AS wow_denial_rate_pp,
    (n_claims - lag(n_claims) OVER w)::BIGINT AS wow_n_claims
  FROM cw WINDOW w AS (ORDER BY week_start)
),
anchor AS (SELECT * FROM cw WHERE week_start = latest_complete_week_start),
mixbase AS (
  SELECT COUNT(*) AS n, quantile_disc(cw.allowed_per_claim, 0.5) AS m_apc, quantile_disc(cw.n_claims, 0.5) AS m_n
  FROM cw, anchor a WHERE cw.week_start >= a.week_start - 56 AND cw.week_start < a.week_start
),
mix AS (
  SELECT a.week_start AS anchor_week_start,
    CASE WHEN b.n = 0 THEN 'OK'
         WHEN abs((a.allowed_per_claim - b.m_apc) / NULLIF(b.m_apc, 0)) > 0.15 THEN 'CHECK SEGMENTS'
         WHEN abs((a.n_claims - b.m_n)::DOUBLE / NULLIF(b.m_n, 0)) > 0.15 THEN 'CHECK SEGMENTS'
         ELSE 'OK' END AS mix_stability_flag,
    CASE WHEN b.n = 0 THEN 'OK: fewer than 8 weeks of complete-week baseline'
         WHEN abs((a.allowed_per_claim - b.m_apc) / NULLIF(b.m_apc, 0)) > 0.15
           THEN 'CHECK SEGMENTS: allowed_per_claim moved beyond threshold vs trailing median'
         WHEN abs((a.n_claims - b.m_n)::DOUBLE / NULLIF(b.m_n, 0)) > 0.15
           THEN 'CHECK SEGMENTS: n_claims moved beyond threshold vs trailing median'
         ELSE 'OK: allowed_per_claim and n_claims within threshold' END AS mix_stability_reason
  FROM anchor a, mixbase b
),
banner AS (
  SELECT COALESCE(n.week_start > l.latest, FALSE) AS is_partial_week_present,
    CASE WHEN n.week_start > l.latest THEN n.week_start END AS partial_week_start,
    CASE WHEN n.week_start > l.latest THEN n.n_claims END AS partial_week_n_claims,
    CASE WHEN n.week_start > l.latest THEN CAST(n.payer_allowed_amt AS DOUBLE) END AS partial_week_allowed_amt,
    CASE WHEN n.week_start > l.latest THEN CAST(n.at_risk_amt AS DOUBLE) END AS partial_week_at_risk_amt
  FROM (SELECT MAX(latest_complete_week_start) AS latest FROM complete) l
  LEFT JOIN (SELECT * FROM complete ORDER BY week_start DESC LIMIT 1) n ON TRUE
),
overview AS (
  SELECT (SELECT as_of FROM params) AS as_of_date, a.week_start, w.prior_complete_week_start, a.n_claims,
    CAST(a.payer_yield_gap_amt AS DOUBLE) AS payer_yield_gap_amt,
    CAST(a.denied_potential_allowed_proxy_amt AS DOUBLE) AS denied_potential_allowed_proxy_amt,
    a.denial_rate, CAST(a.payer_allowed_amt AS DOUBLE) AS payer_allowed_amt,
    CAST(a.observed_paid_amt AS DOUBLE) AS observed_paid_amt, CAST(a.recoupment_amt AS DOUBLE) AS recoupment_amt,
    w.wow_n_claims, w.wow_yield_gap_amt_k, w.wow_denied_proxy_amt_k, w.wow_payer_allowed_amt_k,
    w.wow_observed_paid_amt_k, w.wow_recoupment_amt_k, w.wow_at_risk_amt_k, w.wow_denial_rate_pp,
    CAST(a.at_risk_amt AS DOUBLE) AS at_risk_amt, b.*,
    m.mix_stability_flag, m.mix_stability_reason
  FROM anchor a JOIN wow w USING (week_start) CROSS JOIN banner b CROSS JOIN mix m
),
pareto AS (
  SELECT svc_month, denial_group, preventability_bucket, next_best_action, hcpcs_cd, COUNT(*)::BIGINT AS n_lines,
         SUM(denied_expected_allowed_line) AS amt
  FROM fact WHERE denial_group IS NOT NULL AND denial_group <> 'Allowed' AND denied_expected_allowed_line > 0
  GROUP BY 1, 2, 3, 4, 5
),
pareto_latest AS (
  SELECT *, row_number() OVER (ORDER BY amt DESC, denial_group, next_best_action, hcpcs_cd) AS rk,
         SUM(amt) OVER () AS total
  FROM pareto WHERE svc_month = (SELECT MAX(svc_month) FROM pareto)
)
"""


def with_marts(select: str) -> str:
    return with_ctes(MART_CTES, select)


_WQ_MONEY = [
    "payer_allowed_amt",
    "observed_paid_amt",
    "payer_yield_gap_amt",
    "recoupment_amt",
    "denied_potential_allowed_proxy_amt",
    "at_risk_amt",
]

CLAIM_WORKQUEUE_SQL = with_marts(
    "SELECT desynpuf_id, clm_id, "
    + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _WQ_MONEY)
    + ", p_denial, aging_days, top_hcpcs, top_denial_prcsg, top_denial_group, top_next_best_action FROM workqueue"
)

CLAIM_EXPLANATIONS_SQL = with_marts(
    """SELECT desynpuf_id, clm_id, CAST(at_risk_amt AS DOUBLE) AS at_risk_amt,
  concat_ws(' | ', top_denial_group, top_next_best_action, 'HCPCS ' || top_hcpcs, 'PRCSG ' || top_denial_prcsg) AS explain
FROM workqueue"""
)

TOP_AT_RISK_CLAIMS_SQL = with_marts(
    """SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY at_risk_amt DESC NULLS LAST, desynpuf_id, clm_id) AS INTEGER) AS rank,
         desynpuf_id, clm_id, CAST(at_risk_amt AS DOUBLE) AS at_risk_amt, p_denial, top_denial_group,
         CAST(SUM(at_risk_amt) OVER () AS DOUBLE) AS total_at_risk_amt
  FROM workqueue) WHERE rank <= 25"""
)

QUEUE_VALUE_SQL = with_marts(
    """SELECT COUNT(*)::BIGINT AS n_claims, CAST(SUM(at_risk_amt) AS DOUBLE) AS queue_at_risk,
  CAST(SUM(at_risk_amt) AS DOUBLE) / MAX(total) AS share_of_total,
  SUM(CAST(at_risk_amt AS DOUBLE) * COALESCE(p_denial, 0) * 0.2) AS recoverable,
  CAST(ceil(COUNT(*) / 5.0) AS BIGINT) AS days_at_5, CAST(ceil(COUNT(*) / 10.0) AS BIGINT) AS days_at_10,
  CAST(ceil(COUNT(*) / 20.0) AS BIGINT) AS days_at_20
FROM (SELECT *, row_number() OVER (ORDER BY at_risk_amt DESC NULLS LAST, desynpuf_id, clm_id) AS rk,
             CAST(SUM(at_risk_amt) OVER () AS DOUBLE) AS total FROM workqueue) WHERE rk <= 25"""
)

DAILY_WORKLIST_SQL = with_marts(
    """SELECT rank, desynpuf_id, clm_id, CAST(at_risk_amt AS DOUBLE) AS at_risk_amt,
  CAST(ceil(rank / 250.0) AS BIGINT) AS work_day, CAST(ntile(10) OVER (ORDER BY rank) AS INTEGER) AS at_risk_decile,
  COALESCE(top_denial_group = 'MSP/COB', FALSE) AS is_msp,
  CAST(date_trunc('month', (SELECT as_of FROM params) - CAST(aging_days AS INTEGER)) AS DATE) AS cohort_month
FROM (SELECT *, row_number() OVER (ORDER BY at_risk_amt DESC NULLS LAST, desynpuf_id, clm_id)::BIGINT AS rank
      FROM workqueue WHERE at_risk_amt > 0)"""
)

_WEEKLY_MONEY = [
    "payer_allowed_amt",
    "observed_paid_amt",
    "recoupment_amt",
    "denied_potential_allowed_proxy_amt",
    "payer_yield_gap_amt",
    "at_risk_amt",
    "overpay_amt",
]


def _money_double(cols) -> str:
    return ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in cols)


WEEKLY_EXEC_KPIS_SQL = with_marts(
    f"""SELECT week_start, n_claims, {_money_double(_WEEKLY_MONEY)}, n_denial_lines, n_comparable_lines, denial_rate,
  allowed_per_claim, proxy_per_1k_claims, maturity_days, yield_gap_pct_allowed, proxy_pct_allowed FROM weekly"""
)

WEEKLY_TOP_DRIVERS_SQL = with_marts("SELECT * FROM drivers")

WEEKLY_KPIS_COMPLETE_SQL = with_marts(
    f"""SELECT week_start, n_claims, trailing_median_n_claims, is_complete_week, latest_complete_week_start,
  in_last_52_complete_weeks, {_money_double(['payer_allowed_amt', 'observed_paid_amt', 'payer_yield_gap_amt'])},
  denial_rate, CAST(denied_potential_allowed_proxy_amt AS DOUBLE) AS denied_potential_allowed_proxy_amt
FROM complete"""
)

WOW_DELTAS_SQL = with_marts("SELECT * FROM wow")

MIX_STABILITY_SQL = with_marts("SELECT * FROM mix")

PARTIAL_WEEK_BANNER_SQL = with_marts("SELECT * FROM banner")


def _label(delta: str, name: str, decimals: int, unit: str) -> str:
    size = f"format('{{:,.{decimals}f}}{unit}', abs({delta})::DOUBLE)"
    return f"CASE WHEN {delta} > 0 THEN '▲ ' || {size} WHEN {delta} < 0 THEN '▼ ' || {size} WHEN {delta} = 0 THEN '—' END AS {name}"


EXEC_OVERVIEW_SQL = with_marts(
    "SELECT *, "
    + ", ".join(_label(delta, name, *form) for name, (delta, *form) in WOW_LABELS.items())
    + "".join(f", '{text}' AS {name}" for name, text in DEFINITIONS.items())
    + " FROM overview"
)

KPI_STRIP_SQL = with_marts(
    """SELECT kpi,
  CASE WHEN kpi = 'recoupment' AND NOT seen THEN NULL ELSE value END AS value, unit, wow,
  CASE WHEN kpi = 'recoupment' AND NOT seen THEN 'N/A'
       WHEN kpi = 'denial rate' THEN CASE WHEN abs(wow) < 0.2 THEN 'Stable' ELSE 'Moved' END END AS status
FROM (
  SELECT o.*, (SELECT COALESCE(MAX(abs(recoupment_amt) > 0), FALSE) FROM complete
               WHERE in_last_52_complete_weeks) AS seen FROM overview o) o,
LATERAL (VALUES
  ('claims', o.n_claims::DOUBLE, 'count', o.wow_n_claims::DOUBLE),
  ('yield gap', o.payer_yield_gap_amt, 'USD', o.wow_yield_gap_amt_k),
  ('denied proxy', o.denied_potential_allowed_proxy_amt, 'USD', o.wow_denied_proxy_amt_k),
  ('denial rate', o.denial_rate, 'rate', o.wow_denial_rate_pp),
  ('allowed', o.payer_allowed_amt, 'USD', o.wow_payer_allowed_amt_k),
  ('paid', o.observed_paid_amt, 'USD', o.wow_observed_paid_amt_k),
  ('recoupment', o.recoupment_amt, 'USD', o.wow_recoupment_amt_k)) AS t(kpi, value, unit, wow)"""
)

EXEC_STATUS_SQL = with_marts(
    """SELECT trend_weeks, tier AS history_tier, risk AS partial_risk, status, status <> 'STABLE' AS hold FROM (
  SELECT *, CASE WHEN tier = 'LIMITED_CONTEXT' THEN 'LIMITED_CONTEXT'
                 WHEN COALESCE(mix = 'CHECK SEGMENTS', FALSE) OR COALESCE(partial, FALSE) OR prior IS NULL
                   THEN 'INVESTIGATE' ELSE 'STABLE' END AS status
  FROM (
    SELECT t.trend_weeks,
      CASE WHEN t.trend_weeks < 13 THEN 'LIMITED_CONTEXT' WHEN t.trend_weeks < 26 THEN 'DIRECTIONAL'
           ELSE 'STABLE_ELIGIBLE' END AS tier,
      CASE WHEN COALESCE(o.partial_week_n_claims > 0.2 * o.n_claims, FALSE) THEN 'HIGH' ELSE 'LOW' END AS risk,
      o.mix_stability_flag AS mix, o.is_partial_week_present AS partial, o.prior_complete_week_start AS prior
    FROM (SELECT COUNT(*) FILTER (WHERE in_last_52_complete_weeks)::BIGINT AS trend_weeks FROM complete) t
    LEFT JOIN overview o ON TRUE))"""
)

TREND_WEEKS_SQL = with_marts(
    """SELECT week_start, n_claims, CAST(payer_allowed_amt AS DOUBLE) AS payer_allowed_amt,
  CAST(observed_paid_amt AS DOUBLE) AS observed_paid_amt, denial_rate,
  (SELECT AVG(denial_rate) FROM complete WHERE in_last_52_complete_weeks) AS mean_denial_rate_52
FROM (SELECT * FROM complete WHERE in_last_52_complete_weeks ORDER BY week_start DESC LIMIT 13)"""
)

ROLLING_TRENDS_SQL = with_marts(
    """SELECT week_start,
  AVG(CAST(observed_paid_amt AS DOUBLE)) OVER w AS paid_ma4, AVG(CAST(payer_allowed_amt AS DOUBLE)) OVER w AS allowed_ma4,
  AVG(denial_rate) OVER w AS denial_rate_ma4, AVG(n_claims) OVER w AS n_claims_ma4
FROM (SELECT * FROM complete WHERE in_last_52_complete_weeks ORDER BY week_start DESC LIMIT 13)
WINDOW w AS (ORDER BY week_start ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)"""
)

DENIAL_PARETO_MONTHLY_SQL = with_marts(
    """SELECT svc_month, denial_group, preventability_bucket, next_best_action, hcpcs_cd, n_lines,
  CAST(amt AS DOUBLE) AS denied_potential_allowed_proxy_amt,
  CAST(amt AS DOUBLE) / SUM(CAST(amt AS DOUBLE)) OVER (PARTITION BY svc_month) AS pct_of_month_total
FROM pareto"""
)

DRIVER_PARETO_SQL = with_marts(
    """SELECT CAST(rk AS INTEGER) AS rank, denial_group || ' / ' || next_best_action AS label, hcpcs_cd,
  CAST(amt AS DOUBLE) AS denied_potential_allowed_proxy_amt, CAST(amt AS DOUBLE) / CAST(total AS DOUBLE) AS pct_of_month_total,
  CAST(SUM(amt) OVER (ORDER BY rk) AS DOUBLE) / CAST(total AS DOUBLE) AS cum_share
FROM pareto_latest WHERE rk <= 10
UNION ALL
SELECT 11, 'Other', NULL, CAST(other AS DOUBLE), CAST(other AS DOUBLE) / CAST(total AS DOUBLE), 1.0
FROM (SELECT MAX(total) - SUM(amt) FILTER (WHERE rk <= 10) AS other, MAX(total) AS total FROM pareto_latest)
WHERE other > 0"""
)

DRIVER_CONCENTRATION_SQL = with_marts(
    """SELECT MAX(svc_month) AS svc_month,
  MAX(CASE WHEN rk = 1 THEN denial_group || ' / ' || next_best_action END) AS top1_label,
  MAX(CASE WHEN rk = 2 THEN denial_group || ' / ' || next_best_action END) AS top2_label,
  MAX(CASE WHEN rk = 3 THEN denial_group || ' / ' || next_best_action END) AS top3_label,
  CAST(MAX(CASE WHEN rk = 1 THEN amt END) AS DOUBLE) / CAST(MAX(total) AS DOUBLE) AS top1_share,
  CAST(SUM(amt) FILTER (WHERE rk <= 5) AS DOUBLE) / CAST(MAX(total) AS DOUBLE) AS top5_share,
  1 - CAST(SUM(amt) FILTER (WHERE rk <= 5) AS DOUBLE) / CAST(MAX(total) AS DOUBLE) AS remainder_share,
  COUNT(DISTINCT denial_group || ' / ' || next_best_action)::BIGINT AS n_labels,
  COALESCE(CAST(MAX(CASE WHEN rk = 1 THEN amt END) AS DOUBLE) / CAST(MAX(total) AS DOUBLE) >= 0.6, FALSE) AS is_dominated
FROM pareto_latest"""
)

APPROX_WEEKLY_DISTINCT_CLAIMS_SQL = None  # approximate; tested against the exact count instead
