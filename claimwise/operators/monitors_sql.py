"""Reference SQL (DuckDB dialect) for the monitors, written over lines where the DataFrame code works on counts."""

from __future__ import annotations

from ..functions import rules as R
from .denials_sql import _WEIGHT, _case_rules, with_denials
from .marts_sql import with_marts
from .staging_sql import with_staging

DENIAL_POLICY_DRIFT_SQL = with_staging(
    """SELECT hcpcs_cd, svc_month, n AS n_comparable, d AS n_denied, d / n AS denial_rate, pn AS past_n_comparable,
  pd / NULLIF(pn, 0) AS past_denial_rate, 100 * (d / n - pd / NULLIF(pn, 0)) AS change_pp,
  CASE WHEN pn > 0 AND d + pd > 0 AND d + pd < n + pn THEN (d / n - pd / pn)
    / sqrt((d + pd) / (n + pn) * (1 - (d + pd) / (n + pn)) * (1 / n + 1 / pn)) END AS z_score
FROM (
  WITH m AS (SELECT hcpcs_cd, svc_month, COUNT(*) AS n, COUNT(*) FILTER (WHERE is_denial_rate) AS d
             FROM enriched WHERE hcpcs_cd IS NOT NULL AND is_comparable GROUP BY 1, 2)
  SELECT a.hcpcs_cd, a.svc_month, a.n, a.d, COALESCE(SUM(b.n), 0)::BIGINT AS pn, SUM(b.d)::BIGINT AS pd
  FROM m a LEFT JOIN m b ON b.hcpcs_cd = a.hcpcs_cd AND b.svc_month < a.svc_month GROUP BY ALL)"""
)

SHIFT_CONFIRMATION_SQL = with_marts(
    """SELECT week_start, measure, value, baseline, direction, next_week_start,
  CASE WHEN direction <> 'NONE' AND next_week_start IS NOT NULL THEN COALESCE(CASE direction
    WHEN 'UP' THEN following - baseline >= 0.15 * baseline ELSE baseline - following >= 0.15 * baseline END, FALSE) END AS confirmed
FROM (
  SELECT *, CASE WHEN value IS NULL OR COALESCE(baseline, 0) = 0 THEN 'NONE' WHEN value - baseline >= 0.15 * baseline THEN 'UP'
                 WHEN baseline - value >= 0.15 * baseline THEN 'DOWN' ELSE 'NONE' END AS direction
  FROM (
    WITH v AS (SELECT week_start, t.measure, t.value FROM cw, LATERAL (VALUES ('n_claims', n_claims::DOUBLE),
      ('allowed_per_claim', allowed_per_claim::DOUBLE), ('payer_yield_gap_amt', payer_yield_gap_amt::DOUBLE)) t(measure, value)),
    b AS (SELECT a.week_start, a.measure, quantile_disc(x.value, 0.5) AS baseline FROM v a JOIN v x ON x.measure = a.measure
          AND x.week_start >= a.week_start - 56 AND x.week_start < a.week_start GROUP BY 1, 2),
    f AS (SELECT a.week_start, MIN(x.week_start) AS next_week_start FROM cw a JOIN cw x ON x.week_start > a.week_start GROUP BY 1)
    SELECT v.*, b.baseline, f.next_week_start, n.value AS following FROM v LEFT JOIN b USING (week_start, measure)
    LEFT JOIN f USING (week_start) LEFT JOIN v n ON n.week_start = f.next_week_start AND n.measure = v.measure))"""
)

DENIAL_RATE_SHIFT_SQL = with_marts(
    """SELECT week_start, hcpcs_cd, n0 AS n_prior, n1 AS n_current, d0 / NULLIF(n0, 0) AS denial_rate_prior,
  d1 / NULLIF(n1, 0) AS denial_rate_current, 100 * (r1 - r0) * (n0 / a0 + n1 / a1) / 2 AS rate_effect_pp,
  100 * (n1 / a1 - n0 / a0) * ((r0 + r1) / 2 - (b0 / a0 + b1 / a1) / 2) AS mix_effect_pp
FROM (
  SELECT *, COALESCE(d0 / NULLIF(n0, 0), d1 / n1) AS r0, COALESCE(d1 / NULLIF(n1, 0), d0 / n0) AS r1,
    NULLIF(SUM(n0) OVER w, 0) AS a0, NULLIF(SUM(n1) OVER w, 0) AS a1, SUM(d0) OVER w AS b0, SUM(d1) OVER w AS b1
  FROM (
    SELECT p.week_start, m.hcpcs_cd, COUNT(*) FILTER (WHERE m.week_start < p.week_start) AS n0,
      COUNT(*) FILTER (WHERE m.week_start < p.week_start AND is_denial_rate) AS d0,
      COUNT(*) FILTER (WHERE m.week_start = p.week_start) AS n1,
      COUNT(*) FILTER (WHERE m.week_start = p.week_start AND is_denial_rate) AS d1
    FROM wow p JOIN mature m ON m.week_start IN (p.week_start, p.prior_complete_week_start)
    WHERE p.prior_complete_week_start IS NOT NULL AND m.is_comparable GROUP BY 1, 2)
  WINDOW w AS (PARTITION BY week_start))"""
)

PROXY_BACKTEST_SQL = with_staging(
    """SELECT hcpcs_cd, source AS expected_source, COUNT(*) AS n_lines, SUM(amt)::DOUBLE AS actual_amt,
  SUM(expected)::DOUBLE AS expected_amt, SUM(expected)::DOUBLE / SUM(amt)::DOUBLE AS expected_over_actual,
  quantile_disc(abs(expected - amt), 0.5)::DOUBLE AS median_abs_error
FROM (
  WITH l AS (SELECT hcpcs_cd, payer_allowed_line AS amt, right(clm_id, 1) AS fold FROM enriched
             WHERE payer_allowed_line > 0 AND hcpcs_cd IS NOT NULL),
  c AS (SELECT f.fold, l.hcpcs_cd, quantile_disc(amt, 0.5) AS med, COUNT(*) AS n
        FROM l JOIN (SELECT DISTINCT fold FROM l) f ON l.fold <> f.fold GROUP BY 1, 2),
  p AS (SELECT fold, left(hcpcs_cd, 3) AS prefix, quantile_disc(med, 0.5) AS med FROM c WHERE n >= 100 GROUP BY 1, 2),
  g AS (SELECT fold, quantile_disc(med, 0.5) AS med FROM c GROUP BY 1)
  SELECT l.hcpcs_cd, l.amt, COALESCE(c.med, p.med, g.med) AS expected,
    CASE WHEN c.med IS NOT NULL THEN 'HCPCS' WHEN p.med IS NOT NULL THEN 'HCPCS3' WHEN g.med IS NOT NULL THEN 'GLOBAL' ELSE 'NONE' END AS source
  FROM l LEFT JOIN c ON c.fold = l.fold AND c.hcpcs_cd = l.hcpcs_cd AND c.n >= 100
  LEFT JOIN p ON p.fold = l.fold AND p.prefix = left(l.hcpcs_cd, 3) LEFT JOIN g ON g.fold = l.fold)
GROUP BY 1, 2"""
)

RECOVERY_CALIBRATION_SQL = with_denials(
    f"""SELECT denial_bucket, denial_reason, aging_band, COUNT(*) AS n_matched,
  COUNT(*) FILTER (WHERE status IN ('RECOVERED', 'WRITTEN_OFF', 'DENIED_FINAL')) AS n_resolved,
  COUNT(*) FILTER (WHERE recovered) AS n_recovered, COUNT(*) FILTER (WHERE recovered) / COUNT(*) AS recovered_rate,
  SUM(amount)::DOUBLE AS denied_amount_sum, COALESCE(SUM(realized) FILTER (WHERE recovered), 0)::DOUBLE AS realized_sum,
  COALESCE(SUM(realized) FILTER (WHERE recovered), 0)::DOUBLE / NULLIF(SUM(amount)::DOUBLE, 0) AS realized_rate,
  MAX({_WEIGHT} * time_weight)::DOUBLE AS assumed_weight
FROM (
  SELECT {_case_rules("lower(concat(top_denial_group, ' ', top_next_best_action, ' ', top_denial_prcsg))", R.DENIAL_BUCKET_RULES, R.DEFAULT_DENIAL_BUCKET)}
      AS denial_bucket, COALESCE(top_denial_group, top_denial_prcsg, 'UNSPECIFIED') AS denial_reason,
    CASE WHEN aging_days <= 30 THEN '<=30' WHEN aging_days <= 60 THEN '31-60' WHEN aging_days <= 90 THEN '61-90' ELSE '>90' END AS aging_band,
    CASE WHEN aging_days <= 30 THEN 1.0 WHEN aging_days <= 60 THEN 0.9 WHEN aging_days <= 90 THEN 0.75 ELSE 0.5 END AS time_weight,
    COALESCE(denied_potential_allowed_proxy_amt, 0) AS amount, upper(o.resolution_status) AS status,
    upper(o.resolution_status) = 'RECOVERED' AND o.realized_recovery_amt > 0 AS recovered, o.realized_recovery_amt AS realized
  FROM cand JOIN oc_latest o ON o.claim_id = cand.clm_id WHERE length(o.resolution_status) > 0)
GROUP BY 1, 2, 3"""
)

PRESUBMIT_EDITS_SQL = with_marts(
    """SELECT e.*, w.p_denial, w.at_risk_amt::DOUBLE AS at_risk_amt FROM (
  SELECT desynpuf_id, clm_id, edit, COUNT(*) AS n_records FROM (
    SELECT desynpuf_id, clm_id, unnest(list_filter([
      CASE WHEN NOT regexp_full_match(desynpuf_id, '[0-9A-F]{16}') THEN 'MEMBER_ID' END,
      CASE WHEN svc_dt IS NULL THEN 'SERVICE_DATE' END,
      CASE WHEN """
    + " OR ".join(
        f"(hcpcs_cd_{n} IS NULL AND greatest(line_nch_pmt_amt_{n}, line_bene_ptb_ddctbl_amt_{n}, line_bene_prmry_pyr_pd_amt_{n}, "
        f"line_coinsrnc_amt_{n}, line_alowd_chrg_amt_{n}) > 0)"
        for n in range(1, 14)
    )
    + """ THEN 'PROCEDURE_CODE' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM beneficiary_summary b WHERE b.desynpuf_id = r.desynpuf_id) THEN 'NO_MEMBER' END,
      CASE WHEN EXISTS (SELECT 1 FROM beneficiary_summary b WHERE b.desynpuf_id = r.desynpuf_id
        AND b.bene_file_year = year(r.svc_dt) AND b.bene_smi_cvrage_tot_mons = 0) THEN 'NO_PART_B' END,
      CASE WHEN EXISTS (SELECT 1 FROM beneficiary_summary b WHERE b.desynpuf_id = r.desynpuf_id
        AND CAST(TRY_STRPTIME(CAST(NULLIF(b.bene_death_dt, 0) AS VARCHAR), '%Y%m%d') AS DATE) < r.svc_dt) THEN 'AFTER_DEATH' END],
      lambda x: x IS NOT NULL)) AS edit
    FROM raw_dated r)
  GROUP BY 1, 2, 3) e
LEFT JOIN workqueue w USING (desynpuf_id, clm_id)"""
)
