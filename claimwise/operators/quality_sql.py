"""Reference SQL (DuckDB dialect) for the data-quality checks that SQL can state."""

from __future__ import annotations

from .marts_sql import MART_CTES
from .staging_sql import with_ctes, with_staging

COB_LEAKAGE_CHECK_SQL = with_staging(
    """SELECT 'msp_in_denials' AS "check",
  COUNT(*) FILTER (WHERE COALESCE(is_msp_cob, FALSE) AND COALESCE(is_denial_rate, FALSE))::BIGINT AS violations FROM enriched
UNION ALL SELECT 'msp_in_comparable',
  COUNT(*) FILTER (WHERE COALESCE(is_msp_cob, FALSE) AND COALESCE(is_comparable, FALSE))::BIGINT FROM enriched
UNION ALL SELECT 'msp_not_excluded_total', COUNT(*) FILTER (WHERE COALESCE(is_msp_cob, FALSE))::BIGINT FROM enriched"""
)

CLAIM_SAMPLE_SQL = with_ctes(
    MART_CTES,
    """SELECT desynpuf_id, clm_id FROM workqueue
WHERE ('0x' || substr(md5(desynpuf_id || '-' || clm_id), 1, 15))::BIGINT % 1000 = 0""",
)

MATURITY_CHECK_SQL = with_ctes(
    MART_CTES,
    """SELECT week_start, (SELECT as_of FROM params) - 60 AS cutoff FROM weekly
WHERE week_start > (SELECT as_of FROM params) - 60""",
)

WORKQUEUE_IDENTITY_CHECK_SQL = with_ctes(
    MART_CTES,
    """SELECT desynpuf_id, clm_id, gap_error, at_risk_error FROM (
  SELECT desynpuf_id, clm_id,
    abs(CAST(payer_yield_gap_amt AS DOUBLE) - greatest(CAST(payer_allowed_amt AS DOUBLE) - CAST(observed_paid_amt AS DOUBLE), 0.0))
      AS gap_error,
    abs(CAST(at_risk_amt AS DOUBLE) - (CAST(payer_yield_gap_amt AS DOUBLE) + CAST(denied_potential_allowed_proxy_amt AS DOUBLE)))
      AS at_risk_error
  FROM workqueue) WHERE gap_error > 1e-6 OR at_risk_error > 1e-6""",
)

DRIVERS_PRESENT_CHECK_SQL = with_ctes(
    MART_CTES,
    """SELECT 'week' AS kind, w.week_start, NULL::VARCHAR AS clm_id FROM weekly w JOIN drivers d USING (week_start)
WHERE w.denied_potential_allowed_proxy_amt > 0
  AND (d.top1_denial_group IS NULL OR d.top1_denial_group = 'N/A' OR d.top1_hcpcs IS NULL OR d.top1_hcpcs = 'N/A')
UNION ALL
SELECT 'claim', NULL::DATE, clm_id FROM workqueue WHERE denied_potential_allowed_proxy_amt > 0 AND top_denial_group IS NULL""",
)

DATA_RECEIPT_SQL = with_ctes(
    MART_CTES,
    """SELECT (SELECT COUNT(*) FROM claim_lines)::BIGINT AS n_lines, (SELECT COUNT(*) FROM workqueue)::BIGINT AS n_claims,
  COUNT(*)::BIGINT AS n_weeks, COUNT(*) FILTER (WHERE is_complete_week)::BIGINT AS n_complete_weeks,
  MIN(week_start) AS first_week, MAX(week_start) AS last_week,
  COALESCE((SELECT MAX(week_start) FROM overview) = MAX(latest_complete_week_start), FALSE) AS anchor_agrees,
  COUNT(*) FILTER (WHERE is_complete_week) < 8 AS short_history,
  (SELECT COUNT(*) FROM (SELECT 1 FROM claim_lines GROUP BY desynpuf_id, clm_id, line_num HAVING COUNT(*) > 1))::BIGINT
    AS n_duplicate_line_keys
FROM complete""",
)
