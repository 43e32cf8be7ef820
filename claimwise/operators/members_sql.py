"""Reference SQL (DuckDB dialect) for the member cohort view of the claim work queue."""

from __future__ import annotations

from .marts_sql import MART_CTES
from .staging_sql import with_ctes

MEMBER_COHORT_DENIALS_SQL = with_ctes(
    MART_CTES
    + """,
mc AS (
  SELECT desynpuf_id, year((SELECT as_of FROM params) - CAST(aging_days AS INTEGER)) AS yr, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE p_denial > 0) AS nd, SUM(at_risk_amt) AS ar, SUM(denied_potential_allowed_proxy_amt) AS px
  FROM workqueue GROUP BY 1, 2
),
my AS (
  SELECT DISTINCT ON (desynpuf_id, bene_file_year) desynpuf_id, bene_file_year, sp_state_code,
    bene_file_year - year(CASE WHEN length(CAST(bene_birth_dt AS VARCHAR)) = 8
                               THEN CAST(TRY_STRPTIME(CAST(bene_birth_dt AS VARCHAR), '%Y%m%d') AS DATE) END) AS age
  FROM beneficiary_summary
)""",
    """SELECT m.sp_state_code,
  CASE WHEN m.age IS NULL THEN 'unknown' WHEN m.age < 65 THEN 'under_65' WHEN m.age < 75 THEN '65_74'
       WHEN m.age < 85 THEN '75_84' ELSE '85_plus' END AS age_band,
  COUNT(DISTINCT mc.desynpuf_id)::BIGINT AS n_members, SUM(mc.n)::BIGINT AS n_claims, SUM(mc.nd)::BIGINT AS n_denied_claims,
  CAST(SUM(mc.ar) AS DOUBLE) AS at_risk_amt, CAST(SUM(mc.px) AS DOUBLE) AS proxy_amt,
  SUM(mc.nd)::DOUBLE / SUM(mc.n) AS denied_claim_rate
FROM mc LEFT JOIN my m ON m.desynpuf_id = mc.desynpuf_id AND m.bene_file_year = mc.yr
GROUP BY 1, 2""",
)
