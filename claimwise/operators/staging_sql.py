"""Reference SQL (DuckDB dialect) for the staging results, written independently of
the DataFrame code so tests can compare the two.

Each constant is a complete query over tables registered under their own
names (``carrier_claims_a``, ``carrier_claims_b``, ``processing_codes``).
``STAGING_CTES`` is the shared chain of common table expressions.
"""

from __future__ import annotations

_SLOT_FIELDS = [
    ("hcpcs_cd", "hcpcs_cd", False),
    ("line_prcsg_ind_cd", "line_prcsg_ind_cd", False),
    ("line_alowd_chrg_amt", "allowed_amt", True),
    ("line_bene_ptb_ddctbl_amt", "deductible_amt", True),
    ("line_coinsrnc_amt", "coinsurance_amt", True),
    ("line_nch_pmt_amt", "nch_pmt_amt", True),
    ("line_bene_prmry_pyr_pd_amt", "primary_payer_paid_amt", True),
]


def _slot_select(n: int) -> str:
    cols = []
    for src, name, is_money in _SLOT_FIELDS:
        expr = f"CAST({src}_{n} AS DECIMAL(18,2))" if is_money else f"{src}_{n}"
        if name == "primary_payer_paid_amt":
            expr = f"COALESCE({expr}, 0::DECIMAL(18,2))"
        cols.append(f"{expr} AS {name}")
    paid = " OR ".join(f"COALESCE({src}_{n} > 0, FALSE)" for src, _, is_money in _SLOT_FIELDS if is_money)
    cols.append(f"({paid}) AS any_amount")
    return f"SELECT desynpuf_id, clm_id, svc_dt, {n} AS line_num, {', '.join(cols)} FROM raw_dated"


def _date(col: str) -> str:
    return (
        f"CASE WHEN length(CAST({col} AS VARCHAR)) = 8 "
        f"THEN CAST(TRY_STRPTIME(CAST({col} AS VARCHAR), '%Y%m%d') AS DATE) END"
    )


DENIAL_IN = "('C','D','I','L','N','O','P','Z')"
MSP_IN = "('S','Q','T','U','V','X','Y','!','@','#','$','*','(',')','+','<','>','%','&')"
LISTED_IN = (
    "('A','C','D','I','L','N','O','P','Z','B','M','R','S','Q','T','U','V','X','Y',"
    "'!','@','#','$','*','(',')','+','<','>','%','&')"
)

STAGING_CTES = f"""
raw_claims AS (
  SELECT * FROM carrier_claims_a UNION ALL BY NAME SELECT * FROM carrier_claims_b
),
raw_dated AS (
  SELECT *, COALESCE({_date('clm_thru_dt')}, {_date('clm_from_dt')}) AS svc_dt FROM raw_claims
),
slots AS (
  {' UNION ALL '.join(_slot_select(n) for n in range(1, 14))}
),
claim_lines AS (
  SELECT desynpuf_id, clm_id, line_num, svc_dt, hcpcs_cd, line_prcsg_ind_cd,
         allowed_amt, deductible_amt, coinsurance_amt, nch_pmt_amt, primary_payer_paid_amt
  FROM slots
  WHERE svc_dt IS NOT NULL
    AND (hcpcs_cd IS NOT NULL OR any_amount)
),
params AS (
  SELECT MAX(svc_dt) + 1 AS as_of FROM claim_lines
),
enriched0 AS (
  SELECT *,
    CAST(date_trunc('month', svc_dt) AS DATE) AS svc_month,
    CASE WHEN allowed_amt - deductible_amt - coinsurance_amt < 0 THEN 0
         ELSE allowed_amt - deductible_amt - coinsurance_amt END AS payer_allowed_line,
    (CASE WHEN nch_pmt_amt > 0 THEN nch_pmt_amt WHEN nch_pmt_amt IS NOT NULL THEN 0 END)
      + (CASE WHEN primary_payer_paid_amt > 0 THEN primary_payer_paid_amt ELSE 0 END) AS observed_payer_paid_line,
    (CASE WHEN nch_pmt_amt < 0 THEN -nch_pmt_amt WHEN nch_pmt_amt IS NOT NULL THEN 0 END)
      + (CASE WHEN primary_payer_paid_amt < 0 THEN -primary_payer_paid_amt ELSE 0 END) AS recoupment_amt,
    line_prcsg_ind_cd IN {DENIAL_IN} AS is_denial_rate,
    line_prcsg_ind_cd IN {DENIAL_IN[:-1]},'A') AS is_comparable,
    line_prcsg_ind_cd = 'B' AS is_benefits_exhausted,
    line_prcsg_ind_cd IN {MSP_IN} AS is_msp_cob,
    NOT (line_prcsg_ind_cd IN {LISTED_IN}) AS is_unknown_prcsg,
    CASE WHEN line_prcsg_ind_cd IS NULL THEN TRUE
         ELSE line_prcsg_ind_cd IN ('M','R','B') OR NOT (line_prcsg_ind_cd IN {LISTED_IN}) END AS is_excluded,
    CASE WHEN line_prcsg_ind_cd IN {DENIAL_IN} THEN 'DENIAL'
         WHEN line_prcsg_ind_cd IN {MSP_IN} THEN 'MSP_COB'
         WHEN line_prcsg_ind_cd IN ('M','R') THEN 'ADMIN'
         WHEN line_prcsg_ind_cd = 'B' THEN 'BENEFITS_EXHAUSTED'
         WHEN line_prcsg_ind_cd = 'A' THEN 'ALLOWED'
         WHEN line_prcsg_ind_cd IS NOT NULL THEN 'UNKNOWN'
         ELSE 'OTHER' END AS prcsg_bucket
  FROM claim_lines
),
enriched AS (
  SELECT *,
    COALESCE(is_denial_rate AND payer_allowed_line = 0 AND observed_payer_paid_line = 0, FALSE)
      AS eligible_for_denial_proxy
  FROM enriched0
),
baseline AS (
  SELECT hcpcs_cd,
         CAST(quantile_disc(payer_allowed_line, 0.5) AS DECIMAL(18,2)) AS median_payer_allowed,
         COUNT(*)::BIGINT AS n_lines,
         COUNT(*) >= 100 AS is_supported
  FROM enriched
  WHERE payer_allowed_line > 0 AND hcpcs_cd IS NOT NULL
  GROUP BY hcpcs_cd
),
prefix_baseline AS (
  SELECT substr(hcpcs_cd, 1, 3) AS prefix,
         CAST(quantile_disc(median_payer_allowed, 0.5) AS DECIMAL(18,2)) AS expected_payer_allowed,
         COUNT(*)::BIGINT AS n_support
  FROM baseline WHERE is_supported GROUP BY 1
),
global_baseline AS (
  SELECT CAST(quantile_disc(median_payer_allowed, 0.5) AS DECIMAL(18,2)) AS expected_payer_allowed,
         COUNT(*)::BIGINT AS n_support
  FROM baseline
),
proxy AS (
  SELECT e.desynpuf_id, e.clm_id, e.line_num, e.svc_dt, e.hcpcs_cd, e.line_prcsg_ind_cd,
         COALESCE(b.median_payer_allowed, p.expected_payer_allowed, g.expected_payer_allowed) AS expected_payer_allowed,
         CASE WHEN b.median_payer_allowed IS NOT NULL THEN 'HCPCS'
              WHEN p.expected_payer_allowed IS NOT NULL THEN 'HCPCS3' ELSE 'GLOBAL' END AS expected_source,
         b.n_lines AS hcpcs_n_lines,
         p.n_support AS hcpcs3_n_support
  FROM enriched e
  LEFT JOIN baseline b ON b.hcpcs_cd = e.hcpcs_cd AND b.is_supported
  LEFT JOIN prefix_baseline p ON p.prefix = substr(e.hcpcs_cd, 1, 3)
  CROSS JOIN global_baseline g
  WHERE e.eligible_for_denial_proxy AND e.hcpcs_cd IS NOT NULL
),
line_fact AS (
  SELECT e.*,
         d.denial_group, d.preventability_bucket, d.next_best_action,
         CASE WHEN e.payer_allowed_line - e.observed_payer_paid_line < 0 THEN 0
              ELSE e.payer_allowed_line - e.observed_payer_paid_line END AS yield_gap_line,
         CASE WHEN e.eligible_for_denial_proxy AND e.hcpcs_cd IS NOT NULL
              THEN COALESCE(b.median_payer_allowed, p.expected_payer_allowed, g.expected_payer_allowed, 0)
              ELSE 0 END AS denied_expected_allowed_line
  FROM enriched e
  LEFT JOIN baseline b ON b.hcpcs_cd = e.hcpcs_cd AND b.is_supported
  LEFT JOIN prefix_baseline p ON p.prefix = substr(e.hcpcs_cd, 1, 3)
  CROSS JOIN global_baseline g
  LEFT JOIN processing_codes d ON d.prcsg_code = e.line_prcsg_ind_cd
),
fact AS (
  SELECT *, yield_gap_line + denied_expected_allowed_line AS at_risk_line FROM line_fact
)
"""


def with_staging(select: str) -> str:
    """A full query: the staging chain followed by ``select``."""
    return f"WITH {STAGING_CTES.strip()}\n{select}"


def with_ctes(extra: str, select: str) -> str:
    """Staging chain, then more common table expressions, then ``select``."""
    return f"WITH {STAGING_CTES.strip()},\n{extra.strip()}\n{select}"


CLAIM_LINES_SQL = with_staging(
    """SELECT desynpuf_id, clm_id, line_num, svc_dt, hcpcs_cd, line_prcsg_ind_cd,
  CAST(allowed_amt AS DOUBLE) AS allowed_amt, CAST(deductible_amt AS DOUBLE) AS deductible_amt,
  CAST(coinsurance_amt AS DOUBLE) AS coinsurance_amt, CAST(nch_pmt_amt AS DOUBLE) AS nch_pmt_amt,
  CAST(primary_payer_paid_amt AS DOUBLE) AS primary_payer_paid_amt
FROM claim_lines"""
)

ENRICHED_CLAIM_LINES_SQL = with_staging(
    """SELECT clm_id, line_num, svc_month, CAST(payer_allowed_line AS DOUBLE) AS payer_allowed_line,
  CAST(observed_payer_paid_line AS DOUBLE) AS observed_payer_paid_line,
  CAST(recoupment_amt AS DOUBLE) AS recoupment_amt, is_denial_rate, is_comparable,
  is_benefits_exhausted, is_msp_cob, is_unknown_prcsg, is_excluded, eligible_for_denial_proxy, prcsg_bucket
FROM enriched"""
)

PROCEDURE_BASELINE_SQL = with_staging(
    "SELECT hcpcs_cd, CAST(median_payer_allowed AS DOUBLE) AS median_payer_allowed, n_lines, is_supported FROM baseline"
)

FALLBACK_BASELINES_SQL = with_staging(
    """SELECT 'HCPCS3' AS level, prefix, CAST(expected_payer_allowed AS DOUBLE) AS expected_payer_allowed, n_support
FROM prefix_baseline
UNION ALL
SELECT 'GLOBAL', NULL, CAST(expected_payer_allowed AS DOUBLE), n_support FROM global_baseline"""
)

DENIED_LINE_PROXY_SQL = with_staging(
    """SELECT desynpuf_id, clm_id, line_num, hcpcs_cd, CAST(expected_payer_allowed AS DOUBLE) AS expected_payer_allowed,
  expected_source, hcpcs_n_lines, hcpcs3_n_support FROM proxy"""
)

LINE_FACT_SQL = with_staging(
    """SELECT desynpuf_id, clm_id, line_num, svc_dt, svc_month, hcpcs_cd, line_prcsg_ind_cd, denial_group,
  preventability_bucket, next_best_action, CAST(payer_allowed_line AS DOUBLE) AS payer_allowed_line,
  CAST(observed_payer_paid_line AS DOUBLE) AS observed_payer_paid_line, CAST(yield_gap_line AS DOUBLE) AS yield_gap_line,
  CAST(denied_expected_allowed_line AS DOUBLE) AS denied_expected_allowed_line,
  CAST(at_risk_line AS DOUBLE) AS at_risk_line
FROM fact"""
)

UNKNOWN_CODE_SHARE_SQL = with_staging(
    f"""SELECT CAST(date_trunc('week', svc_dt) AS DATE) AS week_start, COUNT(*)::BIGINT AS n_lines,
  COUNT(*) FILTER (WHERE line_prcsg_ind_cd IS NULL OR line_prcsg_ind_cd NOT IN {LISTED_IN})::BIGINT AS n_unknown,
  (COUNT(*) FILTER (WHERE line_prcsg_ind_cd IS NULL OR line_prcsg_ind_cd NOT IN {LISTED_IN}))::DOUBLE / COUNT(*) AS unknown_share
FROM claim_lines GROUP BY 1"""
)

DUPLICATE_LINE_KEYS_SQL = with_staging(
    """SELECT desynpuf_id, clm_id, line_num, COUNT(*)::BIGINT AS n_copies,
  COUNT(DISTINCT (svc_dt, hcpcs_cd, line_prcsg_ind_cd, allowed_amt, deductible_amt, coinsurance_amt,
                  nch_pmt_amt, primary_payer_paid_amt))::BIGINT AS n_distinct_versions
FROM claim_lines GROUP BY 1, 2, 3 HAVING COUNT(*) > 1"""
)

INGEST_CARRIER_CLAIMS_SQL = """SELECT *, 'A' AS shard FROM carrier_claims_a
UNION ALL BY NAME SELECT *, 'B' AS shard FROM carrier_claims_b"""
