"""Reference SQL (DuckDB dialect) for the denial reports and recovery outcomes.

The keyword and routing tables are shared data (``functions.rules``); the
classification, scoring, ranking and joins are written here in SQL,
independently of the DataFrame code.
"""

from __future__ import annotations

from ..functions import rules as R
from .marts_sql import MART_CTES
from .staging_sql import with_ctes


def _case_rules(text: str, rules, default: str) -> str:
    parts = []
    for label, words in rules:
        cond = " OR ".join(f"contains({text}, '{w}')" for w in words)
        parts.append(f"WHEN {cond} THEN '{label}'")
    return f"CASE {' '.join(parts)} ELSE '{default}' END"


def _case_map(key: str, table: dict) -> str:
    def q(s):
        return s.replace("'", "''")

    return "CASE " + " ".join(f"WHEN {key} = '{q(k)}' THEN '{q(v)}'" for k, v in table.items()) + " END"


_WEIGHT = "CASE denial_bucket WHEN 'CONTRACTUAL' THEN 0.20 WHEN 'OTHER_PROXY' THEN 0.60 ELSE 1.00 END"

DENIAL_CTES = f"""
cand AS (
  SELECT * FROM workqueue
  WHERE COALESCE(p_denial > 0, FALSE) OR top_denial_prcsg IS NOT NULL OR top_denial_group IS NOT NULL
     OR COALESCE(denied_potential_allowed_proxy_amt > 0, FALSE)
),
win AS (
  SELECT c.* FROM cand c, (SELECT MIN(aging_days) AS m FROM cand) mm
  WHERE c.aging_days BETWEEN mm.m AND mm.m + 14
),
scored0 AS (
  SELECT *, COALESCE(top_denial_group, top_denial_prcsg, 'UNSPECIFIED') AS denial_reason,
    COALESCE(denied_potential_allowed_proxy_amt, 0) AS denied_amount,
    lower(COALESCE(top_denial_group, '') || ' ' || COALESCE(top_next_best_action, '') || ' '
          || COALESCE(top_denial_prcsg, '')) AS btext,
    lower(COALESCE(top_denial_group, '') || ' | ' || COALESCE(top_denial_prcsg, '') || ' | '
          || COALESCE(top_next_best_action, '')) AS pattern_text,
    (SELECT as_of FROM params) - CAST(aging_days AS INTEGER) AS service_date
  FROM win
),
scored1 AS (
  SELECT *, {_case_rules('btext', R.DENIAL_BUCKET_RULES, R.DEFAULT_DENIAL_BUCKET)} AS denial_bucket FROM scored0
),
scored AS (
  SELECT *, CAST(date_trunc('week', service_date) AS DATE) AS week_key,
    CAST({_WEIGHT} AS DECIMAL(3,2)) AS bucket_weight,
    CAST(CASE WHEN aging_days <= 30 THEN 1.00 WHEN aging_days <= 60 THEN 0.90 WHEN aging_days <= 90 THEN 0.75
              ELSE 0.50 END AS DECIMAL(3,2)) AS time_weight,
    denied_amount * CAST({_WEIGHT} AS DECIMAL(3,2)) AS priority_score,
    denied_amount * CAST({_WEIGHT} AS DECIMAL(3,2))
      * CAST(CASE WHEN aging_days <= 30 THEN 1.00 WHEN aging_days <= 60 THEN 0.90 WHEN aging_days <= 90 THEN 0.75
                  ELSE 0.50 END AS DECIMAL(3,2)) AS recovery_score
  FROM scored1
),
weeks AS (
  SELECT MAX(week_key) AS cur,
         (SELECT MAX(week_key) FROM scored WHERE week_key < (SELECT MAX(week_key) FROM scored)) AS prior
  FROM scored
),
split AS (
  SELECT s.*, CASE WHEN s.week_key = w.cur THEN 'current' ELSE 'prior' END AS period
  FROM scored s, weeks w WHERE s.week_key = w.cur OR s.week_key = w.prior
),
cur AS (SELECT * FROM split WHERE period = 'current'),
rsum AS (
  SELECT denial_bucket, denial_reason, SUM(denied_amount) AS amt, COUNT(*)::BIGINT AS n, MAX(bucket_weight) AS w,
         SUM(priority_score) AS pscore, SUM(recovery_score) AS rscore, SUM(denied_amount) * MAX(bucket_weight) AS expo
  FROM cur GROUP BY 1, 2
),
triage_summary AS (
  SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY pscore DESC, amt DESC, denial_bucket, denial_reason) AS INTEGER) AS rank,
      denial_bucket, denial_reason, CAST(amt AS DOUBLE) AS denied_amount_sum, n AS n_claims,
      CAST(amt AS DOUBLE) / n AS avg_denied_amount, CAST(w AS DOUBLE) AS bucket_weight,
      CAST(pscore AS DOUBLE) AS priority_score_sum, 'MISSING_IN_MART' AS payer_dim_status
    FROM rsum) WHERE rank <= 50
),
recovery_summary AS (
  SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY rscore DESC, amt DESC, denial_bucket, denial_reason) AS INTEGER) AS rank,
      denial_bucket, denial_reason, CAST(amt AS DOUBLE) AS denied_amount_sum, n AS n_claims,
      CAST(amt AS DOUBLE) / n AS avg_denied_amount, CAST(w AS DOUBLE) AS bucket_weight,
      CAST(rscore AS DOUBLE) AS recovery_score_sum
    FROM rsum) WHERE rank <= 50
),
prevention_summary AS (
  SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY expo DESC, amt DESC, denial_bucket, denial_reason) AS INTEGER) AS rank,
      denial_bucket, denial_reason, CAST(amt AS DOUBLE) AS denied_amount_sum, n AS n_claims,
      CAST(w AS DOUBLE) AS bucket_weight, CAST(expo AS DOUBLE) AS prevented_exposure_proxy
    FROM rsum) WHERE rank <= 50
),
triage_queue AS (
  SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY priority_score DESC, denied_amount DESC, clm_id) AS INTEGER) AS rank,
      desynpuf_id, clm_id, denial_bucket, denial_reason, CAST(denied_amount AS DOUBLE) AS denied_amount,
      CAST(priority_score AS DOUBLE) AS priority_score,
      {_case_map('denial_bucket', R.BUCKET_OWNERS)} AS owner,
      {_case_map('denial_bucket', R.BUCKET_NEXT_ACTIONS)} AS next_action,
      {_case_map('denial_bucket', R.BUCKET_EVIDENCE)} AS evidence
    FROM cur) WHERE rank <= 25
),
recovery_queue AS (
  SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY recovery_score DESC, denied_amount DESC, clm_id) AS INTEGER) AS rank,
      desynpuf_id, clm_id, denial_bucket, CAST(denied_amount AS DOUBLE) AS denied_amount, aging_days,
      CAST(bucket_weight AS DOUBLE) AS bucket_weight, CAST(time_weight AS DOUBLE) AS time_weight,
      CAST(recovery_score AS DOUBLE) AS recovery_score, {_case_map('denial_bucket', R.BUCKET_OWNERS)} AS owner
    FROM cur) WHERE rank <= 25
),
bs AS (
  SELECT denial_bucket,
    COALESCE(SUM(priority_score) FILTER (WHERE period = 'current'), 0) AS c,
    COALESCE(SUM(priority_score) FILTER (WHERE period = 'prior'), 0) AS p,
    COALESCE(SUM(recovery_score) FILTER (WHERE period = 'current'), 0) AS rc,
    COALESCE(SUM(recovery_score) FILTER (WHERE period = 'prior'), 0) AS rp,
    BOOL_OR(period = 'current') AS inc, BOOL_OR(period = 'prior') AS inp
  FROM split GROUP BY 1
),
bs_rank AS (
  SELECT b.*,
    CASE WHEN inc THEN row_number() OVER (PARTITION BY inc ORDER BY c DESC, denial_bucket) END AS crk,
    CASE WHEN inp THEN row_number() OVER (PARTITION BY inp ORDER BY p DESC, denial_bucket) END AS prk
  FROM bs b
),
top2 AS (
  SELECT 'triage' AS mode, COUNT(*) AS overlap FROM
    (SELECT denial_bucket FROM bs WHERE c > 0 ORDER BY c DESC, denial_bucket LIMIT 2)
    INNER JOIN (SELECT denial_bucket FROM bs WHERE p > 0 ORDER BY p DESC, denial_bucket LIMIT 2) USING (denial_bucket)
  UNION ALL
  SELECT 'recovery', COUNT(*) FROM
    (SELECT denial_bucket FROM bs ORDER BY rc DESC, denial_bucket LIMIT 2)
    INNER JOIN (SELECT denial_bucket FROM bs ORDER BY rp DESC, denial_bucket LIMIT 2) USING (denial_bucket)
  UNION ALL
  SELECT 'prevention', COUNT(*) FROM
    (SELECT denial_bucket FROM bs WHERE c > 0 ORDER BY c DESC, denial_bucket LIMIT 2)
    INNER JOIN (SELECT denial_bucket FROM bs WHERE p > 0 ORDER BY c DESC, denial_bucket LIMIT 2) USING (denial_bucket)
),
patterns0 AS (
  SELECT denial_bucket, pattern_text, SUM(denied_amount) AS amt, COUNT(*)::BIGINT AS n FROM cur GROUP BY 1, 2
),
patterns AS (
  SELECT denial_bucket, pattern_text,
    {_case_rules('pattern_text', R.ACTION_CATEGORY_RULES, R.DEFAULT_ACTION_CATEGORY)} AS action_category,
    CAST(amt AS DOUBLE) AS denied_amount_sum, n AS n_claims, CAST(amt AS DOUBLE) / n AS avg_denied_amount,
    CASE WHEN SUM(amt) OVER (PARTITION BY denial_bucket) > 0
         THEN CAST(amt AS DOUBLE) / CAST(SUM(amt) OVER (PARTITION BY denial_bucket) AS DOUBLE) ELSE 0 END
      AS share_within_bucket
  FROM patterns0
),
rc_summary AS (
  SELECT CAST(rank AS INTEGER) AS rank, denial_bucket, CAST(amt AS DOUBLE) AS denied_amount_sum, n AS n_claims,
    CAST(score AS DOUBLE) AS priority_score_sum,
    CASE WHEN SUM(score) OVER () > 0 THEN CAST(score AS DOUBLE) / CAST(SUM(score) OVER () AS DOUBLE) ELSE 0 END
      AS score_share
  FROM (SELECT *, row_number() OVER (ORDER BY score DESC, amt DESC, denial_bucket) AS rank FROM
         (SELECT denial_bucket, SUM(denied_amount) AS amt, COUNT(*)::BIGINT AS n, SUM(priority_score) AS score
          FROM cur GROUP BY 1))
  WHERE rank <= 50
),
top_pat AS (
  SELECT s.rank AS bucket_rank, p.denial_bucket, CAST(p.prk AS INTEGER) AS pattern_rank, p.pattern_text,
    p.action_category, p.denied_amount_sum, p.n_claims
  FROM (SELECT *, row_number() OVER (PARTITION BY denial_bucket ORDER BY denied_amount_sum DESC, pattern_text) AS prk
        FROM patterns) p
  JOIN rc_summary s USING (denial_bucket) WHERE p.prk <= 5
),
tickets AS (
  SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY denied_amount_sum DESC, n_claims DESC, pattern_text, denial_bucket) AS INTEGER)
      AS ticket_rank, denial_bucket, pattern_text, action_category, denied_amount_sum, n_claims,
      CASE WHEN SUM(denied_amount_sum) OVER () > 0 THEN denied_amount_sum / SUM(denied_amount_sum) OVER () ELSE 0 END
        AS impact_share
    FROM patterns) WHERE ticket_rank <= 10
),
oc_clean AS (
  SELECT trim(claim_id) AS claim_id, trim(COALESCE(resolution_status, '')) AS resolution_status,
    trim(COALESCE(resolution_type, '')) AS resolution_type,
    CASE WHEN regexp_full_match(trim(resolved_date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN TRY_CAST(trim(resolved_date) AS DATE) END AS resolved_date,
    COALESCE(CASE WHEN regexp_full_match(trim(realized_recovery_amt), '-?[0-9]+(\\.[0-9]+)?')
             THEN TRY_CAST(trim(realized_recovery_amt) AS DECIMAL(18,2)) END, 0) AS realized_recovery_amt,
    trim(COALESCE(notes, '')) AS notes
  FROM recovery_outcomes
),
oc_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY resolved_date DESC NULLS LAST, resolution_status,
                                 resolution_type, realized_recovery_amt DESC, notes) AS rn,
           COUNT(*) OVER (PARTITION BY claim_id)::BIGINT AS n_records
    FROM oc_clean) WHERE rn = 1
),
qo AS (
  SELECT q.rank, q.clm_id, q.denial_bucket, q.denied_amount, COALESCE(o.resolution_status, '') AS resolution_status,
    CASE WHEN length(COALESCE(o.resolution_status, '')) > 0 THEN 'Y' ELSE 'N' END AS matched,
    CASE WHEN upper(COALESCE(o.resolution_status, '')) IN ('RECOVERED', 'WRITTEN_OFF', 'DENIED_FINAL') THEN 'Y' ELSE 'N' END
      AS is_resolved,
    CASE WHEN upper(COALESCE(o.resolution_status, '')) = 'RECOVERED' AND COALESCE(o.realized_recovery_amt, 0) > 0
         THEN 'Y' ELSE 'N' END AS is_recovered,
    CAST(COALESCE(o.realized_recovery_amt, 0) AS DOUBLE) AS realized_recovery_amt,
    CASE WHEN q.denied_amount = 0 THEN 0.0
         ELSE least(1.0, greatest(0.0, CAST(COALESCE(o.realized_recovery_amt, 0) AS DOUBLE) / q.denied_amount)) END
      AS recovery_lift,
    CAST(o.resolved_date - (SELECT as_of FROM params) AS BIGINT) AS days_to_resolve
  FROM recovery_queue q LEFT JOIN oc_latest o ON o.claim_id = q.clm_id
)
"""


def with_denials(select: str) -> str:
    return with_ctes(MART_CTES.strip() + ",\n" + DENIAL_CTES.strip(), select)


_SCORED_MONEY = ["denied_amount", "bucket_weight", "priority_score", "time_weight", "recovery_score"]

SCORED_DENIALS_SQL = with_denials(
    "SELECT desynpuf_id, clm_id, aging_days, denial_reason, "
    + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _SCORED_MONEY[:1])
    + ", denial_bucket, "
    + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _SCORED_MONEY[1:])
    + ", service_date, week_key FROM scored"
)

CURRENT_AND_PRIOR_WEEKS_SQL = with_denials("SELECT desynpuf_id, clm_id, week_key, period FROM split")

TRIAGE_SUMMARY_SQL = with_denials("SELECT * FROM triage_summary")
RECOVERY_SUMMARY_SQL = with_denials("SELECT * FROM recovery_summary")
PREVENTION_SUMMARY_SQL = with_denials("SELECT * FROM prevention_summary")
TRIAGE_WORKQUEUE_SQL = with_denials("SELECT * FROM triage_queue")
RECOVERY_WORKQUEUE_SQL = with_denials("SELECT * FROM recovery_queue")

BUCKET_WEEK_DELTAS_SQL = with_denials(
    """SELECT denial_bucket, CAST(c AS DOUBLE) AS current_score, CAST(p AS DOUBLE) AS prior_score,
  CAST(c - p AS DOUBLE) AS score_delta,
  CASE WHEN tc > 0 THEN CAST(c AS DOUBLE) / CAST(tc AS DOUBLE) ELSE 0 END AS current_share,
  CASE WHEN tp > 0 THEN CAST(p AS DOUBLE) / CAST(tp AS DOUBLE) ELSE 0 END AS prior_share,
  (CASE WHEN tc > 0 THEN CAST(c AS DOUBLE) / CAST(tc AS DOUBLE) ELSE 0 END)
    - (CASE WHEN tp > 0 THEN CAST(p AS DOUBLE) / CAST(tp AS DOUBLE) ELSE 0 END) AS share_delta,
  CAST(crk AS INTEGER) AS current_rank, CAST(prk AS INTEGER) AS prior_rank, CAST(prk - crk AS INTEGER) AS rank_delta
FROM bs_rank, (SELECT SUM(c) AS tc, SUM(p) AS tp FROM bs) t"""
)

RECOVERY_STABILITY_SQL = with_denials(
    """SELECT denial_bucket, CAST(rc AS DOUBLE) AS current_score, CAST(rp AS DOUBLE) AS prior_score,
  CAST(rc - rp AS DOUBLE) AS score_delta,
  CAST(dense_rank() OVER (ORDER BY rc DESC) AS INTEGER) AS current_rank,
  CAST(dense_rank() OVER (ORDER BY rp DESC) AS INTEGER) AS prior_rank,
  CAST(dense_rank() OVER (ORDER BY rp DESC) - dense_rank() OVER (ORDER BY rc DESC) AS INTEGER) AS rank_delta
FROM bs"""
)

TOP_BUCKET_OVERLAP_SQL = with_denials(
    """SELECT mode, CAST(overlap AS INTEGER) AS overlap,
  CASE WHEN overlap >= 2 THEN 'HIGH' WHEN overlap = 1 THEN 'MEDIUM' ELSE 'LOW' END AS stability FROM top2"""
)

TRIAGE_SCENARIOS_SQL = with_denials(
    """SELECT COALESCE(MAX(CASE WHEN rank = 1 THEN avg_denied_amount * bucket_weight * 10 END), 0.0) AS ten_fewer_claims_value,
  COALESCE(SUM(priority_score_sum) * 0.05, 0.0) AS five_point_shift_value FROM triage_summary"""
)

UNCLASSIFIED_DRILLDOWN_SQL = with_denials(
    """SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY priority_score_sum DESC, denied_amount_sum DESC, denial_reason) AS INTEGER) AS rank,
    denial_reason, n_claims, denied_amount_sum, priority_score_sum
  FROM triage_summary WHERE denial_bucket = 'OTHER_PROXY') WHERE rank <= 10"""
)

PREVENTION_SCENARIOS_SQL = with_denials(
    """SELECT rank, denial_bucket, denial_reason, prevented_exposure_proxy * 0.1 AS avoided_10pct,
  prevented_exposure_proxy * 0.2 AS avoided_20pct, prevented_exposure_proxy * 0.3 AS avoided_30pct
FROM prevention_summary WHERE rank <= 2"""
)

AGING_BANDS_SQL = with_denials(
    """SELECT aging_band, CAST(band_order AS INTEGER) AS band_order, n::BIGINT AS n_claims,
  CAST(amt AS DOUBLE) AS denied_amount_sum, CAST(score AS DOUBLE) AS recovery_score_sum,
  CASE WHEN SUM(score) OVER () > 0 THEN CAST(score AS DOUBLE) / CAST(SUM(score) OVER () AS DOUBLE) ELSE 0 END AS score_share
FROM (
  SELECT CASE WHEN aging_days <= 30 THEN '<=30' WHEN aging_days <= 60 THEN '31-60' WHEN aging_days <= 90 THEN '61-90'
              ELSE '>90' END AS aging_band,
         CASE WHEN aging_days <= 30 THEN 1 WHEN aging_days <= 60 THEN 2 WHEN aging_days <= 90 THEN 3 ELSE 4 END AS band_order,
         COUNT(*) AS n, SUM(denied_amount) AS amt, SUM(recovery_score) AS score
  FROM cur GROUP BY 1, 2)"""
)

ROOT_CAUSE_PATTERNS_SQL = with_denials(
    f"""SELECT *, {_case_map('action_category', R.CATEGORY_OWNERS)} AS owner,
  {_case_map('action_category', R.CATEGORY_CHECKLISTS)} AS evidence FROM patterns"""
)

ROOT_CAUSE_SUMMARY_SQL = with_denials("SELECT * FROM rc_summary")

TOP_PATTERNS_SQL = with_denials("SELECT * FROM top_pat")

TICKET_PACK_SQL = with_denials(
    f"""SELECT ticket_rank, denial_bucket, pattern_text, action_category, denied_amount_sum, impact_share,
  CAST(least(100, 50 * len(list_filter(string_split(({_case_map('action_category', R.CATEGORY_CHECKLISTS)}), ';'),
                                       lambda x: length(trim(x)) > 0))) AS INTEGER) AS readiness_score,
  CASE WHEN least(100, 50 * len(list_filter(string_split(({_case_map('action_category', R.CATEGORY_CHECKLISTS)}), ';'),
                                       lambda x: length(trim(x)) > 0))) >= 100 THEN 'READY'
       WHEN least(100, 50 * len(list_filter(string_split(({_case_map('action_category', R.CATEGORY_CHECKLISTS)}), ';'),
                                       lambda x: length(trim(x)) > 0))) >= 50 THEN 'PARTIAL' ELSE 'WEAK' END AS readiness,
  {_case_map('action_category', R.CATEGORY_LEVERS)} AS lever, {_case_map('action_category', R.CATEGORY_KPIS)} AS kpi
FROM tickets"""
)

OWNER_WORKLOAD_SQL = with_denials(
    f"""SELECT owner, COALESCE(q.n, 0)::BIGINT AS queue_claims, COALESCE(p.n, 0)::BIGINT AS pattern_claims,
  COALESCE(t.n, 0)::BIGINT AS ticket_count, COALESCE(t.amt, 0.0) AS ticket_amount
FROM (SELECT owner FROM triage_queue UNION
      SELECT {_case_map('action_category', R.CATEGORY_OWNERS)} FROM tickets) o
LEFT JOIN (SELECT owner, COUNT(*) AS n FROM triage_queue GROUP BY 1) q USING (owner)
LEFT JOIN (SELECT {_case_map('action_category', R.CATEGORY_OWNERS)} AS owner, SUM(n_claims) AS n FROM patterns GROUP BY 1) p
  USING (owner)
LEFT JOIN (SELECT {_case_map('action_category', R.CATEGORY_OWNERS)} AS owner, COUNT(*) AS n, SUM(denied_amount_sum) AS amt
           FROM tickets GROUP BY 1) t USING (owner)"""
)

ACTION_ROLLUP_SQL = with_denials(
    """SELECT action_category, denied_amount_sum, n_patterns, CAST(rk AS INTEGER) AS category_rank,
  rk <= 3 AS has_upstream_fix
FROM (SELECT *, row_number() OVER (ORDER BY denied_amount_sum DESC, action_category) AS rk FROM
       (SELECT action_category, SUM(denied_amount_sum) AS denied_amount_sum, COUNT(*)::BIGINT AS n_patterns
        FROM top_pat GROUP BY 1))"""
)

EVIDENCE_CHECKLIST_SQL = with_denials(
    f"""SELECT DISTINCT action_category, trim(item) AS checklist_item
FROM (SELECT action_category, unnest(string_split({_case_map('action_category', R.CATEGORY_CHECKLISTS)}, ';')) AS item
      FROM (SELECT DISTINCT action_category FROM top_pat))
WHERE length(trim(item)) > 0"""
)

TOP_N_WITH_OTHER_SQL = with_denials(
    """SELECT denial_bucket AS label, priority_score_sum AS score,
  CASE WHEN t.total > 0 THEN priority_score_sum / t.total ELSE 0 END AS share
FROM rc_summary, (SELECT SUM(priority_score_sum) AS total FROM rc_summary) t WHERE rank <= 5
UNION ALL
SELECT 'Other', SUM(priority_score_sum), CASE WHEN MAX(t.total) > 0 THEN SUM(priority_score_sum) / MAX(t.total) ELSE 0 END
FROM rc_summary, (SELECT SUM(priority_score_sum) AS total FROM rc_summary) t WHERE rank > 5
HAVING COUNT(*) > 0"""
)

LOAD_RECOVERY_OUTCOMES_SQL = with_denials(
    """SELECT claim_id, resolution_status, resolution_type, resolved_date,
  CAST(realized_recovery_amt AS DOUBLE) AS realized_recovery_amt, notes, n_records FROM oc_latest"""
)

QUEUE_OUTCOMES_SQL = with_denials("SELECT * FROM qo")

OUTCOME_METRICS_SQL = with_denials(
    """SELECT COUNT(*)::BIGINT AS n_matched,
  COALESCE(SUM(realized_recovery_amt) FILTER (WHERE is_recovered = 'Y'), 0.0) AS realized_sum,
  CASE WHEN SUM(denied_amount) > 0
       THEN COALESCE(SUM(realized_recovery_amt) FILTER (WHERE is_recovered = 'Y'), 0.0) / SUM(denied_amount)
       ELSE 0 END AS realized_over_denied,
  COALESCE(AVG(CASE WHEN is_resolved = 'Y' AND abs(days_to_resolve) <= 90 THEN 1.0 ELSE 0.0 END), 0) AS resolved_in_window_rate,
  COALESCE(AVG(CASE WHEN is_resolved = 'Y' AND abs(days_to_resolve) <= 90 AND is_recovered = 'N' THEN 1.0 ELSE 0.0 END), 0)
    AS false_positive_rate,
  COALESCE(AVG(CASE WHEN denial_bucket IN (SELECT denial_bucket FROM recovery_summary WHERE rank <= 2)
                    THEN CASE WHEN is_recovered = 'Y' THEN 1.0 ELSE 0.0 END END), 0) AS top2_bucket_recovery_rate,
  (SELECT COUNT(*) FROM recovery_outcomes)::BIGINT AS n_outcome_rows
FROM qo WHERE matched = 'Y'"""
)

OPPORTUNITY_SIZING_SQL = with_denials(
    """SELECT denial_bucket, SUM(denied_amount) AS queue_denied_sum, COUNT(*)::BIGINT AS queue_n_claims,
  AVG(denied_amount) AS queue_avg_denied,
  AVG(CASE WHEN matched = 'Y' THEN CASE WHEN is_resolved = 'Y' THEN 1.0 ELSE 0.0 END END) AS resolved_rate,
  AVG(CASE WHEN matched = 'Y' THEN CASE WHEN is_recovered = 'Y' THEN 1.0 ELSE 0.0 END END) AS recovered_rate,
  AVG(CASE WHEN matched = 'Y' THEN realized_recovery_amt END) AS avg_realized,
  AVG(CASE WHEN matched = 'Y' THEN CASE WHEN is_recovered = 'Y' THEN 1.0 ELSE 0.0 END END)
    * AVG(CASE WHEN matched = 'Y' THEN realized_recovery_amt END) * 10.0 AS yield_per_10_touches
FROM qo GROUP BY 1"""
)

CAPACITY_PLAN_SQL = with_denials(
    """SELECT 12.0 AS avg_touch_minutes, 600.0 / 12.0 AS touches, 600.0 / 12.0 * r.rate AS expected_resolutions,
  600.0 / 12.0 * r.rate * a.avg_rec AS expected_dollars
FROM (SELECT COALESCE(AVG(CASE WHEN is_resolved = 'Y' AND abs(days_to_resolve) <= 90 THEN 1.0 ELSE 0.0 END), 0) AS rate
      FROM qo WHERE matched = 'Y') r,
     (SELECT COALESCE(AVG(realized_recovery_amt) FILTER (WHERE is_recovered = 'Y'), 0.0) AS avg_rec FROM qo) a"""
)

STREAMING_LATEST_OUTCOMES_SQL = with_denials(
    """SELECT claim_id, resolution_status, resolved_date, CAST(realized_recovery_amt AS DOUBLE) AS realized_recovery_amt,
  n_records FROM oc_latest"""
)
