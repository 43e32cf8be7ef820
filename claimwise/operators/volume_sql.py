"""Reference SQL (DuckDB dialect) for the queue-volume diagnostics, over ``queue_volume``.

Written independently of the DataFrame code. ``volume_ctes`` builds the chain
for all intake or, with another volume expression, for valid intake only.
"""

from __future__ import annotations


def volume_ctes(s: str = "", vol: str = "volume") -> str:
    """Common table expressions; every name carries the suffix ``s``."""
    return f"""
daily{s} AS (
  SELECT date, segment, MIN(week_start) AS week_start, MIN(dow) AS dow, SUM({vol})::BIGINT AS volume,
         SUM(COALESCE(invalid_volume, 0))::BIGINT AS invalid_volume
  FROM queue_volume GROUP BY date, segment
),
wk{s} AS (
  SELECT week_start, COUNT(DISTINCT dow)::INTEGER AS n_days, SUM(volume)::BIGINT AS total_volume,
         COUNT(DISTINCT dow) = 7 AS is_complete
  FROM daily{s} GROUP BY 1
),
marks{s} AS (SELECT MAX(week_start) FILTER (WHERE is_complete) AS anchor, MAX(week_start) AS newest FROM wk{s}),
roles{s} AS (
  SELECT w.*, CASE
      WHEN w.week_start = m.anchor THEN 'anchor'
      WHEN w.week_start = m.newest AND NOT w.is_complete THEN 'partial'
      WHEN w.is_complete AND w.week_start < m.anchor
           AND (SELECT COUNT(*) FROM wk{s} w2 WHERE w2.is_complete AND w2.week_start < m.anchor
                AND w2.week_start > w.week_start) < 8 THEN 'baseline'
      ELSE 'other' END AS role
  FROM wk{s} w, marks{s} m
),
anchor{s} AS (SELECT week_start, total_volume FROM roles{s} WHERE role = 'anchor'),
shift{s} AS (
  SELECT a.week_start AS anchor_week_start, a.total_volume AS anchor_volume, b.bm AS baseline_median,
    (a.total_volume - b.bm)::BIGINT AS delta, (a.total_volume - b.bm) / 5.0 AS delta_per_business_day,
    CASE WHEN b.bm = 0 THEN 0.0 ELSE (a.total_volume - b.bm)::DOUBLE / b.bm END AS pct_change,
    COALESCE(abs(CASE WHEN b.bm = 0 THEN 0.0 ELSE (a.total_volume - b.bm)::DOUBLE / b.bm END) >= 0.15, FALSE) AS shift_flag
  FROM anchor{s} a,
       (SELECT CAST(round_even(median(total_volume), 0) AS BIGINT) AS bm FROM roles{s} WHERE role = 'baseline') b
),
validity{s} AS (
  SELECT h AS history_weeks, h >= 1 AS comparator_confirmed,
    CASE WHEN h < 13 THEN 'LIMITED_CONTEXT' WHEN h < 26 THEN 'DIRECTIONAL' ELSE 'ROBUST' END AS history_tier,
    ratio AS partial_ratio,
    CASE WHEN ratio < 0.10 THEN 'LOW' WHEN ratio < 0.20 THEN 'MED' ELSE 'HIGH' END AS partial_risk
  FROM (
    SELECT (SELECT COUNT(*) FROM roles{s} WHERE week_start < a.week_start)::BIGINT AS h,
      CASE WHEN a.total_volume > 0
           THEN COALESCE((SELECT SUM(total_volume) FROM roles{s} WHERE role = 'partial'), 0)::DOUBLE / a.total_volume
           ELSE 0.0 END AS ratio
    FROM anchor{s} a)
),
days{s} AS (
  SELECT d.date, d.week_start, MIN(d.dow) AS dow, SUM(d.volume) AS day_volume, r.role
  FROM daily{s} d JOIN roles{s} r USING (week_start) GROUP BY d.date, d.week_start, r.role
),
band{s} AS (
  SELECT g.dow, q.q1, q.med AS median, q.q3, COALESCE(a.av, 0)::BIGINT AS anchor_volume,
    COALESCE(COALESCE(a.av, 0) < q.q1 OR COALESCE(a.av, 0) > q.q3, FALSE) AS outside
  FROM (SELECT range::INTEGER AS dow FROM range(7)) g
  LEFT JOIN (SELECT dow, quantile_cont(day_volume, 0.25) AS q1, quantile_cont(day_volume, 0.5) AS med,
                    quantile_cont(day_volume, 0.75) AS q3 FROM days{s} WHERE role = 'baseline' GROUP BY 1) q USING (dow)
  LEFT JOIN (SELECT dow, SUM(day_volume) AS av FROM days{s} WHERE role = 'anchor' GROUP BY 1) a USING (dow)
),
segs{s} AS (
  SELECT DISTINCT d.segment FROM daily{s} d JOIN roles{s} r USING (week_start) WHERE r.role IN ('anchor', 'baseline')
),
seg_base{s} AS (
  SELECT s.segment, r.week_start, COALESCE(SUM(d.volume), 0) AS v
  FROM segs{s} s CROSS JOIN (SELECT week_start FROM roles{s} WHERE role = 'baseline') r
  LEFT JOIN daily{s} d ON d.week_start = r.week_start AND d.segment IS NOT DISTINCT FROM s.segment
  GROUP BY 1, 2
),
deltas0{s} AS (
  SELECT s.segment, COALESCE(m.bm, 0)::BIGINT AS baseline_median, COALESCE(a.av, 0)::BIGINT AS anchor_volume,
         (COALESCE(a.av, 0) - COALESCE(m.bm, 0))::BIGINT AS delta
  FROM segs{s} s
  LEFT JOIN (SELECT segment, CAST(round_even(median(v), 0) AS BIGINT) AS bm FROM seg_base{s} GROUP BY 1) m
    ON m.segment IS NOT DISTINCT FROM s.segment
  LEFT JOIN (SELECT d.segment, SUM(d.volume) AS av FROM daily{s} d JOIN anchor{s} USING (week_start) GROUP BY 1) a
    ON a.segment IS NOT DISTINCT FROM s.segment
),
deltas{s} AS (
  SELECT d.*,
    CASE WHEN t.all_abs > 0 THEN t.top3 / t.all_abs ELSE 0.0 END AS top3_abs_share,
    ((SELECT delta FROM shift{s}) - t.seg_sum)::BIGINT AS residual
  FROM deltas0{s} d,
       (SELECT SUM(abs(delta))::DOUBLE AS all_abs, SUM(delta) AS seg_sum,
               (SELECT SUM(a) FROM (SELECT abs(delta) AS a FROM deltas0{s}
                                   ORDER BY abs(delta) DESC, segment NULLS LAST LIMIT 3))::DOUBLE AS top3
        FROM deltas0{s}) t
),
hist{s} AS (
  SELECT total_volume::DOUBLE AS v, row_number() OVER (ORDER BY week_start DESC) AS r
  FROM roles{s} WHERE week_start < (SELECT week_start FROM anchor{s})
),
sens0{s} AS (
  SELECT w.win, 'median' AS method, (SELECT median(v) FROM hist{s} WHERE r <= w.win) AS baseline
  FROM (VALUES (6), (8)) w(win)
  UNION ALL
  SELECT w.win, 'trimmed_mean',
    (SELECT AVG(v) FROM (SELECT v, row_number() OVER (ORDER BY v) AS k, COUNT(*) OVER () AS n FROM hist{s} WHERE r <= w.win)
     WHERE k > floor(n * 0.1) AND k <= n - floor(n * 0.1))
  FROM (VALUES (6), (8)) w(win)
),
sens{s} AS (
  SELECT CAST(win AS INTEGER) AS window_weeks, method, baseline,
    CASE WHEN baseline <> 0 THEN ((SELECT total_volume FROM anchor{s}) - baseline) / baseline END AS pct_change,
    COALESCE(abs(CASE WHEN baseline <> 0 THEN ((SELECT total_volume FROM anchor{s}) - baseline) / baseline END) >= 0.15,
             FALSE) AS flag
  FROM sens0{s}
),
decision{s} AS (
  SELECT x.anchor_week_start, x.pct_change, x.partial_risk, x.history_tier,
    CASE WHEN x.hold THEN 'LIMITED_CONTEXT' ELSE 'STABLE' END AS status,
    CASE WHEN x.hold THEN 'HOLD' ELSE 'EXPAND_CANDIDATE' END AS decision,
    COALESCE(x.pct_change >= 0.15, FALSE) AS cond_change, x.agree AS cond_agree,
    (SELECT COUNT(*) FILTER (WHERE outside) FROM band{s}) >= 2 AS cond_days,
    COALESCE((SELECT MAX(top3_abs_share) FROM deltas{s}), 0) >= 0.6 AS cond_top3
  FROM (
    SELECT sh.anchor_week_start, sh.pct_change, v.partial_risk, v.history_tier, a.agree,
      (NOT v.comparator_confirmed OR v.partial_risk IN ('MED', 'HIGH') OR sh.shift_flag OR v.history_weeks < 13
       OR NOT a.agree) AS hold
    FROM shift{s} sh, validity{s} v,
         (SELECT COALESCE(MIN(flag::INT) = MAX(flag::INT), TRUE) AS agree FROM sens{s}) a) x
)
"""


def with_volume(select: str) -> str:
    return f"WITH {volume_ctes().strip()}\n{select}"


VOLUME_DAILY_ROLLUP_SQL = with_volume("SELECT date, segment, week_start, dow, volume, invalid_volume FROM daily")
VOLUME_WEEK_ROLES_SQL = with_volume("SELECT week_start, n_days, total_volume, is_complete, role FROM roles")
VOLUME_SHIFT_SQL = with_volume("SELECT * FROM shift")
VOLUME_VALIDITY_SQL = with_volume("SELECT * FROM validity")
WEEKDAY_BAND_SQL = with_volume(
    "SELECT *, (SELECT COUNT(*) FILTER (WHERE outside) FROM band)::BIGINT AS days_outside FROM band"
)
WEEKDAY_RAMP_SQL = with_volume(
    """SELECT dow, SUM(median) OVER w AS cum_median, SUM(q1) OVER w AS cum_q1, SUM(q3) OVER w AS cum_q3,
  SUM(anchor_volume) OVER w::BIGINT AS cum_anchor, anchor_volume - median AS gap,
  row_number() OVER (ORDER BY anchor_volume - median DESC NULLS LAST, dow) <= 2 AS is_top_gap
FROM band WINDOW w AS (ORDER BY dow ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
)
SEGMENT_DELTAS_SQL = with_volume(
    "SELECT segment, baseline_median, anchor_volume, delta, top3_abs_share, residual FROM deltas"
)
SEGMENT_CONTRIBUTORS_SQL = with_volume(
    """SELECT 'top' AS kind, segment, delta FROM
  (SELECT *, row_number() OVER (ORDER BY delta DESC, segment NULLS LAST) AS r FROM deltas) WHERE r <= 3
UNION ALL
SELECT 'other', 'Other', SUM(delta)::BIGINT FROM
  (SELECT *, row_number() OVER (ORDER BY delta DESC, segment NULLS LAST) AS r FROM deltas) WHERE r > 3
HAVING COUNT(*) > 0
UNION ALL
SELECT 'inside_other', segment, delta FROM (
  SELECT *, row_number() OVER (ORDER BY abs(delta) DESC, segment NULLS LAST) AS m FROM
    (SELECT *, row_number() OVER (ORDER BY delta DESC, segment NULLS LAST) AS r FROM deltas) WHERE r > 3)
WHERE m <= 2"""
)
SEGMENT_MIX_SHIFT_SQL = with_volume(
    """SELECT segment, baseline_median / greatest(1, SUM(baseline_median) OVER ())::DOUBLE AS baseline_share,
  anchor_volume / greatest(1, SUM(anchor_volume) OVER ())::DOUBLE AS anchor_share,
  (anchor_volume / greatest(1, SUM(anchor_volume) OVER ())::DOUBLE
   - baseline_median / greatest(1, SUM(baseline_median) OVER ())::DOUBLE) * 100 AS shift_pp
FROM deltas"""
)
BASELINE_SENSITIVITY_SQL = with_volume(
    """SELECT window_weeks, method, baseline, pct_change, flag,
  CASE WHEN flag THEN 'HOLD' ELSE 'EXPAND_CANDIDATE' END AS recommendation,
  (SELECT MIN(flag::INT) = MAX(flag::INT) FROM sens) AS methods_agree FROM sens"""
)
VOLUME_DECISION_SQL = with_volume(
    "SELECT status, decision, cond_change, cond_agree, cond_days, cond_top3 FROM decision"
)
BACKLOG_SIZING_SQL = with_volume(
    """SELECT t.throughput::BIGINT AS throughput,
  CASE WHEN baseline_median <> 0 THEN anchor_volume::DOUBLE / baseline_median END AS load_multiple,
  delta_per_business_day - t.throughput AS net_backlog_per_day
FROM shift, (VALUES (500), (1000), (2500), (5000)) t(throughput)"""
)
INVALID_WATCHLIST_SQL = with_volume(
    """SELECT kind, segment, invalid_volume, rate, rate >= 0.05 AS alert FROM (
  SELECT 'total' AS kind, NULL AS segment, SUM(invalid_volume)::BIGINT AS invalid_volume,
    CASE WHEN SUM(volume) > 0 THEN SUM(invalid_volume)::DOUBLE / SUM(volume) ELSE 0.0 END AS rate
  FROM daily JOIN anchor USING (week_start)
  UNION ALL
  SELECT * FROM (
    SELECT 'segment', segment, SUM(invalid_volume)::BIGINT AS iv,
      CASE WHEN SUM(volume) > 0 THEN SUM(invalid_volume)::DOUBLE / SUM(volume) ELSE 0.0 END
    FROM daily JOIN anchor USING (week_start) GROUP BY segment
    ORDER BY iv DESC, segment NULLS LAST LIMIT 5))"""
)
VALID_ONLY_IMPACT_SQL = (
    "WITH "
    + volume_ctes().strip()
    + ",\n"
    + volume_ctes("_v", "volume - COALESCE(invalid_volume, 0)").strip()
    + """
SELECT a.decision AS decision_all, v.decision AS decision_valid, a.status AS status_all, v.status AS status_valid,
  a.decision <> v.decision AS changed
FROM decision a, decision_v v"""
)
VOLUME_SHIFT_BRIEF_SQL = with_volume(
    "SELECT anchor_week_start, pct_change, partial_risk, history_tier, status, decision FROM decision"
)
STREAMING_DAILY_INTAKE_SQL = with_volume("SELECT date, segment, volume, invalid_volume FROM daily")
