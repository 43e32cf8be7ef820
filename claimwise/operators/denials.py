"""Denial reports: score denied claims once, then summarize, rank and compare weeks.

One scored DataFrame feeds the triage, prevention, recovery and root-cause
reports. Scores are exact decimals, so ranks and ties do not depend on how
rows are partitioned. The lookback anchor and the current/prior weeks are
one-row aggregates joined by broadcast; no detail row goes to the driver.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import ClaimsConfig
from ..functions.columns import MONEY, monday_of
from ..functions import rules as R
from ..session import with_row

WEIGHT = "decimal(3,2)"

SCORED_COLUMNS = [
    "desynpuf_id",
    "clm_id",
    "aging_days",
    "denial_reason",
    "denied_amount",
    "denial_bucket",
    "bucket_weight",
    "priority_score",
    "time_weight",
    "recovery_score",
    "service_date",
    "week_key",
]
SCORED_MONEY = ["denied_amount", "bucket_weight", "priority_score", "time_weight", "recovery_score"]


def _dec(x: float) -> Column:
    return F.lit(Decimal(str(x))).cast(WEIGHT)


def denial_candidates(workqueue: DataFrame, denied_only: bool = False) -> DataFrame:
    """Claims with any denial signal. Any non-NULL group counts; with ``denied_only``, 'Allowed' alone does not."""
    group = F.col("top_denial_group").isNotNull()
    if denied_only:
        group = group & (F.col("top_denial_group") != "Allowed")
    return workqueue.filter(
        F.coalesce(F.col("p_denial") > 0, F.lit(False))
        | F.col("top_denial_prcsg").isNotNull()
        | group
        | F.coalesce(F.col("denied_potential_allowed_proxy_amt") > 0, F.lit(False))
    )


def lookback_window(candidates: DataFrame, days: int = 14) -> DataFrame:
    """Candidates whose age lies from the least age m to m + days, inclusive (a band join to a scalar)."""
    m = candidates.agg(F.min("aging_days").alias("_m"))
    return (
        candidates.transform(with_row, m)
        .filter(F.col("aging_days").between(F.col("_m"), F.col("_m") + days))
        .drop("_m")
    )


def classify_denials(df: DataFrame) -> DataFrame:
    """Denial bucket from ordered keyword rules on lower-cased "group action code"."""
    text = F.lower(
        F.concat_ws(
            " ",
            F.coalesce("top_denial_group", F.lit("")),
            F.coalesce("top_next_best_action", F.lit("")),
            F.coalesce("top_denial_prcsg", F.lit("")),
        )
    )
    return df.withColumn("denial_bucket", R.first_match(text, R.DENIAL_BUCKET_RULES, R.DEFAULT_DENIAL_BUCKET))


def bucket_weight(bucket: Column) -> Column:
    expr = None
    for b, w in R.BUCKET_WEIGHTS.items():
        expr = F.when(bucket == b, _dec(w)) if expr is None else expr.when(bucket == b, _dec(w))
    return expr.otherwise(_dec(R.BUCKET_WEIGHTS[R.DEFAULT_DENIAL_BUCKET]))


def time_weight(aging: Column) -> Column:
    """1.0 up to 30 days, 0.9 to 60, 0.75 to 90, else 0.5."""
    return (
        F.when(aging <= 30, _dec(1.0))
        .when(aging <= 60, _dec(0.9))
        .when(aging <= 90, _dec(0.75))
        .otherwise(_dec(0.5))
    )


def scored_denials(
    workqueue: DataFrame, anchor: dt.date, cfg: ClaimsConfig = ClaimsConfig(), denied_only: bool = False
) -> DataFrame:
    """Denied claims of the lookback window, classified and scored for all denial reports.

    ``workqueue`` must be built with as-of equal to ``anchor``, so ages and
    service dates agree.
    """
    return score_candidates(lookback_window(denial_candidates(workqueue, denied_only), cfg.lookback_days), anchor)


def score_candidates(candidates: DataFrame, anchor: dt.date) -> DataFrame:
    """Reason, bucket, weights and scores of denied claims of any age."""
    scored = classify_denials(candidates).withColumns(
        {
            "denial_reason": F.coalesce("top_denial_group", "top_denial_prcsg", F.lit("UNSPECIFIED")),
            "denied_amount": F.coalesce(F.col("denied_potential_allowed_proxy_amt"), F.lit(0).cast(MONEY)),
            "service_date": F.date_sub(F.lit(anchor), F.col("aging_days").cast("int")),
        }
    )
    scored = scored.withColumns(
        {
            "bucket_weight": bucket_weight(F.col("denial_bucket")),
            "time_weight": time_weight(F.col("aging_days")),
            "week_key": monday_of("service_date"),
        }
    )
    scored = scored.withColumn("priority_score", F.col("denied_amount") * F.col("bucket_weight"))
    scored = scored.withColumn("recovery_score", F.col("priority_score") * F.col("time_weight"))
    return scored.select(
        *SCORED_COLUMNS, "top_denial_group", "top_next_best_action", "top_denial_prcsg"
    )


def current_and_prior(scored: DataFrame) -> DataFrame:
    """Tag rows of the latest week present as 'current' and of the week before it as 'prior'.

    The two weeks need not be adjacent, and prior may be absent. Other weeks are dropped.
    """
    cur = scored.agg(F.max("week_key").alias("_cur"))
    prior = (
        scored.transform(with_row, cur)
        .agg(F.max(F.when(F.col("week_key") < F.col("_cur"), F.col("week_key"))).alias("_prior"), F.max("_cur").alias("_cur"))
    )
    return (
        scored.transform(with_row, prior)
        .withColumn(
            "period",
            F.when(F.col("week_key") == F.col("_cur"), "current").when(F.col("week_key") == F.col("_prior"), "prior"),
        )
        .filter(F.col("period").isNotNull())
        .drop("_cur", "_prior")
    )


def current_week(split: DataFrame) -> DataFrame:
    return split.filter(F.col("period") == "current")


def _ranked_limit(df: DataFrame, order, limit: int, name: str = "rank") -> DataFrame:
    """First ``limit`` rows in ``order`` (a distributed top-k) numbered 1..limit."""
    top = df.orderBy(*order).limit(limit)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def _avg(sum_col: str, n_col: str) -> Column:
    return (F.col(sum_col).cast("double") / F.col(n_col)).alias(f"avg_{sum_col.replace('_sum', '')}")


def reason_summary(current: DataFrame, score: str, score_name: str, limit: int = 50) -> DataFrame:
    """Dollars, count, mean, weight and summed score per (bucket, reason), top ``limit`` by score."""
    agg = current.groupBy("denial_bucket", "denial_reason").agg(
        F.sum("denied_amount").alias("denied_amount_sum"),
        F.count(F.lit(1)).alias("n_claims"),
        F.max("bucket_weight").alias("bucket_weight"),
        F.sum(score).alias(score_name),
    )
    order = [
        F.col(score_name).desc(),
        F.col("denied_amount_sum").desc(),
        F.col("denial_bucket").asc(),
        F.col("denial_reason").asc(),
    ]
    return _ranked_limit(agg, order, limit).select(
        "rank",
        "denial_bucket",
        "denial_reason",
        F.col("denied_amount_sum").cast("double"),
        "n_claims",
        (F.col("denied_amount_sum").cast("double") / F.col("n_claims")).alias("avg_denied_amount"),
        F.col("bucket_weight").cast("double"),
        F.col(score_name).cast("double"),
    )


def triage_summary(current: DataFrame, limit: int = 50) -> DataFrame:
    return reason_summary(current, "priority_score", "priority_score_sum", limit).withColumn(
        "payer_dim_status", F.lit("MISSING_IN_MART")
    )


def recovery_summary(current: DataFrame, limit: int = 50) -> DataFrame:
    return reason_summary(current, "recovery_score", "recovery_score_sum", limit)


def prevention_summary(current: DataFrame, limit: int = 50) -> DataFrame:
    """Preventable exposure (amount sum x weight) per (bucket, reason), top ``limit``."""
    agg = current.groupBy("denial_bucket", "denial_reason").agg(
        F.sum("denied_amount").alias("denied_amount_sum"),
        F.count(F.lit(1)).alias("n_claims"),
        F.max("bucket_weight").alias("bucket_weight"),
    )
    agg = agg.withColumn("prevented_exposure_proxy", F.col("denied_amount_sum") * F.col("bucket_weight"))
    order = [
        F.col("prevented_exposure_proxy").desc(),
        F.col("denied_amount_sum").desc(),
        F.col("denial_bucket").asc(),
        F.col("denial_reason").asc(),
    ]
    return _ranked_limit(agg, order, limit).select(
        "rank",
        "denial_bucket",
        "denial_reason",
        F.col("denied_amount_sum").cast("double"),
        "n_claims",
        F.col("bucket_weight").cast("double"),
        F.col("prevented_exposure_proxy").cast("double"),
    )


def triage_workqueue(current: DataFrame, n: int = 25) -> DataFrame:
    """Top n claims by priority score, routed to an owner with a next action and evidence."""
    order = [F.col("priority_score").desc(), F.col("denied_amount").desc(), F.col("clm_id").asc()]
    bucket = F.col("denial_bucket")
    return _ranked_limit(current, order, n).select(
        "rank",
        "desynpuf_id",
        "clm_id",
        "denial_bucket",
        "denial_reason",
        F.col("denied_amount").cast("double"),
        F.col("priority_score").cast("double"),
        R.lookup(bucket, R.BUCKET_OWNERS).alias("owner"),
        R.lookup(bucket, R.BUCKET_NEXT_ACTIONS).alias("next_action"),
        R.lookup(bucket, R.BUCKET_EVIDENCE).alias("evidence"),
    )


def recovery_workqueue(current: DataFrame, n: int = 25) -> DataFrame:
    """Top n claims by age-weighted recovery score, with aging, weights and routing."""
    order = [F.col("recovery_score").desc(), F.col("denied_amount").desc(), F.col("clm_id").asc()]
    bucket = F.col("denial_bucket")
    return _ranked_limit(current, order, n).select(
        "rank",
        "desynpuf_id",
        "clm_id",
        "denial_bucket",
        F.col("denied_amount").cast("double"),
        "aging_days",
        F.col("bucket_weight").cast("double"),
        F.col("time_weight").cast("double"),
        F.col("recovery_score").cast("double"),
        R.lookup(bucket, R.BUCKET_OWNERS).alias("owner"),
        R.lookup(bucket, R.RECOVERY_ACTIONS).alias("next_action"),
        R.lookup(bucket, R.RECOVERY_EVIDENCE).alias("evidence"),
    )


def bucket_scores(split: DataFrame, score: str = "priority_score") -> DataFrame:
    """Per bucket present in either week: zero-filled current and prior score sums and presence flags."""
    cur, pri = F.col("period") == "current", F.col("period") == "prior"
    return split.groupBy("denial_bucket").agg(
        F.coalesce(F.sum(F.when(cur, F.col(score))), F.lit(0)).alias("current_score"),
        F.coalesce(F.sum(F.when(pri, F.col(score))), F.lit(0)).alias("prior_score"),
        F.max(cur).alias("_in_current"),
        F.max(pri).alias("_in_prior"),
    )


def _week_rank(scores: DataFrame, score: str, present: str) -> DataFrame:
    """Ordinal rank of buckets present in a week by that week's score desc, bucket asc."""
    w = Window.orderBy(F.col(score).desc(), F.col("denial_bucket").asc())
    return scores.filter(present).select("denial_bucket", F.row_number().over(w).cast("int").alias("_rk"))


def bucket_week_deltas(split: DataFrame) -> DataFrame:
    """Bucket priority scores this week against last, with shares and ordinal ranks.

    Works on one row per bucket (six at most), so the windows are tiny.
    """
    s = bucket_scores(split)
    totals = s.agg(F.sum("current_score").alias("_ct"), F.sum("prior_score").alias("_pt"))
    cr = _week_rank(s, "current_score", "_in_current").withColumnRenamed("_rk", "current_rank")
    pr = _week_rank(s, "prior_score", "_in_prior").withColumnRenamed("_rk", "prior_rank")
    out = s.transform(with_row, totals).join(cr, "denial_bucket", "left").join(pr, "denial_bucket", "left")
    share_c = F.when(F.col("_ct") > 0, F.col("current_score").cast("double") / F.col("_ct").cast("double")).otherwise(0.0)
    share_p = F.when(F.col("_pt") > 0, F.col("prior_score").cast("double") / F.col("_pt").cast("double")).otherwise(0.0)
    return out.select(
        "denial_bucket",
        F.col("current_score").cast("double"),
        F.col("prior_score").cast("double"),
        (F.col("current_score") - F.col("prior_score")).cast("double").alias("score_delta"),
        share_c.alias("current_share"),
        share_p.alias("prior_share"),
        (share_c - share_p).alias("share_delta"),
        "current_rank",
        "prior_rank",
        (F.col("prior_rank") - F.col("current_rank")).cast("int").alias("rank_delta"),
    )


def recovery_stability(split: DataFrame) -> DataFrame:
    """Recovery scores per bucket, current against prior, dense-ranked after zero-filling."""
    s = bucket_scores(split, "recovery_score")
    cr = F.dense_rank().over(Window.orderBy(F.col("current_score").desc()))
    pr = F.dense_rank().over(Window.orderBy(F.col("prior_score").desc()))
    out = s.withColumns({"current_rank": cr.cast("int"), "prior_rank": pr.cast("int")})
    return out.select(
        "denial_bucket",
        F.col("current_score").cast("double"),
        F.col("prior_score").cast("double"),
        (F.col("current_score") - F.col("prior_score")).cast("double").alias("score_delta"),
        "current_rank",
        "prior_rank",
        (F.col("prior_rank") - F.col("current_rank")).cast("int").alias("rank_delta"),
    )


def _top2(scores: DataFrame, score: str, positive_only: bool, name: str) -> DataFrame:
    df = scores.filter(F.col(score) > 0) if positive_only else scores
    w = Window.orderBy(F.col(score).desc(), F.col("denial_bucket").asc())
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= 2).select(
        "denial_bucket", F.lit(True).alias(name)
    )


def _overlap_row(scores: DataFrame, cur_top: DataFrame, prior_top: DataFrame, mode: str) -> DataFrame:
    both = scores.select("denial_bucket").join(cur_top, "denial_bucket", "left").join(prior_top, "denial_bucket", "left")
    n = both.agg(F.count_if(F.coalesce("_c", F.lit(False)) & F.coalesce("_p", F.lit(False))).cast("int").alias("overlap"))
    return n.select(F.lit(mode).alias("mode"), "overlap")


def top_bucket_overlap(split: DataFrame) -> DataFrame:
    """Top-two bucket overlap between the weeks under the triage, recovery and prevention rules."""
    pri = bucket_scores(split, "priority_score")
    rec = bucket_scores(split, "recovery_score")
    triage = _overlap_row(pri, _top2(pri, "current_score", True, "_c"), _top2(pri, "prior_score", True, "_p"), "triage")
    recovery = _overlap_row(
        rec, _top2(rec, "current_score", False, "_c"), _top2(rec, "prior_score", False, "_p"), "recovery"
    )
    # Prevention: prior pair = first two buckets in current-week order with a positive prior score.
    w_cur = Window.orderBy(F.col("current_score").desc(), F.col("denial_bucket").asc())
    prev_prior = (
        pri.filter(F.col("prior_score") > 0)
        .withColumn("_r", F.row_number().over(w_cur))
        .filter(F.col("_r") <= 2)
        .select("denial_bucket", F.lit(True).alias("_p"))
    )
    prevention = _overlap_row(pri, _top2(pri, "current_score", True, "_c"), prev_prior, "prevention")
    return (
        triage.unionByName(recovery)
        .unionByName(prevention)
        .withColumn(
            "stability",
            F.when(F.col("overlap") >= 2, "HIGH").when(F.col("overlap") == 1, "MEDIUM").otherwise("LOW"),
        )
    )


def triage_scenarios(summary: DataFrame) -> DataFrame:
    """Ten fewer claims of the top row, and a 5% shift of the total score (0 when empty)."""
    return summary.agg(
        F.coalesce(
            F.max(F.when(F.col("rank") == 1, F.col("avg_denied_amount") * F.col("bucket_weight") * 10)), F.lit(0.0)
        ).alias("ten_fewer_claims_value"),
        F.coalesce(F.sum("priority_score_sum") * 0.05, F.lit(0.0)).alias("five_point_shift_value"),
    )


def unclassified_drilldown(summary: DataFrame, n: int = 10) -> DataFrame:
    """Top unclassified (OTHER_PROXY) reasons, to grow the keyword rules."""
    order = [F.col("priority_score_sum").desc(), F.col("denied_amount_sum").desc(), F.col("denial_reason").asc()]
    other = summary.filter(F.col("denial_bucket") == R.DEFAULT_DENIAL_BUCKET).drop("rank")
    return _ranked_limit(other, order, n).select(
        "rank", "denial_reason", "n_claims", "denied_amount_sum", "priority_score_sum"
    )


def prevention_scenarios(summary: DataFrame) -> DataFrame:
    top = summary.filter(F.col("rank") <= 2)
    return top.select(
        "rank",
        "denial_bucket",
        "denial_reason",
        *[(F.col("prevented_exposure_proxy") * p).alias(f"avoided_{int(p * 100)}pct") for p in (0.1, 0.2, 0.3)],
    )


def prevention_levers(summary: DataFrame) -> DataFrame:
    bucket = F.col("denial_bucket")
    levers = {f"lever_{i + 1}": {b: v[i] for b, v in R.PREVENTION_LEVERS.items()} for i in range(3)}
    evidence = {f"evidence_{i + 1}": {b: v[i] for b, v in R.PREVENTION_EVIDENCE.items()} for i in range(2)}
    return summary.filter(F.col("rank") <= 2).select(
        "rank",
        "denial_bucket",
        R.lookup(bucket, R.BUCKET_OWNERS).alias("owner"),
        *[R.lookup(bucket, m).alias(k) for k, m in levers.items()],
        *[R.lookup(bucket, m).alias(k) for k, m in evidence.items()],
    )


AGING_BANDS = [("<=30", 1, None, 30), ("31-60", 2, 31, 60), ("61-90", 3, 61, 90), (">90", 4, 91, None)]


def aging_band(age: Column) -> Column:
    return F.when(age <= 30, "<=30").when(age <= 60, "31-60").when(age <= 90, "61-90").otherwise(">90")


def aging_bands(current: DataFrame) -> DataFrame:
    """Current-week denials by age band; both end bands are open, so no age is dropped."""
    age = F.col("aging_days")
    band = aging_band(age)
    order = F.when(age <= 30, 1).when(age <= 60, 2).when(age <= 90, 3).otherwise(4)
    agg = current.groupBy(band.alias("aging_band"), order.alias("band_order")).agg(
        F.count(F.lit(1)).alias("n_claims"),
        F.sum("denied_amount").alias("denied_amount_sum"),
        F.sum("recovery_score").alias("recovery_score_sum"),
    )
    total = F.sum("recovery_score_sum").over(Window.partitionBy())
    return agg.select(
        "aging_band",
        F.col("band_order").cast("int"),
        "n_claims",
        F.col("denied_amount_sum").cast("double"),
        F.col("recovery_score_sum").cast("double"),
        F.when(total > 0, F.col("recovery_score_sum").cast("double") / total.cast("double")).otherwise(0.0).alias(
            "score_share"
        ),
    )
