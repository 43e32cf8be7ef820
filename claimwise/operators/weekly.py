"""Weekly executive marts: KPIs of mature weeks, completeness, week-over-week and the overview.

Only the first step reads lines. It aggregates mature fact rows to
claim-week grain (one shuffle keyed by week and claim, which spreads evenly)
and then to weeks. Everything after works on the weekly table, a few hundred
rows at most, where unpartitioned windows are cheap.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import ClaimsConfig
from ..functions.columns import MONEY, clamp_at_zero, monday_of, safe_ratio, sum_cents, sum_dollars
from ..session import with_row

WEEKLY_MONEY = [
    "payer_allowed_amt",
    "observed_paid_amt",
    "recoupment_amt",
    "denied_potential_allowed_proxy_amt",
    "payer_yield_gap_amt",
    "at_risk_amt",
    "overpay_amt",
]

WEEKLY_KPI_COLUMNS = [
    "week_start",
    "n_claims",
    "payer_allowed_amt",
    "observed_paid_amt",
    "recoupment_amt",
    "denied_potential_allowed_proxy_amt",
    "payer_yield_gap_amt",
    "at_risk_amt",
    "n_denial_lines",
    "n_comparable_lines",
    "denial_rate",
    "allowed_per_claim",
    "proxy_per_1k_claims",
    "maturity_days",
    "overpay_amt",
    "yield_gap_pct_allowed",
    "proxy_pct_allowed",
]

COMPLETE_COLUMNS = [
    "week_start",
    "n_claims",
    "trailing_median_n_claims",
    "is_complete_week",
    "latest_complete_week_start",
    "in_last_52_complete_weeks",
    "payer_allowed_amt",
    "observed_paid_amt",
    "payer_yield_gap_amt",
    "denial_rate",
    "denied_potential_allowed_proxy_amt",
]


def maturity_cutoff(as_of: dt.date, cfg: ClaimsConfig) -> dt.date:
    return as_of - dt.timedelta(days=cfg.maturity_days)


def mature_lines(fact: DataFrame, as_of: dt.date, cfg: ClaimsConfig = ClaimsConfig()) -> DataFrame:
    """Lines served at least ``maturity_days`` before as-of, with their Monday week.

    The month bound is a literal on the partition column, so a fact stored by
    service month is pruned before any file is opened.
    """
    cutoff = maturity_cutoff(as_of, cfg)
    return fact.filter(
        (F.col("svc_month") <= F.lit(cutoff.replace(day=1))) & (F.col("svc_dt") <= F.lit(cutoff))
    ).withColumn("week_start", monday_of("svc_dt"))


def weekly_ratios(weekly: DataFrame) -> DataFrame:
    """Gap, overpay, at-risk and ratio columns from weekly sums; a zero divisor gives NULL."""
    allowed, paid = F.col("payer_allowed_amt"), F.col("observed_paid_amt")
    return weekly.withColumns(
        {
            "payer_yield_gap_amt": clamp_at_zero(allowed - paid).cast(MONEY),
            "overpay_amt": clamp_at_zero(paid - allowed).cast(MONEY),
        }
    ).withColumns(
        {
            "at_risk_amt": (F.col("payer_yield_gap_amt") + F.col("denied_potential_allowed_proxy_amt")).cast(MONEY),
            "denial_rate": safe_ratio("n_denial_lines", "n_comparable_lines"),
            "allowed_per_claim": safe_ratio("payer_allowed_amt", "n_claims"),
            "yield_gap_pct_allowed": safe_ratio("payer_yield_gap_amt", "payer_allowed_amt"),
            "proxy_per_1k_claims": safe_ratio(F.col("denied_potential_allowed_proxy_amt") * 1000, "n_claims"),
            "proxy_pct_allowed": safe_ratio("denied_potential_allowed_proxy_amt", "payer_allowed_amt"),
        }
    )


def weekly_exec_kpis(fact: DataFrame, as_of: dt.date, cfg: ClaimsConfig = ClaimsConfig()) -> DataFrame:
    """Weekly KPIs over mature lines; the exact distinct-claim count comes from claim-week rows."""
    lines = mature_lines(fact, as_of, cfg)
    claim_weeks = lines.groupBy("week_start", "desynpuf_id", "clm_id").agg(
        sum_cents("payer_allowed_line").alias("a"),
        sum_cents("observed_payer_paid_line").alias("p"),
        sum_cents("recoupment_amt").alias("r"),
        sum_cents("denied_expected_allowed_line").alias("d"),
        F.count_if("is_denial_rate").alias("nd"),
        F.count_if("is_comparable").alias("nc"),
    )
    weekly = claim_weeks.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("n_claims"),
        sum_dollars("a").alias("payer_allowed_amt"),
        sum_dollars("p").alias("observed_paid_amt"),
        sum_dollars("r").alias("recoupment_amt"),
        F.coalesce(sum_dollars("d"), F.lit(0).cast(MONEY)).alias("denied_potential_allowed_proxy_amt"),
        F.sum("nd").alias("n_denial_lines"),
        F.sum("nc").alias("n_comparable_lines"),
    )
    return (
        weekly_ratios(weekly)
        .withColumn("maturity_days", F.lit(cfg.maturity_days).cast("long"))
        .select(*WEEKLY_KPI_COLUMNS)
    )


def approx_weekly_distinct_claims(fact: DataFrame, as_of: dt.date, cfg: ClaimsConfig = ClaimsConfig()) -> DataFrame:
    """HyperLogLog++ distinct claim ids per mature week (1% relative standard error)."""
    return (
        mature_lines(fact, as_of, cfg)
        .groupBy("week_start")
        .agg(F.approx_count_distinct("clm_id", 0.01).cast("long").alias("approx_n_claims"))
    )


DRIVER_DIMS = [("denial_group", "denial_group"), ("next_best_action", "next_best_action"), ("hcpcs_cd", "hcpcs")]


def weekly_top_drivers(
    fact: DataFrame, as_of: dt.date, cfg: ClaimsConfig = ClaimsConfig(), weeks: DataFrame | None = None
) -> DataFrame:
    """Top three denial groups, actions and codes per mature week by summed at-risk dollars.

    The three dimensions are unpivoted and summed in one aggregation; ranks
    are taken per (week, dimension) over those sums. Missing ranks are 'N/A'.
    """
    lines = mature_lines(fact, as_of, cfg)
    long = lines.select(
        "week_start",
        "at_risk_line",
        F.inline(
            F.array(*[F.struct(F.lit(dim).alias("dim"), F.col(c).alias("value")) for c, dim in DRIVER_DIMS])
        ),
    ).filter(F.col("value").isNotNull())
    sums = long.groupBy("week_start", "dim", "value").agg(sum_cents("at_risk_line").alias("total"))
    w = Window.partitionBy("week_start", "dim").orderBy(
        F.col("total").desc_nulls_last(), F.col("value").asc()
    )
    ranked = sums.withColumn("rk", F.row_number().over(w)).filter(F.col("rk") <= 3)
    pivot = ranked.groupBy("week_start").agg(
        *[
            F.max(F.when((F.col("dim") == dim) & (F.col("rk") == k), F.col("value"))).alias(f"top{k}_{dim}")
            for _, dim in DRIVER_DIMS
            for k in (1, 2, 3)
        ]
    )
    if weeks is None:
        weeks = lines.select("week_start").distinct()
    out = weeks.select("week_start").join(pivot, "week_start", "left")
    cols = [f"top{k}_{dim}" for _, dim in DRIVER_DIMS for k in (1, 2, 3)]
    return out.select("week_start", *[F.coalesce(F.col(c), F.lit("N/A")).alias(c) for c in cols])


def lower_median_of(arr: Column) -> Column:
    """Lower median of an array: sorted element at position ceil(n/2); NULL when empty."""
    s = F.sort_array(arr)
    return F.when(F.size(s) > 0, F.element_at(s, F.ceil(F.size(s) / 2).cast("int")))


def weekly_kpis_complete(weekly: DataFrame, cfg: ClaimsConfig = ClaimsConfig()) -> DataFrame:
    """Completeness against the trailing calendar median and the trend-window flag.

    The trailing window is a range frame over the weekly table (calendar days,
    partial weeks included), never a self-join.
    """
    day = F.unix_date("week_start")
    w = Window.orderBy(day).rangeBetween(-cfg.trailing_days, -1)
    med = lower_median_of(F.collect_list("n_claims").over(w))
    # Exact decimal comparison, so a week at exactly the ratio counts as complete.
    ratio = F.lit(Decimal(str(cfg.completeness_ratio)))
    flagged = weekly.withColumn("_med", med).withColumns(
        {
            "trailing_median_n_claims": F.col("_med").cast("double"),
            "is_complete_week": F.when(F.col("_med").isNull(), F.lit(True)).otherwise(
                F.col("n_claims") >= F.col("_med") * ratio
            ),
        }
    ).drop("_med")
    latest = flagged.agg(
        F.max(F.when(F.col("is_complete_week"), F.col("week_start"))).alias("latest_complete_week_start")
    )
    return flagged.transform(with_row, latest).withColumn(
        "in_last_52_complete_weeks",
        F.coalesce(
            F.col("is_complete_week")
            & (F.col("week_start") >= F.date_sub("latest_complete_week_start", cfg.trend_days)),
            F.lit(False),
        ),
    )


WOW_MONEY = [
    ("payer_yield_gap_amt", "wow_yield_gap_amt_k"),
    ("denied_potential_allowed_proxy_amt", "wow_denied_proxy_amt_k"),
    ("payer_allowed_amt", "wow_payer_allowed_amt_k"),
    ("observed_paid_amt", "wow_observed_paid_amt_k"),
    ("recoupment_amt", "wow_recoupment_amt_k"),
    ("at_risk_amt", "wow_at_risk_amt_k"),
]
WOW_COLUMNS = [
    "week_start",
    "prior_complete_week_start",
    "wow_yield_gap_amt_k",
    "wow_denied_proxy_amt_k",
    "wow_payer_allowed_amt_k",
    "wow_observed_paid_amt_k",
    "wow_recoupment_amt_k",
    "wow_denial_rate_pp",
    "wow_n_claims",
]


def wow_deltas(complete: DataFrame) -> DataFrame:
    """Each complete week against the previous complete week: $K, points and claims."""
    w = Window.orderBy("week_start")
    cw = complete.filter("is_complete_week")
    out = cw.withColumn("prior_complete_week_start", F.lag("week_start").over(w))
    for src, name in WOW_MONEY:
        out = out.withColumn(name, ((F.col(src) - F.lag(src).over(w)) / 1000).cast("double"))
    return out.withColumns(
        {
            "wow_denial_rate_pp": (F.col("denial_rate") - F.lag("denial_rate").over(w)) * 100,
            "wow_n_claims": (F.col("n_claims") - F.lag("n_claims").over(w)).cast("long"),
        }
    )


def mix_stability(complete: DataFrame, cfg: ClaimsConfig = ClaimsConfig()) -> DataFrame:
    """Case-mix shift of the latest complete week against complete weeks of the prior 56 days.

    Allowed per claim is tested first, then claim count; no complete week
    gives no row.
    """
    cw = complete.filter("is_complete_week")
    anchor = cw.filter(F.col("week_start") == F.col("latest_complete_week_start")).select(
        F.col("week_start").alias("anchor_week_start"),
        F.col("allowed_per_claim").alias("_a_apc"),
        F.col("n_claims").alias("_a_n"),
    )
    base = (
        cw.transform(with_row, anchor.select("anchor_week_start"))
        .filter(
            (F.col("week_start") >= F.date_sub("anchor_week_start", cfg.trailing_days))
            & (F.col("week_start") < F.col("anchor_week_start"))
        )
        .agg(
            F.count(F.lit(1)).alias("_n_base"),
            lower_median_of(F.collect_list("allowed_per_claim")).alias("_m_apc"),
            lower_median_of(F.collect_list("n_claims")).alias("_m_n"),
        )
    )
    apc_chg = F.try_divide(F.col("_a_apc") - F.col("_m_apc"), F.col("_m_apc"))
    n_chg = F.try_divide((F.col("_a_n") - F.col("_m_n")).cast("double"), F.col("_m_n").cast("double"))
    t = cfg.mix_threshold
    flag = (
        F.when(F.col("_n_base") == 0, "OK")
        .when(F.abs(apc_chg) > t, "CHECK SEGMENTS")
        .when(F.abs(n_chg) > t, "CHECK SEGMENTS")
        .otherwise("OK")
    )
    reason = (
        F.when(F.col("_n_base") == 0, F.lit("OK: fewer than 8 weeks of complete-week baseline"))
        .when(F.abs(apc_chg) > t, F.lit("CHECK SEGMENTS: allowed_per_claim moved beyond threshold vs trailing median"))
        .when(F.abs(n_chg) > t, F.lit("CHECK SEGMENTS: n_claims moved beyond threshold vs trailing median"))
        .otherwise(F.lit("OK: allowed_per_claim and n_claims within threshold"))
    )
    return anchor.transform(with_row, base).select(
        "anchor_week_start", flag.alias("mix_stability_flag"), reason.alias("mix_stability_reason")
    )


def partial_week_banner(complete: DataFrame) -> DataFrame:
    """Whether the newest week is later than the latest complete week, and its size (one row)."""
    newest = complete.agg(
        F.max_by(
            F.struct("week_start", "n_claims", "payer_allowed_amt", "at_risk_amt"), F.col("week_start")
        ).alias("_w"),
        F.max("latest_complete_week_start").alias("_latest"),
    )
    present = F.coalesce(F.col("_w.week_start") > F.col("_latest"), F.lit(False))
    return newest.select(
        present.alias("is_partial_week_present"),
        F.when(present, F.col("_w.week_start")).alias("partial_week_start"),
        F.when(present, F.col("_w.n_claims")).cast("long").alias("partial_week_n_claims"),
        F.when(present, F.col("_w.payer_allowed_amt")).cast("double").alias("partial_week_allowed_amt"),
        F.when(present, F.col("_w.at_risk_amt")).cast("double").alias("partial_week_at_risk_amt"),
    )


# Label of each delta on the overview: (delta column, decimals, unit).
WOW_LABELS = {
    "yield_gap_wow_label": ("wow_yield_gap_amt_k", 1, "K"),
    "denied_proxy_wow_label": ("wow_denied_proxy_amt_k", 1, "K"),
    "payer_allowed_wow_label": ("wow_payer_allowed_amt_k", 1, "K"),
    "observed_paid_wow_label": ("wow_observed_paid_amt_k", 1, "K"),
    "at_risk_wow_label": ("wow_at_risk_amt_k", 1, "K"),
    "denial_rate_wow_label": ("wow_denial_rate_pp", 2, "pp"),
    "n_claims_wow_label": ("wow_n_claims", 0, ""),
}

DEFINITIONS = {
    "yield_gap_definition_text": "Yield gap: what payers allowed minus what they paid, never below zero.",
    "denied_proxy_definition_text": "Denied proxy: estimated allowed value of denied lines that carry no money, "
    "from typical prices of the same procedure.",
    "at_risk_definition_text": "At risk: yield gap plus denied proxy.",
    "denial_rate_definition_text": "Denial rate: denied lines as a share of lines that were either allowed or denied.",
}

OVERVIEW_COLUMNS = [
    "as_of_date",
    "week_start",
    "prior_complete_week_start",
    "n_claims",
    "payer_yield_gap_amt",
    "denied_potential_allowed_proxy_amt",
    "at_risk_amt",
    "denial_rate",
    "payer_allowed_amt",
    "observed_paid_amt",
    "recoupment_amt",
    "wow_n_claims",
    "wow_yield_gap_amt_k",
    "wow_denied_proxy_amt_k",
    "wow_payer_allowed_amt_k",
    "wow_observed_paid_amt_k",
    "wow_recoupment_amt_k",
    "wow_at_risk_amt_k",
    "wow_denial_rate_pp",
    *WOW_LABELS,
    "is_partial_week_present",
    "partial_week_start",
    "partial_week_n_claims",
    "partial_week_allowed_amt",
    "partial_week_at_risk_amt",
    "mix_stability_flag",
    "mix_stability_reason",
    *DEFINITIONS,
]


def exec_overview(complete: DataFrame, as_of: dt.date, cfg: ClaimsConfig = ClaimsConfig()) -> DataFrame:
    """One row for the latest complete week (none without one): KPIs, deltas with labels, banner, mix flag, definitions."""
    deltas = wow_deltas(complete)
    latest = deltas.filter(F.col("week_start") == F.col("latest_complete_week_start"))
    out = (
        latest.transform(with_row, partial_week_banner(complete))
        .transform(with_row, mix_stability(complete, cfg).drop("anchor_week_start"))
        .withColumns({"as_of_date": F.lit(as_of)} | {name: F.lit(text) for name, text in DEFINITIONS.items()})
    )
    return with_wow_labels(out)


def with_wow_labels(overview: DataFrame) -> DataFrame:
    """Arrow labels of the deltas: '▲' or '▼' with the magnitude, '—' for zero, NULL without a prior week."""
    labels = {}
    for name, (delta, decimals, unit) in WOW_LABELS.items():
        d = F.col(delta)
        size = F.concat(F.format_number(F.abs(d), decimals), F.lit(unit))
        labels[name] = F.when(d > 0, F.concat(F.lit("▲ "), size)).when(d < 0, F.concat(F.lit("▼ "), size)).when(d == 0, "—")
    return overview.withColumns(labels)


KPI_ROWS = [
    ("claims", "n_claims", "count", "wow_n_claims"),
    ("yield gap", "payer_yield_gap_amt", "USD", "wow_yield_gap_amt_k"),
    ("denied proxy", "denied_potential_allowed_proxy_amt", "USD", "wow_denied_proxy_amt_k"),
    ("denial rate", "denial_rate", "rate", "wow_denial_rate_pp"),
    ("allowed", "payer_allowed_amt", "USD", "wow_payer_allowed_amt_k"),
    ("paid", "observed_paid_amt", "USD", "wow_observed_paid_amt_k"),
    ("recoupment", "recoupment_amt", "USD", "wow_recoupment_amt_k"),
]


def kpi_strip(overview: DataFrame, complete: DataFrame, cfg: ClaimsConfig = ClaimsConfig()) -> DataFrame:
    """The overview as seven KPI rows with value, unit, week-over-week change and status."""
    recoup_seen = complete.filter("in_last_52_complete_weeks").agg(
        F.coalesce(F.max(F.abs(F.col("recoupment_amt")) > 0), F.lit(False)).alias("_recoup_seen")
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(k).alias("kpi"),
                F.col(v).cast("double").alias("value"),
                F.lit(u).alias("unit"),
                F.col(w).cast("double").alias("wow"),
            )
            for k, v, u, w in KPI_ROWS
        ]
    )
    strip = overview.transform(with_row, recoup_seen).select("_recoup_seen", F.inline(rows))
    is_recoup = F.col("kpi") == "recoupment"
    status = (
        F.when(is_recoup & ~F.col("_recoup_seen"), F.lit("N/A"))
        .when(
            F.col("kpi") == "denial rate",
            F.when(F.abs(F.col("wow")) < cfg.rate_stable_pp, "Stable").otherwise("Moved"),
        )
        .otherwise(F.lit(None).cast("string"))
    )
    return strip.select(
        "kpi",
        F.when(is_recoup & ~F.col("_recoup_seen"), F.lit(None).cast("double")).otherwise(F.col("value")).alias("value"),
        "unit",
        "wow",
        status.alias("status"),
    )


def exec_status(overview: DataFrame, complete: DataFrame, cfg: ClaimsConfig = ClaimsConfig()) -> DataFrame:
    """History tier, partial-week risk and the hold decision for the executive view (one row)."""
    trend = complete.agg(F.count_if("in_last_52_complete_weeks").cast("long").alias("trend_weeks"))
    ov = overview.agg(
        F.first("n_claims").alias("_anchor_n"),
        F.first("partial_week_n_claims").alias("_partial_n"),
        F.first("is_partial_week_present").alias("_partial"),
        F.first("prior_complete_week_start").alias("_prior"),
        F.first("mix_stability_flag").alias("_mix"),
    )
    tier = (
        F.when(F.col("trend_weeks") < 13, "LIMITED_CONTEXT")
        .when(F.col("trend_weeks") < 26, "DIRECTIONAL")
        .otherwise("STABLE_ELIGIBLE")
    )
    risk = F.when(
        F.coalesce(F.col("_partial_n") > F.col("_anchor_n") * cfg.partial_risk_share, F.lit(False)), "HIGH"
    ).otherwise("LOW")
    status = (
        F.when(F.col("history_tier") == "LIMITED_CONTEXT", "LIMITED_CONTEXT")
        .when(
            F.coalesce(F.col("_mix") == "CHECK SEGMENTS", F.lit(False))
            | F.coalesce(F.col("_partial"), F.lit(False))
            | F.col("_prior").isNull(),
            "INVESTIGATE",
        )
        .otherwise("STABLE")
    )
    return (
        trend.transform(with_row, ov)
        .withColumn("history_tier", tier)
        .withColumn("partial_risk", risk)
        .withColumn("status", status)
        .select("trend_weeks", "history_tier", "partial_risk", "status", (F.col("status") != "STABLE").alias("hold"))
    )


def trend_weeks(complete: DataFrame, n: int = 13) -> DataFrame:
    """The n latest weeks of the trend window, ascending, with the window's mean denial rate."""
    flagged = complete.filter("in_last_52_complete_weeks")
    mean = flagged.agg(F.avg("denial_rate").alias("mean_denial_rate_52"))
    last = flagged.orderBy(F.col("week_start").desc()).limit(n)
    return last.transform(with_row, mean).select(
        "week_start",
        "n_claims",
        F.col("payer_allowed_amt").cast("double"),
        F.col("observed_paid_amt").cast("double"),
        "denial_rate",
        "mean_denial_rate_52",
    ).orderBy("week_start")


def rolling_trends(trend: DataFrame) -> DataFrame:
    """Four-row moving means inside the trend slice (the first frames are shorter)."""
    w = Window.orderBy("week_start").rowsBetween(-3, 0)
    return trend.select(
        "week_start",
        F.avg("observed_paid_amt").over(w).alias("paid_ma4"),
        F.avg("payer_allowed_amt").over(w).alias("allowed_ma4"),
        F.avg("denial_rate").over(w).alias("denial_rate_ma4"),
        F.avg("n_claims").over(w).alias("n_claims_ma4"),
    )
