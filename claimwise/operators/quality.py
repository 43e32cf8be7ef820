"""Data-quality checks over the line fact and the marts.

Each check returns the violating rows, or one ``(check, violations)`` row per
rule, so a run can store the results and fail on any violation. Checks read
the stored tables and never collect rows to the driver.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import ClaimsConfig
from ..functions.columns import clamp_at_zero
from ..session import with_row
from .weekly import WOW_LABELS, mature_lines, maturity_cutoff

TOLERANCE = 1e-6


class QualityCheckFailed(RuntimeError):
    """At least one data-quality check found violations."""


def _checks(rows) -> DataFrame:
    """Union of one-row frames ``(check, violations)``."""
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def cob_leakage_check(lines: DataFrame) -> DataFrame:
    """MSP/COB lines leaking into the denial-rate numerator or denominator."""
    msp = F.coalesce(F.col("is_msp_cob"), F.lit(False))
    agg = lines.agg(
        F.count_if(msp & F.coalesce(F.col("is_denial_rate"), F.lit(False))).alias("msp_in_denials"),
        F.count_if(msp & F.coalesce(F.col("is_comparable"), F.lit(False))).alias("msp_in_comparable"),
        F.count_if(msp).alias("msp_not_excluded_total"),
    )
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("violations"))
                    for c in ("msp_in_denials", "msp_in_comparable", "msp_not_excluded_total")
                ]
            )
        )
    )


def maturity_check(weekly: DataFrame, as_of: dt.date, cfg: ClaimsConfig = ClaimsConfig()) -> DataFrame:
    """Weekly rows whose week starts after the maturity cutoff; empty when correct."""
    cutoff = maturity_cutoff(as_of, cfg)
    return weekly.filter(F.col("week_start") > F.lit(cutoff)).select("week_start", F.lit(cutoff).alias("cutoff"))


def drivers_present_check(weekly: DataFrame, workqueue: DataFrame) -> DataFrame:
    """Weeks and claims with a positive denied proxy but no named driver ('N/A' counts as missing)."""

    def missing(c):
        return F.col(c).isNull() | (F.col(c) == "N/A")

    weeks = weekly.filter(
        (F.col("denied_potential_allowed_proxy_amt") > 0) & (missing("top1_denial_group") | missing("top1_hcpcs"))
    ).select(F.lit("week").alias("kind"), "week_start", F.lit(None).cast("string").alias("clm_id"))
    claims = workqueue.filter(
        (F.col("denied_potential_allowed_proxy_amt") > 0) & F.col("top_denial_group").isNull()
    ).select(F.lit("claim").alias("kind"), F.lit(None).cast("date").alias("week_start"), "clm_id")
    return weeks.unionByName(claims)


def workqueue_identity_check(workqueue: DataFrame) -> DataFrame:
    """Claims whose gap or at-risk amount breaks its defining identity."""
    a, p = F.col("payer_allowed_amt").cast("double"), F.col("observed_paid_amt").cast("double")
    gap = F.col("payer_yield_gap_amt").cast("double")
    gap_err = F.abs(gap - F.greatest(a - p, F.lit(0.0)))
    risk_err = F.abs(
        F.col("at_risk_amt").cast("double") - (gap + F.col("denied_potential_allowed_proxy_amt").cast("double"))
    )
    return (
        workqueue.select("desynpuf_id", "clm_id", gap_err.alias("gap_error"), risk_err.alias("at_risk_error"))
        .filter((F.col("gap_error") > TOLERANCE) | (F.col("at_risk_error") > TOLERANCE))
    )


def sample_hash(member, claim):
    """Stable 60-bit hash of 'member-claim' (first 15 hex digits of its MD5), the same on every engine."""
    key = F.concat_ws("-", member, claim)
    return F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("long")


def in_sample(modulus: int = 1000):
    return F.pmod(sample_hash(F.col("desynpuf_id"), F.col("clm_id")), F.lit(modulus)) == 0


def claim_sample(workqueue: DataFrame, modulus: int = 1000) -> DataFrame:
    """About one claim in ``modulus``, chosen by a hash of the claim key (same claims every run)."""
    return workqueue.filter(in_sample(modulus)).select("desynpuf_id", "clm_id")


RECON_MEASURES = [
    ("allowed", "payer_allowed_amt", "payer_allowed_line"),
    ("paid", "observed_paid_amt", "observed_payer_paid_line"),
    ("recoupment", "recoupment_amt", "recoupment_amt"),
    ("proxy", "denied_potential_allowed_proxy_amt", "denied_expected_allowed_line"),
]


def claim_reconciliation(workqueue: DataFrame, fact: DataFrame, modulus: int = 1000) -> DataFrame:
    """Recompute six claim measures from lines for the sampled claims and report differences above 0.01.

    The sample filter is a hash of the claim key, so it is applied to the
    lines directly; no sampled-key table is broadcast or collected.
    """
    key = ["desynpuf_id", "clm_id"]
    sums = fact.filter(in_sample(modulus)).groupBy(*key).agg(
        *[F.sum(line).alias(f"l_{name}") for name, _, line in RECON_MEASURES]
    )
    sums = sums.withColumn(
        "l_gap", clamp_at_zero(F.col("l_allowed") - F.col("l_paid"))
    ).withColumn("l_at_risk", F.col("l_gap") + F.coalesce(F.col("l_proxy"), F.lit(0)))
    mart = workqueue.filter(in_sample(modulus)).select(
        *key,
        *[F.col(col).alias(f"m_{name}") for name, col, _ in RECON_MEASURES],
        F.col("payer_yield_gap_amt").alias("m_gap"),
        F.col("at_risk_amt").alias("m_at_risk"),
    )
    names = [n for n, _, _ in RECON_MEASURES] + ["gap", "at_risk"]
    joined = mart.join(sums, key, "full")
    long = joined.select(
        "clm_id",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("measure"),
                        F.col(f"m_{n}").cast("double").alias("mart_value"),
                        F.col(f"l_{n}").cast("double").alias("line_value"),
                    )
                    for n in names
                ]
            )
        ),
    )
    differs = (F.col("mart_value").isNull() != F.col("line_value").isNull()) | (
        F.abs(F.col("mart_value") - F.col("line_value")) > 0.01
    )
    return long.filter(differs)


def overview_checks(overview: DataFrame, complete: DataFrame) -> DataFrame:
    """Checks on the executive overview row: count, anchor, KPIs, deltas, rate delta, arrow labels, mix flag."""
    latest = complete.agg(F.max("latest_complete_week_start").alias("_latest"))
    cw = complete.filter("is_complete_week")
    w = Window.orderBy("week_start")
    recomputed = cw.select(
        "week_start", ((F.col("denial_rate") - F.lag("denial_rate").over(w)) * 100).alias("_rate_pp")
    )
    ov = overview.join(recomputed, "week_start", "left").transform(with_row, latest)
    kpis = [
        "n_claims",
        "payer_yield_gap_amt",
        "denied_potential_allowed_proxy_amt",
        "denial_rate",
        "payer_allowed_amt",
        "observed_paid_amt",
        "recoupment_amt",
        "is_partial_week_present",
    ]
    kpi_null = F.lit(False)
    for k in kpis:
        kpi_null = kpi_null | F.col(k).isNull()
    kpi_null = kpi_null | (
        F.coalesce(F.col("is_partial_week_present"), F.lit(False))
        & (F.col("partial_week_start").isNull() | F.col("partial_week_n_claims").isNull())
    )
    has_prior = F.col("prior_complete_week_start").isNotNull()
    deltas_present = (
        F.col("wow_n_claims").isNotNull() & F.col("wow_yield_gap_amt_k").isNotNull() & F.col("wow_denial_rate_pp").isNotNull()
    )
    arrow_wrong = F.lit(False)
    for label, (delta, _, _) in WOW_LABELS.items():
        d, text = F.col(delta), F.col(label)
        right = F.when(d > 0, text.startswith("▲")).when(d < 0, text.startswith("▼")).when(d == 0, text == "—").otherwise(text.isNull())
        arrow_wrong = arrow_wrong | ~F.coalesce(right, F.lit(False))
    deltas_absent = F.col("wow_n_claims").isNull() & F.col("wow_yield_gap_amt_k").isNull() & F.col("wow_denial_rate_pp").isNull()
    agg = ov.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(~F.coalesce(F.col("week_start") == F.col("_latest"), F.lit(False))).alias("anchor"),
        F.count_if(kpi_null).alias("kpis_present"),
        F.count_if(~F.when(has_prior, deltas_present).otherwise(deltas_absent)).alias("deltas_iff_prior"),
        F.count_if(F.coalesce(F.abs(F.col("wow_denial_rate_pp") - F.col("_rate_pp")) > 0.01, F.lit(False))).alias("wow_rate"),
        F.count_if(arrow_wrong).alias("arrow_signs"),
        F.count_if(~F.coalesce(F.col("mix_stability_flag").isin("OK", "CHECK SEGMENTS"), F.lit(False))).alias(
            "mix_flag_valid"
        ),
    ).withColumn("one_row", (F.col("_n") != 1).cast("long"))
    names = ["one_row", "anchor", "kpis_present", "deltas_iff_prior", "wow_rate", "arrow_signs", "mix_flag_valid"]
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("check"), F.least(F.col(n).cast("long"), F.lit(1)).cast("long").alias("violations")
                    )
                    for n in names
                ]
            )
        )
    )


TREND_MEASURES = [
    "n_claims",
    "payer_allowed_amt",
    "observed_paid_amt",
    "payer_yield_gap_amt",
    "denied_potential_allowed_proxy_amt",
]
TREND_RATIOS = ["denial_rate", "allowed_per_claim", "yield_gap_pct_allowed", "proxy_per_1k_claims", "proxy_pct_allowed"]


def trend_series_check(weekly: DataFrame, complete: DataFrame, cfg: ClaimsConfig = ClaimsConfig()) -> DataFrame:
    """The trend series has 51-53 flagged weeks, agrees with the weekly table and respects its threshold."""
    j = complete.alias("c").join(weekly.alias("w"), "week_start", "full")
    differs = F.lit(False)
    for m in TREND_MEASURES:
        differs = differs | ~F.col(f"c.{m}").eqNullSafe(F.col(f"w.{m}"))
    missing = reduce(or_, [F.col(f"w.{r}").isNull() for r in TREND_RATIOS])
    ratio = F.lit(Decimal(str(cfg.completeness_ratio)))
    agg = j.agg(
        F.count_if(F.coalesce(F.col("c.in_last_52_complete_weeks"), F.lit(False))).alias("_flagged"),
        F.count_if(differs).alias("measures_equal"),
        F.count_if(F.coalesce(F.col("c.in_last_52_complete_weeks"), F.lit(False)) & missing).alias("ratios_present"),
        F.count_if(
            F.coalesce(F.col("c.is_complete_week"), F.lit(False))
            & F.coalesce(F.col("c.n_claims") < F.col("c.trailing_median_n_claims").cast("decimal(20,1)") * ratio, F.lit(False))
        ).alias("threshold"),
    ).withColumn("flagged_weeks", (~F.col("_flagged").between(51, 53)).cast("long"))
    names = ["flagged_weeks", "measures_equal", "ratios_present", "threshold"]
    return agg.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("long").alias("violations")) for n in names]))
    )


WEEKLY_RECON = ["denial_rate", "allowed", "paid", "gap", "proxy", "recoupment"]


def weekly_reconciliation(
    fact: DataFrame, complete: DataFrame, as_of: dt.date, cfg: ClaimsConfig = ClaimsConfig()
) -> DataFrame:
    """Recompute weekly measures straight from mature lines and report differences above 1e-6."""
    lines = mature_lines(fact, as_of, cfg).groupBy("week_start").agg(
        F.sum("payer_allowed_line").alias("allowed"),
        F.sum("observed_payer_paid_line").alias("paid"),
        F.sum("recoupment_amt").alias("recoupment"),
        F.coalesce(F.sum("denied_expected_allowed_line"), F.lit(0)).alias("proxy"),
        F.try_divide(F.count_if("is_denial_rate").cast("double"), F.count_if("is_comparable").cast("double")).alias(
            "denial_rate"
        ),
    ).withColumn("gap", clamp_at_zero(F.col("allowed") - F.col("paid")))
    mart = complete.select(
        "week_start",
        F.col("denial_rate").alias("m_denial_rate"),
        F.col("payer_allowed_amt").alias("m_allowed"),
        F.col("observed_paid_amt").alias("m_paid"),
        F.col("payer_yield_gap_amt").alias("m_gap"),
        F.col("denied_potential_allowed_proxy_amt").alias("m_proxy"),
        F.col("recoupment_amt").alias("m_recoupment"),
    )
    j = mart.join(lines, "week_start", "left")
    long = j.select(
        "week_start",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("measure"),
                        F.col(f"m_{m}").cast("double").alias("mart_value"),
                        F.col(m).cast("double").alias("line_value"),
                    )
                    for m in WEEKLY_RECON
                ]
            )
        ),
    ).withColumn(
        "_diff",
        F.when(F.col("mart_value").isNull() & F.col("line_value").isNull(), F.lit(0.0))
        .when(F.col("mart_value").isNull() | F.col("line_value").isNull(), F.lit(float("inf")))
        .otherwise(F.abs(F.col("mart_value") - F.col("line_value"))),
    )
    bad = long.filter(F.col("_diff") > TOLERANCE)
    top = F.max("_diff").over(Window.partitionBy())
    return bad.withColumn("is_max", F.col("_diff") == top).drop("_diff")


REQUIRED_MART_COLUMNS = {
    "claim_workqueue": ["desynpuf_id", "clm_id", "at_risk_amt"],
    "weekly_kpis_complete": ["week_start", "is_complete_week", "latest_complete_week_start", "in_last_52_complete_weeks"],
    "exec_overview": ["week_start", "n_claims", "mix_stability_flag"],
}


def require_columns(name: str, df: DataFrame, cols) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"{name} lacks required columns {missing}")


def data_receipt(
    lines: DataFrame, workqueue: DataFrame, complete: DataFrame, overview: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """One-row receipt of a run: counts, week range, anchor agreement, short history, duplicate keys."""
    for name, df in (("claim_workqueue", workqueue), ("weekly_kpis_complete", complete), ("exec_overview", overview)):
        require_columns(name, df, REQUIRED_MART_COLUMNS[name])
    n_lines = lines.agg(F.count(F.lit(1)).alias("n_lines"))
    n_claims = workqueue.agg(F.count(F.lit(1)).alias("n_claims"))
    weeks = complete.agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.count_if("is_complete_week").alias("n_complete_weeks"),
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        F.max("latest_complete_week_start").alias("_latest"),
    )
    anchor = overview.agg(F.max("week_start").alias("_ov_week"))
    dups = duplicates.agg(F.count(F.lit(1)).alias("n_duplicate_line_keys"))
    return (
        n_lines.transform(with_row, n_claims)
        .transform(with_row, weeks)
        .transform(with_row, anchor)
        .transform(with_row, dups)
        .select(
            F.col("n_lines").cast("long"),
            F.col("n_claims").cast("long"),
            F.col("n_weeks").cast("long"),
            F.col("n_complete_weeks").cast("long"),
            "first_week",
            "last_week",
            F.coalesce(F.col("_ov_week") == F.col("_latest"), F.lit(False)).alias("anchor_agrees"),
            (F.col("n_complete_weeks") < 8).alias("short_history"),
            F.col("n_duplicate_line_keys").cast("long"),
        )
    )


INFORMATIONAL_CHECKS = ("msp_not_excluded_total",)


def quality_suite(check_tables: list[DataFrame], row_checks: dict[str, DataFrame]) -> DataFrame:
    """All checks as one table: ``(check, violations, passed)``.

    ``check_tables`` already hold ``(check, violations)`` rows; ``row_checks``
    map a check name to a frame of violating rows, counted here.
    """
    counted = [df.agg(F.lit(name).alias("check"), F.count(F.lit(1)).cast("long").alias("violations")) for name, df in row_checks.items()]
    out = _checks(list(check_tables) + counted)
    return out.withColumn(
        "passed", F.col("check").isin(*INFORMATIONAL_CHECKS) | (F.col("violations") == 0)
    )

