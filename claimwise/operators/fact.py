"""The at-risk line fact: one row per enriched service line with its dollars at risk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ClaimsConfig
from ..functions.columns import MONEY, clamp_at_zero
from ..session import join_dimension
from .baseline import attach_proxy

# Columns of the stored fact; later marts read only what they need.
FACT_COLUMNS = [
    "desynpuf_id",
    "clm_id",
    "line_num",
    "svc_dt",
    "svc_month",
    "hcpcs_cd",
    "line_prcsg_ind_cd",
    "denial_group",
    "preventability_bucket",
    "next_best_action",
    "payer_allowed_line",
    "observed_payer_paid_line",
    "recoupment_amt",
    "yield_gap_line",
    "denied_expected_allowed_line",
    "at_risk_line",
    "is_denial_rate",
    "is_comparable",
    "is_benefits_exhausted",
    "is_msp_cob",
    "is_unknown_prcsg",
    "is_excluded",
    "eligible_for_denial_proxy",
    "prcsg_bucket",
    "expected_source",
]

# Columns of the line fact as published.
PUBLISHED_FACT_COLUMNS = [
    "desynpuf_id",
    "clm_id",
    "line_num",
    "svc_dt",
    "svc_month",
    "hcpcs_cd",
    "line_prcsg_ind_cd",
    "denial_group",
    "preventability_bucket",
    "next_best_action",
    "payer_allowed_line",
    "observed_payer_paid_line",
    "yield_gap_line",
    "denied_expected_allowed_line",
    "at_risk_line",
]


def code_dimension(codes: DataFrame) -> DataFrame:
    return codes.select(
        F.col("prcsg_code").alias("_dim_code"),
        "denial_group",
        "preventability_bucket",
        "next_best_action",
    )


def line_fact(
    enriched: DataFrame,
    codes: DataFrame,
    baseline: DataFrame,
    cfg: ClaimsConfig = ClaimsConfig(),
    baseline_rows: int | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Line fact from enriched lines, the code dimension and a (frozen) procedure baseline.

    The proxy is attached in place, so a repeated line gets one proxy per
    copy and is never multiplied by a join. Both lookups are broadcast when
    their size is proven small; no shuffle of the lines is needed. Columns
    named in ``keep`` are passed on.
    """
    with_proxy = attach_proxy(enriched, baseline, cfg, baseline_rows)
    with_dim = join_dimension(
        with_proxy,
        code_dimension(codes),
        F.col("line_prcsg_ind_cd") == F.col("_dim_code"),
        "left",
        cfg.broadcast_max_rows,
    ).drop("_dim_code")
    proxy = F.when(F.col("_elig"), F.coalesce("expected_payer_allowed", F.lit(0).cast(MONEY))).otherwise(
        F.lit(0).cast(MONEY)
    )
    gap = clamp_at_zero(F.col("payer_allowed_line") - F.col("observed_payer_paid_line")).cast(MONEY)
    return with_dim.withColumns(
        {
            "denied_expected_allowed_line": proxy.cast(MONEY),
            "yield_gap_line": gap,
        }
    ).withColumn("at_risk_line", (F.col("yield_gap_line") + F.col("denied_expected_allowed_line")).cast(MONEY)).select(
        *FACT_COLUMNS, *keep
    )


def published_fact(fact: DataFrame) -> DataFrame:
    """The fact's published columns, money as doubles."""
    money_cols = {
        "payer_allowed_line",
        "observed_payer_paid_line",
        "yield_gap_line",
        "denied_expected_allowed_line",
        "at_risk_line",
    }
    return fact.select(
        *[F.col(c).cast("double").alias(c) if c in money_cols else F.col(c) for c in PUBLISHED_FACT_COLUMNS]
    )
