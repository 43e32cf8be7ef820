"""Claim-grain work queue and the queues and sizes built on it."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import ClaimsConfig
from ..functions.columns import MONEY, clamp_at_zero, safe_ratio, sum_cents, sum_dollars
from ..functions.rules import DENIAL_CODES
from ..session import with_row
from .ranking import global_row_number, ntile_from_rank

CLAIM_KEY = ["desynpuf_id", "clm_id"]

WORKQUEUE_COLUMNS = [
    "desynpuf_id",
    "clm_id",
    "payer_allowed_amt",
    "observed_paid_amt",
    "payer_yield_gap_amt",
    "recoupment_amt",
    "denied_potential_allowed_proxy_amt",
    "at_risk_amt",
    "p_denial",
    "aging_days",
    "top_hcpcs",
    "top_denial_prcsg",
    "top_denial_group",
    "top_next_best_action",
]
WORKQUEUE_MONEY = [
    "payer_allowed_amt",
    "observed_paid_amt",
    "payer_yield_gap_amt",
    "recoupment_amt",
    "denied_potential_allowed_proxy_amt",
    "at_risk_amt",
]


#: Lines whose claims one task sorts in memory.
LINES_PER_TASK = 500_000


def claim_workqueue(
    fact: DataFrame, as_of: dt.date, cfg: ClaimsConfig = ClaimsConfig(), n_lines: int | None = None
) -> DataFrame:
    """One row per claim: totals, gap, at-risk, denial propensity, age and top drivers.

    A linear plan with two shuffles. The lines are first aggregated per
    (claim, procedure code, processing code, group, action), with partial
    aggregation before the shuffle, so repeated deliveries of one claim
    collapse on the map side and a hot claim never moves its raw lines to one
    task. The much smaller grain rows are then hash-partitioned by claim; the
    three driver totals are window sums whose partition keys all start with
    the claim key (only local sorts run; a hash of the key comes first, since
    numbers compare faster than texts), and a final aggregation per claim takes
    the least ordering struct of each driver. Money is counted in cents until each claim has its one
    row. With the number of lines known (``n_lines``), the claims are dealt to
    enough tasks for these sorts to stay in memory however large the feed is.
    """
    cores = fact.sparkSession.sparkContext.defaultParallelism
    tasks = [] if n_lines is None else [max(cores, -(-n_lines // LINES_PER_TASK))]
    grain = [*CLAIM_KEY, "hcpcs_cd", "line_prcsg_ind_cd", "denial_group", "next_best_action"]
    g = (
        fact.select(
            *grain,
            "svc_dt",
            "payer_allowed_line",
            "observed_payer_paid_line",
            "recoupment_amt",
            "denied_expected_allowed_line",
            "at_risk_line",
            "is_denial_rate",
            "is_comparable",
        )
        .groupBy(*grain)
        .agg(
            sum_cents("at_risk_line").alias("_ar"),
            sum_cents("denied_expected_allowed_line").alias("_px"),
            sum_cents("payer_allowed_line").alias("_a"),
            sum_cents("observed_payer_paid_line").alias("_p"),
            sum_cents("recoupment_amt").alias("_r"),
            F.count_if("is_denial_rate").alias("_nd"),
            F.count_if("is_comparable").alias("_nc"),
            F.min("svc_dt").alias("_d0"),
        )
        .repartition(*tasks, *CLAIM_KEY)
        .withColumn("_claim", F.xxhash64(*CLAIM_KEY))
    )
    claim = ["_claim", *CLAIM_KEY]
    is_denial = F.coalesce(F.col("line_prcsg_ind_cd").isin(DENIAL_CODES), F.lit(False))
    has_pair = F.col("denial_group").isNotNull() & F.col("next_best_action").isNotNull()
    g = g.withColumns(
        {
            "_code_t": F.sum("_ar").over(Window.partitionBy(*claim, "hcpcs_cd")),
            "_prcsg_t": F.sum("_px").over(Window.partitionBy(*claim, "line_prcsg_ind_cd")),
            "_pair_t": F.sum("_ar").over(Window.partitionBy(*claim, "denial_group", "next_best_action")),
            "_is_denial": is_denial,
            "_has_pair": has_pair,
        }
    )
    code, prcsg = F.col("hcpcs_cd"), F.col("line_prcsg_ind_cd")
    code_order = F.struct(F.col("_code_t").isNull(), -F.col("_code_t"), code.isNull(), code.alias("code"))
    prcsg_order = F.struct(
        (~F.col("_is_denial")).alias("none"), F.col("_prcsg_t").isNull(), -F.col("_prcsg_t"), prcsg.alias("code")
    )
    pair_order = F.struct(
        (~F.col("_has_pair")).alias("none"), F.col("_pair_t").isNull(), -F.col("_pair_t"), "denial_group", "next_best_action"
    )
    per_claim = g.groupBy(*claim).agg(
        sum_dollars("_a").alias("payer_allowed_amt"),
        sum_dollars("_p").alias("observed_paid_amt"),
        sum_dollars("_r").alias("recoupment_amt"),
        F.coalesce(sum_dollars("_px"), F.lit(0).cast(MONEY)).alias("denied_potential_allowed_proxy_amt"),
        F.sum("_nd").alias("_n_denial"),
        F.sum("_nc").alias("_n_comparable"),
        F.min("_d0").alias("_first_svc_dt"),
        F.min(code_order).alias("_code"),
        F.min(prcsg_order).alias("_prcsg"),
        F.min(pair_order).alias("_pair"),
    )
    gap = clamp_at_zero(F.col("payer_allowed_amt") - F.col("observed_paid_amt")).cast(MONEY)
    return (
        per_claim.withColumn("payer_yield_gap_amt", gap)
        .withColumns(
            {
                "at_risk_amt": (F.col("payer_yield_gap_amt") + F.col("denied_potential_allowed_proxy_amt")).cast(
                    MONEY
                ),
                "p_denial": safe_ratio("_n_denial", "_n_comparable"),
                "aging_days": F.datediff(F.lit(as_of), F.col("_first_svc_dt")).cast("long"),
                "top_hcpcs": F.col("_code.code"),
                "top_denial_prcsg": F.when(~F.col("_prcsg.none"), F.col("_prcsg.code")),
                "top_denial_group": F.when(~F.col("_pair.none"), F.col("_pair.denial_group")),
                "top_next_best_action": F.when(~F.col("_pair.none"), F.col("_pair.next_best_action")),
            }
        )
        .select(*WORKQUEUE_COLUMNS)
    )


def money_as_double(df: DataFrame, cols) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in cols if c in df.columns})


def claim_explanations(workqueue: DataFrame) -> DataFrame:
    """One plain line per claim naming its top drivers, joined by ' | '."""
    explain = F.concat_ws(
        " | ",
        F.col("top_denial_group"),
        F.col("top_next_best_action"),
        F.concat(F.lit("HCPCS "), F.col("top_hcpcs")),
        F.concat(F.lit("PRCSG "), F.col("top_denial_prcsg")),
    )
    return workqueue.select(*CLAIM_KEY, F.col("at_risk_amt").cast("double"), explain.alias("explain"))


def at_risk_order():
    return [F.col("at_risk_amt").desc_nulls_last(), F.col("desynpuf_id").asc(), F.col("clm_id").asc()]


def top_at_risk_claims(workqueue: DataFrame, n: int = 25) -> DataFrame:
    """The n claims with most dollars at risk, and the total at risk over all claims.

    The limit is a distributed top-k (each task keeps n rows); the total is a
    one-row aggregate.
    """
    top = workqueue.orderBy(*at_risk_order()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*at_risk_order())))
    total = workqueue.agg(F.sum("at_risk_amt").alias("total_at_risk_amt"))
    return ranked.transform(with_row, total).select(
        F.col("rank").cast("int"),
        "desynpuf_id",
        "clm_id",
        F.col("at_risk_amt").cast("double"),
        "p_denial",
        "top_denial_group",
        F.col("total_at_risk_amt").cast("double"),
    )


def queue_value(top: DataFrame, recovery_factor: float = 0.2) -> DataFrame:
    """Dollars in the top-N queue, their share, a heuristic recoverable amount and days to clear."""
    agg = top.agg(
        F.count(F.lit(1)).alias("n_claims"),
        F.sum("at_risk_amt").alias("queue_at_risk"),
        F.first("total_at_risk_amt").alias("_total"),
        F.sum(F.col("at_risk_amt") * F.coalesce("p_denial", F.lit(0.0)) * recovery_factor).alias("recoverable"),
    )
    return agg.select(
        "n_claims",
        F.col("queue_at_risk").cast("double"),
        F.try_divide("queue_at_risk", "_total").alias("share_of_total"),
        F.col("recoverable").cast("double"),
        *[F.ceil(F.col("n_claims") / d).cast("long").alias(f"days_at_{d}") for d in (5, 10, 20)],
    )


def daily_worklist(workqueue: DataFrame, as_of: dt.date, per_day: int = 250) -> DataFrame:
    """All claims with money at risk, in queue order, assigned to working days.

    The rank is a distributed global row number; deciles follow from rank and
    count, so no step holds all claims in one task.
    """
    pos = workqueue.filter(F.col("at_risk_amt") > 0)
    ranked = global_row_number(pos, at_risk_order(), "rank")
    n = pos.agg(F.count(F.lit(1)).alias("_n"))
    return ranked.transform(with_row, n).select(
        F.col("rank").cast("long"),
        "desynpuf_id",
        "clm_id",
        F.col("at_risk_amt").cast("double"),
        F.ceil(F.col("rank") / per_day).cast("long").alias("work_day"),
        ntile_from_rank("rank", "_n", 10).alias("at_risk_decile"),
        F.coalesce(F.col("top_denial_group") == "MSP/COB", F.lit(False)).alias("is_msp"),
        F.trunc(F.date_sub(F.lit(as_of), F.col("aging_days").cast("int")), "month").alias("cohort_month"),
    )
