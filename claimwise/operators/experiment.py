"""Ranked triage against first-in-first-out, compared on what the worked claims brought in."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import ClaimsConfig
from ..session import with_row
from .outcomes import RESOLVED_STATUSES, clean_outcomes, latest_outcomes

STRATUM = ["svc_month", "code_group"]
ARMS = ("triage", "fifo")
CLAIM = ["desynpuf_id", "clm_id"]
#: P(X <= k) of a Poisson variable with mean 1, for k from 0; more than 9 has a chance of one in ten million.
POISSON = [sum(math.exp(-1) / math.factorial(j) for j in range(k + 1)) for k in range(10)]


def _weight(replicate: Column) -> Column:
    """How often a bootstrap sample holds a claim: set by its key alone; sample 0 is the data itself."""
    draw = F.xxhash64(*CLAIM, replicate).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    times = sum((draw >= F.lit(p)).cast("int") for p in POISSON)
    return F.when(replicate == 0, F.lit(1)).otherwise(times)


def assigned_claims(workqueue: DataFrame, as_of: dt.date, capacity: int, cfg: ClaimsConfig = ClaimsConfig()) -> DataFrame:
    """The claims that each arm works: mature, with money at risk, and not held by another payer.

    Claims fall into strata by service month and first character of their top
    procedure code, and into arms by a hash of their key. Capacity is dealt to the
    strata in proportion to their claims, and both arms work equally many of each
    (as many as the smaller arm has), so they differ only in which ones come first.
    """
    month = F.trunc(F.date_sub(F.lit(as_of), F.col("aging_days").cast("int")), "month")
    eligible = workqueue.where(
        (F.col("aging_days") >= cfg.maturity_days)
        & (F.col("at_risk_amt") > 0)
        & ~F.coalesce(F.col("top_denial_group") == "MSP/COB", F.lit(False))
    ).select(
        *CLAIM,
        "at_risk_amt",
        "aging_days",
        month.alias("svc_month"),
        F.coalesce(F.left("top_hcpcs", F.lit(1)), F.lit("")).alias("code_group"),
        F.when(F.pmod(F.xxhash64(*CLAIM), F.lit(2)) == 0, ARMS[0]).otherwise(ARMS[1]).alias("arm"),
    )
    # One row per month and code group from here on
    in_arm = [F.count_if(F.col("arm") == arm) for arm in ARMS]
    strata = eligible.groupBy(*STRATUM).agg(F.count("*").alias("n"), F.least(*in_arm).alias("fewer"))
    strata = with_row(strata, strata.agg(F.sum("n").alias("all")))
    upto = F.sum("n").over(Window.orderBy(*STRATUM))
    dealt = lambda n: F.floor(n * capacity / F.col("all") + 0.5)
    quotas = strata.withColumn("upto", upto).select(
        *STRATUM, F.least("fewer", dealt(F.col("upto")) - dealt(F.col("upto") - F.col("n"))).alias("quota")
    )
    first = F.when(F.col("arm") == ARMS[0], F.col("at_risk_amt").cast("double")).otherwise(F.col("aging_days"))
    # A stratum gets at most all of the capacity: tasks drop later claims before anything is shuffled
    place = F.row_number().over(Window.partitionBy(*STRATUM, "arm").orderBy(first.desc(), *CLAIM))
    ranked = eligible.withColumn("place", place).where(F.col("place") <= capacity)
    return ranked.join(quotas, STRATUM).where("place <= quota").select("arm", *STRATUM, *CLAIM, "at_risk_amt")


def triage_vs_fifo(
    workqueue: DataFrame,
    outcomes_raw: DataFrame,
    as_of: dt.date,
    capacity: int = 1250,
    cfg: ClaimsConfig = ClaimsConfig(),
    samples: int = 400,
) -> DataFrame:
    """``(arm, measure, n_worked, value, low, high)`` of both arms and of their ``difference``.

    Measures of the worked claims: mean ``gap_closure`` (realized over at-risk dollars,
    between 0 and 1) and ``median_gap_closure``, ``closed`` (share with a resolved
    outcome) and mean ``realized_amt``.
    Claims without an outcome count as 0. ``low`` and ``high`` hold the middle 95%
    of a Poisson bootstrap over the claims. Weights come from the claims' keys and
    sums are exact, so a rerun gives the same intervals however the rows are laid out.
    """
    worked = assigned_claims(workqueue, as_of, capacity, cfg)
    # At most the capacity of both arms, so the growing outcomes are filtered where they lie
    wanted = F.broadcast(worked.select(F.col("clm_id").alias("claim_id")).distinct())
    latest = latest_outcomes(clean_outcomes(outcomes_raw).join(wanted, "claim_id", "left_semi"))
    found = worked.join(F.broadcast(latest), worked.clm_id == latest.claim_id, "left")
    realized = F.coalesce("realized_recovery_amt", F.lit(0)).cast("decimal(18,2)")
    closure = F.least(F.lit(1.0), F.greatest(F.lit(0.0), realized.cast("double") / F.col("at_risk_amt").cast("double")))
    closed = F.coalesce(F.upper("resolution_status").isin(RESOLVED_STATUSES), F.lit(False))
    measures = {"gap_closure": closure.cast("decimal(9,8)"), "closed": closed.cast("int"), "realized_amt": realized}
    found = found.select("arm", *CLAIM, *[value.alias(name) for name, value in measures.items()])

    drawn = found.withColumn("sample", F.explode(F.sequence(F.lit(0), F.lit(samples))))
    drawn = drawn.withColumn("w", _weight(F.col("sample")))

    def of(arm: str, value: str) -> Column:
        return F.when(F.col("arm") == arm, F.col(value))

    def mean(arm: str, name: str) -> Column:
        total = F.sum(F.when(F.col("arm") == arm, F.col("w") * F.col(name))).cast("double")
        return F.try_divide(total, F.sum(of(arm, "w"))).alias(f"{arm}_{name}")

    sampled = drawn.groupBy("sample").agg(
        *[F.count_if(F.col("arm") == arm).alias(f"n_{arm}") for arm in ARMS],
        *[mean(arm, name) for arm in ARMS for name in measures],
        *[F.percentile(of(arm, "gap_closure"), F.lit(0.5), F.col("w")).alias(f"{arm}_median_gap_closure") for arm in ARMS],
    )

    def row(arm: str, name: str) -> Column:
        value = F.col(f"{arm}_{name}") if arm in ARMS else F.col(f"{ARMS[0]}_{name}") - F.col(f"{ARMS[1]}_{name}")
        n = F.col(f"n_{arm}") if arm in ARMS else F.col(f"n_{ARMS[0]}") + F.col(f"n_{ARMS[1]}")
        return F.struct(F.lit(arm).alias("arm"), F.lit(name).alias("measure"), n.alias("n_worked"), value.alias("value"))

    grid = [row(arm, name) for arm in (*ARMS, "difference") for name in (*measures, "median_gap_closure")]
    rows = sampled.select("sample", F.inline(F.array(*grid)))
    redrawn = F.when(F.col("sample") > 0, F.col("value"))
    return rows.groupBy("arm", "measure").agg(
        F.max("n_worked").alias("n_worked"),
        F.max(F.when(F.col("sample") == 0, F.col("value"))).alias("value"),
        F.percentile(redrawn, F.lit(0.025)).alias("low"),
        F.percentile(redrawn, F.lit(0.975)).alias("high"),
    )
