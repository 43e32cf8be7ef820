"""Stored summaries that can be merged: prices per code and month, members and claims per week.

Each summary is a sketch of bounded size. Any range of months or weeks is
answered by merging sketches, without reading a line again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ClaimsConfig
from .baseline import priced_lines
from .weekly import mature_lines

#: Size of a quantile sketch: ranks are off by less than 0.3% of the lines. Below this many lines it is exact.
RANK_SIZE = 2048
#: Bits of a distinct-count sketch: a relative standard error of about 0.8%.
DISTINCT_BITS = 14


def monthly_prices(lines: DataFrame) -> DataFrame:
    """``(hcpcs_cd, svc_month, n_lines, prices)``: a quantile sketch of the allowed amounts of each code and month."""
    amount = F.col("payer_allowed_line").cast("double")
    return priced_lines(lines).groupBy("hcpcs_cd", "svc_month").agg(
        F.count(F.lit(1)).alias("n_lines"), F.kll_sketch_agg_double(amount, F.lit(RANK_SIZE)).alias("prices")
    )


def prices_over(monthly: DataFrame, months: int = 12) -> DataFrame:
    """``(hcpcs_cd, svc_month, n_lines, approx_median)`` over the ``months`` calendar months that end with each month.

    A month is returned if any of them has lines of the code.
    """
    ends = F.sequence("svc_month", F.add_months("svc_month", months - 1), F.expr("interval 1 month"))
    windows = monthly.withColumn("svc_month", F.explode(ends)).groupBy("hcpcs_cd", "svc_month")
    merged = windows.agg(F.sum("n_lines").alias("n_lines"), F.kll_merge_agg_double("prices", F.lit(RANK_SIZE)).alias("prices"))
    median = F.kll_sketch_get_quantile_double("prices", F.lit(0.5))
    return merged.select("hcpcs_cd", "svc_month", "n_lines", median.alias("approx_median"))


def rolling_code_prices(monthly: DataFrame, months: int = 12) -> DataFrame:
    """Typical allowed amount of each code over rolling years, beside the years before."""
    rolling = prices_over(monthly, months)
    before = rolling.select(
        "hcpcs_cd",
        F.add_months("svc_month", months).alias("svc_month"),
        F.col("n_lines").alias("prior_n_lines"),
        F.col("approx_median").alias("prior_approx_median"),
    )
    rows = monthly.select("hcpcs_cd", "svc_month").join(rolling, ["hcpcs_cd", "svc_month"])
    rows = rows.join(before, ["hcpcs_cd", "svc_month"], "left")
    return rows.select(
        "hcpcs_cd",
        "svc_month",
        "n_lines",
        "approx_median",
        F.coalesce("prior_n_lines", F.lit(0)).alias("prior_n_lines"),
        "prior_approx_median",
        (100 * (F.col("approx_median") / F.col("prior_approx_median") - 1)).alias("change_pct"),
    )


def weekly_members(fact: DataFrame, as_of: dt.date, cfg: ClaimsConfig = ClaimsConfig()) -> DataFrame:
    """``(week_start, members, claims)``: sketches of the distinct members and claims with a mature line in each week."""
    claim = F.concat(F.coalesce(F.length("desynpuf_id"), F.lit(-1)), F.lit(":"), F.coalesce("desynpuf_id", F.lit("")), F.coalesce("clm_id", F.lit("")))
    return mature_lines(fact, as_of, cfg).groupBy("week_start").agg(
        F.hll_sketch_agg("desynpuf_id", F.lit(DISTINCT_BITS)).alias("members"),
        F.hll_sketch_agg(claim, F.lit(DISTINCT_BITS)).alias("claims"),
    )


def active_members(weekly: DataFrame, windows: tuple[int, ...] = (1, 13, 52)) -> DataFrame:
    """Estimated distinct members and claims over the calendar weeks that end with each stored week."""
    size = F.explode(F.array(*[F.lit(w) for w in windows])).alias("window_weeks")
    parts = weekly.select("week_start", "members", "claims", size)
    ends = F.sequence("week_start", F.date_add("week_start", 7 * (F.col("window_weeks") - 1)), F.expr("interval 7 days"))
    periods = parts.withColumn("week_start", F.explode(ends)).join(weekly.select("week_start"), "week_start", "left_semi")
    merged = periods.groupBy("week_start", "window_weeks").agg(
        F.hll_sketch_estimate(F.hll_union_agg("members")).alias("approx_n_members"),
        F.hll_sketch_estimate(F.hll_union_agg("claims")).alias("approx_n_claims"),
    )
    return merged.withColumn("claims_per_member", F.try_divide(F.col("approx_n_claims").cast("double"), F.col("approx_n_members")))
