"""Denial Pareto: monthly denied-proxy dollars by driver, and the latest month's concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import safe_ratio
from ..session import with_row

PARETO_KEY = ["svc_month", "denial_group", "preventability_bucket", "next_best_action", "hcpcs_cd"]


def denial_pareto_monthly(fact: DataFrame) -> DataFrame:
    """Proxy dollars and lines per month and driver, with each row's share of its month.

    The share is a window over the aggregated rows of one month, never over lines.
    """
    rows = (
        fact.filter(
            F.col("denial_group").isNotNull()
            & (F.col("denial_group") != "Allowed")
            & (F.col("denied_expected_allowed_line") > 0)
        )
        .groupBy(*PARETO_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum("denied_expected_allowed_line").alias("denied_potential_allowed_proxy_amt"),
        )
    )
    month_total = F.sum("denied_potential_allowed_proxy_amt").over(Window.partitionBy("svc_month"))
    return rows.withColumn(
        "pct_of_month_total", safe_ratio("denied_potential_allowed_proxy_amt", month_total)
    )


def _latest_month(pareto: DataFrame) -> DataFrame:
    latest = pareto.agg(F.max("svc_month").alias("_latest"))
    return pareto.transform(with_row, latest).filter(F.col("svc_month") == F.col("_latest")).drop("_latest")


def _driver_order():
    return [
        F.col("denied_potential_allowed_proxy_amt").desc(),
        F.col("denial_group").asc(),
        F.col("next_best_action").asc(),
        F.col("hcpcs_cd").asc(),
    ]


def _label():
    return F.concat_ws(" / ", F.col("denial_group"), F.col("next_best_action"))


def driver_pareto(pareto: DataFrame, n: int = 10) -> DataFrame:
    """Latest month's n largest drivers with cumulative share, plus an Other row for the rest."""
    month = _latest_month(pareto)
    total = month.agg(F.sum("denied_potential_allowed_proxy_amt").alias("_total"))
    top = month.orderBy(*_driver_order()).limit(n)
    w = Window.orderBy(*_driver_order())
    ranked = top.withColumn("rank", F.row_number().over(w)).transform(with_row, total)
    shown = ranked.select(
        F.col("rank").cast("int"),
        _label().alias("label"),
        "hcpcs_cd",
        F.col("denied_potential_allowed_proxy_amt").cast("double"),
        F.col("pct_of_month_total"),
        safe_ratio(
            F.sum("denied_potential_allowed_proxy_amt").over(w.rowsBetween(Window.unboundedPreceding, 0)), "_total"
        ).alias("cum_share"),
    )
    rest = (
        ranked.agg(F.sum("denied_potential_allowed_proxy_amt").alias("_shown"), F.first("_total").alias("_total"))
        .withColumn("_other", F.col("_total") - F.col("_shown"))
        .filter(F.col("_other") > 0)
        .select(
            F.lit(n + 1).cast("int").alias("rank"),
            F.lit("Other").alias("label"),
            F.lit(None).cast("string").alias("hcpcs_cd"),
            F.col("_other").cast("double").alias("denied_potential_allowed_proxy_amt"),
            safe_ratio("_other", "_total").alias("pct_of_month_total"),
            F.lit(1.0).alias("cum_share"),
        )
    )
    return shown.unionByName(rest)


def driver_concentration(pareto: DataFrame, dominance: float = 0.6) -> DataFrame:
    """Top labels and shares of the latest month; dominated when the top row holds 60% or more."""
    month = _latest_month(pareto)
    stats = month.agg(
        F.max("svc_month").alias("svc_month"),
        F.sum("denied_potential_allowed_proxy_amt").alias("_total"),
        F.count_distinct(_label()).cast("long").alias("n_labels"),
    )
    top5 = month.orderBy(*_driver_order()).limit(5).withColumn(
        "_rk", F.row_number().over(Window.orderBy(*_driver_order()))
    )
    agg = top5.agg(
        *[F.max(F.when(F.col("_rk") == k, _label())).alias(f"top{k}_label") for k in (1, 2, 3)],
        F.max(F.when(F.col("_rk") == 1, F.col("denied_potential_allowed_proxy_amt"))).alias("_top1"),
        F.sum("denied_potential_allowed_proxy_amt").alias("_top5"),
    )
    top1_share = safe_ratio("_top1", "_total")
    top5_share = safe_ratio("_top5", "_total")
    return stats.transform(with_row, agg).select(
        "svc_month",
        "top1_label",
        "top2_label",
        "top3_label",
        top1_share.alias("top1_share"),
        top5_share.alias("top5_share"),
        (F.lit(1.0) - top5_share).alias("remainder_share"),
        "n_labels",
        F.coalesce(top1_share >= dominance, F.lit(False)).alias("is_dominated"),
    )
