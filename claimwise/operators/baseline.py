"""Procedure-code price baselines and the denied-line proxy.

A denied line carries no money, so its value is imputed from what payers
allowed for the same procedure code: the code's own median when it has enough
priced lines, else the median of supported codes sharing its prefix, else the
median over all codes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import ClaimsConfig
from ..functions.columns import MONEY, lower_median
from ..session import join_dimension, with_row


def priced_lines(lines: DataFrame) -> DataFrame:
    """Lines with a positive payer-allowed amount and a procedure code, any date or code."""
    return lines.filter((F.col("payer_allowed_line") > 0) & F.col("hcpcs_cd").isNotNull())


def procedure_baseline(lines: DataFrame, cfg: ClaimsConfig = ClaimsConfig()) -> DataFrame:
    """Exact lower median and line count of payer-allowed per procedure code.

    One partial-plus-final aggregation; the exact median merges value counts,
    so a hot code costs memory in distinct amounts, not in lines.
    """
    return (
        priced_lines(lines)
        .groupBy("hcpcs_cd")
        .agg(
            lower_median("payer_allowed_line").cast(MONEY).alias("median_payer_allowed"),
            F.count(F.lit(1)).alias("n_lines"),
        )
        .withColumn("is_supported", F.col("n_lines") >= cfg.min_code_support)
    )


def code_stats(lines: DataFrame, cfg: ClaimsConfig = ClaimsConfig()) -> DataFrame:
    """One pass over all lines: the procedure baseline per code plus each code's latest service date.

    Priced-line count and median use only priced lines (unpriced ones count
    under a NULL amount); the latest date uses every line, so the run's as-of
    date comes from this small table instead of another scan. Lines are counted per
    code and amount, so no list of amounts is built and nothing is sorted before the counts.
    """
    amount = F.when((F.col("payer_allowed_line") > 0) & F.col("hcpcs_cd").isNotNull(), F.col("payer_allowed_line"))
    counts = (
        lines.select("hcpcs_cd", amount.alias("payer_allowed_line"), "svc_dt")
        .groupBy("hcpcs_cd", "payer_allowed_line")
        .agg(F.count("payer_allowed_line").alias("n"), F.max("svc_dt").alias("_latest"))
    )
    return baseline_from_counts(counts, cfg, F.max("_latest").alias("latest_svc_dt"))


def baseline_from_stats(stats: DataFrame) -> DataFrame:
    """The procedure baseline rows of a ``code_stats`` table (codes with at least one priced line)."""
    return stats.filter(F.col("hcpcs_cd").isNotNull() & (F.col("n_lines") > 0)).select(
        "hcpcs_cd", "median_payer_allowed", "n_lines", "is_supported"
    )


def price_counts(lines: DataFrame) -> DataFrame:
    """How many priced lines each procedure code has at each amount. Counts of several deliveries add up."""
    return priced_lines(lines).groupBy("hcpcs_cd", "payer_allowed_line").agg(F.count(F.lit(1)).alias("n"))


def add_price_counts(*counts: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, counts).groupBy("hcpcs_cd", "payer_allowed_line").agg(F.sum("n").alias("n"))


def baseline_from_counts(counts: DataFrame, cfg: ClaimsConfig = ClaimsConfig(), *more: Column) -> DataFrame:
    """The procedure baseline from ``price_counts``: the amount that the middle line of each code has.

    ``more`` are further aggregates of each code's counts.
    """
    by_amount = Window.partitionBy("hcpcs_cd").orderBy("payer_allowed_line")
    sums = counts.withColumns(
        {"_upto": F.sum("n").over(by_amount), "_all": F.sum("n").over(Window.partitionBy("hcpcs_cd"))}
    )
    median = F.min(F.when(F.col("_upto") * 2 >= F.col("_all"), F.col("payer_allowed_line")))
    return (
        sums.groupBy("hcpcs_cd")
        .agg(median.cast(MONEY).alias("median_payer_allowed"), F.sum("n").alias("n_lines"), *more)
        .withColumn("is_supported", F.col("n_lines") >= cfg.min_code_support)
    )


def approx_procedure_baseline(
    lines: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate per-code median for feeds where exact value counts do not fit.

    ``percentile_approx`` keeps a bounded quantile sketch per code; with the
    default accuracy the rank error is at most n/10,000, within 1% of n. The
    result is always one of the input values.
    """
    return priced_lines(lines).groupBy("hcpcs_cd").agg(
        F.percentile_approx("payer_allowed_line", 0.5, accuracy).cast(MONEY).alias(
            "approx_median_payer_allowed"
        ),
        F.count(F.lit(1)).alias("n_lines"),
    )


def fallback_baselines(baseline: DataFrame, cfg: ClaimsConfig = ClaimsConfig()) -> DataFrame:
    """Prefix medians over supported codes, and one global median over all codes.

    Both are medians of code medians; ``n_support`` counts codes, not lines.
    """
    prefix = (
        baseline.filter("is_supported")
        .groupBy(F.substring("hcpcs_cd", 1, cfg.prefix_length).alias("prefix"))
        .agg(
            lower_median("median_payer_allowed").cast(MONEY).alias("expected_payer_allowed"),
            F.count(F.lit(1)).alias("n_support"),
        )
        .select(F.lit("HCPCS3").alias("level"), "prefix", "expected_payer_allowed", "n_support")
    )
    return prefix.unionByName(global_baseline(baseline))


def global_baseline(baseline: DataFrame) -> DataFrame:
    """Always exactly one row (NULL median when no code is priced)."""
    return baseline.agg(
        lower_median("median_payer_allowed").cast(MONEY).alias("expected_payer_allowed"),
        F.count(F.lit(1)).alias("n_support"),
    ).select(
        F.lit("GLOBAL").alias("level"),
        F.lit(None).cast("string").alias("prefix"),
        "expected_payer_allowed",
        "n_support",
    )


def attach_proxy(
    lines: DataFrame,
    baseline: DataFrame,
    cfg: ClaimsConfig = ClaimsConfig(),
    baseline_rows: int | None = None,
) -> DataFrame:
    """Add ``expected_payer_allowed`` and its tier to eligible denied lines in place.

    Lines are never multiplied: each lookup table has one row per key, and
    only eligible lines with a code match. Lookup tables are broadcast when
    their row count is below ``cfg.broadcast_max_rows``; the global median is
    a one-row aggregate.
    """
    eligible = F.col("eligible_for_denial_proxy") & F.col("hcpcs_cd").isNotNull()
    code_tbl = baseline.filter("is_supported").select(
        F.col("hcpcs_cd").alias("_b_code"),
        F.col("median_payer_allowed").alias("_code_median"),
        F.col("n_lines").alias("hcpcs_n_lines"),
    )
    prefix_tbl = (
        fallback_baselines(baseline, cfg)
        .filter(F.col("level") == "HCPCS3")
        .select(
            F.col("prefix").alias("_b_prefix"),
            F.col("expected_payer_allowed").alias("_prefix_median"),
            F.col("n_support").alias("hcpcs3_n_support"),
        )
    )
    glob = global_baseline(baseline).select(F.col("expected_payer_allowed").alias("_global_median"))

    out = lines.withColumn("_elig", eligible)
    out = join_dimension(
        out,
        code_tbl,
        (F.col("hcpcs_cd") == F.col("_b_code")) & F.col("_elig"),
        "left",
        cfg.broadcast_max_rows,
        baseline_rows,
    )
    out = join_dimension(
        out,
        prefix_tbl,
        (F.substring("hcpcs_cd", 1, cfg.prefix_length) == F.col("_b_prefix")) & F.col("_elig"),
        "left",
        cfg.broadcast_max_rows,
        baseline_rows,
    )
    out = out.transform(with_row, glob)
    expected = F.coalesce("_code_median", "_prefix_median", "_global_median")
    source = (
        F.when(F.col("_code_median").isNotNull(), "HCPCS")
        .when(F.col("_prefix_median").isNotNull(), "HCPCS3")
        .otherwise("GLOBAL")
    )
    return out.withColumns(
        {
            "expected_payer_allowed": F.when(F.col("_elig"), expected),
            "expected_source": F.when(F.col("_elig"), source),
            "hcpcs_n_lines": F.when(F.col("_elig"), F.col("hcpcs_n_lines")),
            "hcpcs3_n_support": F.when(F.col("_elig"), F.col("hcpcs3_n_support")),
        }
    ).drop("_b_code", "_code_median", "_b_prefix", "_prefix_median", "_global_median")


def denied_line_proxy(lines_with_proxy: DataFrame) -> DataFrame:
    """The eligible denied lines with their imputed allowed value and tier."""
    return lines_with_proxy.filter("_elig").select(
        "desynpuf_id",
        "clm_id",
        "line_num",
        "hcpcs_cd",
        F.col("expected_payer_allowed").cast("double"),
        "expected_source",
        "hcpcs_n_lines",
        "hcpcs3_n_support",
    )
