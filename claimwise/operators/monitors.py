"""Monitors of the numbers behind the marts: changed payer policy, confirmed shifts, copies, and the proxy's error."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import ClaimsConfig
from ..functions.columns import MONEY, lower_median, safe_ratio
from ..session import with_row
from .weekly import lower_median_of, mature_lines


def denial_policy_drift(lines: DataFrame) -> DataFrame:
    """Denial rate of each procedure code and month against all its earlier months, with a two-proportion z score.

    Lines are counted per code and month first; the window then sees months, not lines.
    """
    months = (
        lines.where(F.col("hcpcs_cd").isNotNull() & F.col("is_comparable"))
        .groupBy("hcpcs_cd", "svc_month")
        .agg(F.count(F.lit(1)).alias("n_comparable"), F.count_if("is_denial_rate").alias("n_denied"))
    )
    past = Window.partitionBy("hcpcs_cd").orderBy("svc_month").rowsBetween(Window.unboundedPreceding, -1)
    sums = months.withColumns(
        {
            "past_n_comparable": F.coalesce(F.sum("n_comparable").over(past), F.lit(0)),
            "_past_denied": F.sum("n_denied").over(past),
        }
    ).withColumns(
        {
            "denial_rate": safe_ratio("n_denied", "n_comparable"),
            "past_denial_rate": safe_ratio("_past_denied", "past_n_comparable"),
            "_p": safe_ratio(F.col("n_denied") + F.col("_past_denied"), F.col("n_comparable") + F.col("past_n_comparable")),
        }
    )
    change = F.col("denial_rate") - F.col("past_denial_rate")
    spread = F.sqrt(F.col("_p") * (1 - F.col("_p")) * (1 / F.col("n_comparable") + F.try_divide(F.lit(1.0), "past_n_comparable")))
    return sums.select(
        "hcpcs_cd",
        "svc_month",
        "n_comparable",
        "n_denied",
        "denial_rate",
        "past_n_comparable",
        "past_denial_rate",
        (change * 100).alias("change_pp"),
        F.when((F.col("_p") > 0) & (F.col("_p") < 1), change / spread).alias("z_score"),
    )


SHIFT_MEASURES = ["n_claims", "allowed_per_claim", "payer_yield_gap_amt"]


def shift_confirmation(complete: DataFrame, cfg: ClaimsConfig = ClaimsConfig()) -> DataFrame:
    """For each complete week and measure, whether it left its baseline and whether the next complete week confirms it.

    The baseline is the lower median of the complete weeks in the trailing window. Only
    the weekly table is read, so the windows hold a few hundred rows.
    """
    pairs = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in SHIFT_MEASURES]
    rows = complete.where("is_complete_week").select("week_start", F.inline(F.array(*pairs)))
    weeks = Window.partitionBy("measure").orderBy(F.unix_date("week_start"))
    rows = rows.withColumns(
        {
            "baseline": lower_median_of(F.collect_list("value").over(weeks.rangeBetween(-cfg.trailing_days, -1))),
            "next_week_start": F.lead("week_start").over(weeks),
            "_next": F.lead("value").over(weeks),
        }
    )

    def direction(value):
        apart = 100 * (F.col(value) - F.col("baseline"))
        limit = F.abs("baseline") * round(cfg.mix_threshold * 100)
        moved = F.when(F.col("baseline") == 0, "NONE").when(apart >= limit, "UP").when(apart <= -limit, "DOWN")
        return F.coalesce(moved, F.lit("NONE"))

    rows = rows.withColumn("direction", direction("value"))
    known = (F.col("direction") != "NONE") & F.col("next_week_start").isNotNull()
    return rows.select(
        "week_start",
        "measure",
        "value",
        "baseline",
        "direction",
        "next_week_start",
        F.when(known, direction("_next") == F.col("direction")).alias("confirmed"),
    )


def denial_rate_shift(
    fact: DataFrame, complete: DataFrame, as_of: dt.date, cfg: ClaimsConfig = ClaimsConfig()
) -> DataFrame:
    """Each week's change in denial rate, split per procedure code into its changed rate and its changed share of lines.

    Lines are counted per week and code once; each count then serves its own week and, as the
    prior one, the complete week after it.
    """
    counts = (
        mature_lines(fact, as_of, cfg)
        .where("is_comparable")
        .groupBy("week_start", "hcpcs_cd")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_denial_rate").alias("d"))
    )
    weeks = complete.where("is_complete_week").select("week_start")
    pairs = weeks.withColumn("prior", F.lag("week_start").over(Window.orderBy("week_start"))).where("prior is not null")
    none = F.lit(0).cast("long")
    current = counts.join(F.broadcast(pairs), "week_start").select(
        "week_start", "hcpcs_cd", none.alias("n0"), none.alias("d0"), F.col("n").alias("n1"), F.col("d").alias("d1")
    )
    before = counts.withColumnRenamed("week_start", "prior").join(F.broadcast(pairs), "prior").select(
        "week_start", "hcpcs_cd", F.col("n").alias("n0"), F.col("d").alias("d0"), none.alias("n1"), none.alias("d1")
    )
    codes = current.union(before).groupBy("week_start", "hcpcs_cd").agg(*[F.sum(c).alias(c) for c in ("n0", "d0", "n1", "d1")])
    totals = codes.groupBy("week_start").agg(*[F.sum(c).alias(f"all_{c}") for c in ("n0", "d0", "n1", "d1")])
    rows = codes.join(F.broadcast(totals), "week_start").withColumns(
        {
            "r0": safe_ratio("d0", "n0"),
            "r1": safe_ratio("d1", "n1"),
            "s0": safe_ratio("n0", "all_n0"),
            "s1": safe_ratio("n1", "all_n1"),
            "m": (safe_ratio("all_d0", "all_n0") + safe_ratio("all_d1", "all_n1")) / 2,
        }
    )
    r0, r1 = F.coalesce("r0", "r1"), F.coalesce("r1", "r0")
    return rows.select(
        "week_start",
        "hcpcs_cd",
        F.col("n0").alias("n_prior"),
        F.col("n1").alias("n_current"),
        F.col("r0").alias("denial_rate_prior"),
        F.col("r1").alias("denial_rate_current"),
        (100 * (r1 - r0) * (F.col("s0") + F.col("s1")) / 2).alias("rate_effect_pp"),
        (100 * (F.col("s1") - F.col("s0")) * ((r0 + r1) / 2 - F.col("m"))).alias("mix_effect_pp"),
    )


def weighted_median(rows: DataFrame, key: list[str], value: str, n: str, name: str) -> DataFrame:
    """Lower median of ``value``, each counted ``n`` times, with the sum of ``n`` as ``_all``."""
    counts = rows.where(F.col(n) > 0).groupBy(*key, value).agg(F.sum(n).alias("_n"))
    by_value = counts.withColumns(
        {
            "_upto": F.sum("_n").over(Window.partitionBy(*key).orderBy(value)),
            "_all": F.sum("_n").over(Window.partitionBy(*key)),
        }
    )
    return by_value.groupBy(*key).agg(
        F.min(F.when(F.col("_upto") * 2 >= F.col("_all"), F.col(value))).alias(name), F.max("_all").alias("_all")
    )


def judged_prices(priced: DataFrame, cfg: ClaimsConfig = ClaimsConfig()) -> DataFrame:
    """What the denied-line proxy expects of priced lines that had no part in setting it.

    One row per code, real amount and fold, with its number of lines ``n``, ``expected``,
    ``expected_source`` and the absolute ``error``. Claims fall into folds by the last
    character of their id, which copies and resubmissions share. Each fold is priced by
    the lines of all others. Everything follows from the number of lines per code,
    amount and fold.
    """
    counts = priced.groupBy("hcpcs_cd", "payer_allowed_line", F.coalesce(F.right("clm_id", F.lit(1)), F.lit("")).alias("fold")).agg(
        F.count(F.lit(1)).alias("n")
    )
    amounts = counts.groupBy("hcpcs_cd", "payer_allowed_line").agg(
        F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("fold", "n"))).alias("by_fold")
    )
    folds = counts.agg(F.collect_set("fold").alias("folds"))
    others = amounts.transform(with_row, folds).select(
        "hcpcs_cd", "payer_allowed_line", F.explode("folds").alias("fold"), "n", "by_fold"
    )
    others = others.withColumn("n", F.col("n") - F.coalesce(F.element_at("by_fold", F.col("fold")), F.lit(0)))
    codes = weighted_median(others, ["fold", "hcpcs_cd"], "payer_allowed_line", "n", "code_median")
    prefix = F.substring("hcpcs_cd", 1, cfg.prefix_length).alias("prefix")
    supported = codes.where(F.col("_all") >= cfg.min_code_support)
    prefixes = supported.groupBy("fold", prefix).agg(lower_median("code_median").alias("prefix_median"))
    overall = codes.groupBy("fold").agg(lower_median("code_median").alias("global_median"))

    judged = counts.withColumn("prefix", prefix)
    judged = judged.join(supported.select("fold", "hcpcs_cd", "code_median"), ["fold", "hcpcs_cd"], "left")
    judged = judged.join(prefixes, ["fold", "prefix"], "left").join(F.broadcast(overall), "fold", "left")
    expected = F.coalesce("code_median", "prefix_median", "global_median").cast(MONEY)
    source = (
        F.when(F.col("code_median").isNotNull(), "HCPCS")
        .when(F.col("prefix_median").isNotNull(), "HCPCS3")
        .when(F.col("global_median").isNotNull(), "GLOBAL")
        .otherwise("NONE")
    )
    judged = judged.withColumns({"expected": expected, "expected_source": source})
    return judged.withColumn("error", F.abs(F.col("expected") - F.col("payer_allowed_line")))


def proxy_backtest(priced: DataFrame, cfg: ClaimsConfig = ClaimsConfig()) -> DataFrame:
    """How well the denied-line proxy predicts real allowed amounts, per code and source of the expected amount."""
    judged = judged_prices(priced, cfg)
    key = ["hcpcs_cd", "expected_source"]
    sums = judged.groupBy(*key).agg(
        F.sum("n").alias("n_lines"),
        F.sum(F.col("payer_allowed_line") * F.col("n")).cast("double").alias("actual_amt"),
        F.sum(F.col("expected") * F.col("n")).cast("double").alias("expected_amt"),
    )
    errors = weighted_median(judged, key, "error", "n", "median_abs_error").drop("_all")
    return sums.join(errors, key).select(
        *key,
        "n_lines",
        "actual_amt",
        "expected_amt",
        safe_ratio("expected_amt", "actual_amt").alias("expected_over_actual"),
        F.col("median_abs_error").cast("double"),
    )


def one_of_each_record(wide: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """The feed with one record of each set of copies; records are copies if all columns are equal (NULL equals NULL).

    Only records whose fingerprint occurs more than once are compared in full and
    shuffled; the rest pass through. No task holds a member's records.
    """
    marked = wide.withColumn("_print", record_print(wide))
    repeated = repeated_prints(wide) if repeated is None else repeated
    alone = marked.join(repeated, "_print", "left_anti")
    copies = marked.join(repeated, "_print", "left_semi").dropDuplicates(wide.columns)
    return alone.unionByName(copies).select(*wide.columns)


def record_print(wide: DataFrame):
    """A fingerprint of all columns in which a NULL differs from any value and keeps its place."""
    missing = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in wide.columns])
    return F.xxhash64(missing, *wide.columns)


def repeated_prints(wide: DataFrame) -> DataFrame:
    return wide.groupBy(record_print(wide).alias("_print")).count().where("count > 1").select("_print")


def redelivery_impact(weekly_all: DataFrame, lines_all: DataFrame, weekly_once: DataFrame, lines_once: DataFrame) -> DataFrame:
    """Weekly KPIs with all delivered records beside those with one of each set of copies.

    ``lines_*`` are the mature lines of each side, with their ``week_start``.
    """
    measures = ["payer_allowed_amt", "observed_paid_amt", "at_risk_amt", "denial_rate"]

    def side(weekly: DataFrame, lines: DataFrame, name: str) -> DataFrame:
        n = lines.groupBy("week_start").agg(F.count(F.lit(1)).alias(f"_n_{name}"))
        values = [F.col(m).cast("double").alias(f"{m}_{name}") for m in measures]
        return weekly.select("week_start", *values).join(n, "week_start", "left")

    both = side(weekly_all, lines_all, "all").join(side(weekly_once, lines_once, "once"), "week_start", "left")
    return both.select(
        "week_start",
        (F.col("_n_all") - F.coalesce("_n_once", F.lit(0))).alias("n_extra_lines"),
        *[f"{m}_{name}" for m in measures for name in ("all", "once")],
        safe_ratio("at_risk_amt_all", "at_risk_amt_once").alias("at_risk_inflation"),
    )
