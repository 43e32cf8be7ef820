"""Queue-volume shift diagnostics: is this week's intake really different, and can we trust it?

The raw intake (one row per batch, growing with the data) is aggregated once
to day x segment. Days and segments do not grow, so every later step works
on a table of a few thousand rows at most; one hot segment is absorbed by
the partial aggregation of that first step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import VolumeConfig
from ..session import with_row


def volume_daily_rollup(raw: DataFrame, valid_only: bool = False) -> DataFrame:
    """Volume and invalid volume per (date, segment); a NULL segment is its own group.

    With ``valid_only`` the volume of each batch is reduced by its invalid volume.
    """
    inv = F.coalesce(F.col("invalid_volume"), F.lit(0))
    vol = F.col("volume") - inv if valid_only else F.col("volume")
    return raw.groupBy("date", "segment").agg(
        F.min("week_start").alias("week_start"),
        F.min("dow").alias("dow"),
        F.sum(vol).cast("long").alias("volume"),
        F.sum(inv).cast("long").alias("invalid_volume"),
    )


def week_roles(daily: DataFrame, cfg: VolumeConfig = VolumeConfig()) -> DataFrame:
    """Per week: days present, total, completeness and role (anchor, partial, baseline, other)."""
    weeks = daily.groupBy("week_start").agg(
        F.count_distinct("dow").cast("int").alias("n_days"), F.sum("volume").cast("long").alias("total_volume")
    ).withColumn("is_complete", F.col("n_days") == 7)
    marks = weeks.agg(
        F.max(F.when(F.col("is_complete"), F.col("week_start"))).alias("_anchor"),
        F.max("week_start").alias("_newest"),
    )
    w = weeks.transform(with_row, marks)
    base_rank = F.row_number().over(
        Window.partitionBy(F.col("is_complete") & (F.col("week_start") < F.col("_anchor"))).orderBy(
            F.col("week_start").desc()
        )
    )
    w = w.withColumn("_brk", base_rank)
    role = (
        F.when(F.col("week_start") == F.col("_anchor"), "anchor")
        .when((F.col("week_start") == F.col("_newest")) & ~F.col("is_complete"), "partial")
        .when(
            F.col("is_complete") & (F.col("week_start") < F.col("_anchor")) & (F.col("_brk") <= cfg.baseline_weeks),
            "baseline",
        )
        .otherwise("other")
    )
    return w.withColumn("role", role).select("week_start", "n_days", "total_volume", "is_complete", "role")


def require_roles(roles: DataFrame) -> None:
    """Fail when there is no anchor week or no baseline week."""
    have = {r["role"] for r in roles.filter(F.col("role").isin("anchor", "baseline")).select("role").distinct().collect()}
    if "anchor" not in have:
        raise ValueError("no complete intake week: no anchor")
    if "baseline" not in have:
        raise ValueError("no complete week before the anchor: no baseline")


def _anchor_row(roles: DataFrame) -> DataFrame:
    return roles.filter(F.col("role") == "anchor").select(
        F.col("week_start").alias("anchor_week_start"), F.col("total_volume").alias("anchor_volume")
    )


def volume_shift(roles: DataFrame, cfg: VolumeConfig = VolumeConfig()) -> DataFrame:
    """Anchor volume against the rounded (half to even) median of baseline weekly totals."""
    base = roles.filter(F.col("role") == "baseline").agg(
        F.bround(F.percentile("total_volume", F.lit(0.5)), 0).cast("long").alias("baseline_median")
    )
    out = _anchor_row(roles).transform(with_row, base)
    delta = F.col("anchor_volume") - F.col("baseline_median")
    return out.withColumn("delta", delta.cast("long")).select(
        "anchor_week_start",
        "anchor_volume",
        "baseline_median",
        "delta",
        (F.col("delta") / cfg.business_days).alias("delta_per_business_day"),
        F.when(F.col("baseline_median") == 0, 0.0)
        .otherwise(F.col("delta") / F.col("baseline_median"))
        .alias("pct_change"),
        F.coalesce(
            F.abs(F.when(F.col("baseline_median") == 0, 0.0).otherwise(F.col("delta") / F.col("baseline_median")))
            >= cfg.shift_threshold,
            F.lit(False),
        ).alias("shift_flag"),
    )


def _tier(n: Column, cfg: VolumeConfig) -> Column:
    return (
        F.when(n < cfg.limited_history_weeks, "LIMITED_CONTEXT")
        .when(n < cfg.directional_history_weeks, "DIRECTIONAL")
        .otherwise("ROBUST")
    )


def volume_validity(roles: DataFrame, cfg: VolumeConfig = VolumeConfig()) -> DataFrame:
    """History depth before the anchor and the partial week's size relative to the anchor."""
    a = _anchor_row(roles)
    stats = roles.transform(with_row, a).agg(
        F.count_if(F.col("week_start") < F.col("anchor_week_start")).cast("long").alias("history_weeks"),
        F.coalesce(F.sum(F.when(F.col("role") == "partial", F.col("total_volume"))), F.lit(0)).alias("_partial"),
        F.max("anchor_volume").alias("_anchor"),
    )
    ratio = F.when(F.col("_anchor") > 0, F.col("_partial") / F.col("_anchor")).otherwise(0.0)
    return stats.select(
        "history_weeks",
        (F.col("history_weeks") >= 1).alias("comparator_confirmed"),
        _tier(F.col("history_weeks"), cfg).alias("history_tier"),
        ratio.alias("partial_ratio"),
        F.when(ratio < cfg.partial_med, "LOW").when(ratio < cfg.partial_high, "MED").otherwise("HIGH").alias(
            "partial_risk"
        ),
    )


def _day_totals(daily: DataFrame, roles: DataFrame) -> DataFrame:
    days = daily.groupBy("date", "week_start").agg(F.min("dow").alias("dow"), F.sum("volume").alias("day_volume"))
    return days.join(F.broadcast(roles.select("week_start", "role")), "week_start")


def weekday_band(daily: DataFrame, roles: DataFrame) -> DataFrame:
    """Baseline quartiles per weekday (linear interpolation) and whether the anchor day falls outside."""
    days = _day_totals(daily, roles)
    band = (
        days.filter(F.col("role") == "baseline")
        .groupBy("dow")
        .agg(F.percentile("day_volume", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
    )
    anchor = days.filter(F.col("role") == "anchor").groupBy("dow").agg(F.sum("day_volume").cast("long").alias("anchor_volume"))
    all_days = daily.sparkSession.range(7).select(F.col("id").cast("int").alias("dow"))
    out = all_days.join(band, "dow", "left").join(anchor, "dow", "left").select(
        "dow",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
        F.coalesce("anchor_volume", F.lit(0)).cast("long").alias("anchor_volume"),
    )
    out = out.withColumn(
        "outside",
        F.coalesce((F.col("anchor_volume") < F.col("q1")) | (F.col("anchor_volume") > F.col("q3")), F.lit(False)),
    )
    return out.withColumn(
        "days_outside", F.count_if("outside").over(Window.partitionBy()).cast("long")
    )


def weekday_ramp(band: DataFrame) -> DataFrame:
    """Cumulative weekday volume of the anchor week against the baseline median and quartiles."""
    w = Window.orderBy("dow").rowsBetween(Window.unboundedPreceding, 0)
    gap = F.col("anchor_volume") - F.col("median")
    ranked = band.withColumn("gap", gap).withColumn(
        "_gr", F.row_number().over(Window.orderBy(F.col("gap").desc_nulls_last(), F.col("dow").asc()))
    )
    return ranked.select(
        "dow",
        F.sum("median").over(w).alias("cum_median"),
        F.sum("q1").over(w).alias("cum_q1"),
        F.sum("q3").over(w).alias("cum_q3"),
        F.sum("anchor_volume").over(w).cast("long").alias("cum_anchor"),
        "gap",
        (F.col("_gr") <= 2).alias("is_top_gap"),
    )


def _array_quantile(sorted_arr: Column, q: float) -> Column:
    """Linear-interpolation quantile of a sorted array (NULL when empty)."""
    n = F.size(sorted_arr)
    pos = (n - 1) * q
    lo = F.floor(pos).cast("int")
    hi = F.ceil(pos).cast("int")
    a = F.element_at(sorted_arr, lo + 1)
    b = F.element_at(sorted_arr, hi + 1)
    return F.when(n > 0, a + (b - a) * (pos - lo))


def segment_deltas(daily: DataFrame, roles: DataFrame, shift: DataFrame) -> DataFrame:
    """Per-segment anchor volume against its baseline median, where a week without volume counts 0.

    Missing baseline weeks are padded as zeros inside each segment's short
    array of weekly totals, so no week-by-segment grid is built.
    """
    seg_weeks = (
        daily.join(F.broadcast(roles.filter(F.col("role").isin("anchor", "baseline")).select("week_start", "role")), "week_start")
        .groupBy("segment", "week_start", "role")
        .agg(F.sum("volume").alias("v"))
    )
    n_base = roles.agg(F.count_if(F.col("role") == "baseline").cast("int").alias("_nb"))
    per_seg = seg_weeks.groupBy("segment").agg(
        F.collect_list(F.when(F.col("role") == "baseline", F.col("v"))).alias("_vals"),
        F.coalesce(F.sum(F.when(F.col("role") == "anchor", F.col("v"))), F.lit(0)).cast("long").alias("anchor_volume"),
    )
    padded = per_seg.transform(with_row, n_base).withColumn(
        "_vals",
        F.sort_array(
            F.concat(
                F.col("_vals").cast("array<long>"),
                F.array_repeat(F.lit(0).cast("long"), F.greatest(F.col("_nb") - F.size("_vals"), F.lit(0))),
            )
        ),
    )
    out = padded.withColumn("baseline_median", F.bround(_array_quantile(F.col("_vals"), 0.5), 0).cast("long")).withColumn(
        "baseline_median", F.coalesce("baseline_median", F.lit(0)).cast("long")
    )
    out = out.withColumn("delta", (F.col("anchor_volume") - F.col("baseline_median")).cast("long"))
    all_abs = F.sum(F.abs("delta")).over(Window.partitionBy())
    ranked = out.withColumn(
        "_ar", F.row_number().over(Window.orderBy(F.abs("delta").desc(), F.col("segment").asc_nulls_last()))
    )
    top3_abs = F.sum(F.when(F.col("_ar") <= 3, F.abs("delta"))).over(Window.partitionBy())
    seg_sum = F.sum("delta").over(Window.partitionBy())
    return ranked.transform(with_row, shift.select(F.col("delta").alias("_headline"))).select(
        "segment",
        "baseline_median",
        "anchor_volume",
        "delta",
        F.when(all_abs > 0, top3_abs / all_abs).otherwise(0.0).alias("top3_abs_share"),
        (F.col("_headline") - seg_sum).cast("long").alias("residual"),
    )


def segment_contributors(deltas: DataFrame) -> DataFrame:
    """Top three segments by signed change, one Other row, and the two largest movers inside Other."""
    ranked = deltas.withColumn(
        "_r", F.row_number().over(Window.orderBy(F.col("delta").desc(), F.col("segment").asc_nulls_last()))
    )
    top = ranked.filter(F.col("_r") <= 3).select(F.lit("top").alias("kind"), "segment", "delta")
    rest = ranked.filter(F.col("_r") > 3)
    other = (
        rest.agg(F.sum("delta").cast("long").alias("delta"), F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 0)
        .select(F.lit("other").alias("kind"), F.lit("Other").alias("segment"), "delta")
    )
    inside = (
        rest.withColumn(
            "_m", F.row_number().over(Window.orderBy(F.abs("delta").desc(), F.col("segment").asc_nulls_last()))
        )
        .filter(F.col("_m") <= 2)
        .select(F.lit("inside_other").alias("kind"), "segment", "delta")
    )
    return top.unionByName(other).unionByName(inside)


def segment_mix_shift(deltas: DataFrame) -> DataFrame:
    """Each segment's share of baseline and anchor volume, and the change in points."""
    all_ = Window.partitionBy()
    b = F.col("baseline_median") / F.greatest(F.lit(1), F.sum("baseline_median").over(all_))
    a = F.col("anchor_volume") / F.greatest(F.lit(1), F.sum("anchor_volume").over(all_))
    return deltas.select(
        "segment", b.alias("baseline_share"), a.alias("anchor_share"), ((a - b) * 100).alias("shift_pp")
    )


def baseline_sensitivity(roles: DataFrame, cfg: VolumeConfig = VolumeConfig()) -> DataFrame:
    """Shift decision under the last 6 or 8 weeks before the anchor, by median or trimmed mean."""
    a = _anchor_row(roles)
    hist = roles.transform(with_row, a).filter(F.col("week_start") < F.col("anchor_week_start"))
    hist = hist.withColumn("_r", F.row_number().over(Window.orderBy(F.col("week_start").desc())))
    frames = []
    for win in cfg.sensitivity_windows:
        vals = hist.filter(F.col("_r") <= win).agg(
            F.sort_array(F.collect_list(F.col("total_volume").cast("double"))).alias("_v"),
            F.max("anchor_volume").alias("_anchor"),
        )
        k = F.floor(F.size("_v") * cfg.trim_fraction).cast("int")
        trimmed = F.slice("_v", k + 1, F.size("_v") - 2 * k)
        mean = F.aggregate(trimmed, F.lit(0.0), lambda acc, x: acc + x)
        mean = F.try_divide(mean, F.size(trimmed))
        for method, est in (("median", _array_quantile(F.col("_v"), 0.5)), ("trimmed_mean", mean)):
            frames.append(
                vals.select(
                    F.lit(win).cast("int").alias("window_weeks"),
                    F.lit(method).alias("method"),
                    est.alias("baseline"),
                    "_anchor",
                )
            )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    pct = (F.col("_anchor") - F.col("baseline")) / F.col("baseline")
    out = out.withColumn("pct_change", F.when(F.col("baseline") != 0, pct)).withColumn(
        "flag", F.coalesce(F.abs("pct_change") >= cfg.shift_threshold, F.lit(False))
    )
    agree = F.min(F.col("flag").cast("int")).over(Window.partitionBy()) == F.max(F.col("flag").cast("int")).over(
        Window.partitionBy()
    )
    return out.select(
        "window_weeks",
        "method",
        "baseline",
        "pct_change",
        "flag",
        F.when(F.col("flag"), "HOLD").otherwise("EXPAND_CANDIDATE").alias("recommendation"),
        agree.alias("methods_agree"),
    )


def volume_decision(
    shift: DataFrame,
    validity: DataFrame,
    band: DataFrame,
    deltas: DataFrame,
    sensitivity: DataFrame,
    cfg: VolumeConfig = VolumeConfig(),
) -> DataFrame:
    """One staffing decision with its four flip conditions as booleans.

    What cannot be judged for lack of history counts against expanding.
    """
    days = band.agg(F.max("days_outside").alias("days_outside"))
    top3 = deltas.agg(F.coalesce(F.max("top3_abs_share"), F.lit(0.0)).alias("top3_abs_share"))
    agree = sensitivity.agg(F.coalesce(F.min("methods_agree"), F.lit(False)).alias("methods_agree"))
    row = shift.transform(with_row, validity).transform(with_row, days).transform(with_row, top3).transform(with_row, agree)
    hold = (
        ~F.col("comparator_confirmed")
        | F.col("partial_risk").isin("MED", "HIGH")
        | F.col("shift_flag")
        | (F.col("history_weeks") < cfg.limited_history_weeks)
        | ~F.col("methods_agree")
    )
    hold = F.coalesce(hold, F.lit(True))
    return row.select(
        "anchor_week_start",
        "pct_change",
        "partial_risk",
        "history_tier",
        F.when(hold, "LIMITED_CONTEXT").otherwise("STABLE").alias("status"),
        F.when(hold, "HOLD").otherwise("EXPAND_CANDIDATE").alias("decision"),
        F.coalesce(F.col("pct_change") >= cfg.shift_threshold, F.lit(False)).alias("cond_change"),
        F.col("methods_agree").alias("cond_agree"),
        (F.col("days_outside") >= cfg.min_days_outside).alias("cond_days"),
        (F.col("top3_abs_share") >= cfg.top3_share).alias("cond_top3"),
    )


def backlog_sizing(shift: DataFrame, cfg: VolumeConfig = VolumeConfig()) -> DataFrame:
    """Load multiple and daily net backlog at each throughput level."""
    t = F.explode(F.array(*[F.lit(x).cast("long") for x in cfg.throughputs])).alias("throughput")
    return shift.select(
        t,
        F.when(F.col("baseline_median") != 0, F.col("anchor_volume") / F.col("baseline_median")).alias("load_multiple"),
        "delta_per_business_day",
    ).select("throughput", "load_multiple", (F.col("delta_per_business_day") - F.col("throughput")).alias("net_backlog_per_day"))


def invalid_watchlist(daily: DataFrame, roles: DataFrame, cfg: VolumeConfig = VolumeConfig()) -> DataFrame:
    """Anchor-week invalid rate with an alert, then the segments with most invalid volume."""
    anchor = daily.join(F.broadcast(roles.filter(F.col("role") == "anchor").select("week_start")), "week_start")
    rate = F.when(F.col("volume") > 0, F.col("invalid_volume") / F.col("volume")).otherwise(0.0)
    total = anchor.agg(
        F.sum("invalid_volume").cast("long").alias("invalid_volume"), F.sum("volume").alias("volume")
    ).select(F.lit("total").alias("kind"), F.lit(None).cast("string").alias("segment"), "invalid_volume", rate.alias("rate"))
    segs = anchor.groupBy("segment").agg(
        F.sum("invalid_volume").cast("long").alias("invalid_volume"), F.sum("volume").alias("volume")
    )
    order = [F.col("invalid_volume").desc(), F.col("segment").asc_nulls_last()]
    top = (
        segs.orderBy(*order)
        .limit(cfg.watchlist_size)
        .select(F.lit("segment").alias("kind"), "segment", "invalid_volume", rate.alias("rate"))
    )
    return total.unionByName(top).withColumn("alert", F.col("rate") >= cfg.invalid_alert_rate)


def diagnose(daily: DataFrame, cfg: VolumeConfig = VolumeConfig(), materialize=None) -> dict:
    """All diagnostics of one daily rollup, keyed by name (lazy DataFrames).

    ``materialize`` (for example a checkpoint) is applied to the week-roles
    table, one row per week, which every other diagnostic reads.
    """
    roles = week_roles(daily, cfg)
    if materialize is not None:
        roles = materialize(roles)
    shift = volume_shift(roles, cfg)
    validity = volume_validity(roles, cfg)
    band = weekday_band(daily, roles)
    deltas = segment_deltas(daily, roles, shift)
    sens = baseline_sensitivity(roles, cfg)
    decision = volume_decision(shift, validity, band, deltas, sens, cfg)
    return {
        "roles": roles,
        "shift": shift,
        "validity": validity,
        "band": band,
        "deltas": deltas,
        "sensitivity": sens,
        "decision": decision,
    }


def valid_only_impact(raw: DataFrame, cfg: VolumeConfig = VolumeConfig()) -> DataFrame:
    """The volume decision on all intake and on valid intake only, and whether it changes."""
    all_ = diagnose(volume_daily_rollup(raw), cfg)["decision"].select(
        F.col("decision").alias("decision_all"), F.col("status").alias("status_all")
    )
    valid = diagnose(volume_daily_rollup(raw, valid_only=True), cfg)["decision"].select(
        F.col("decision").alias("decision_valid"), F.col("status").alias("status_valid")
    )
    return all_.transform(with_row, valid).select(
        "decision_all",
        "decision_valid",
        "status_all",
        "status_valid",
        (F.col("decision_all") != F.col("decision_valid")).alias("changed"),
    )
