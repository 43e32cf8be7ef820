"""Root-cause report: denial text patterns per bucket, action categories, tickets and owners.

All inputs are the current week's scored denials, aggregated first; every
window here runs over at most a few thousand aggregated pattern rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules as R
from ..session import with_row


def pattern_text():
    """Lower-cased group, code and action joined by ' | ' (NULL as empty)."""
    return F.lower(
        F.concat_ws(
            " | ",
            F.coalesce("top_denial_group", F.lit("")),
            F.coalesce("top_denial_prcsg", F.lit("")),
            F.coalesce("top_next_best_action", F.lit("")),
        )
    )


def action_category(text):
    return R.first_match(text, R.ACTION_CATEGORY_RULES, R.DEFAULT_ACTION_CATEGORY)


def root_cause_patterns(current: DataFrame) -> DataFrame:
    """Dollars, count and mean per (bucket, pattern), with category, owner and share within bucket."""
    agg = (
        current.withColumn("pattern_text", pattern_text())
        .groupBy("denial_bucket", "pattern_text")
        .agg(F.sum("denied_amount").alias("_amt"), F.count(F.lit(1)).alias("n_claims"))
    )
    bucket_total = F.sum("_amt").over(Window.partitionBy("denial_bucket"))
    cat = action_category(F.col("pattern_text"))
    return agg.withColumn("action_category", cat).select(
        "denial_bucket",
        "pattern_text",
        "action_category",
        F.col("_amt").cast("double").alias("denied_amount_sum"),
        "n_claims",
        (F.col("_amt").cast("double") / F.col("n_claims")).alias("avg_denied_amount"),
        F.when(bucket_total > 0, F.col("_amt").cast("double") / bucket_total.cast("double"))
        .otherwise(0.0)
        .alias("share_within_bucket"),
        R.lookup(F.col("action_category"), R.CATEGORY_OWNERS).alias("owner"),
        R.lookup(F.col("action_category"), R.CATEGORY_CHECKLISTS).alias("evidence"),
    )


def root_cause_summary(current: DataFrame, limit: int = 50) -> DataFrame:
    """Dollars, count and score per bucket; top ``limit``; share and rank taken after the limit."""
    agg = current.groupBy("denial_bucket").agg(
        F.sum("denied_amount").alias("_amt"),
        F.count(F.lit(1)).alias("n_claims"),
        F.sum("priority_score").alias("_score"),
    )
    order = [F.col("_score").desc(), F.col("_amt").desc(), F.col("denial_bucket").asc()]
    kept = agg.orderBy(*order).limit(limit)
    w = Window.orderBy(*order)
    total = F.sum("_score").over(Window.partitionBy())
    return kept.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "denial_bucket",
        F.col("_amt").cast("double").alias("denied_amount_sum"),
        "n_claims",
        F.col("_score").cast("double").alias("priority_score_sum"),
        F.when(total > 0, F.col("_score").cast("double") / total.cast("double")).otherwise(0.0).alias("score_share"),
    )


def top_patterns(patterns: DataFrame, summary: DataFrame, k: int = 5) -> DataFrame:
    """The k largest patterns of each bucket, in the order of the buckets' ranks in the summary."""
    w = Window.partitionBy("denial_bucket").orderBy(F.col("denied_amount_sum").desc(), F.col("pattern_text").asc())
    ranked = patterns.withColumn("pattern_rank", F.row_number().over(w).cast("int")).filter(
        F.col("pattern_rank") <= k
    )
    return ranked.join(summary.select("denial_bucket", F.col("rank").alias("bucket_rank")), "denial_bucket").select(
        "bucket_rank", "denial_bucket", "pattern_rank", "pattern_text", "action_category", "denied_amount_sum", "n_claims"
    ).orderBy("bucket_rank", "pattern_rank")


def ticket_pack(patterns: DataFrame, n: int = 10) -> DataFrame:
    """The n largest patterns as tickets, with impact share, lever, KPI and readiness."""
    order = [
        F.col("denied_amount_sum").desc(),
        F.col("n_claims").desc(),
        F.col("pattern_text").asc(),
        F.col("denial_bucket").asc(),
    ]
    total = patterns.agg(F.sum("denied_amount_sum").alias("_total"))
    top = patterns.orderBy(*order).limit(n)
    cat = F.col("action_category")
    items = R.checklist_size(R.lookup(cat, R.CATEGORY_CHECKLISTS, ""))
    score = F.least(F.lit(100), items * 50).cast("int")
    return (
        top.withColumn("ticket_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        .transform(with_row, total)
        .select(
            "ticket_rank",
            "denial_bucket",
            "pattern_text",
            "action_category",
            "denied_amount_sum",
            F.when(F.col("_total") > 0, F.col("denied_amount_sum") / F.col("_total")).otherwise(0.0).alias(
                "impact_share"
            ),
            score.alias("readiness_score"),
            F.when(score >= 100, "READY").when(score >= 50, "PARTIAL").otherwise("WEAK").alias("readiness"),
            R.lookup(cat, R.CATEGORY_LEVERS).alias("lever"),
            R.lookup(cat, R.CATEGORY_KPIS).alias("kpi"),
        )
    )


def owner_workload(triage_queue: DataFrame, patterns: DataFrame, tickets: DataFrame) -> DataFrame:
    """Queue claims, pattern claims, ticket count and ticket dollars per owner."""
    queue = triage_queue.groupBy("owner").agg(F.count(F.lit(1)).alias("queue_claims"))
    owner_of = R.lookup(F.col("action_category"), R.CATEGORY_OWNERS)
    pat = patterns.groupBy(owner_of.alias("owner")).agg(F.sum("n_claims").alias("pattern_claims"))
    tick = tickets.groupBy(owner_of.alias("owner")).agg(
        F.count(F.lit(1)).alias("ticket_count"), F.sum("denied_amount_sum").alias("ticket_amount")
    )
    owners = queue.select("owner").unionByName(tick.select("owner")).distinct()
    return (
        owners.join(queue, "owner", "left")
        .join(pat, "owner", "left")
        .join(tick, "owner", "left")
        .select(
            "owner",
            F.coalesce("queue_claims", F.lit(0)).cast("long").alias("queue_claims"),
            F.coalesce("pattern_claims", F.lit(0)).cast("long").alias("pattern_claims"),
            F.coalesce("ticket_count", F.lit(0)).cast("long").alias("ticket_count"),
            F.coalesce("ticket_amount", F.lit(0.0)).alias("ticket_amount"),
        )
    )


def action_rollup(top: DataFrame) -> DataFrame:
    """Dollars and pattern count per action category over the top patterns; the top three get a fix."""
    agg = top.groupBy("action_category").agg(
        F.sum("denied_amount_sum").alias("denied_amount_sum"), F.count(F.lit(1)).alias("n_patterns")
    )
    w = Window.orderBy(F.col("denied_amount_sum").desc(), F.col("action_category").asc())
    return agg.withColumn("category_rank", F.row_number().over(w).cast("int")).withColumns(
        {
            "has_upstream_fix": F.col("category_rank") <= 3,
            "upstream_fix": F.when(
                F.col("category_rank") <= 3, R.lookup(F.col("action_category"), R.CATEGORY_FIXES)
            ),
        }
    )


def evidence_checklist(top: DataFrame) -> DataFrame:
    """Distinct (category, evidence item) pairs for the categories among the top patterns."""
    items = F.split(R.lookup(F.col("action_category"), R.CATEGORY_CHECKLISTS, ""), ";")
    return (
        top.select("action_category", F.explode(items).alias("checklist_item"))
        .withColumn("checklist_item", F.trim("checklist_item"))
        .filter(F.length("checklist_item") > 0)
        .distinct()
    )


def pattern_mix(patterns: DataFrame, summary: DataFrame, max_categories: int = 4) -> DataFrame:
    """Amount share of each action category within the two top buckets (long form).

    Categories are the four with the largest single cell across the two buckets.
    """
    top2 = summary.filter(F.col("rank") <= 2).select("denial_bucket", F.col("rank").alias("bucket_rank"))
    cells = (
        patterns.join(top2, "denial_bucket")
        .groupBy("bucket_rank", "denial_bucket", "action_category")
        .agg(F.sum("denied_amount_sum").alias("amount"))
    )
    bucket_total = F.sum("amount").over(Window.partitionBy("denial_bucket"))
    cells = cells.withColumn(
        "amount_share", F.when(bucket_total > 0, F.col("amount") / bucket_total).otherwise(0.0)
    )
    best = cells.groupBy("action_category").agg(F.max("amount_share").alias("_best"))
    keep = best.withColumn(
        "category_order",
        F.row_number().over(Window.orderBy(F.col("_best").desc(), F.col("action_category").asc())).cast("int"),
    ).filter(F.col("category_order") <= max_categories)
    return cells.join(keep.select("action_category", "category_order"), "action_category").select(
        "bucket_rank", "denial_bucket", "category_order", "action_category", "amount_share"
    )


def top_n_with_other(summary: DataFrame, n: int = 5) -> DataFrame:
    """First n buckets with their share of the score, plus 'Other' holding the rest (shares sum to 1)."""
    total = summary.agg(F.sum("priority_score_sum").alias("_total"), F.count(F.lit(1)).alias("_rows"))
    base = summary.transform(with_row, total)
    share = F.when(F.col("_total") > 0, F.col("score") / F.col("_total")).otherwise(0.0)
    top = base.filter(F.col("rank") <= n).select(
        F.col("denial_bucket").alias("label"), F.col("priority_score_sum").alias("score"), "_total"
    )
    rest = (
        base.filter(F.col("rank") > n)
        .agg(F.sum("priority_score_sum").alias("score"), F.max("_total").alias("_total"), F.count(F.lit(1)).alias("_k"))
        .filter(F.col("_k") > 0)
        .select(F.lit("Other").alias("label"), "score", "_total")
    )
    return top.unionByName(rest).select("label", "score", share.alias("share"))
