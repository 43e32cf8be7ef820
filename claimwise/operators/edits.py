"""Checks a claim could have failed before it was submitted: ids, dates, codes and the member's coverage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ClaimsConfig
from ..functions.columns import yyyymmdd_to_date
from ..session import join_dimension
from ..sources.readers import SLOT_FIELDS, SLOTS
from .claims import CLAIM_KEY
from .lines import AMOUNT_COLUMNS, service_date


def member_facts(members: DataFrame) -> DataFrame:
    """One row per member: years without part B coverage, and the first valid death date."""
    uncovered = F.when(F.col("bene_smi_cvrage_tot_mons") == 0, F.col("bene_file_year"))
    return members.groupBy("desynpuf_id").agg(
        F.collect_set(uncovered).alias("_no_part_b"), F.min(yyyymmdd_to_date("bene_death_dt")).alias("_death")
    )


def presubmit_edits(wide: DataFrame, members: DataFrame, workqueue: DataFrame, cfg: ClaimsConfig = ClaimsConfig()) -> DataFrame:
    """One row per claim and failed edit, with the claim's denial propensity and dollars at risk.

    Records are first counted per claim, service date and the edits that need no member,
    so copies collapse before they meet the member file.
    """
    amounts = [prefix for prefix, _, name in SLOT_FIELDS if name in AMOUNT_COLUMNS]

    def unnamed(n: int):
        paid = reduce(lambda a, b: a | b, [F.coalesce(F.col(f"{c}_{n}") > 0, F.lit(False)) for c in amounts])
        return F.col(f"hcpcs_cd_{n}").isNull() & paid

    records = wide.select(
        *CLAIM_KEY,
        service_date(wide).alias("_svc_dt"),
        reduce(lambda a, b: a | b, [unnamed(n) for n in range(1, SLOTS + 1)]).alias("_unnamed"),
    )
    records = records.groupBy(*CLAIM_KEY, "_svc_dt", "_unnamed").agg(F.count(F.lit(1)).alias("_n"))
    facts = member_facts(members).withColumnRenamed("desynpuf_id", "_member")
    joined = join_dimension(records, facts, F.col("desynpuf_id") == F.col("_member"), "left", cfg.broadcast_max_rows)
    failed = {
        "MEMBER_ID": ~F.coalesce(F.col("desynpuf_id").rlike(r"\A[0-9A-F]{16}\z"), F.lit(False)),
        "SERVICE_DATE": F.col("_svc_dt").isNull(),
        "PROCEDURE_CODE": F.col("_unnamed"),
        "NO_MEMBER": F.col("_member").isNull(),
        "NO_PART_B": F.array_contains("_no_part_b", F.year("_svc_dt")),
        "AFTER_DEATH": F.col("_svc_dt") > F.col("_death"),
    }
    edits = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in failed.items()]))
    counts = joined.select(*CLAIM_KEY, "_n", F.explode(edits).alias("edit")).groupBy(*CLAIM_KEY, "edit").agg(F.sum("_n").alias("n_records"))
    known = workqueue.select(*CLAIM_KEY, "p_denial", F.col("at_risk_amt").cast("double"))
    return counts.join(known, CLAIM_KEY, "left")


def edit_summary(edits: DataFrame) -> DataFrame:
    """Claims, denied claims and dollars at risk per edit."""
    return edits.groupBy("edit").agg(
        F.count(F.lit(1)).alias("n_claims"),
        F.count_if(F.col("p_denial") > 0).alias("n_denied_claims"),
        F.coalesce(F.sum(F.col("at_risk_amt").cast("decimal(18,2)")).cast("double"), F.lit(0.0)).alias("at_risk_amt"),
    )
