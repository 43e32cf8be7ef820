"""From wide claims to enriched service lines.

Everything here is a narrow transformation (no shuffle): the unpivot gives 13
rows per claim, without nested values, and the flags are column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (
    MONEY,
    clamp_at_zero,
    monday_of,
    money,
    negative_magnitude,
    positive_part,
    yyyymmdd_to_date,
)
from ..functions.rules import (
    ADMIN_CODES,
    ALLOWED_CODES,
    BENEFITS_EXHAUSTED_CODES,
    DENIAL_CODES,
    LISTED_CODES,
    MSP_COB_CODES,
)
from ..sources.readers import SLOT_FIELDS, SLOTS

AMOUNT_COLUMNS = [
    "allowed_amt",
    "deductible_amt",
    "coinsurance_amt",
    "nch_pmt_amt",
    "primary_payer_paid_amt",
]
LINE_KEY = ["desynpuf_id", "clm_id", "line_num"]
#: Slots of a claim that are unpivoted in one step.
SLOTS_PER_BLOCK = 7


def service_date(wide: DataFrame):
    """Through-date when it is a valid calendar date, else the from-date, else NULL."""
    return F.coalesce(yyyymmdd_to_date("clm_thru_dt"), yyyymmdd_to_date("clm_from_dt"))


def _unpivot(df: DataFrame, kept: list[str], label: str, sources: dict[int, list[str]], names: list[str]) -> DataFrame:
    """One row per entry of ``sources`` with its number as ``label`` and its columns under ``names``."""
    rows = ", ".join(f"({', '.join(columns)}) AS `{number}`" for number, columns in sources.items())
    names = ", ".join(names)
    return df.sparkSession.sql(
        f"SELECT {', '.join(kept)}, CAST({label} AS INT) AS {label}, {names} "
        f"FROM {{df}} UNPIVOT INCLUDE NULLS (({names}) FOR {label} IN ({rows}))",
        df=df,
    )


def unpivot_claim_lines(wide: DataFrame, slots: int = SLOTS) -> DataFrame:
    """One row per slot with its line number, both codes and five raw amounts.

    Blocks of slots come first, then the slots of each block: with all slots at once, the code that Spark
    generates for reading, unpivoting and pricing claims is longer than the JVM compiles, and runs several times slower.

    Amounts stay as delivered here (doubles); ``claim_lines`` converts them to
    exact decimals after empty slots are dropped, so the costly conversion
    runs once per kept line instead of once per slot.
    """
    starts = range(0, slots, SLOTS_PER_BLOCK)
    in_block = range(1, SLOTS_PER_BLOCK + 1)
    raw = {n: [f"{prefix}_{n}" for prefix, _, _ in SLOT_FIELDS] for n in range(1, starts[-1] + SLOTS_PER_BLOCK + 1)}
    named = {n: [f"{name}_{n}" for _, _, name in SLOT_FIELDS] for n in in_block}
    fields = [F.col(c) for n in range(1, slots + 1) for c in raw[n]]
    for n in range(slots + 1, len(raw) + 1):  # the last block is filled up with empty slots
        fields += [F.lit(None).cast(dtype).alias(f"{prefix}_{n}") for prefix, dtype, _ in SLOT_FIELDS]
    claim = ["desynpuf_id", "clm_id", "svc_dt"]
    claims = wide.select(*claim[:2], service_date(wide).alias("svc_dt"), *fields)
    sources = {start: [c for n in in_block for c in raw[start + n]] for start in starts}
    blocks = _unpivot(claims, claim, "block", sources, [c for n in in_block for c in named[n]])
    names = [name for _, _, name in SLOT_FIELDS]
    lines = _unpivot(blocks, [*claim, "block"], "slot", named, names)
    return lines.select(*claim, (F.col("block") + F.col("slot")).alias("line_num"), *names).where(F.col("line_num") <= slots)


def populated_lines(lines: DataFrame) -> DataFrame:
    """Keep dated slots that have a procedure code or any delivered amount above 0, however small."""
    used = F.col("hcpcs_cd").isNotNull()
    for c in AMOUNT_COLUMNS:
        used = used | F.coalesce(F.col(c) > 0, F.lit(False))
    return lines.filter(used & F.col("svc_dt").isNotNull())


def as_money_lines(lines: DataFrame) -> DataFrame:
    """Amounts as exact two-place decimals; only the primary-payer amount defaults NULL to 0."""
    cols = {c: money(c) for c in AMOUNT_COLUMNS}
    cols["primary_payer_paid_amt"] = F.coalesce(money("primary_payer_paid_amt"), F.lit(0).cast(MONEY))
    return lines.withColumns(cols)


def claim_lines(wide: DataFrame) -> DataFrame:
    """Populated, dated service lines of the wide claims, repeats kept."""
    return as_money_lines(populated_lines(unpivot_claim_lines(wide))).select(
        "desynpuf_id",
        "clm_id",
        "line_num",
        "svc_dt",
        "hcpcs_cd",
        "line_prcsg_ind_cd",
        *AMOUNT_COLUMNS,
    )


def line_amounts(lines: DataFrame) -> DataFrame:
    """Payer allowed, observed paid, recoupment and the service month."""
    allowed = clamp_at_zero(F.col("allowed_amt") - F.col("deductible_amt") - F.col("coinsurance_amt"))
    paid = positive_part("nch_pmt_amt") + positive_part("primary_payer_paid_amt")
    recouped = negative_magnitude("nch_pmt_amt") + negative_magnitude("primary_payer_paid_amt")
    return lines.withColumns(
        {
            "svc_month": F.trunc("svc_dt", "month"),
            "payer_allowed_line": allowed.cast(MONEY),
            "observed_payer_paid_line": paid.cast(MONEY),
            "recoupment_amt": recouped.cast(MONEY),
        }
    )


def line_code_flags(lines: DataFrame) -> DataFrame:
    """Processing-code flags. A NULL code is excluded and leaves the other flags NULL."""
    code = F.col("line_prcsg_ind_cd")
    listed = code.isin(LISTED_CODES)
    return lines.withColumns(
        {
            "is_denial_rate": code.isin(DENIAL_CODES),
            "is_comparable": code.isin(DENIAL_CODES + ALLOWED_CODES),
            "is_benefits_exhausted": code.isin(BENEFITS_EXHAUSTED_CODES),
            "is_msp_cob": code.isin(MSP_COB_CODES),
            "is_unknown_prcsg": ~listed,
            "is_excluded": code.isNull() | ~listed | code.isin(ADMIN_CODES + BENEFITS_EXHAUSTED_CODES),
        }
    )


def line_buckets(lines: DataFrame) -> DataFrame:
    """Proxy eligibility (never NULL) and the processing-code bucket."""
    code = F.col("line_prcsg_ind_cd")
    eligible = (
        F.col("is_denial_rate")
        & (F.col("payer_allowed_line") == 0)
        & (F.col("observed_payer_paid_line") == 0)
    )
    bucket = (
        F.when(code.isin(DENIAL_CODES), "DENIAL")
        .when(code.isin(MSP_COB_CODES), "MSP_COB")
        .when(code.isin(ADMIN_CODES), "ADMIN")
        .when(code.isin(BENEFITS_EXHAUSTED_CODES), "BENEFITS_EXHAUSTED")
        .when(code.isin(ALLOWED_CODES), "ALLOWED")
        .when(code.isNotNull(), "UNKNOWN")
        .otherwise("OTHER")
    )
    return lines.withColumns(
        {"eligible_for_denial_proxy": F.coalesce(eligible, F.lit(False)), "prcsg_bucket": bucket}
    )


def enrich_lines(lines: DataFrame) -> DataFrame:
    """Amounts, month, flags and bucket of each service line."""
    return line_buckets(line_code_flags(line_amounts(lines)))


def enriched_claim_lines(wide: DataFrame) -> DataFrame:
    return enrich_lines(claim_lines(wide))


def with_week(df: DataFrame, date_col: str = "svc_dt", name: str = "week_start") -> DataFrame:
    return df.withColumn(name, monday_of(date_col))
