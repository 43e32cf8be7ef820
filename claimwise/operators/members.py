"""Member file: typed member-year rows, and claim outcomes by member cohort."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ClaimsConfig
from ..functions.columns import yyyymmdd_to_date
from ..session import join_dimension


def beneficiaries(members: DataFrame) -> DataFrame:
    """Member rows with birth and death dates parsed from yyyymmdd (0 or invalid gives NULL)."""
    return members.select(
        "desynpuf_id",
        "bene_file_year",
        yyyymmdd_to_date("bene_birth_dt").alias("birth_date"),
        yyyymmdd_to_date("bene_death_dt").alias("death_date"),
        "sp_state_code",
        "bene_county_cd",
    )


def age_band(age):
    return (
        F.when(age.isNull(), "unknown")
        .when(age < 65, "under_65")
        .when(age < 75, "65_74")
        .when(age < 85, "75_84")
        .otherwise("85_plus")
    )


def member_cohort_denials(
    workqueue: DataFrame, members: DataFrame, as_of: dt.date, cfg: ClaimsConfig = ClaimsConfig()
) -> DataFrame:
    """Claims, denied claims and dollars at risk by member state and age band.

    A claim belongs to the member-year of its first service date; age is the
    age reached in that year. Claims are first aggregated per (member, year),
    so a member with a tenth of all claims becomes a few rows before the join
    and cannot skew it; the member-year table is broadcast only when its row
    count is below ``cfg.broadcast_max_rows``. Claims without a member-year
    row fall in state NULL, band 'unknown'.
    """
    year = F.year(F.date_sub(F.lit(as_of), F.col("aging_days").cast("int")))
    per_member_year = workqueue.groupBy("desynpuf_id", year.alias("bene_file_year")).agg(
        F.count(F.lit(1)).alias("n_claims"),
        F.count_if(F.col("p_denial") > 0).alias("n_denied_claims"),
        F.sum("at_risk_amt").alias("at_risk_amt"),
        F.sum("denied_potential_allowed_proxy_amt").alias("proxy_amt"),
    )
    member_years = (
        beneficiaries(members)
        .select(
            F.col("desynpuf_id").alias("_m_id"),
            F.col("bene_file_year").alias("_m_year"),
            "sp_state_code",
            (F.col("bene_file_year") - F.year("birth_date")).alias("_age"),
        )
        .dropDuplicates(["_m_id", "_m_year"])
    )
    joined = join_dimension(
        per_member_year,
        member_years,
        (F.col("desynpuf_id") == F.col("_m_id")) & (F.col("bene_file_year") == F.col("_m_year")),
        "left",
        cfg.broadcast_max_rows,
    )
    return (
        joined.groupBy("sp_state_code", age_band(F.col("_age")).alias("age_band"))
        .agg(
            F.count_distinct("desynpuf_id").alias("n_members"),
            F.sum("n_claims").alias("n_claims"),
            F.sum("n_denied_claims").alias("n_denied_claims"),
            F.sum("at_risk_amt").cast("double").alias("at_risk_amt"),
            F.sum("proxy_amt").cast("double").alias("proxy_amt"),
        )
        .withColumn("denied_claim_rate", F.col("n_denied_claims") / F.col("n_claims"))
    )
