"""The weekly refresh and the member load."""

from __future__ import annotations

import os

import pytest

from .oracle import assert_same_rows, duck

MEMBERS_SQL = """SELECT desynpuf_id, bene_file_year,
  CASE WHEN length(CAST(bene_birth_dt AS VARCHAR)) = 8
       THEN CAST(TRY_STRPTIME(CAST(bene_birth_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS birth_date,
  CASE WHEN length(CAST(bene_death_dt AS VARCHAR)) = 8
       THEN CAST(TRY_STRPTIME(CAST(bene_death_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS death_date,
  sp_state_code, bene_county_cd FROM beneficiary_summary"""


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_member_cohorts_match_sql(spark, sf):
    from claimwise.operators.members_sql import MEMBER_COHORT_DENIALS_SQL
    from claimwise.plans.program_jobs import member_cohort_denials_job

    assert_same_rows(member_cohort_denials_job(spark, sf), duck(sf), MEMBER_COHORT_DENIALS_SQL)


def test_read_mart_casts_csv_text_and_pads_missing_columns(spark, tmp_path):
    """A bad number becomes NULL and an absent column is added as NULL."""
    from pyspark.sql import types as T

    from claimwise.sources.readers import read_mart

    # Made-up extract rows for the test.
    path = tmp_path / "extract.csv"
    path.write_text("clm_id,at_risk_amt\nC1,12.50\nC2,n/a\nC3,\n")
    schema = T.StructType(
        [
            T.StructField("clm_id", T.StringType()),
            T.StructField("at_risk_amt", T.DoubleType()),
            T.StructField("aging_days", T.IntegerType()),
        ]
    )
    rows = sorted(read_mart(spark, str(path), fmt="csv", schema=schema).collect())
    assert [tuple(r) for r in rows] == [("C1", 12.5, None), ("C2", None, None), ("C3", None, None)]
