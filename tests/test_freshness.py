"""Results follow their input: changed files, tiny amounts, and folders without outcomes or history."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from claimwise.operators.lines import claim_lines
from claimwise.plans import denial_jobs, program_jobs, volume_jobs
from claimwise.sources.readers import ClaimsInputs

TABLES = ["carrier_claims_b", "processing_codes", "queue_volume"]


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    """Half of the first claim shard, the other tables whole, and no outcome table."""
    to = tmp_path_factory.mktemp("claims")
    for name in TABLES:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{to}/{name}.parquet")
    shard = spark.read.parquet(f"{data_root}/sf0.001/carrier_claims_a.parquet")
    shard.where(F.crc32(F.col("clm_id").cast("binary")) % 2 == 0).write.parquet(f"{to}/carrier_claims_a.parquet")
    return str(to)


def test_jobs_without_outcomes_return_no_outcomes(spark, folder):
    assert denial_jobs.load_recovery_outcomes_job(spark, folder).count() == 0
    program_jobs.triage_vs_fifo_job(spark, folder).collect()
    program_jobs.queue_success_metrics_job(spark, folder).collect()


def test_a_slot_with_a_tiny_amount_is_kept(spark, data_root):
    wide = ClaimsInputs(f"{data_root}/sf0.001").claims(spark).limit(1)
    empty = {c: F.lit(None).cast(t) for c, t in wide.dtypes if c.split("_")[-1].isdigit()}
    empty["line_alowd_chrg_amt_3"] = F.lit(0.004)
    dated = {"clm_from_dt": F.lit(20100105).cast("long"), "clm_thru_dt": F.lit(20100105).cast("long")}
    assert [r.line_num for r in claim_lines(wide.withColumns(empty | dated)).collect()] == [3]


def test_one_week_of_volume_holds(spark, folder, tmp_path):
    volume = spark.read.parquet(f"{folder}/queue_volume.parquet").where("week_start = '2010-11-22'")
    volume.write.parquet(f"{tmp_path}/queue_volume.parquet")
    assert [r.decision for r in volume_jobs.volume_decision_job(spark, str(tmp_path)).collect()] == ["HOLD"]
