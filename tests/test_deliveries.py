"""Marts that grew by a delivery equal a full rebuild, and a repeated delivery adds nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from claimwise.config import ClaimsConfig
from claimwise.operators import baseline as bl
from claimwise.operators.deliveries import changes
from claimwise.plans import delivery_jobs as dj
from claimwise.plans.context import claims_run
from claimwise.sources.readers import ClaimsInputs


def same_rows(a, b):
    assert sorted(a.columns) == sorted(b.columns)
    b = b.select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_full_rebuild(spark, data_root, folder):
    sf = os.path.join(data_root, folder)
    report = {r["mart"]: r for r in dj.apply_claims_delivery_job(spark, sf).collect()}
    run = claims_run(spark, sf)
    for mart, whole in (("line_fact", run.fact), ("weekly_kpis", run.weekly), ("denial_pareto", run.pareto), ("claim_workqueue", run.workqueue)):
        same_rows(spark.table(mart), whole)
        if mart in report:
            assert report[mart]["rows_after"] == whole.count()
    first = dj.GrowingMarts(spark, ClaimsInputs(sf))
    before = first.marts(["carrier_claims_a"], run.as_of)
    for mart, key in dj.MART_KEYS.items():
        r = report[mart]
        assert r["rows_before"] == r["rows_changed"] + r["rows_unchanged"] == spark.read.parquet(before[mart]).count()
        whole = changes(spark.read.parquet(before[mart]), spark.table(mart), key, mart).first()
        assert whole == r  # what was left alone has not changed indeed


def test_repeated_delivery_adds_nothing(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    first = dj.apply_claims_delivery_job(spark, sf).collect()
    files = spark.table("claim_workqueue").inputFiles()
    assert dj.apply_claims_delivery_job(spark, sf).collect() == first
    assert spark.table("claim_workqueue").inputFiles() == files


def test_median_from_counts_equals_median_of_lines(spark):
    prices = [("a", 1.0), ("a", 2.0), ("a", 2.0), ("a", 9.0), ("b", 5.0), ("c ", 3.0), ("c ", 4.0), ("c", None), (None, 2.0)]
    lines = spark.createDataFrame(prices, "hcpcs_cd string, amount double")
    lines = lines.select("hcpcs_cd", F.col("amount").cast("decimal(18,2)").alias("payer_allowed_line"))
    counts = bl.add_price_counts(*(bl.price_counts(part) for part in lines.randomSplit([0.5, 0.5], 3)))
    cfg = ClaimsConfig(min_code_support=2)
    same_rows(bl.baseline_from_counts(counts, cfg), bl.procedure_baseline(lines, cfg))
