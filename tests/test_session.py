"""Session helpers: one-row records attached as scalar subqueries, and spreading a small scan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimwise.session import spread_scan, with_row


def _rows(df):
    """Rows in a stable order, NULLs first within a column."""
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(v is not None, v) for v in r])


def test_with_row_adds_each_column_to_every_row(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, "b")], "k int, v string")
    totals = df.agg(F.sum("k").alias("total"), F.max("v").alias("top"))
    out = df.transform(with_row, totals)
    assert out.columns == ["k", "v", "total", "top"]
    assert _rows(out) == [(1, "a", 5, "b"), (2, None, 5, "b"), (2, "b", 5, "b")]


def test_with_row_keeps_nulls_of_the_record(spark):
    df = spark.createDataFrame([(1,), (2,)], "k int")
    record = spark.createDataFrame([(None, 3)], "a int, b int")
    assert _rows(df.transform(with_row, record)) == [(1, None, 3), (2, None, 3)]


def test_with_row_of_an_empty_record_gives_no_rows(spark):
    """As a cross join with an empty table would: no anchor week, no output."""
    df = spark.createDataFrame([(1,), (2,)], "k int")
    empty = spark.createDataFrame([], "week_start date")
    assert df.transform(with_row, empty).count() == 0


def test_with_row_rejects_a_record_of_several_rows(spark):
    df = spark.createDataFrame([(1,)], "k int")
    two = spark.createDataFrame([(1,), (2,)], "x int")
    with pytest.raises(Exception):
        df.transform(with_row, two).collect()


def test_with_row_plan_has_no_join(spark):
    df = spark.range(100)
    out = df.transform(with_row, df.agg(F.max("id").alias("m")))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "CartesianProduct" not in plan


def test_spread_scan_deals_a_one_split_input_over_the_cores(spark):
    one = spark.range(0, 1000, 1, 1).withColumn("v", F.col("id") % 7)
    spread = spread_scan(one)
    assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert _rows(spread) == _rows(one)


def test_spread_scan_leaves_a_well_split_input_alone(spark):
    many = spark.range(0, 1000, 1, spark.sparkContext.defaultParallelism * 2)
    assert spread_scan(many) is many
