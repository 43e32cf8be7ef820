"""Table writes: partitioned output is clustered by the partition columns."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from claimwise.sources.sinks import write_table


def test_partitioned_write_clusters_files_and_keeps_rows(spark, tmp_path):
    """Sixteen input splits and four months: one file per month, not sixteen."""
    df = spark.range(0, 4000, 1, 16).withColumn("svc_month", F.col("id") % 4).withColumn("amt", F.col("id") * 0.5)
    stored = write_table(df, str(tmp_path / "fact"), partition_by="svc_month")
    files = glob.glob(str(tmp_path / "fact" / "svc_month=*" / "*.parquet"))
    assert len(glob.glob(str(tmp_path / "fact" / "svc_month=*"))) == 4
    assert len(files) == 4
    got = sorted(tuple(r) for r in stored.select("id", "svc_month", "amt").collect())
    assert got == sorted(tuple(r) for r in df.collect())


def test_unpartitioned_write_reads_back_the_same_rows(spark, tmp_path):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    stored = write_table(df, str(tmp_path / "mart"))
    assert sorted(stored.collect(), key=lambda r: (r["k"], r["v"] or "")) == sorted(
        df.collect(), key=lambda r: (r["k"], r["v"] or "")
    )


def test_unclustered_partitioned_write_keeps_task_files(spark, tmp_path):
    """When each task holds one partition value, cluster=False writes one file per task with no shuffle."""
    df = spark.range(0, 1600, 1, 16).withColumn("shard", (F.col("id") / 800).cast("int"))
    stored = write_table(df, str(tmp_path / "raw"), partition_by="shard", cluster=False)
    files = glob.glob(str(tmp_path / "raw" / "shard=*" / "*.parquet"))
    assert len(files) == 16
    assert stored.count() == 1600
