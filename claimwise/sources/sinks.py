"""Writers: Parquet tables for marts and CSV exports with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame


def _adaptive(df: DataFrame) -> bool:
    return df.sparkSession.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"


def write_table(df: DataFrame, path: str, partition_by=None, cluster: bool = True) -> DataFrame:
    """Write ``df`` as Parquet at a path this run owns, and return the table read back.

    Reading back cuts the lineage, so every later mart starts from the stored
    table instead of recomputing the plan that produced it. ``cluster=False``
    skips the rebalance for inputs whose tasks already hold a single
    partition value each (one shard per input file), where it would only add
    a shuffle.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    if cols and cluster and _adaptive(df):
        # Cluster rows by the partition columns before writing; adaptive
        # execution splits a large partition value into files of the advisory
        # size and merges small ones. Without this every task writes one file
        # per value it holds: tasks x values small files on a large feed.
        df = df.hint("rebalance", *cols)
    writer = df.write.mode("overwrite")
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def export_csv(df: DataFrame, path: str, order_by=None) -> None:
    """Export a report table as CSV with a header, sorted only here at the edge.

    Report tables are small (limited or aggregated), so one output file is
    written; ``order_by`` gives the readable order. Values are written as
    they are: Spark's CSV writer would otherwise trim leading and trailing
    spaces, and codes such as ``'23803 '`` would change.
    """
    out = df.orderBy(*order_by) if order_by else df
    (
        out.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
