"""Global ranking without funnelling all rows through one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row into a single
partition. Here the rows are range-partitioned by a total sort, each partition
counts its rows, and a partition's offset is the running count of the
partitions before it (a table with one row per partition, broadcast).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order_cols, name: str = "rank") -> DataFrame:
    """Add a 1-based row number in ``order_cols`` order, computed in parallel.

    ``order_cols`` must form a total order (end with a unique key), so the
    numbering is the same on every evaluation.
    """
    sorted_df = df.orderBy(*order_cols).withColumns(
        {"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}
    )
    sorted_df = sorted_df.checkpoint(eager=True)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        sorted_df.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.coalesce("_off", F.lit(0)) + local + 1)
        .drop("_pid", "_mid", "_off")
    )


def ntile_from_rank(rank, n_rows, tiles: int = 10):
    """NTILE(tiles) of a row from its 1-based rank and the row count, without a window."""
    r = F.col(rank) if isinstance(rank, str) else rank
    n = F.col(n_rows) if isinstance(n_rows, str) else n_rows
    q = F.floor(n / tiles)
    rem = n - q * tiles
    big = rem * (q + 1)
    return F.when(r <= big, F.ceil(r / (q + 1))).otherwise(rem + F.ceil((r - big) / q)).cast("int")
