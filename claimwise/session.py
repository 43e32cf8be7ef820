"""Session-level helpers: the shared working folder, lineage cuts and size-checked joins."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("claimwise")


def shared_dir(spark: SparkSession) -> str:
    """Folder every executor can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Falls back to the checkpoint folder set on the SparkContext. There is no
    machine-local default on purpose: a cluster must say where shared data goes.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's tables, under the shared folder.

    Each run writes its own folder, so a rerun replaces what readers see
    without deleting files that an earlier run made.
    """
    return f"{shared_dir(spark)}/claimwise/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and drop its lineage.

    Reliable checkpoints survive the loss of executors, unlike local ones.
    """
    return df.checkpoint(eager=True)


def files_state(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Number and combined hash of the paths, sizes and times of all files below ``folder``; none is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    mark = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return tuple(files.agg(F.count("path"), F.coalesce(mark, F.lit(0))).first())


def spread_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer splits than the cluster has cores.

    A Parquet file written as one row group cannot be split by the reader, so
    a small feed of a few such files would run its whole staging pass in one
    or two tasks. Then the rows are dealt round-robin over the cores (one
    small shuffle). A large feed arrives in many splits and is returned as
    it is, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def join_dimension(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "left",
    max_rows: int = 2_000_000,
    small_rows: int | None = None,
) -> DataFrame:
    """Join a dimension-sized table, broadcasting it only when its size is proven small.

    ``small`` should be materialized (checkpointed or read from a table) so
    that counting it is cheap. Above ``max_rows`` the join falls back to a
    shuffle join, where adaptive execution handles skewed keys.
    """
    n = small.count() if small_rows is None else small_rows
    if n <= max_rows:
        return big.join(F.broadcast(small), on, how)
    log.info("dimension of %d rows exceeds %d: using a shuffle join", n, max_rows)
    return big.join(small, on, how)


def with_row(df: DataFrame, row: DataFrame) -> DataFrame:
    """Add every column of the one-row table ``row`` to each row of ``df``.

    The record is one scalar subquery (a struct of all its columns): Spark
    runs the small plan once and inlines the result as a constant, so ``df``
    is neither joined nor shuffled. When ``row`` is empty the result is empty
    too; more than one row fails the query, since the table is meant to hold
    a single record (a global aggregate, the anchor week, the overview row).
    """
    cols = [F.col(f"`{c}`") for c in row.columns]
    record = row.select(F.struct(F.lit(True).alias("_row_present"), *cols).alias("_row")).scalar()
    out = df.withColumn("_row", record).filter(F.col("_row._row_present"))
    return out.withColumns({c: F.col("_row").getField(c) for c in row.columns}).drop("_row")
