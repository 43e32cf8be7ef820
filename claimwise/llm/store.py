"""Tables that one run of a corpus job writes for itself in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_run_dir


def documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """One input table of the corpus."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder all executors share, and read it back.

    Later steps start from the written table: nothing is computed twice, a lost
    executor costs only its own tasks, and the planner knows the table's size.
    """
    path = new_run_dir(df.sparkSession, f"corpus-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
