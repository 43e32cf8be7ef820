"""Changes that a new delivery of claims makes to stored marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ClaimsConfig
from ..session import with_row
from .fact import FACT_COLUMNS, code_dimension, line_fact

# Columns of the fact that pricing adds or sets.
PRICED_COLUMNS = ["yield_gap_line", "denied_expected_allowed_line", "at_risk_line", "expected_source"]


def reprice(lines: DataFrame, codes: DataFrame, baseline: DataFrame, cfg: ClaimsConfig = ClaimsConfig()) -> DataFrame:
    """Stored fact lines with proxies from a new baseline; ``is_restated`` tells where the amount is another one.

    ``lines`` are rows of the fact, with ``is_new`` for those that were not priced yet.
    """
    was = F.when(~F.col("is_new"), F.col("denied_expected_allowed_line"))
    dims = [c for c in code_dimension(codes).columns if c in lines.columns]
    plain = lines.withColumn("_was", was).drop(*PRICED_COLUMNS, *dims, "is_new")
    priced = line_fact(plain, codes, baseline, cfg, keep=("_was",))
    restated = ~F.col("_was").eqNullSafe(F.col("denied_expected_allowed_line"))
    return priced.select(*FACT_COLUMNS, restated.alias("is_restated"))


def replaced(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """``old`` with the rows of ``new`` in place of those with the same key (NULL equals NULL)."""
    same = reduce(lambda a, b: a & b, [old[k].eqNullSafe(new[k]) for k in key])
    return old.join(new, same, "left_anti").unionByName(new)


def changes(old: DataFrame, new: DataFrame, key: list[str], mart: str) -> DataFrame:
    """One row on what ``new`` rows do to the table ``old``: rows before, after, added, changed and unchanged.

    A row counts as changed if an amount differs by more than half a cent or a count
    differs; NULL against a value counts, too. ``new`` may hold only the rows that can differ.
    """
    measures = [c for c in old.columns if c not in key and (c.endswith("_amt") or c.startswith("n_"))]
    value = lambda side, c: F.col(f"{side}.{c}").cast("decimal(38,2)")
    differs = F.lit(False)
    for c in measures:
        apart = F.coalesce(F.abs(value("o", c) - value("n", c)) > 0.005, F.lit(False))
        differs = differs | apart | (value("o", c).isNull() != value("n", c).isNull())
    same = reduce(lambda a, b: a & b, [F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}")) for k in key])
    found = new.withColumn("_new", F.lit(True)).alias("n").join(old.withColumn("_old", F.lit(True)).alias("o"), same, "left")
    counts = found.agg(
        F.count_if(F.col("_old").isNull()).alias("rows_added"),
        F.count_if(F.col("_old").isNotNull() & differs).alias("rows_changed"),
    )
    before = old.agg(F.count(F.lit(1)).alias("rows_before"))
    return counts.transform(with_row, before).select(
        F.lit(mart).alias("mart"),
        "rows_before",
        (F.col("rows_before") + F.col("rows_added")).alias("rows_after"),
        "rows_added",
        "rows_changed",
        (F.col("rows_before") - F.col("rows_changed")).alias("rows_unchanged"),
    )
