"""Column expressions shared by the operators. All run inside the JVM, no Python UDFs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def yyyymmdd_to_date(c) -> Column:
    """Integer ``yyyymmdd`` to a date; 0 and impossible dates such as 20090230 give NULL."""
    return F.try_to_date(col_(c).cast("string"), "yyyyMMdd")


def iso_text_to_date(c) -> Column:
    """Text ``YYYY-MM-DD`` to a date; anything else (``n/a``, 2011-02-30) gives NULL."""
    s = F.trim(col_(c))
    return F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd"))


def money(c) -> Column:
    """Dollar amount as an exact two-place decimal, so sums do not depend on row order."""
    return col_(c).cast(MONEY)


def sum_cents(c) -> Column:
    """Sum of a dollar amount in whole cents: as exact as a decimal, and much cheaper to add, sort and compare."""
    return F.sum((col_(c) * 100).cast("bigint"))


def sum_dollars(c) -> Column:
    """Sum of whole cents as an exact dollar amount."""
    return (F.sum(col_(c)) * F.lit(Decimal("0.01"))).cast("decimal(38,2)")


def clamp_at_zero(c) -> Column:
    """``max(x, 0)`` that keeps NULL as NULL (unlike ``greatest``, which skips NULLs)."""
    x = col_(c)
    return F.when(x < 0, F.lit(0)).otherwise(x)


def positive_part(c) -> Column:
    x = col_(c)
    return F.when(x > 0, x).when(x.isNotNull(), F.lit(0).cast(MONEY))


def negative_magnitude(c) -> Column:
    x = col_(c)
    return F.when(x < 0, -x).when(x.isNotNull(), F.lit(0).cast(MONEY))


def monday_of(c) -> Column:
    """Monday on or before the date."""
    return F.trunc(col_(c), "week")


def safe_ratio(num, den) -> Column:
    """``num / den`` as a double; a zero or NULL divisor gives NULL."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def ratio_or_zero(num, den) -> Column:
    """``num / den`` as a double, 0 when the divisor is 0 or NULL."""
    return F.coalesce(safe_ratio(num, den), F.lit(0.0))


def as_double(c) -> Column:
    return col_(c).cast("double")


def lower_median(c) -> Column:
    """Exact lower median: the sorted element at position ceil(n/2), 1-based.

    ``percentile_disc`` keeps a value-to-count map per group and merges
    partial maps, so memory grows with distinct values, not with rows.
    """
    name = c if isinstance(c, str) else None
    if name is None:
        raise TypeError("lower_median takes a column name")
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{name}`)")


def interpolated_quantile(c, q: float) -> Column:
    """Exact quantile with linear interpolation between neighbours (the pandas default)."""
    return F.percentile(col_(c), F.lit(q))
