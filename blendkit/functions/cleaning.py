"""Null handling shared by every blend expression.

Missing inputs are SQL NULL.  NaN and infinities count as missing too, so they are
turned into NULL on entry, and results that overflow are turned into NULL on exit.
Spark's ``greatest``/``least`` skip NULLs, which would turn a missing value into the
clamp bound; the helpers here keep a missing value missing instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")
CLAMP_FLOOR = 1e-10
# Smallest positive denominator used by MAPE, the float64 machine epsilon.
MAPE_EPS = 2.220446049250313e-16


def finite(c: Column) -> Column:
    """``c`` when it is a finite number, else NULL."""
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(INF)), F.lit(None).cast("double")).otherwise(c)


def finite_col(name: str) -> Column:
    """:func:`finite` of a named column, parsed from SQL text in one call."""
    return F.expr(f"CASE WHEN isnan(`{name}`) OR abs(`{name}`) = CAST('Infinity' AS DOUBLE) "
                  f"THEN CAST(NULL AS DOUBLE) ELSE CAST(`{name}` AS DOUBLE) END")


def is_finite(c: Column) -> Column:
    """True for non-null finite values (never NULL itself)."""
    return F.coalesce(~F.isnan(c) & (F.abs(c) != F.lit(INF)), F.lit(False))


def is_missing(c: Column) -> Column:
    """NULL or NaN; infinities are values, not missing."""
    return c.isNull() | F.isnan(c)


def clamp(c: Column, floor: float = CLAMP_FLOOR) -> Column:
    """``max(c, floor)``, NULL staying NULL."""
    return F.when(c.isNotNull(), F.greatest(c, F.lit(floor)))


def all_present(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, [c.isNotNull() for c in cols])


def guarded_least(cols: list[Column]) -> Column:
    return F.when(all_present(cols), F.least(*cols))


def guarded_greatest(cols: list[Column]) -> Column:
    return F.when(all_present(cols), F.greatest(*cols))


def total(cols: list[Column]) -> Column:
    """Left-to-right sum; NULL if any term is NULL."""
    return reduce(lambda a, b: a + b, cols)


def product(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a * b, cols)


def ape(actual: Column, predicted: Column) -> Column:
    """Absolute percentage error term of MAPE, as a ratio."""
    return F.abs(actual - predicted) / F.greatest(F.abs(actual), F.lit(MAPE_EPS))


def clip(c: Column, lo: Column, hi: Column) -> Column:
    """``min(max(c, lo), hi)``; a NULL prediction stays NULL."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, lo), hi))
