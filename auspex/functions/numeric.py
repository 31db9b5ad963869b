"""Column expressions shared by the operators: NaN handling, safe ratios, tolerant order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative tolerance of the trend comparison: a > b only when a - b exceeds it times the
# larger magnitude, so summation noise on a flat series never reads as a trend.
TREND_TOLERANCE = 1e-12


def nan_to_null(c: Column) -> Column:
    """NaN prices carry no information; treat them exactly like missing values."""
    return F.nanvl(c, F.lit(None).cast("double"))


def usable(c: Column) -> Column:
    """True when a double is neither NULL nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def pct_change(new: Column, old: Column) -> Column:
    """``(new / old - 1) * 100``; NULL when either side is NULL or ``old`` is 0."""
    return (F.try_divide(new, F.nullif(old, F.lit(0.0))) - 1.0) * 100.0


def pct_diff(new: Column, old: Column) -> Column:
    """``(new - old) / old * 100``; NULL when either side is NULL or ``old`` is 0."""
    return F.try_divide(new - old, F.nullif(old, F.lit(0.0))) * 100.0


def tol_gt(a: Column, b: Column) -> Column:
    """``a > b`` beyond the relative trend tolerance; NULL when either side is NULL."""
    return (a - b) > F.lit(TREND_TOLERANCE) * F.greatest(F.abs(a), F.abs(b))
