"""Numeric helpers with pandas-compatible edge cases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100`` as a double; null when ``whole`` is 0."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * F.lit(100.0)


def percent_round(part: Column | str, whole: Column | str, digits: int = 1) -> Column:
    """Percentage rounded half to even on the double (6.25 gives 6.2)."""
    scale = float(10 ** digits)
    return F.rint(percent(part, whole) * F.lit(scale)) / F.lit(scale)


def clip_upper(c: Column | str, cap: Column | float) -> Column:
    """Cap values at ``cap``; nulls stay null."""
    c = _col(c)
    cap = cap if isinstance(cap, Column) else F.lit(cap)
    return F.when(c > cap, cap).otherwise(c)
