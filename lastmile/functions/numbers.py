"""Rounding and ratios.

Rates are rounded the way NumPy rounds: scale, round half to even, unscale.
Spark's ``round`` rounds half up and ``bround`` on a double rounds the exact
binary value, and both disagree with that rule on many two-decimal ties.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastmile.functions._col import ColumnOrName, as_col


def round_half_even(c: ColumnOrName, digits: int) -> Column:
    """Round a double to ``digits`` decimals: ``rint(x * 10^d) / 10^d``."""
    scale = float(10**digits)
    return F.rint(as_col(c) * F.lit(scale)) / F.lit(scale)


def round_decimal_half_even(c: ColumnOrName, digits: int) -> Column:
    """Round an exact decimal half to even and return it as a double."""
    return F.bround(as_col(c), digits).cast("double")


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``part / whole * 100`` as a double; null when ``whole`` is 0 or null."""
    return F.try_divide(as_col(part).cast("double"), as_col(whole)) * F.lit(100.0)
