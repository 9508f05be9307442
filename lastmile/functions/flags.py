"""The two 0/1 trip flags.  Both are never null and independent of each other."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastmile.functions._col import ColumnOrName, as_col

COMPLETED = "Terminado"


def on_time_flag(delay_days: ColumnOrName) -> Column:
    """1 when the delay is at most 0 days, else 0; an unknown delay gives 0."""
    return F.when(as_col(delay_days) <= 0, 1).otherwise(0).cast("int")


def undelivered_flag(status: ColumnOrName) -> Column:
    """0 when the cleaned status is ``Terminado``, else 1 (null included)."""
    return F.when(as_col(status).eqNullSafe(COMPLETED), 0).otherwise(1).cast("int")
