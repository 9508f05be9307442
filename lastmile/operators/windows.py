"""Window operators over already aggregated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastmile.functions.numbers import round_half_even


def share_of_total(measure: str, within: Sequence[str] = (), digits: int = 2) -> Column:
    """``measure`` as a percentage of its sum over the rows (per ``within``).

    Meant for grouped rows, whose count is the number of groups, never for
    sheet-level rows: without ``within`` the window gathers every row.
    """
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    return round_half_even(F.try_divide(F.col(measure).cast("double"), F.sum(measure).over(w)) * 100.0, digits)


def share_of_max(measure: str, digits: int = 2) -> Column:
    """``measure`` as a percentage of the largest value among the rows."""
    w = Window.partitionBy()
    return round_half_even(F.try_divide(F.col(measure).cast("double"), F.max(measure).over(w)) * 100.0, digits)
