"""Aggregate measures, defined once and reused by every scorecard.

All of them are algebraic (sum/count/min/max) or distinct counts, so Spark
computes them with a partial aggregate before the shuffle: a hot key costs
one partial row per task, not a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastmile.functions._col import ColumnOrName, as_col
from lastmile.functions.numbers import percent, round_decimal_half_even, round_half_even

# Volumes are summed as exact decimals so totals do not depend on the order
# in which partitions are added; 18 decimals keep every digit
# of a sheet.
VOLUME_DECIMAL = "decimal(38,18)"


def count_rows() -> Column:
    return F.count(F.lit(1))


def count_present(c: ColumnOrName) -> Column:
    return F.count(as_col(c))


def count_where(predicate: Column) -> Column:
    return F.count_if(predicate)


def total(c: ColumnOrName) -> Column:
    """Sum that skips nulls; no values gives 0."""
    return F.coalesce(F.sum(as_col(c)), F.lit(0)).cast("bigint")


def mean(c: ColumnOrName) -> Column:
    """Mean of the non-null values; none gives null."""
    return F.avg(as_col(c))


def flag_rate(flag: ColumnOrName) -> Column:
    """Mean of a 0/1 flag times 100."""
    return F.avg(as_col(flag)) * F.lit(100.0)


def count_unique(c: ColumnOrName) -> Column:
    """Exact distinct count of the non-null values."""
    return F.count_distinct(as_col(c))


def volume_sum(c: ColumnOrName) -> Column:
    """Exact sum of a volume column as a decimal; no values gives 0."""
    return F.coalesce(F.sum(as_col(c).cast(VOLUME_DECIMAL)), F.lit(0).cast(VOLUME_DECIMAL))


def rounded_volume(c: ColumnOrName, digits: int = 4) -> Column:
    """A decimal volume total rounded half to even, as a double."""
    return round_decimal_half_even(as_col(c), digits)


def rounded_rate(part: ColumnOrName, whole: ColumnOrName, digits: int = 2) -> Column:
    """``part / whole * 100`` rounded half to even; null when whole is 0."""
    return round_half_even(percent(part, whole), digits)


def rounded_mean(sum_col: ColumnOrName, count_col: ColumnOrName, digits: int = 2) -> Column:
    """``sum / count`` rounded half to even; null when count is 0."""
    return round_half_even(F.try_divide(as_col(sum_col).cast("double"), as_col(count_col)), digits)


def service_level_partials() -> dict[str, Column]:
    """The additive parts of a service-level scorecard, keyed by name."""
    return {
        "viajes": count_rows(),
        "on_time": total("entrega_on_time"),
        "no_entregados": total("flag_no_entregado"),
        "_delay_sum": F.sum("dias_retraso"),
        "_delay_n": F.count("dias_retraso"),
        "_volume": volume_sum("volumen"),
    }


def service_level_columns() -> list[Column]:
    """Finish :func:`service_level_partials` into the scorecard columns:
    viajes, on_time, pct_on_time, no_entregados, pct_no_entregado,
    retraso_prom_dias, volumen_total."""
    return [
        F.col("viajes"),
        F.col("on_time"),
        rounded_rate("on_time", "viajes").alias("pct_on_time"),
        F.col("no_entregados"),
        rounded_rate("no_entregados", "viajes").alias("pct_no_entregado"),
        rounded_mean("_delay_sum", "_delay_n").alias("retraso_prom_dias"),
        rounded_volume("_volume").alias("volumen_total"),
    ]
