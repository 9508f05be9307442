"""Generators and reshaping: date spines and long KPI rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_bounds(df: DataFrame, col: str) -> DataFrame:
    """One row with the smallest and largest non-null value of ``col``."""
    return df.agg(F.min(col).alias("desde"), F.max(col).alias("hasta"))


def date_spine(df: DataFrame, col: str, name: str = "day") -> DataFrame:
    """One row per calendar day from the date of the minimum of ``col`` to the
    date of its maximum, both included; no rows when ``col`` is all null."""
    bounds = value_bounds(df, col)
    days = F.sequence(F.to_date("desde"), F.to_date("hasta"), F.expr("INTERVAL 1 DAY"))
    return bounds.where(F.col("desde").isNotNull()).select(F.explode(days).alias(name))


def kpi_long(kpis: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Turn one row of measures into (metrica, valor, orden) rows."""
    cast = kpis.select(*[F.col(m).cast("double").alias(m) for m in measures])
    longer = cast.unpivot([], list(measures), "metrica", "valor")
    position = F.array_position(F.array(*[F.lit(m) for m in measures]), F.col("metrica")).cast("int")
    return longer.select("metrica", "valor", position.alias("orden"))
