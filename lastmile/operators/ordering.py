"""Sorts with a total order, previews and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_by_metric(df: DataFrame, metric: str, key: str | Sequence[str]) -> DataFrame:
    """Descending by ``metric`` (nulls last), then by the key ascending."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(F.desc_nulls_last(metric), *[F.asc(k) for k in keys])


def preview(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in ``order``; Spark plans it as a top-k."""
    return df.orderBy(*order).limit(n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rango") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    The limit runs first (a per-task top-k and one merge of at most
    ``k`` rows per task), so the numbering window only sees ``k`` rows.
    """
    limited = df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return limited.select(rank.alias(rank_name), *limited.columns)
