"""Grouping operators: keyed metrics, first-seen lists, value counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.operators.columns import column


def group_metrics(df: DataFrame, keys: str | Sequence[str], measures: Mapping[str, Column]) -> DataFrame:
    """Group by non-null keys and compute named measures.

    Rows whose key is null are left out, which is how the scorecards treat
    a missing client or plate.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    present = df
    for k in keys:
        present = present.where(column(k).isNotNull())
    return present.groupBy(*keys).agg(*[m.alias(n) for n, m in measures.items()])


def first_seen_values(
    df: DataFrame, keys: str | Sequence[str], value: str, order: str = "row_seq"
) -> DataFrame:
    """Per key, each distinct non-null value with its smallest order key.

    This is the distinct reduction that precedes any list, so a hot key
    brings only its distinct values to the final aggregate.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.min(order).alias("_first"))
    )


def distinct_list(
    df: DataFrame, keys: str | Sequence[str], value: str, name: str, order: str = "row_seq", sep: str = ", "
) -> DataFrame:
    """Distinct non-null values per key joined by ``sep`` in first-seen order."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    firsts = first_seen_values(df, keys, value, order)
    ordered = F.array_sort(F.collect_list(F.struct(F.col("_first"), F.col(value).alias("v"))))
    return firsts.groupBy(*keys).agg(F.array_join(F.transform(ordered, lambda s: s["v"]), sep).alias(name))


def value_counts(df: DataFrame, col: str, name: str = "filas") -> DataFrame:
    """Frequency of each non-null value, largest first, ties by value."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(name))
        .orderBy(F.desc(name), F.asc(col))
    )


def distinct_values(df: DataFrame, col: str, order: str = "row_seq") -> DataFrame:
    """Each distinct value, null included, with its first order key and rank."""
    from pyspark.sql import Window

    firsts = df.groupBy(col).agg(F.min(order).alias("primera_fila"))
    # One row per distinct value; the rank window never sees sheet rows.
    rank = F.row_number().over(Window.orderBy("primera_fila")).cast("bigint")
    return firsts.select(rank.alias("orden"), F.col(col), F.col("primera_fila"))


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Null count of each column in one pass, one row per column in order."""
    agg = df.agg(
        F.count(F.lit(1)).alias("filas"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
    )
    stacked = F.inline(
        F.array(*[F.struct(F.lit(i + 1).alias("_pos"), F.lit(c).alias("columna"), F.col(c).alias("nulos")) for i, c in enumerate(cols)])
    )
    return agg.select(F.col("filas"), stacked).select("_pos", "columna", "nulos", "filas")


def additive_with_distincts(
    df: DataFrame,
    keys: Sequence[str],
    additive: Mapping[str, Column],
    distinct: Mapping[str, str],
) -> DataFrame:
    """Sums, counts and exact distinct counts per key.

    Every task first reduces its rows to one for each key and one for each
    distinct value of a key, and only those are shuffled.  Combinations of the
    values are never formed: there may be almost as many as rows.  Rows with
    null keys must be removed by the caller.
    """
    counted = [F.count_distinct(c).alias(n) for n, c in distinct.items()]
    return df.groupBy(*keys).agg(*[m.alias(n) for n, m in additive.items()], *counted)
