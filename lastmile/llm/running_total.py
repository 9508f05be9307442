"""Running totals over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from lastmile.operators.checkpoints import kept


def with_running_total(rows: DataFrame, order: list[str], weight: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``weight`` over all rows before this one.

    Rows are dealt into ranges of ``order``, summed up inside each range, and
    shifted by the total of the ranges before.  Rows equal in ``order`` follow
    each other in any order, but the stored result keeps the one chosen.
    """
    ranged = rows.repartitionByRange(*order).withColumn("__range", F.spark_partition_id())
    inside = W.partitionBy("__range").orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    summed = kept(ranged.withColumn("__inside", F.coalesce(F.sum(weight).over(inside), F.lit(0))))
    totals = summed.groupBy("__range").agg(F.sum(weight).alias("__total"))
    before = W.orderBy("__range").rowsBetween(W.unboundedPreceding, -1)
    shifts = totals.select("__range", F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__shift"))
    # One row per range, so this side is small.
    return (
        summed.join(F.broadcast(shifts), "__range")
        .withColumn(name, F.col("__shift") + F.col("__inside"))
        .drop("__range", "__inside", "__total", "__shift")
    )
