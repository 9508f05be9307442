"""First-seen order key for sheet rows.

``row_seq = r * 2^32 + fila`` where ``r`` is the 0-based rank of the row's
workbook name among the input's distinct names in code-point order.  It is
a total order on the sheets without moving rows: only the distinct file
names are ranked, and the ranks are joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


FILE_RANK_SHIFT = 1 << 32

# Names that start alike are ranked together.  In names such as
# ``viajes_CT01_20260302_1.xlsx`` this many characters reach the month.
RANGE_PREFIX = 18


def file_ranks(df: DataFrame, file_col: str = "archivo") -> DataFrame:
    """Distinct file names with their 0-based code-point rank.

    Names are numbered within the range of names that share their first
    characters, each range in a task of its own, and every range then adds
    the number of names in the ranges before it.  Only one row per range meets
    in one task.  String ordering in Spark compares UTF-8 bytes, which is
    code-point order.
    """
    files = df.select(file_col).where(F.col(file_col).isNotNull()).distinct()
    files = files.withColumn("_range", F.substring(file_col, 1, RANGE_PREFIX))
    before = F.sum("_names").over(Window.orderBy("_range")) - F.col("_names")
    ranges = files.groupBy("_range").agg(F.count(F.lit(1)).alias("_names")).select("_range", before.alias("_before"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(file_col)) - 1
    numbered = files.withColumn("_within", within).join(ranges, "_range")
    return numbered.select(file_col, (F.col("_before") + F.col("_within")).cast("bigint").alias("_file_rank"))


def with_row_seq(
    df: DataFrame, file_col: str = "archivo", row_col: str = "fila", name: str = "row_seq"
) -> DataFrame:
    """Add ``row_seq`` (bigint) computed from the file rank and sheet row.

    The ranks are broadcast, however many rows the sheets have: one short row
    for each workbook goes to the sheet rows, which stay where they are.
    """
    ranked = df.join(F.broadcast(file_ranks(df, file_col)), on=file_col, how="left")
    seq = F.col("_file_rank") * F.lit(FILE_RANK_SHIFT) + F.col(row_col).cast("bigint")
    return ranked.select(*[F.col(f"`{c}`") for c in df.columns], seq.cast("bigint").alias(name))
