"""CSV exports for BI tools: UTF-8 with a byte-order mark, one folder per
table.

Spark has no ``utf-8-sig`` encoding, so the mark is written as the first
character of the first header name.  Values are formatted for spreadsheet
tools: timestamps as ``yyyy-MM-dd HH:mm:ss``, booleans ``True``/``False``,
doubles as plain decimals (never ``1.0E-4``), nulls as empty fields.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "\ufeff"


def _plain_number(c: Column) -> Column:
    """The shortest decimal naming the number, without an exponent."""
    text = c.cast("string")
    sign = F.when(text.startswith("-"), "-").otherwise("")
    mantissa = F.regexp_replace(F.substring_index(text, "E", 1), "^-", "")
    whole, power = F.substring_index(mantissa, ".", 1), F.substring_index(text, "E", -1).try_cast("int")
    fraction = F.regexp_replace(F.when(mantissa.contains("."), F.substring_index(mantissa, ".", -1)).otherwise(""), "0+$", "")
    digits = F.concat(whole, fraction)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    padded = F.rpad(digits, F.greatest(F.length(digits), power + 1), F.lit("0"))
    rest = F.substring(padded, power + 2, F.length(padded))
    large = F.concat(F.substring(padded, F.lit(1), power + 1), F.lit("."), F.when(rest == "", "0").otherwise(rest))
    return F.when(text.contains("E"), F.concat(sign, F.when(power < 0, small).otherwise(large))).otherwise(text)


def csv_ready(df: DataFrame) -> DataFrame:
    """Format every column for export and put the mark on the first header."""
    cols = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        t = field.dataType
        if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
            # Not date_format: it would shift a local time that the session's
            # time zone skips.
            c = F.substring(c.cast("string"), 1, 19)
        elif isinstance(t, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(t, T.BooleanType):
            c = F.when(c, "True").when(~c, "False")
        elif isinstance(t, (T.DoubleType, T.FloatType, T.DecimalType)):
            c = _plain_number(c)
        name = BOM + field.name if i == 0 else field.name
        cols.append(c.alias(name))
    return df.select(*cols)


def write_csv(df: DataFrame, folder: str) -> None:
    """One file per partition, each with the header, so each loads by itself."""
    (
        csv_ready(df)
        .write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )


def count_written(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines in an exported folder, read back (quoted line breaks kept)."""
    return spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(folder).agg(
        F.count(F.lit(1)).alias("filas")
    )


def export_csv(spark: SparkSession, tables: Mapping[str, DataFrame], export_dir: str) -> DataFrame:
    """Write each table to ``<export_dir>/<name>`` and return (tabla, filas)
    with the data records read back from each folder."""
    parts = []
    for name, df in tables.items():
        folder = f"{export_dir.rstrip('/')}/{name}"
        write_csv(df, folder)
        parts.append(count_written(spark, folder).select(F.lit(name).alias("tabla"), F.col("filas").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
