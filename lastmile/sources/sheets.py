"""Read the landed sheet tables and the workbook delivery log.

Each landed table is Parquet: every sheet cell as nullable text, plus
``archivo`` (workbook file name) and ``fila`` (sheet row).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lastmile import schemas


def read_landed(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read ``<source_dir>/<table>.parquet``."""
    return spark.read.parquet(os.path.join(source_dir, f"{table}.parquet"))


def read_trips_sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed(spark, source_dir, schemas.TRIPS_TABLE)


def read_returns_sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed(spark, source_dir, schemas.RETURNS_TABLE)


def read_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed(spark, source_dir, schemas.DELIVERIES_TABLE)
