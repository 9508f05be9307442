"""Builders of small landed sheets for tests.

Every row built here is made up for the tests; none comes from a real
delivery operation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lastmile import schemas

TRIP_COLUMNS = ["archivo", "fila", *schemas.TRIP_HEADERS]
RETURN_COLUMNS = ["archivo", "fila", *schemas.RETURN_HEADERS]


def _frame(spark: SparkSession, columns: list[str], rows: list[dict]) -> DataFrame:
    schema = ", ".join(f"`{c}` {'bigint' if c == 'fila' else 'string'}" for c in columns)
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schema)


def trips_sheet(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return _frame(spark, TRIP_COLUMNS, rows)


def returns_sheet(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return _frame(spark, RETURN_COLUMNS, rows)
