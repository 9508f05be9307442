"""Small helpers shared by the tests."""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import DataFrame


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "isoformat"):
        return str(value)[:19]
    return value


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(normalise(v) for v in r) for r in df.collect()]


def duckdb_over(folder: str, tables=("viajes_diarios", "devoluciones", "planillas")) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    return cols, [tuple(normalise(v) for v in r) for r in res.fetchall()]


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(a, key=repr) == sorted(b, key=repr)
