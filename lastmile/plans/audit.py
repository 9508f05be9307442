"""Checks that the stored layers agree with each other before they are used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile import schemas
from lastmile.sources.store import TableStore


def audit_stored_layers(store: TableStore) -> DataFrame:
    """Expected and found figure of every check; ``cumple`` if they are equal.

    Reads only the stored tables, whichever session wrote them, and changes none.
    """

    one = F.lit(1).alias("n")

    def rows(table: str) -> DataFrame:
        return store.read(table).select(one)

    def values(table: str, column: str) -> DataFrame:
        return store.read(table).select(column).dropna().distinct().select(one)

    def on_time(table: str, column: str) -> DataFrame:
        return store.read(table).select(F.col(column).alias("n"))

    days = store.read(schemas.GOLD_DIM_DATE).select(F.col("fecha").alias("fecha_key"))
    dated = store.read(schemas.GOLD_FACT_TRIPS).select("fecha_key").distinct().join(days, "fecha_key", "left_semi").select(one)
    checks = {
        "viajes": (rows(schemas.BRONZE_TRIPS), rows(schemas.SILVER_TRIPS)),
        "devoluciones": (rows(schemas.BRONZE_RETURNS), rows(schemas.SILVER_RETURNS)),
        "hechos": (rows(schemas.SILVER_TRIPS), rows(schemas.GOLD_FACT_TRIPS)),
        "calendario": (values(schemas.GOLD_FACT_TRIPS, "fecha_key"), dated),
        "clientes": (values(schemas.SILVER_TRIPS, "commerce"), rows(schemas.GOLD_KPI_CLIENT)),
        "patentes": (values(schemas.SILVER_TRIPS, "patente"), rows(schemas.GOLD_KPI_VEHICLE)),
        "motivos": (values(schemas.SILVER_RETURNS, "observaciones"), rows(schemas.GOLD_KPI_RETURNS)),
        "a_tiempo": (
            on_time(schemas.GOLD_FACT_TRIPS, "entrega_on_time"), on_time(schemas.GOLD_KPI_DELIVERIES, "viajes_on_time"),
        ),
    }
    # Starts every check at zero, so that empty tables have their row too.
    figures = store.spark.createDataFrame([(name, 0, 0) for name in checks], "comprobacion string, esperado bigint, hallado bigint")
    nothing = F.lit(0)
    for name, (expected, found) in checks.items():
        label = F.lit(name)
        figures = figures.union(expected.select(label, "n", nothing)).union(found.select(label, nothing, "n"))
    totals = figures.groupBy("comprobacion").agg(F.sum("esperado").alias("esperado"), F.sum("hallado").alias("hallado"))
    return totals.withColumn("cumple", F.col("esperado") == F.col("hallado")).orderBy("comprobacion")
