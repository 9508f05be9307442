"""Returns matched to the trips they came from, by label."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastmile.functions import date_key, strip_text
from lastmile.operators.measures import rounded_rate
from lastmile.plans.sql_parts import SILVER_RETURNS_CTE, SILVER_TRIPS_CTE, rate_sql, strip_sql

TRIP_ATTRIBUTES = ["commerce", "region", "empresa", "centro_transporte", "id_ruta"]


def _order_key(name: str) -> F.Column:
    """The sub-order without white space at both ends; null if nothing is left."""
    return F.nullif(strip_text(name), F.lit(""))


def latest_trips(trips: DataFrame) -> DataFrame:
    """The last sheet row of every sub-order: its key and attributes."""
    last = F.max(F.struct("row_seq", *TRIP_ATTRIBUTES)).alias("_trip")
    keyed = trips.withColumn("_key", _order_key("suborden")).where(F.col("_key").isNotNull())
    return keyed.groupBy("_key").agg(last).select("_key", *[F.col(f"_trip.{c}") for c in TRIP_ATTRIBUTES])


def fact_returns(trips: DataFrame, returns: DataFrame) -> DataFrame:
    """Every return row with the client, region, carrier and route of its trip.

    A return without a label gets a key of its own that no trip has, so that
    all of them do not meet in one task.
    """
    unmatched = F.concat(F.lit(" "), F.col("row_seq").cast("string"))
    keyed = returns.withColumn("_key", F.coalesce(_order_key("nro_etiqueta"), unmatched))
    joined = keyed.join(latest_trips(trips).withColumn("_found", F.lit(True)), "_key", "left")
    return joined.select(
        "row_seq", "nro_etiqueta", "seller", "observaciones", "fecha_viaje", "fecha_devolucion", "dias_hasta_devolucion",
        F.col("_found").isNotNull().alias("con_viaje"),
        *TRIP_ATTRIBUTES,
        date_key("fecha_devolucion").alias("fecha_key"),
    )


def return_rate_by_client(trips: DataFrame, returns: DataFrame) -> DataFrame:
    """Share of each client's sub-orders that came back, with the main reason.

    Returns are counted per label and reason before they meet the sub-orders;
    one of a label's reasons is marked, so that each sub-order counts once.
    """
    labelled = returns.select(_order_key("nro_etiqueta").alias("_key"), "observaciones").where(F.col("_key").isNotNull())
    reasons = labelled.groupBy("_key", "observaciones").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "place", F.row_number().over(Window.partitionBy("_key").orderBy("observaciones"))
    )
    orders = latest_trips(trips).where(F.col("commerce").isNotNull()).select("_key", "commerce")
    per_reason = orders.join(reasons, "_key", "left").groupBy("commerce", "observaciones").agg(
        F.count_if(F.coalesce("place", F.lit(1)) == 1).alias("orders"),
        F.count_if(F.col("place") == 1).alias("returned"),
        F.sum("n").alias("n"),
    )
    main = F.min(F.when(F.col("observaciones").isNotNull(), F.struct((-F.col("n")).alias("n"), "observaciones")))
    counts = per_reason.groupBy("commerce").agg(
        F.sum("orders").alias("subordenes"), F.sum("returned").alias("devueltas"), main.alias("_main")
    )
    return counts.select(
        "commerce", "subordenes", "devueltas", rounded_rate("devueltas", "subordenes").alias("pct_devolucion"),
        F.col("_main.observaciones").alias("motivo_principal"),
    ).orderBy("commerce")


# The same results stated in plain SQL over the landed tables, for the tests.

_MATCH_CTE = f"""
{SILVER_TRIPS_CTE},
{SILVER_RETURNS_CTE},
ranked AS (
  SELECT *, {strip_sql('suborden')} AS k, row_number() OVER (PARTITION BY {strip_sql('suborden')} ORDER BY row_seq DESC) AS n
  FROM silver
),
orders AS (SELECT * FROM ranked WHERE n = 1 AND k <> '')
"""

FACT_RETURNS_SQL = f"""
WITH {_MATCH_CTE}
SELECT r.row_seq, r.nro_etiqueta, r.seller, r.observaciones, r.fecha_viaje, r.fecha_devolucion, r.dias_hasta_devolucion,
  o.k IS NOT NULL AS con_viaje, o.commerce, o.region, o.empresa, o.centro_transporte, o.id_ruta,
  strftime(r.fecha_devolucion, '%Y-%m-%d') AS fecha_key
FROM silver_returns r LEFT JOIN orders o ON o.k = {strip_sql('r.nro_etiqueta')}
"""

RETURN_RATE_BY_CLIENT_SQL = f"""
WITH {_MATCH_CTE},
back AS (SELECT {strip_sql('nro_etiqueta')} AS k, observaciones FROM silver_returns),
reasons AS (
  SELECT o.commerce, b.observaciones, row_number() OVER (PARTITION BY o.commerce ORDER BY count(*) DESC, b.observaciones) AS n
  FROM orders o JOIN back b ON b.k = o.k WHERE b.observaciones IS NOT NULL GROUP BY 1, 2
),
counts AS (
  SELECT commerce, count(*) AS subordenes, count(*) FILTER (WHERE k IN (SELECT k FROM back WHERE k IS NOT NULL)) AS devueltas
  FROM orders WHERE commerce IS NOT NULL GROUP BY commerce
)
SELECT c.commerce, c.subordenes, c.devueltas, {rate_sql('c.devueltas', 'c.subordenes')} AS pct_devolucion,
  r.observaciones AS motivo_principal
FROM counts c LEFT JOIN reasons r ON r.commerce = c.commerce AND r.n = 1
"""
