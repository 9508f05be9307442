"""The three live aggregates: on-time delivery per promised day, failure
bands per plate and return reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.operators.measures import rounded_mean, rounded_rate
from lastmile.operators.windows import share_of_total
from lastmile.plans import bronze, silver
from lastmile.plans.gold import KPI_RETURN_REASONS_SQL
from lastmile.plans.reports import VEHICLE_FAILURE_RATES_SQL
from lastmile.plans.sql_parts import SILVER_TRIPS_CTE, rate_sql


def clean_trips(raw_stream: DataFrame, run_ts: str) -> DataFrame:
    """Streamed trip rows cleaned as in Silver (no first-seen order key)."""
    return silver.silver_trips(bronze.bronze_trips(raw_stream, run_ts, order_key=False), run_ts)


def clean_returns(raw_stream: DataFrame, run_ts: str) -> DataFrame:
    return silver.silver_returns(bronze.bronze_returns(raw_stream, run_ts, order_key=False), run_ts)


def daily_otd_state(trips: DataFrame) -> DataFrame:
    """Running counts per promised calendar date."""
    dated = trips.where(F.col("fecha_pactada").isNotNull()).withColumn("fecha", F.to_date("fecha_pactada"))
    return dated.groupBy("fecha").agg(
        F.count(F.lit(1)).alias("viajes"),
        F.sum("entrega_on_time").cast("bigint").alias("on_time"),
        F.sum("flag_no_entregado").cast("bigint").alias("no_entregados"),
    )


def finish_daily_otd(state: DataFrame) -> DataFrame:
    return state.select("fecha", "viajes", "on_time", "no_entregados", rounded_rate("on_time", "viajes").alias("pct_on_time"))


def vehicle_band_state(trips: DataFrame) -> DataFrame:
    """Running per-plate rows carrying only what the bands need."""
    return trips.where(F.col("patente").isNotNull()).groupBy("patente").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("flag_no_entregado").cast("bigint").alias("_undelivered"),
        F.sum("entrega_on_time").cast("bigint").alias("_on_time"),
    )


def finish_vehicle_bands(state: DataFrame, warn: float = 25.0, bad: float = 75.0) -> DataFrame:
    """Bands from the per-plate state, with the batch report's exact rules."""
    rated = state.select(
        "patente",
        F.col("_n").alias("viajes"),
        F.col("_undelivered").alias("no_entregados"),
        rounded_rate("_undelivered", "_n").alias("pct_no_entregado"),
        rounded_rate("_on_time", "_n").alias("pct_on_time"),
    )
    rate = F.col("pct_no_entregado")
    band = F.when(rate < warn, "bueno").when(rate < bad, "alerta").otherwise("critico")
    return rated.withColumn("banda", band)


def return_reason_state(returns: DataFrame) -> DataFrame:
    """Running counts per cleaned return reason."""
    return returns.where(F.col("observaciones").isNotNull()).groupBy("observaciones").agg(
        F.count("nro_etiqueta").alias("cantidad"),
        F.sum("dias_hasta_devolucion").alias("_days_sum"),
        F.count("dias_hasta_devolucion").alias("_days_n"),
    )


def finish_return_reasons(state: DataFrame) -> DataFrame:
    return state.select(
        "observaciones",
        "cantidad",
        rounded_mean("_days_sum", "_days_n", 1).alias("dias_devolucion_prom"),
        share_of_total("cantidad").alias("pct_del_total"),
    )



# Plain-SQL statements: once everything is consumed the streamed results equal
# these batch aggregates over the whole sheet.

STREAMING_DAILY_OTD_SQL = f"""
WITH {SILVER_TRIPS_CTE}
SELECT CAST(fecha_pactada AS DATE) AS fecha, CAST(count(*) AS BIGINT) AS viajes,
  CAST(sum(entrega_on_time) AS BIGINT) AS on_time, CAST(sum(flag_no_entregado) AS BIGINT) AS no_entregados,
  {rate_sql('sum(entrega_on_time)', 'count(*)')} AS pct_on_time
FROM silver WHERE fecha_pactada IS NOT NULL GROUP BY 1 ORDER BY 1
"""

STREAMING_VEHICLE_FAILURE_BANDS_SQL = VEHICLE_FAILURE_RATES_SQL

STREAMING_RETURN_REASON_COUNTS_SQL = f"""
WITH k AS ({KPI_RETURN_REASONS_SQL})
SELECT observaciones, cantidad, dias_devolucion_prom, pct_del_total FROM k ORDER BY cantidad DESC, observaciones
"""
