"""Reports over Silver: the data-quality check, value counts and the
operations dashboard's datasets.

Every report is a global or keyed aggregation; shares and ranks are
computed on the aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastmile import schemas
from lastmile.functions import round_half_even
from lastmile.functions.flags import COMPLETED
from lastmile.operators.grouping import additive_with_distincts, distinct_values, group_metrics, null_counts, value_counts
from lastmile.operators.measures import (
    count_rows,
    count_unique,
    count_where,
    flag_rate,
    rounded_rate,
    rounded_volume,
    total,
    volume_sum,
)
from lastmile.operators.ordering import preview
from lastmile.operators.windows import share_of_max, share_of_total
from lastmile.plans.gold import delivery_partials, kpi_column_map
from lastmile.plans.sql_parts import SILVER_RETURNS_CTE, SILVER_TRIPS_CTE, rate_sql, round_sql, row_seq_sql

NO_REASON_LABEL = "Sin observación"


def quality_report(trips: DataFrame) -> DataFrame:
    """One-row quality summary of Silver trips, null dates after parsing."""
    nulls = [f"nulos_{c}" for c in schemas.TRIP_DATE_COLUMNS]
    parts = additive_with_distincts(
        trips,
        [],
        {
            "filas": count_rows(),
            "_on_time": total("entrega_on_time"),
            "_undelivered": total("flag_no_entregado"),
            "_volume": volume_sum("volumen"),
            **{n: count_where(F.col(c).isNull()) for n, c in zip(nulls, schemas.TRIP_DATE_COLUMNS)},
        },
        {"rutas_unicas": "id_ruta", "patentes_unicas": "patente"},
    )
    filas = F.coalesce(F.col("filas"), F.lit(0)).cast("bigint")
    return parts.select(
        filas.alias("filas"),
        rounded_rate("_on_time", "filas").alias("pct_on_time"),
        rounded_rate("_undelivered", "filas").alias("pct_no_entregado"),
        rounded_volume(F.coalesce(F.col("_volume"), F.lit(0).cast("decimal(18,8)"))).alias("volumen_total"),
        "rutas_unicas",
        "patentes_unicas",
        *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in nulls],
    )


def status_value_counts(trips: DataFrame) -> DataFrame:
    """Rows per cleaned status, largest first."""
    return value_counts(trips, "estado", "filas")


def client_value_counts(trips: DataFrame) -> DataFrame:
    """Rows per cleaned client, largest first."""
    return value_counts(trips, "commerce", "filas")


def distinct_clients_first_seen(trips: DataFrame) -> DataFrame:
    """Distinct cleaned clients (null included) in first-seen order."""
    return distinct_values(trips, "commerce").orderBy("orden")


def null_date_counts(trips: DataFrame) -> DataFrame:
    """Null count of each parsed trip date, one pass, in sheet order."""
    return null_counts(trips, schemas.TRIP_DATE_COLUMNS).orderBy("_pos").drop("_pos")


def promised_date_bounds(trips: DataFrame) -> DataFrame:
    """Earliest and latest promised date-time and the days they span."""
    b = trips.agg(F.min("fecha_pactada").alias("desde"), F.max("fecha_pactada").alias("hasta"))
    span = F.datediff(F.to_date("hasta"), F.to_date("desde")) + 1
    return b.select("desde", "hasta", F.coalesce(span, F.lit(0)).cast("bigint").alias("dias"))


def preview_trips(bronze: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` Bronze trip rows in sheet order."""
    cols = ["row_seq", "Suborden", "Estado", "Patente", "Commerce", "Fechapactada", "_archivo"]
    return preview(bronze.select(*cols), n, [F.asc("row_seq")])


def headline_cards(trips: DataFrame, returns: DataFrame) -> DataFrame:
    """Dashboard headline: the overall KPIs plus pending, planned and
    undelivered counts."""
    parts = delivery_partials(trips, returns)
    cols = kpi_column_map()
    return parts.select(
        cols["total_viajes"],
        cols["viajes_terminados"],
        F.col("viajes_pendientes"),
        F.col("viajes_planificados"),
        F.col("no_entregados"),
        cols["viajes_on_time"],
        cols["pct_on_time_delivery"],
        cols["pct_no_entregado"],
        cols["lead_time_dias_prom"],
        cols["total_devoluciones"],
        cols["tasa_devolucion_pct"],
        cols["rutas_unicas"],
        cols["patentes_activas"],
        cols["volumen_total_m3"],
    )


def status_distribution(trips: DataFrame) -> DataFrame:
    """Trips and share per cleaned status."""
    counts = group_metrics(trips, "estado", {"viajes": count_rows()})
    return counts.select("estado", "viajes", share_of_total("viajes").alias("pct")).orderBy(
        F.desc("viajes"), F.asc("estado")
    )


def _failure_counts(trips: DataFrame) -> DataFrame:
    undelivered = trips.where(F.col("flag_no_entregado") == 1)
    return group_metrics(undelivered, "motivo_no_entrega", {"viajes": count_rows()})


def failure_reasons(trips: DataFrame) -> DataFrame:
    """Undelivered trips per stated reason (exact text), relative to the
    largest reason."""
    return _failure_counts(trips).select(
        "motivo_no_entrega", "viajes", share_of_max("viajes").alias("pct_del_maximo")
    ).orderBy(F.desc("viajes"), F.asc("motivo_no_entrega"))


def top_failure_reason(trips: DataFrame) -> DataFrame:
    """The leading failure reason and its share of all undelivered trips.

    The denominator counts undelivered rows with or without a reason, so it
    comes from the same pass as the per-reason counts.
    """
    undelivered = trips.where(F.col("flag_no_entregado") == 1)
    per_reason = undelivered.groupBy("motivo_no_entrega").agg(count_rows().alias("viajes"))
    with_total = per_reason.withColumn("_all", F.sum("viajes").over(Window.partitionBy()))
    best = (
        with_total.where(F.col("motivo_no_entrega").isNotNull())
        .orderBy(F.desc("viajes"), F.asc("motivo_no_entrega"))
        .limit(1)
    )
    return best.select(
        "motivo_no_entrega",
        "viajes",
        rounded_rate("viajes", "_all").alias("pct_de_no_entregados"),
    )


def return_reason_mix(returns: DataFrame) -> DataFrame:
    """Every return reason's count and share, missing reasons labelled."""
    labelled = returns.select(F.coalesce(F.col("observaciones"), F.lit(NO_REASON_LABEL)).alias("observaciones"))
    counts = labelled.groupBy("observaciones").agg(count_rows().alias("devoluciones"))
    return counts.select("observaciones", "devoluciones", share_of_total("devoluciones").alias("pct")).orderBy(
        F.desc("devoluciones"), F.asc("observaciones")
    )


def vehicle_failure_rates(trips: DataFrame, warn: float = 25.0, bad: float = 75.0) -> DataFrame:
    """Undelivered and on-time rates per plate with a severity band judged
    on the rounded undelivered rate."""
    parts = group_metrics(
        trips,
        "patente",
        {"viajes": count_rows(), "no_entregados": total("flag_no_entregado"), "_on_time": total("entrega_on_time")},
    )
    rated = parts.select(
        "patente",
        "viajes",
        "no_entregados",
        rounded_rate("no_entregados", "viajes").alias("pct_no_entregado"),
        rounded_rate("_on_time", "viajes").alias("pct_on_time"),
    )
    rate = F.col("pct_no_entregado")
    band = F.when(rate < warn, "bueno").when(rate < bad, "alerta").otherwise("critico")
    return rated.withColumn("banda", band).orderBy(F.desc("pct_no_entregado"), F.asc("patente"))


def client_comparison(trips: DataFrame) -> DataFrame:
    """Clients side by side: trips, undelivered, volume and share of trips."""
    parts = group_metrics(
        trips,
        "commerce",
        {"viajes": count_rows(), "no_entregados": total("flag_no_entregado"), "_volume": volume_sum("volumen")},
    )
    return parts.select(
        "commerce",
        "viajes",
        "no_entregados",
        rounded_rate("no_entregados", "viajes").alias("pct_no_entregado"),
        rounded_volume("_volume").alias("volumen_total"),
        share_of_total("viajes").alias("pct_viajes"),
    ).orderBy(F.desc("viajes"), F.asc("commerce"))


def region_coverage(trips: DataFrame) -> DataFrame:
    """Trips and share per stripped region (case kept)."""
    counts = group_metrics(trips, "region", {"viajes": count_rows()})
    return counts.select("region", "viajes", share_of_total("viajes").alias("pct_viajes")).orderBy(
        F.desc("viajes"), F.asc("region")
    )


def trip_detail(trips: DataFrame, n: int = 20) -> DataFrame:
    """Display sample: the first ``n`` trips with a shortened document,
    Sí/No flags and a dash for a missing reason."""
    doc = F.col("documento")
    short = F.when(
        F.char_length(doc) > 7,
        F.concat(F.substring(doc, 1, 4), F.lit("…"), F.substring(doc, -3, 3)),
    ).otherwise(doc)
    yes_no = lambda c: F.when(F.col(c) == 1, "Sí").otherwise("No")
    first = preview(trips, n, [F.asc("row_seq")])
    return first.select(
        "row_seq",
        short.alias("documento_corto"),
        "estado",
        "patente",
        "commerce",
        "region",
        "fecha_pactada",
        yes_no("entrega_on_time").alias("a_tiempo"),
        yes_no("flag_no_entregado").alias("no_entregado"),
        F.coalesce(F.col("motivo_no_entrega"), F.lit("—")).alias("motivo"),
    )


def completed_on_time_rate(trips: DataFrame) -> DataFrame:
    """On-time rate among completed trips only."""
    done = trips.where(F.col("estado") == COMPLETED)
    parts = done.agg(count_rows().alias("terminados"), total("entrega_on_time").alias("on_time"))
    return parts.select("terminados", "on_time", rounded_rate("on_time", "terminados").alias("pct_on_time_terminados"))


# The same results stated in plain SQL over the landed tables, for the tests.

QUALITY_REPORT_SQL = f"""
WITH {SILVER_TRIPS_CTE}
SELECT CAST(count(*) AS BIGINT) AS filas,
  {round_sql('avg(entrega_on_time) * 100.0', 2)} AS pct_on_time,
  {round_sql('avg(flag_no_entregado) * 100.0', 2)} AS pct_no_entregado,
  CAST(round_even(coalesce(sum(CAST(volumen AS DECIMAL(18,8))), 0), 4) AS DOUBLE) AS volumen_total,
  CAST(count(DISTINCT id_ruta) AS BIGINT) AS rutas_unicas,
  CAST(count(DISTINCT patente) AS BIGINT) AS patentes_unicas,
  CAST(count(*) FILTER (WHERE fecha_inicio_ruta IS NULL) AS BIGINT) AS nulos_fecha_inicio_ruta,
  CAST(count(*) FILTER (WHERE fecha_pactada IS NULL) AS BIGINT) AS nulos_fecha_pactada,
  CAST(count(*) FILTER (WHERE fecha_entrega_real IS NULL) AS BIGINT) AS nulos_fecha_entrega_real,
  CAST(count(*) FILTER (WHERE fecha_estimada IS NULL) AS BIGINT) AS nulos_fecha_estimada
FROM silver
"""

STATUS_VALUE_COUNTS_SQL = f"""
WITH {SILVER_TRIPS_CTE}
SELECT estado, CAST(count(*) AS BIGINT) AS filas FROM silver WHERE estado IS NOT NULL
GROUP BY 1 ORDER BY filas DESC, estado
"""

CLIENT_VALUE_COUNTS_SQL = f"""
WITH {SILVER_TRIPS_CTE}
SELECT commerce, CAST(count(*) AS BIGINT) AS filas FROM silver WHERE commerce IS NOT NULL
GROUP BY 1 ORDER BY filas DESC, commerce
"""

DISTINCT_CLIENTS_FIRST_SEEN_SQL = f"""
WITH {SILVER_TRIPS_CTE},
g AS (SELECT commerce, min(row_seq) AS primera_fila FROM silver GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY primera_fila) AS BIGINT) AS orden, commerce, primera_fila
FROM g ORDER BY orden
"""

NULL_DATE_COUNTS_SQL = f"""
WITH {SILVER_TRIPS_CTE},
a AS (
  SELECT count(*) AS filas,
    count(*) FILTER (WHERE fecha_inicio_ruta IS NULL) AS c1,
    count(*) FILTER (WHERE fecha_pactada IS NULL) AS c2,
    count(*) FILTER (WHERE fecha_entrega_real IS NULL) AS c3,
    count(*) FILTER (WHERE fecha_estimada IS NULL) AS c4
  FROM silver
)
SELECT columna, CAST(nulos AS BIGINT) AS nulos, CAST(filas AS BIGINT) AS filas FROM (
  SELECT 1 AS p, 'fecha_inicio_ruta' AS columna, c1 AS nulos, filas FROM a
  UNION ALL SELECT 2, 'fecha_pactada', c2, filas FROM a
  UNION ALL SELECT 3, 'fecha_entrega_real', c3, filas FROM a
  UNION ALL SELECT 4, 'fecha_estimada', c4, filas FROM a
) ORDER BY p
"""

PROMISED_DATE_BOUNDS_SQL = f"""
WITH {SILVER_TRIPS_CTE}
SELECT min(fecha_pactada) AS desde, max(fecha_pactada) AS hasta,
  CAST(coalesce(date_diff('day', CAST(min(fecha_pactada) AS DATE), CAST(max(fecha_pactada) AS DATE)) + 1, 0) AS BIGINT) AS dias
FROM silver
"""

HEADLINE_CARDS_SQL = f"""
WITH {SILVER_TRIPS_CTE},
t AS (
  SELECT count(*) AS total_viajes,
    count(*) FILTER (WHERE estado = 'Terminado') AS viajes_terminados,
    count(*) FILTER (WHERE estado = 'Pendiente') AS viajes_pendientes,
    count(*) FILTER (WHERE estado = 'Planificado') AS viajes_planificados,
    coalesce(sum(flag_no_entregado), 0) AS no_entregados,
    coalesce(sum(entrega_on_time), 0) AS viajes_on_time,
    avg(entrega_on_time) AS m_on, avg(flag_no_entregado) AS m_no, avg(dias_retraso) AS m_delay,
    count(DISTINCT id_ruta) AS rutas_unicas, count(DISTINCT patente) AS patentes_activas,
    coalesce(sum(CAST(volumen AS DECIMAL(18,8))), 0) AS vol
  FROM silver
),
r AS (SELECT count(*) AS total_devoluciones FROM devoluciones)
SELECT CAST(total_viajes AS BIGINT) AS total_viajes, CAST(viajes_terminados AS BIGINT) AS viajes_terminados,
  CAST(viajes_pendientes AS BIGINT) AS viajes_pendientes, CAST(viajes_planificados AS BIGINT) AS viajes_planificados,
  CAST(no_entregados AS BIGINT) AS no_entregados, CAST(viajes_on_time AS BIGINT) AS viajes_on_time,
  {round_sql('m_on * 100.0', 2)} AS pct_on_time_delivery,
  {round_sql('m_no * 100.0', 2)} AS pct_no_entregado,
  {round_sql('m_delay', 2)} AS lead_time_dias_prom,
  CAST(total_devoluciones AS BIGINT) AS total_devoluciones,
  {rate_sql('total_devoluciones', 'total_viajes')} AS tasa_devolucion_pct,
  CAST(rutas_unicas AS BIGINT) AS rutas_unicas, CAST(patentes_activas AS BIGINT) AS patentes_activas,
  CAST(round_even(vol, 4) AS DOUBLE) AS volumen_total_m3
FROM t, r
"""

STATUS_DISTRIBUTION_SQL = f"""
WITH {SILVER_TRIPS_CTE},
g AS (SELECT estado, count(*) AS viajes FROM silver WHERE estado IS NOT NULL GROUP BY 1)
SELECT estado, CAST(viajes AS BIGINT) AS viajes,
  {round_sql('CAST(viajes AS DOUBLE) / sum(viajes) OVER () * 100.0', 2)} AS pct
FROM g ORDER BY viajes DESC, estado
"""

FAILURE_REASONS_SQL = f"""
WITH {SILVER_TRIPS_CTE},
g AS (SELECT motivo_no_entrega, count(*) AS viajes FROM silver
      WHERE flag_no_entregado = 1 AND motivo_no_entrega IS NOT NULL GROUP BY 1)
SELECT motivo_no_entrega, CAST(viajes AS BIGINT) AS viajes,
  {round_sql('CAST(viajes AS DOUBLE) / max(viajes) OVER () * 100.0', 2)} AS pct_del_maximo
FROM g ORDER BY viajes DESC, motivo_no_entrega
"""

TOP_FAILURE_REASON_SQL = f"""
WITH {SILVER_TRIPS_CTE},
g AS (SELECT motivo_no_entrega, count(*) AS viajes FROM silver
      WHERE flag_no_entregado = 1 AND motivo_no_entrega IS NOT NULL GROUP BY 1),
a AS (SELECT count(*) AS n FROM silver WHERE flag_no_entregado = 1)
SELECT motivo_no_entrega, CAST(viajes AS BIGINT) AS viajes, {rate_sql('viajes', 'n')} AS pct_de_no_entregados
FROM g, a ORDER BY viajes DESC, motivo_no_entrega LIMIT 1
"""

RETURN_REASON_MIX_SQL = f"""
WITH {SILVER_RETURNS_CTE},
g AS (SELECT coalesce(observaciones, '{NO_REASON_LABEL}') AS observaciones, count(*) AS devoluciones
      FROM silver_returns GROUP BY 1)
SELECT observaciones, CAST(devoluciones AS BIGINT) AS devoluciones,
  {round_sql('CAST(devoluciones AS DOUBLE) / sum(devoluciones) OVER () * 100.0', 2)} AS pct
FROM g ORDER BY devoluciones DESC, observaciones
"""

VEHICLE_FAILURE_RATES_SQL = f"""
WITH {SILVER_TRIPS_CTE},
g AS (SELECT patente, count(*) AS viajes, sum(flag_no_entregado) AS no_entregados, sum(entrega_on_time) AS ot
      FROM silver WHERE patente IS NOT NULL GROUP BY 1),
r AS (SELECT patente, viajes, no_entregados, {rate_sql('no_entregados', 'viajes')} AS pct_no_entregado,
        {rate_sql('ot', 'viajes')} AS pct_on_time FROM g)
SELECT patente, CAST(viajes AS BIGINT) AS viajes, CAST(no_entregados AS BIGINT) AS no_entregados,
  pct_no_entregado, pct_on_time,
  CASE WHEN pct_no_entregado < 25 THEN 'bueno' WHEN pct_no_entregado < 75 THEN 'alerta' ELSE 'critico' END AS banda
FROM r ORDER BY pct_no_entregado DESC, patente
"""

CLIENT_COMPARISON_SQL = f"""
WITH {SILVER_TRIPS_CTE},
g AS (SELECT commerce, count(*) AS viajes, sum(flag_no_entregado) AS no_entregados,
        coalesce(sum(CAST(volumen AS DECIMAL(18,8))), 0) AS vol
      FROM silver WHERE commerce IS NOT NULL GROUP BY 1)
SELECT commerce, CAST(viajes AS BIGINT) AS viajes, CAST(no_entregados AS BIGINT) AS no_entregados,
  {rate_sql('no_entregados', 'viajes')} AS pct_no_entregado,
  CAST(round_even(vol, 4) AS DOUBLE) AS volumen_total,
  {round_sql('CAST(viajes AS DOUBLE) / sum(viajes) OVER () * 100.0', 2)} AS pct_viajes
FROM g ORDER BY viajes DESC, commerce
"""

REGION_COVERAGE_SQL = f"""
WITH {SILVER_TRIPS_CTE},
g AS (SELECT region, count(*) AS viajes FROM silver WHERE region IS NOT NULL GROUP BY 1)
SELECT region, CAST(viajes AS BIGINT) AS viajes,
  {round_sql('CAST(viajes AS DOUBLE) / sum(viajes) OVER () * 100.0', 2)} AS pct_viajes
FROM g ORDER BY viajes DESC, region
"""

COMPLETED_ON_TIME_RATE_SQL = f"""
WITH {SILVER_TRIPS_CTE}
SELECT CAST(count(*) AS BIGINT) AS terminados, CAST(coalesce(sum(entrega_on_time), 0) AS BIGINT) AS on_time,
  {rate_sql('coalesce(sum(entrega_on_time), 0)', 'count(*)')} AS pct_on_time_terminados
FROM silver WHERE estado = 'Terminado'
"""

TRIP_DETAIL_SQL = f"""
WITH {SILVER_TRIPS_CTE}
SELECT row_seq,
  CASE WHEN length(documento) > 7 THEN substring(documento, 1, 4) || '…' || substring(documento, length(documento) - 2, 3)
       ELSE documento END AS documento_corto,
  estado, patente, commerce, region, fecha_pactada,
  CASE WHEN entrega_on_time = 1 THEN 'Sí' ELSE 'No' END AS a_tiempo,
  CASE WHEN flag_no_entregado = 1 THEN 'Sí' ELSE 'No' END AS no_entregado,
  coalesce(motivo_no_entrega, '—') AS motivo
FROM silver ORDER BY row_seq LIMIT 20
"""

PREVIEW_TRIPS_SQL = f"""
SELECT CAST(f.r * 4294967296 + v.fila AS BIGINT) AS row_seq, v."Suborden", v."Estado", v."Patente", v."Commerce",
  v."Fechapactada", v.archivo AS _archivo
FROM viajes_diarios v LEFT JOIN {row_seq_sql('viajes_diarios')} f ON v.archivo = f.archivo
ORDER BY row_seq LIMIT 5
"""
