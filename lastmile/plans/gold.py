"""Gold: KPI tables, the calendar dimension and the trip fact table.

Each KPI table is one aggregation over Silver with partial (map-side)
aggregation, so a client or plate holding a large share of the rows costs one
partial row per task.  The two BI joins broadcast their dimension only after
its size is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.functions import calendar_attributes, date_key
from lastmile.functions.flags import COMPLETED
from lastmile.operators.grouping import additive_with_distincts, group_metrics
from lastmile.operators.measures import (
    count_present,
    count_rows,
    count_unique,
    count_where,
    rounded_mean,
    rounded_rate,
    rounded_volume,
    total,
    volume_sum,
)
from lastmile.operators.ordering import top_k
from lastmile.operators.reshape import date_spine, kpi_long
from lastmile.operators.windows import share_of_total
from lastmile.plans.sql_parts import RUN_TS_SQL, SILVER_RETURNS_CTE, SILVER_TRIPS_CTE, rate_sql, round_sql

KPI_MEASURES = [
    "total_viajes",
    "viajes_terminados",
    "viajes_on_time",
    "pct_on_time_delivery",
    "pct_no_entregado",
    "lead_time_dias_prom",
    "total_devoluciones",
    "tasa_devolucion_pct",
    "rutas_unicas",
    "patentes_activas",
    "volumen_total_m3",
]


def _trips_and_returns(trips: DataFrame, returns: DataFrame, trip_cols: list[str]) -> DataFrame:
    """Trip rows and return rows in one relation, told apart by ``_trip``.

    Lets one aggregation count both sheets in a single pass, with no join.
    """
    t = trips.select(F.lit(True).alias("_trip"), *trip_cols)
    r = returns.select(F.lit(False).alias("_trip"))
    return t.unionByName(r, allowMissingColumns=True)


def delivery_partials(trips: DataFrame, returns: DataFrame) -> DataFrame:
    """One row with the raw (unrounded) parts of the overall KPIs."""
    cols = ["estado", "entrega_on_time", "flag_no_entregado", "dias_retraso", "id_ruta", "patente", "volumen"]
    both = _trips_and_returns(trips, returns, cols)
    return additive_with_distincts(
        both,
        [],
        {
            "total_viajes": count_where(F.col("_trip")),
            "viajes_terminados": count_where(F.col("estado") == COMPLETED),
            "viajes_pendientes": count_where(F.col("estado") == "Pendiente"),
            "viajes_planificados": count_where(F.col("estado") == "Planificado"),
            "viajes_on_time": total("entrega_on_time"),
            "no_entregados": total("flag_no_entregado"),
            "_delay_sum": F.sum("dias_retraso"),
            "_delay_n": F.count("dias_retraso"),
            "total_devoluciones": count_where(~F.col("_trip")),
            "_volume": volume_sum("volumen"),
        },
        {"rutas_unicas": "id_ruta", "patentes_activas": "patente"},
    ).select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in (
            "total_viajes", "viajes_terminados", "viajes_pendientes", "viajes_planificados",
            "viajes_on_time", "no_entregados")],
        "_delay_sum",
        F.coalesce(F.col("_delay_n"), F.lit(0)).alias("_delay_n"),
        F.coalesce(F.col("total_devoluciones"), F.lit(0)).cast("bigint").alias("total_devoluciones"),
        "rutas_unicas",
        "patentes_activas",
        F.coalesce(F.col("_volume"), F.lit(0).cast("decimal(18,8)")).alias("_volume"),
    )


def kpi_column_map() -> dict:
    """The overall KPI columns finished from :func:`delivery_partials`."""
    return {
        "total_viajes": F.col("total_viajes"),
        "viajes_terminados": F.col("viajes_terminados"),
        "viajes_on_time": F.col("viajes_on_time"),
        "pct_on_time_delivery": rounded_rate("viajes_on_time", "total_viajes").alias("pct_on_time_delivery"),
        "pct_no_entregado": rounded_rate("no_entregados", "total_viajes").alias("pct_no_entregado"),
        "lead_time_dias_prom": rounded_mean("_delay_sum", "_delay_n").alias("lead_time_dias_prom"),
        "total_devoluciones": F.col("total_devoluciones"),
        "tasa_devolucion_pct": rounded_rate("total_devoluciones", "total_viajes").alias("tasa_devolucion_pct"),
        "rutas_unicas": F.col("rutas_unicas"),
        "patentes_activas": F.col("patentes_activas"),
        "volumen_total_m3": rounded_volume("_volume").alias("volumen_total_m3"),
    }


def kpi_deliveries(trips: DataFrame, returns: DataFrame, run_ts: str) -> DataFrame:
    """Overall service level in one row (table ``gold_kpi_entregas``).

    Rates divide by every trip row, so a trip without dates lowers the
    on-time rate; the return rate does not match returns to trips and may
    exceed 100.
    """
    return delivery_partials(trips, returns).select(*kpi_column_map().values(), F.lit(run_ts).alias("_gold_timestamp"))


def return_rate(trips: DataFrame, returns: DataFrame) -> DataFrame:
    """Return rows as a percentage of trip rows, rows not matched."""
    both = _trips_and_returns(trips.select(), returns.select(), [])
    counts = both.agg(
        count_where(F.col("_trip")).alias("viajes"),
        count_where(~F.col("_trip")).alias("devoluciones"),
    )
    return counts.select("viajes", "devoluciones", rounded_rate("devoluciones", "viajes").alias("tasa_devolucion_pct"))


def kpi_long_rows(kpis: DataFrame) -> DataFrame:
    """The overall KPI row as (metrica, valor, orden) display rows."""
    return kpi_long(kpis, KPI_MEASURES)


def kpi_by_client(trips: DataFrame, run_ts: str) -> DataFrame:
    """Scorecard per cleaned client (table ``gold_kpi_por_commerce``).

    ``total_viajes`` counts rows with a sub-order while the rates divide by
    all of the client's rows, as the scorecard has always been defined.
    """
    parts = additive_with_distincts(
        trips.where(F.col("commerce").isNotNull()),
        ["commerce"],
        {
            "total_viajes": count_present("suborden"),
            "on_time_count": total("entrega_on_time"),
            "_rows": count_rows(),
            "_delay_sum": F.sum("dias_retraso"),
            "_delay_n": F.count("dias_retraso"),
            "no_entregados": total("flag_no_entregado"),
            "_volume": volume_sum("volumen"),
        },
        {"rutas_unicas": "id_ruta", "patentes_unicas": "patente"},
    )
    return parts.select(
        "commerce",
        F.col("total_viajes").cast("bigint").alias("total_viajes"),
        F.col("on_time_count").cast("bigint").alias("on_time_count"),
        rounded_rate("on_time_count", "_rows").alias("pct_on_time"),
        rounded_mean("_delay_sum", "_delay_n").alias("lead_time_prom_dias"),
        F.col("no_entregados").cast("bigint").alias("no_entregados"),
        rounded_rate("no_entregados", "_rows").alias("pct_no_entregado"),
        rounded_volume("_volume").alias("volumen_total"),
        "rutas_unicas",
        "patentes_unicas",
        F.lit(run_ts).alias("_gold_timestamp"),
    ).orderBy("commerce")


def _first_seen_list(kind: str) -> Column:
    """Aggregate: the plate's values of one kind joined by ", " in first-seen
    order; null when there is none."""
    listed = (F.col("kind") == kind) & F.col("value").isNotNull()
    pairs = F.array_sort(F.collect_list(F.when(listed, F.struct("_first", "value"))))
    return F.when(F.size(pairs) > 0, F.array_join(F.transform(pairs, lambda p: p["value"]), ", "))


def kpi_by_vehicle(trips: DataFrame, run_ts: str) -> DataFrame:
    """Scorecard per plate, exact sheet text (table ``gold_kpi_por_patente``).

    Clients and regions served are listed in first-seen order.  Trips are
    first reduced to one row per distinct client, region and route of a plate,
    with additive parts and the first row_seq (a partial aggregate, so a hot
    plate is combined inside each task, and few rows are shuffled).  The lists
    hold only distinct clients and regions, routes are counted, and the trips
    are scanned once.
    """
    measures = {
        "_subs": count_present("suborden"),
        "_on_time": total("entrega_on_time"),
        "_rows": count_rows(),
        "_delay_sum": F.sum("dias_retraso"),
        "_delay_n": F.count("dias_retraso"),
        "_undelivered": total("flag_no_entregado"),
    }
    kinds = ["commerce", "region", "id_ruta"]
    # Every trip counts once towards each of its three values; the additive
    # parts are taken from the clients.
    entry = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("value")) for k in kinds]))
    seen = (
        trips.where(F.col("patente").isNotNull())
        .select("patente", "row_seq", "suborden", "entrega_on_time", "dias_retraso", "flag_no_entregado", entry.alias("_e"))
        .groupBy("patente", F.col("_e.kind").alias("kind"), F.col("_e.value").alias("value"))
        .agg(F.min("row_seq").alias("_first"), *[m.alias(n) for n, m in measures.items()])
    )
    summed = lambda p: F.sum(F.when(F.col("kind") == "commerce", F.col(p)))
    per_plate = seen.groupBy("patente").agg(
        summed("_subs").cast("bigint").alias("total_entregas"),
        summed("_on_time").cast("bigint").alias("on_time_count"),
        summed("_rows").alias("_rows"),
        summed("_delay_sum").alias("_delay_sum"),
        summed("_delay_n").alias("_delay_n"),
        summed("_undelivered").cast("bigint").alias("no_entregados"),
        _first_seen_list("commerce").alias("commerce_clientes"),
        _first_seen_list("region").alias("regiones_cubiertas"),
        F.count(F.when(F.col("kind") == "id_ruta", F.col("value"))).alias("rutas_asignadas"),
    )
    return per_plate.select(
        "patente",
        "total_entregas",
        "on_time_count",
        rounded_rate("on_time_count", "_rows").alias("pct_on_time"),
        rounded_mean("_delay_sum", "_delay_n").alias("retraso_prom_dias"),
        "no_entregados",
        "commerce_clientes",
        "regiones_cubiertas",
        "rutas_asignadas",
        F.lit(run_ts).alias("_gold_timestamp"),
    ).orderBy(F.desc_nulls_last("pct_on_time"), F.asc("patente"))


def kpi_return_reasons(returns: DataFrame, run_ts: str) -> DataFrame:
    """Returns per cleaned reason (table ``gold_kpi_devoluciones``)."""
    parts = group_metrics(
        returns,
        "observaciones",
        {
            "cantidad": count_present("nro_etiqueta"),
            "_days_sum": F.sum("dias_hasta_devolucion"),
            "_days_n": F.count("dias_hasta_devolucion"),
        },
    )
    return parts.select(
        "observaciones",
        "cantidad",
        rounded_mean("_days_sum", "_days_n", 1).alias("dias_devolucion_prom"),
        share_of_total("cantidad").alias("pct_del_total"),
        F.lit(run_ts).alias("_gold_timestamp"),
    ).orderBy(F.desc("cantidad"), F.asc("observaciones"))


def dim_date(trips: DataFrame) -> DataFrame:
    """Gap-free calendar over the promised dates (table ``gold_dim_tiempo``)."""
    days = date_spine(trips, "fecha_pactada", "day")
    attrs = calendar_attributes("day")
    return days.select(*[c.alias(n) for n, c in attrs.items()]).orderBy("fecha")


FACT_COLUMNS = [
    "suborden",
    "documento",
    "estado",
    "patente",
    "commerce",
    "id_ruta",
    "posicion_ruta",
    "centro_transporte",
    "localidad",
    "region",
    "volumen",
    "fecha_pactada",
    "fecha_entrega_real",
    "fecha_estimada",
    "dias_retraso",
    "entrega_on_time",
    "flag_no_entregado",
    "motivo_no_entrega",
    "activa",
]


def fact_trips(trips: DataFrame, run_ts: str) -> DataFrame:
    """One fact row per Silver row with a calendar key (``gold_fact_viajes``)."""
    return trips.select(
        *FACT_COLUMNS,
        date_key("fecha_pactada").alias("fecha_key"),
        F.lit(run_ts).alias("_gold_timestamp"),
    )


def fact_with_calendar(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Facts joined many-to-one to the calendar; every fact row is kept."""
    cal = dim.select(
        F.col("fecha").alias("fecha_key"),
        "anio", "mes", "nombre_mes", "dia_semana", "semana_anio", "trimestre", "es_fin_semana", "anio_mes",
    )
    facts = fact.select(
        "suborden", "estado", "patente", "commerce", "fecha_key",
        "entrega_on_time", "flag_no_entregado", "dias_retraso", "volumen",
    )
    joined = facts.join(cal, on="fecha_key", how="left")
    return joined.select(
        "suborden", "estado", "patente", "commerce", "fecha_key",
        "entrega_on_time", "flag_no_entregado", "dias_retraso", "volumen",
        "anio", "mes", "nombre_mes", "dia_semana", "semana_anio", "trimestre", "es_fin_semana", "anio_mes",
    )


def fact_with_client_kpis(fact: DataFrame, kpis: DataFrame) -> DataFrame:
    """Facts joined many-to-one to their client's scorecard."""
    card = kpis.select(
        "commerce",
        F.col("total_viajes").alias("cliente_total_viajes"),
        F.col("pct_on_time").alias("cliente_pct_on_time"),
        F.col("pct_no_entregado").alias("cliente_pct_no_entregado"),
        F.col("volumen_total").alias("cliente_volumen_total"),
    )
    facts = fact.select("suborden", "commerce", "estado", "entrega_on_time", "flag_no_entregado")
    joined = facts.join(card, on="commerce", how="left")
    return joined.select(
        "suborden", "commerce", "estado", "entrega_on_time", "flag_no_entregado",
        "cliente_total_viajes", "cliente_pct_on_time", "cliente_pct_no_entregado", "cliente_volumen_total",
    )


def top_vehicles_by_otd(vehicle_kpis: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` plates with the best on-time rate, ties by plate."""
    ranked = top_k(vehicle_kpis, [F.desc_nulls_last("pct_on_time"), F.asc("patente")], k)
    return ranked.select("rango", "patente", "total_entregas", "pct_on_time", "retraso_prom_dias", "no_entregados")


def top_return_reasons(returns: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` commonest cleaned return reasons, ties by reason."""
    counts = group_metrics(returns, "observaciones", {"devoluciones": count_rows()})
    return top_k(counts, [F.desc("devoluciones"), F.asc("observaciones")], k).select(
        "rango", "observaciones", "devoluciones"
    )


# The same results stated in plain SQL over the landed tables, for the tests.

KPI_DELIVERIES_SQL = f"""
WITH {SILVER_TRIPS_CTE},
t AS (
  SELECT count(*) AS total_viajes,
    count(*) FILTER (WHERE estado = 'Terminado') AS viajes_terminados,
    coalesce(sum(entrega_on_time), 0) AS viajes_on_time,
    avg(entrega_on_time) AS m_on, avg(flag_no_entregado) AS m_no, avg(dias_retraso) AS m_delay,
    count(DISTINCT id_ruta) AS rutas_unicas, count(DISTINCT patente) AS patentes_activas,
    coalesce(sum(CAST(volumen AS DECIMAL(18,8))), 0) AS vol
  FROM silver
),
r AS (SELECT count(*) AS total_devoluciones FROM devoluciones)
SELECT CAST(total_viajes AS BIGINT) AS total_viajes, CAST(viajes_terminados AS BIGINT) AS viajes_terminados,
  CAST(viajes_on_time AS BIGINT) AS viajes_on_time,
  {round_sql('m_on * 100.0', 2)} AS pct_on_time_delivery,
  {round_sql('m_no * 100.0', 2)} AS pct_no_entregado,
  {round_sql('m_delay', 2)} AS lead_time_dias_prom,
  CAST(total_devoluciones AS BIGINT) AS total_devoluciones,
  {rate_sql('total_devoluciones', 'total_viajes')} AS tasa_devolucion_pct,
  CAST(rutas_unicas AS BIGINT) AS rutas_unicas, CAST(patentes_activas AS BIGINT) AS patentes_activas,
  CAST(round_even(vol, 4) AS DOUBLE) AS volumen_total_m3,
  {RUN_TS_SQL} AS _gold_timestamp
FROM t, r
"""

RETURN_RATE_SQL = f"""
WITH t AS (SELECT count(*) AS viajes FROM viajes_diarios), r AS (SELECT count(*) AS devoluciones FROM devoluciones)
SELECT CAST(viajes AS BIGINT) AS viajes, CAST(devoluciones AS BIGINT) AS devoluciones,
  {rate_sql('devoluciones', 'viajes')} AS tasa_devolucion_pct
FROM t, r
"""

KPI_BY_CLIENT_SQL = f"""
WITH {SILVER_TRIPS_CTE}
SELECT commerce,
  CAST(count(suborden) AS BIGINT) AS total_viajes,
  CAST(sum(entrega_on_time) AS BIGINT) AS on_time_count,
  {round_sql('avg(entrega_on_time) * 100.0', 2)} AS pct_on_time,
  {round_sql('avg(dias_retraso)', 2)} AS lead_time_prom_dias,
  CAST(sum(flag_no_entregado) AS BIGINT) AS no_entregados,
  {round_sql('avg(flag_no_entregado) * 100.0', 2)} AS pct_no_entregado,
  CAST(round_even(coalesce(sum(CAST(volumen AS DECIMAL(18,8))), 0), 4) AS DOUBLE) AS volumen_total,
  CAST(count(DISTINCT id_ruta) AS BIGINT) AS rutas_unicas,
  CAST(count(DISTINCT patente) AS BIGINT) AS patentes_unicas,
  {RUN_TS_SQL} AS _gold_timestamp
FROM silver WHERE commerce IS NOT NULL
GROUP BY commerce ORDER BY commerce
"""

KPI_BY_VEHICLE_SQL = f"""
WITH {SILVER_TRIPS_CTE},
firsts_c AS (SELECT patente, commerce, min(row_seq) AS f FROM silver WHERE patente IS NOT NULL AND commerce IS NOT NULL GROUP BY 1, 2),
firsts_r AS (SELECT patente, region, min(row_seq) AS f FROM silver WHERE patente IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2),
lc AS (SELECT patente, string_agg(commerce, ', ' ORDER BY f) AS commerce_clientes FROM firsts_c GROUP BY 1),
lr AS (SELECT patente, string_agg(region, ', ' ORDER BY f) AS regiones_cubiertas FROM firsts_r GROUP BY 1),
m AS (
  SELECT patente,
    CAST(count(suborden) AS BIGINT) AS total_entregas,
    CAST(sum(entrega_on_time) AS BIGINT) AS on_time_count,
    {round_sql('avg(entrega_on_time) * 100.0', 2)} AS pct_on_time,
    {round_sql('avg(dias_retraso)', 2)} AS retraso_prom_dias,
    CAST(sum(flag_no_entregado) AS BIGINT) AS no_entregados,
    CAST(count(DISTINCT id_ruta) AS BIGINT) AS rutas_asignadas
  FROM silver WHERE patente IS NOT NULL GROUP BY patente
)
SELECT m.patente, total_entregas, on_time_count, pct_on_time, retraso_prom_dias, no_entregados,
  commerce_clientes, regiones_cubiertas, rutas_asignadas, {RUN_TS_SQL} AS _gold_timestamp
FROM m LEFT JOIN lc USING (patente) LEFT JOIN lr USING (patente)
ORDER BY pct_on_time DESC NULLS LAST, patente
"""

KPI_RETURN_REASONS_SQL = f"""
WITH {SILVER_RETURNS_CTE},
g AS (
  SELECT observaciones, count(nro_etiqueta) AS cantidad, avg(dias_hasta_devolucion) AS m
  FROM silver_returns WHERE observaciones IS NOT NULL GROUP BY 1
)
SELECT observaciones, CAST(cantidad AS BIGINT) AS cantidad, {round_sql('m', 1)} AS dias_devolucion_prom,
  {round_sql('CAST(cantidad AS DOUBLE) / NULLIF(sum(cantidad) OVER (), 0) * 100.0', 2)} AS pct_del_total,
  {RUN_TS_SQL} AS _gold_timestamp
FROM g ORDER BY cantidad DESC, observaciones
"""

DIM_DATE_SQL = f"""
WITH {SILVER_TRIPS_CTE},
b AS (SELECT CAST(min(fecha_pactada) AS DATE) AS lo, CAST(max(fecha_pactada) AS DATE) AS hi FROM silver),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b WHERE lo IS NOT NULL)
SELECT strftime(day, '%Y-%m-%d') AS fecha, CAST(year(day) AS INTEGER) AS anio, CAST(month(day) AS INTEGER) AS mes,
  strftime(day, '%B') AS nombre_mes, CAST(day(day) AS INTEGER) AS dia, CAST(isodow(day) - 1 AS INTEGER) AS dia_semana,
  strftime(day, '%A') AS nombre_dia, CAST(weekofyear(day) AS INTEGER) AS semana_anio,
  CAST(quarter(day) AS INTEGER) AS trimestre, CAST(CASE WHEN isodow(day) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS es_fin_semana,
  strftime(day, '%Y-%m') AS anio_mes
FROM d ORDER BY fecha
"""

FACT_TRIPS_SQL = f"""
WITH {SILVER_TRIPS_CTE}
SELECT {', '.join(FACT_COLUMNS)}, strftime(fecha_pactada, '%Y-%m-%d') AS fecha_key, {RUN_TS_SQL} AS _gold_timestamp
FROM silver
"""

TOP_VEHICLES_BY_OTD_SQL = f"""
WITH v AS ({KPI_BY_VEHICLE_SQL})
SELECT CAST(row_number() OVER (ORDER BY pct_on_time DESC NULLS LAST, patente) AS INTEGER) AS rango,
  patente, total_entregas, pct_on_time, retraso_prom_dias, no_entregados
FROM v ORDER BY rango LIMIT 10
"""

TOP_RETURN_REASONS_SQL = f"""
WITH {SILVER_RETURNS_CTE},
g AS (SELECT observaciones, count(*) AS devoluciones FROM silver_returns WHERE observaciones IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY devoluciones DESC, observaciones) AS INTEGER) AS rango,
  observaciones, CAST(devoluciones AS BIGINT) AS devoluciones
FROM g ORDER BY rango LIMIT 5
"""

KPI_LONG_SQL = f"""
WITH k AS ({KPI_DELIVERIES_SQL}),
u AS (
  UNPIVOT (SELECT {', '.join(f'CAST({m} AS DOUBLE) AS {m}' for m in KPI_MEASURES)} FROM k)
  ON {', '.join(KPI_MEASURES)} INTO NAME metrica VALUE valor
)
SELECT metrica, valor, CAST(list_position([{', '.join(repr(m) for m in KPI_MEASURES)}], metrica) AS INTEGER) AS orden
FROM u ORDER BY orden
"""

FACT_WITH_CALENDAR_SQL = f"""
WITH f AS ({FACT_TRIPS_SQL}), d AS ({DIM_DATE_SQL})
SELECT f.suborden, f.estado, f.patente, f.commerce, f.fecha_key, f.entrega_on_time, f.flag_no_entregado,
  f.dias_retraso, f.volumen, d.anio, d.mes, d.nombre_mes, d.dia_semana, d.semana_anio, d.trimestre,
  d.es_fin_semana, d.anio_mes
FROM f LEFT JOIN d ON f.fecha_key = d.fecha
"""

FACT_WITH_CLIENT_KPIS_SQL = f"""
WITH f AS ({FACT_TRIPS_SQL}), k AS ({KPI_BY_CLIENT_SQL})
SELECT f.suborden, f.commerce, f.estado, f.entrega_on_time, f.flag_no_entregado,
  k.total_viajes AS cliente_total_viajes, k.pct_on_time AS cliente_pct_on_time,
  k.pct_no_entregado AS cliente_pct_no_entregado, k.volumen_total AS cliente_volumen_total
FROM f LEFT JOIN k ON f.commerce = k.commerce
"""
