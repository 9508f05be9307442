"""Service-level scorecards along other dimensions, daily and monthly
series, delay buckets, the route dimension and exception lists.

All scorecards share one set of additive measures (see
``operators.measures.service_level_partials``), so each is a single keyed
aggregation with partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastmile.functions import date_key, fold_accents, round_half_even, squeeze_spaces
from lastmile.functions.dates import weekday_index
from lastmile.functions.text import WHITESPACE_CLASS
from lastmile.operators.grouping import additive_with_distincts, group_metrics
from lastmile.operators.measures import (
    count_rows,
    count_unique,
    rounded_rate,
    rounded_volume,
    service_level_columns,
    service_level_partials,
    total,
    volume_sum,
)
from lastmile.operators.reshape import date_spine
from lastmile.operators.windows import share_of_total
from lastmile.plans.sql_parts import SILVER_TRIPS_CTE, rate_sql, round_sql, strip_sql


def service_scorecard(
    trips: DataFrame,
    keys: Sequence[str],
    distinct: Mapping[str, str] | None = None,
    leading: Sequence[Column] = (),
) -> DataFrame:
    """Service level per non-null key: trips, on-time and undelivered counts
    and rates, mean delay and volume, plus exact distinct counts of the
    columns named in ``distinct`` (output name to column)."""
    keyed = trips
    for k in keys:
        keyed = keyed.where(F.col(k).isNotNull())
    distinct = dict(distinct or {})
    if distinct:
        parts = additive_with_distincts(keyed, list(keys), service_level_partials(), distinct)
    else:
        parts = keyed.groupBy(*keys).agg(*[m.alias(n) for n, m in service_level_partials().items()])
    return parts.select(*keys, *leading, *service_level_columns(), *[F.col(n) for n in distinct])


def _ranked(df: DataFrame, key: str) -> DataFrame:
    return df.orderBy(F.desc("viajes"), F.asc(key))


def kpi_by_region(trips: DataFrame) -> DataFrame:
    """Scorecard per stripped region (case kept)."""
    return _ranked(service_scorecard(trips, ["region"]), "region")


def kpi_by_transport_centre(trips: DataFrame) -> DataFrame:
    """Scorecard per transport centre with its routes and plates."""
    extra = {"rutas": "id_ruta", "patentes": "patente"}
    return _ranked(service_scorecard(trips, ["centro_transporte"], extra), "centro_transporte")


def kpi_by_carrier(trips: DataFrame) -> DataFrame:
    """Scorecard per carrier company with its routes and fleet."""
    extra = {"rutas": "id_ruta", "patentes": "patente"}
    return _ranked(service_scorecard(trips, ["empresa"], extra), "empresa")


def kpi_by_route(trips: DataFrame) -> DataFrame:
    """Scorecard per route with its plates and service days."""
    dated = trips.withColumn("_dia", F.to_date("fecha_pactada"))
    extra = {"patentes": "patente", "dias": "_dia"}
    return _ranked(service_scorecard(dated, ["id_ruta"], extra), "id_ruta")


def otd_by_month(trips: DataFrame) -> DataFrame:
    """Monthly service level per promised year-month."""
    keyed = trips.withColumn("anio_mes", F.date_format("fecha_pactada", "yyyy-MM"))
    return service_scorecard(keyed, ["anio_mes"]).orderBy("anio_mes")


def otd_by_weekday(trips: DataFrame) -> DataFrame:
    """Service level per weekday of the promised date (0 = Monday)."""
    keyed = trips.withColumn("dia_semana", weekday_index("fecha_pactada"))
    # 1970-01-05 was a Monday, so adding dia_semana days names the weekday.
    lead = [
        F.date_format(F.date_add(F.lit("1970-01-05").cast("date"), F.col("dia_semana")), "EEEE").alias("nombre_dia"),
        F.when(F.col("dia_semana") >= 5, 1).otherwise(0).cast("int").alias("es_fin_semana"),
    ]
    return service_scorecard(keyed, ["dia_semana"], leading=lead).orderBy("dia_semana")


def monthly_client_scorecard(trips: DataFrame) -> DataFrame:
    """Client scorecard per promised year-month."""
    keyed = trips.withColumn("anio_mes", F.date_format("fecha_pactada", "yyyy-MM"))
    card = service_scorecard(keyed, ["commerce", "anio_mes"])
    return card.select(
        "commerce", "anio_mes", "viajes", "on_time", "pct_on_time", "no_entregados", "pct_no_entregado",
        "retraso_prom_dias",
    ).orderBy("commerce", "anio_mes")


def vehicle_daily_load(trips: DataFrame) -> DataFrame:
    """Trips, routes, stops, volume and failures per plate and promised day."""
    keyed = trips.withColumn("fecha", F.to_date("fecha_pactada")).where(
        F.col("patente").isNotNull() & F.col("fecha").isNotNull()
    )
    parts = additive_with_distincts(
        keyed,
        ["patente", "fecha"],
        {"viajes": count_rows(), "_volume": volume_sum("volumen"), "no_entregados": total("flag_no_entregado")},
        {"rutas": "id_ruta", "paradas": "posicion_ruta"},
    )
    return parts.select(
        "patente",
        "fecha",
        F.col("viajes").cast("bigint").alias("viajes"),
        "rutas",
        "paradas",
        rounded_volume("_volume").alias("volumen_total"),
        F.col("no_entregados").cast("bigint").alias("no_entregados"),
    ).orderBy("patente", "fecha")


def daily_trip_volume(trips: DataFrame) -> DataFrame:
    """Trips, failures and volume for every day of the promised span.

    The calendar is derived from the daily aggregate's own bounds, so trips
    are read once; days without trips get zeros.
    """
    keyed = trips.withColumn("fecha", date_key("fecha_pactada"))
    daily = group_metrics(
        keyed,
        "fecha",
        {"viajes": count_rows(), "no_entregados": total("flag_no_entregado"), "_volume": volume_sum("volumen")},
    )
    days = date_spine(daily.withColumn("_d", F.to_date("fecha")), "_d", "day").select(date_key("day").alias("fecha"))
    joined = days.join(daily, "fecha", "left")
    return joined.select(
        "fecha",
        F.coalesce("viajes", F.lit(0)).cast("bigint").alias("viajes"),
        F.coalesce("no_entregados", F.lit(0)).cast("bigint").alias("no_entregados"),
        F.coalesce(rounded_volume("_volume"), F.lit(0.0)).alias("volumen_total"),
    ).orderBy("fecha")


# Delay buckets in whole days, in display order: (label, lower, upper),
# bounds inclusive, None meaning open.
DELAY_BUCKETS = [
    ("< -1", None, -2),
    ("-1", -1, -1),
    ("0", 0, 0),
    ("1", 1, 1),
    ("2-3", 2, 3),
    ("4-7", 4, 7),
    ("> 7", 8, None),
]
NO_DELAY_LABEL = "sin dato"


def _bucket_predicate(lo: int | None, hi: int | None) -> Column:
    d = F.col("dias_retraso")
    cond = d.isNotNull()
    if lo is not None:
        cond = cond & (d >= lo)
    if hi is not None:
        cond = cond & (d <= hi)
    return cond


def delay_distribution(trips: DataFrame) -> DataFrame:
    """Trips per delay bucket, every bucket present, with its share.

    One global pass counts all buckets at once; the row is then unpacked into
    one row per bucket, so empty buckets show 0 without any join.
    """
    preds = [(label, _bucket_predicate(lo, hi)) for label, lo, hi in DELAY_BUCKETS]
    preds.append((NO_DELAY_LABEL, F.col("dias_retraso").isNull()))
    counts = trips.agg(
        count_rows().alias("_all"),
        *[F.count_if(p).alias(f"_b{i}") for i, (_, p) in enumerate(preds)],
    )
    rows = F.inline(
        F.array(
            *[
                F.struct(F.lit(i + 1).cast("int").alias("orden"), F.lit(label).alias("tramo"), F.col(f"_b{i}").alias("viajes"))
                for i, (label, _) in enumerate(preds)
            ]
        )
    )
    return counts.select("_all", rows).select(
        "orden", "tramo", "viajes", rounded_rate("viajes", "_all").alias("pct")
    ).orderBy("orden")


def late_trips_report(trips: DataFrame, threshold_days: int = 2) -> DataFrame:
    """Trips delivered more than ``threshold_days`` after the promise."""
    late = trips.where(F.col("dias_retraso") > threshold_days)
    return late.select(
        "row_seq", "suborden", "estado", "patente", "commerce", "fecha_pactada", "fecha_entrega_real", "dias_retraso"
    ).orderBy(F.desc("dias_retraso"), F.asc("row_seq"))


def _first_present(col: str) -> Column:
    """The value of ``col`` on the row with the smallest row_seq among rows
    where it is present (min over (row_seq, value) pairs skips nulls)."""
    pair = F.when(F.col(col).isNotNull(), F.struct(F.col("row_seq").alias("s"), F.col(col).alias("v")))
    return F.min(pair)["v"]


def dim_route(trips: DataFrame) -> DataFrame:
    """Route dimension: first-seen centre, carrier, locality and region,
    with locality, stop and trip counts and the promised-date span."""
    day = F.to_date("fecha_pactada")
    return group_metrics(
        trips,
        "id_ruta",
        {
            "centro_transporte": _first_present("centro_transporte"),
            "empresa": _first_present("empresa"),
            "localidad": _first_present("localidad"),
            "region": _first_present("region"),
            "localidades": count_unique("localidad"),
            "paradas": count_unique("posicion_ruta"),
            "viajes": count_rows(),
            "primer_dia": F.min(day),
            "ultimo_dia": F.max(day),
        },
    ).orderBy("id_ruta")


def failure_reasons_by_vehicle(trips: DataFrame) -> DataFrame:
    """Undelivered trips per plate and stated reason, with each reason's
    share of the plate's counted failures."""
    counted = trips.where(F.col("flag_no_entregado") == 1)
    pairs = group_metrics(counted, ["patente", "motivo_no_entrega"], {"viajes": count_rows()})
    return pairs.select(
        "patente", "motivo_no_entrega", "viajes", share_of_total("viajes", within=["patente"]).alias("pct_de_la_patente")
    ).orderBy(F.asc("patente"), F.desc("viajes"), F.asc("motivo_no_entrega"))


def normalize_region_accents(bronze: DataFrame) -> DataFrame:
    """Raw region texts with their accent- and space-folded form."""
    counts = group_metrics(bronze, "Region", {"filas": count_rows()})
    return counts.select(
        F.col("Region").alias("region_original"),
        fold_accents(squeeze_spaces(F.col("Region"))).alias("region_limpia"),
        "filas",
    ).orderBy("region_original")


# The same results stated in plain SQL over the landed tables, for the tests.

def _scorecard_sql(key_expr: str, key: str, extra: str = "", where: str = "", order: str = "") -> str:
    return f"""
WITH {SILVER_TRIPS_CTE},
k AS (SELECT *, {key_expr} AS {key} FROM silver),
g AS (
  SELECT {key}, count(*) AS viajes, sum(entrega_on_time) AS on_time, sum(flag_no_entregado) AS no_entregados,
    avg(dias_retraso) AS m_delay, coalesce(sum(CAST(volumen AS DECIMAL(18,8))), 0) AS vol {extra}
  FROM k WHERE {key} IS NOT NULL {where} GROUP BY {key}
)
SELECT {key}, CAST(viajes AS BIGINT) AS viajes, CAST(on_time AS BIGINT) AS on_time,
  {rate_sql('on_time', 'viajes')} AS pct_on_time, CAST(no_entregados AS BIGINT) AS no_entregados,
  {rate_sql('no_entregados', 'viajes')} AS pct_no_entregado, {round_sql('m_delay', 2)} AS retraso_prom_dias,
  CAST(round_even(vol, 4) AS DOUBLE) AS volumen_total
  {{extra_cols}}
FROM g ORDER BY {order or f'viajes DESC, {key}'}
"""


KPI_BY_REGION_SQL = _scorecard_sql("region", "region").replace("{extra_cols}", "")
KPI_BY_TRANSPORT_CENTRE_SQL = _scorecard_sql(
    "centro_transporte", "centro_transporte",
    ", count(DISTINCT id_ruta) AS rutas, count(DISTINCT patente) AS patentes",
).replace("{extra_cols}", ", CAST(rutas AS BIGINT) AS rutas, CAST(patentes AS BIGINT) AS patentes")
KPI_BY_CARRIER_SQL = _scorecard_sql(
    "empresa", "empresa", ", count(DISTINCT id_ruta) AS rutas, count(DISTINCT patente) AS patentes"
).replace("{extra_cols}", ", CAST(rutas AS BIGINT) AS rutas, CAST(patentes AS BIGINT) AS patentes")
KPI_BY_ROUTE_SQL = _scorecard_sql(
    "id_ruta", "id_ruta", ", count(DISTINCT patente) AS patentes, count(DISTINCT CAST(fecha_pactada AS DATE)) AS dias"
).replace("{extra_cols}", ", CAST(patentes AS BIGINT) AS patentes, CAST(dias AS BIGINT) AS dias")
OTD_BY_MONTH_SQL = _scorecard_sql("strftime(fecha_pactada, '%Y-%m')", "anio_mes", order="anio_mes").replace(
    "{extra_cols}", ""
)

OTD_BY_WEEKDAY_SQL = f"""
WITH {SILVER_TRIPS_CTE},
k AS (SELECT *, CAST(isodow(fecha_pactada) - 1 AS INTEGER) AS dia_semana FROM silver WHERE fecha_pactada IS NOT NULL),
g AS (
  SELECT dia_semana, any_value(strftime(fecha_pactada, '%A')) AS nombre_dia, count(*) AS viajes,
    sum(entrega_on_time) AS on_time, sum(flag_no_entregado) AS no_entregados,
    avg(dias_retraso) AS m_delay, coalesce(sum(CAST(volumen AS DECIMAL(18,8))), 0) AS vol
  FROM k GROUP BY dia_semana
)
SELECT dia_semana, nombre_dia, CAST(CASE WHEN dia_semana >= 5 THEN 1 ELSE 0 END AS INTEGER) AS es_fin_semana,
  CAST(viajes AS BIGINT) AS viajes, CAST(on_time AS BIGINT) AS on_time,
  {rate_sql('on_time', 'viajes')} AS pct_on_time, CAST(no_entregados AS BIGINT) AS no_entregados,
  {rate_sql('no_entregados', 'viajes')} AS pct_no_entregado, {round_sql('m_delay', 2)} AS retraso_prom_dias,
  CAST(round_even(vol, 4) AS DOUBLE) AS volumen_total
FROM g ORDER BY dia_semana
"""

MONTHLY_CLIENT_SCORECARD_SQL = f"""
WITH {SILVER_TRIPS_CTE},
k AS (SELECT *, strftime(fecha_pactada, '%Y-%m') AS anio_mes FROM silver),
g AS (
  SELECT commerce, anio_mes, count(*) AS viajes, sum(entrega_on_time) AS on_time,
    sum(flag_no_entregado) AS no_entregados, avg(dias_retraso) AS m_delay
  FROM k WHERE commerce IS NOT NULL AND anio_mes IS NOT NULL GROUP BY 1, 2
)
SELECT commerce, anio_mes, CAST(viajes AS BIGINT) AS viajes, CAST(on_time AS BIGINT) AS on_time,
  {rate_sql('on_time', 'viajes')} AS pct_on_time, CAST(no_entregados AS BIGINT) AS no_entregados,
  {rate_sql('no_entregados', 'viajes')} AS pct_no_entregado, {round_sql('m_delay', 2)} AS retraso_prom_dias
FROM g ORDER BY commerce, anio_mes
"""

VEHICLE_DAILY_LOAD_SQL = f"""
WITH {SILVER_TRIPS_CTE}
SELECT patente, CAST(fecha_pactada AS DATE) AS fecha, CAST(count(*) AS BIGINT) AS viajes,
  CAST(count(DISTINCT id_ruta) AS BIGINT) AS rutas, CAST(count(DISTINCT posicion_ruta) AS BIGINT) AS paradas,
  CAST(round_even(coalesce(sum(CAST(volumen AS DECIMAL(18,8))), 0), 4) AS DOUBLE) AS volumen_total,
  CAST(sum(flag_no_entregado) AS BIGINT) AS no_entregados
FROM silver WHERE patente IS NOT NULL AND fecha_pactada IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

DAILY_TRIP_VOLUME_SQL = f"""
WITH {SILVER_TRIPS_CTE},
b AS (SELECT CAST(min(fecha_pactada) AS DATE) AS lo, CAST(max(fecha_pactada) AS DATE) AS hi FROM silver),
d AS (SELECT strftime(CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE), '%Y-%m-%d') AS fecha FROM b WHERE lo IS NOT NULL),
g AS (SELECT strftime(fecha_pactada, '%Y-%m-%d') AS fecha, count(*) AS viajes, sum(flag_no_entregado) AS no_entregados,
        coalesce(sum(CAST(volumen AS DECIMAL(18,8))), 0) AS vol FROM silver WHERE fecha_pactada IS NOT NULL GROUP BY 1)
SELECT d.fecha, CAST(coalesce(viajes, 0) AS BIGINT) AS viajes, CAST(coalesce(no_entregados, 0) AS BIGINT) AS no_entregados,
  coalesce(CAST(round_even(vol, 4) AS DOUBLE), 0.0) AS volumen_total
FROM d LEFT JOIN g USING (fecha) ORDER BY d.fecha
"""

DELAY_DISTRIBUTION_SQL = f"""
WITH {SILVER_TRIPS_CTE},
b(orden, tramo, lo, hi) AS (VALUES (1, '< -1', NULL, -2), (2, '-1', -1, -1), (3, '0', 0, 0), (4, '1', 1, 1),
  (5, '2-3', 2, 3), (6, '4-7', 4, 7), (7, '> 7', 8, NULL), (8, 'sin dato', NULL, NULL)),
n AS (SELECT count(*) AS n FROM silver)
SELECT CAST(b.orden AS INTEGER) AS orden, b.tramo,
  CAST((SELECT count(*) FROM silver s WHERE CASE WHEN b.orden = 8 THEN s.dias_retraso IS NULL
        ELSE s.dias_retraso IS NOT NULL AND (b.lo IS NULL OR s.dias_retraso >= b.lo) AND (b.hi IS NULL OR s.dias_retraso <= b.hi) END) AS BIGINT) AS viajes,
  {rate_sql('(SELECT count(*) FROM silver s WHERE CASE WHEN b.orden = 8 THEN s.dias_retraso IS NULL ELSE s.dias_retraso IS NOT NULL AND (b.lo IS NULL OR s.dias_retraso >= b.lo) AND (b.hi IS NULL OR s.dias_retraso <= b.hi) END)', 'n.n')} AS pct
FROM b, n ORDER BY b.orden
"""

LATE_TRIPS_REPORT_SQL = f"""
WITH {SILVER_TRIPS_CTE}
SELECT row_seq, suborden, estado, patente, commerce, fecha_pactada, fecha_entrega_real, dias_retraso
FROM silver WHERE dias_retraso > 2 ORDER BY dias_retraso DESC, row_seq
"""

DIM_ROUTE_SQL = f"""
WITH {SILVER_TRIPS_CTE}
SELECT id_ruta,
  arg_min(centro_transporte, row_seq) FILTER (WHERE centro_transporte IS NOT NULL) AS centro_transporte,
  arg_min(empresa, row_seq) FILTER (WHERE empresa IS NOT NULL) AS empresa,
  arg_min(localidad, row_seq) FILTER (WHERE localidad IS NOT NULL) AS localidad,
  arg_min(region, row_seq) FILTER (WHERE region IS NOT NULL) AS region,
  CAST(count(DISTINCT localidad) AS BIGINT) AS localidades, CAST(count(DISTINCT posicion_ruta) AS BIGINT) AS paradas,
  CAST(count(*) AS BIGINT) AS viajes, min(CAST(fecha_pactada AS DATE)) AS primer_dia, max(CAST(fecha_pactada AS DATE)) AS ultimo_dia
FROM silver WHERE id_ruta IS NOT NULL GROUP BY id_ruta ORDER BY id_ruta
"""

FAILURE_REASONS_BY_VEHICLE_SQL = f"""
WITH {SILVER_TRIPS_CTE},
g AS (SELECT patente, motivo_no_entrega, count(*) AS viajes FROM silver
      WHERE flag_no_entregado = 1 AND patente IS NOT NULL AND motivo_no_entrega IS NOT NULL GROUP BY 1, 2)
SELECT patente, motivo_no_entrega, CAST(viajes AS BIGINT) AS viajes,
  {round_sql('CAST(viajes AS DOUBLE) / sum(viajes) OVER (PARTITION BY patente) * 100.0', 2)} AS pct_de_la_patente
FROM g ORDER BY patente, viajes DESC, motivo_no_entrega
"""

NORMALIZE_REGION_ACCENTS_SQL = f"""
SELECT "Region" AS region_original,
  regexp_replace(strip_accents(regexp_replace({strip_sql('"Region"')}, '{WHITESPACE_CLASS}+', ' ', 'g')), '\\p{{M}}+', '', 'g') AS region_limpia,
  CAST(count(*) AS BIGINT) AS filas
FROM viajes_diarios WHERE "Region" IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def carrier_monthly_scorecard(trips: DataFrame) -> DataFrame:
    """Service level per carrier company and promised year-month, to follow
    subcontractor performance over time."""
    keyed = trips.withColumn("anio_mes", F.date_format("fecha_pactada", "yyyy-MM"))
    card = service_scorecard(keyed, ["empresa", "anio_mes"], {"patentes": "patente"})
    return card.orderBy("empresa", "anio_mes")


CARRIER_MONTHLY_SCORECARD_SQL = f"""
WITH {SILVER_TRIPS_CTE},
k AS (SELECT *, strftime(fecha_pactada, '%Y-%m') AS anio_mes FROM silver),
g AS (
  SELECT empresa, anio_mes, count(*) AS viajes, sum(entrega_on_time) AS on_time, sum(flag_no_entregado) AS no_entregados,
    avg(dias_retraso) AS m_delay, coalesce(sum(CAST(volumen AS DECIMAL(18,8))), 0) AS vol, count(DISTINCT patente) AS patentes
  FROM k WHERE empresa IS NOT NULL AND anio_mes IS NOT NULL GROUP BY 1, 2
)
SELECT empresa, anio_mes, CAST(viajes AS BIGINT) AS viajes, CAST(on_time AS BIGINT) AS on_time,
  {rate_sql('on_time', 'viajes')} AS pct_on_time, CAST(no_entregados AS BIGINT) AS no_entregados,
  {rate_sql('no_entregados', 'viajes')} AS pct_no_entregado, {round_sql('m_delay', 2)} AS retraso_prom_dias,
  CAST(round_even(vol, 4) AS DOUBLE) AS volumen_total, CAST(patentes AS BIGINT) AS patentes
FROM g ORDER BY empresa, anio_mes
"""
