"""SQL text shared by the plain-SQL statements that test each job.

These statements restate each job's result in plain SQL over the
landed tables (registered as views named after them), for an independent
engine to run.  These fragments restate the Silver cleaning rules once.
"""

from __future__ import annotations

from lastmile.functions.text import WHITESPACE_CLASS


def strip_sql(x: str) -> str:
    """Remove Unicode white space at both ends."""
    return f"regexp_replace({x}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def title_sql(x: str) -> str:
    """Capitalise each run of letters, lower the rest."""
    return (
        f"array_to_string(list_transform(regexp_extract_all({x}, '(\\p{{L}}+|\\P{{L}}+)', 1), "
        f"lambda s: upper(s[1]) || lower(s[2:])), '')"
    )


def timestamp_sql(x: str) -> str:
    t = strip_sql(x)
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
        f"THEN try_cast({t} AS TIMESTAMP) END"
    )


def days_sql(end: str, start: str) -> str:
    return f"CAST(floor(datediff('microsecond', {start}, {end}) / 86400000000.0) AS BIGINT)"


def round_sql(x: str, digits: int) -> str:
    """Round half to even after scaling, as rint(x * 10^d) / 10^d."""
    scale = 10**digits
    return f"(round_even(({x}) * {scale}.0, 0) / {scale}.0)"


def rate_sql(part: str, whole: str, digits: int = 2) -> str:
    return round_sql(f"CAST({part} AS DOUBLE) / NULLIF({whole}, 0) * 100.0", digits)


def row_seq_sql(table: str) -> str:
    """row_seq of every row of a landed table, as a subquery joined by archivo."""
    return (
        f"(SELECT archivo, CAST(row_number() OVER (ORDER BY archivo) - 1 AS BIGINT) AS r "
        f"FROM (SELECT DISTINCT archivo FROM {table} WHERE archivo IS NOT NULL))"
    )


SILVER_TRIPS_SQL = f"""
SELECT
  CAST(f.r * 4294967296 + v.fila AS BIGINT) AS row_seq,
  v.archivo AS _archivo,
  v."Suborden" AS suborden,
  v."Do" AS documento,
  {title_sql(strip_sql('v."Estado"'))} AS estado,
  v."Patente" AS patente,
  v."Empresa" AS empresa,
  v."Idruta" AS id_ruta,
  v."Posicionruta" AS posicion_ruta,
  v."Ct" AS centro_transporte,
  v."Direccion" AS direccion,
  v."Localidad" AS localidad,
  {strip_sql('v."Region"')} AS region,
  v."Horainicio" AS hora_inicio,
  v."Horafin" AS hora_fin,
  {timestamp_sql('v."Fechainicioruta"')} AS fecha_inicio_ruta,
  {timestamp_sql('v."Fechapactada"')} AS fecha_pactada,
  {timestamp_sql('v."Fechaentregareal"')} AS fecha_entrega_real,
  {timestamp_sql('v."Fechaestimada"')} AS fecha_estimada,
  v."Comentarionoentrega" AS comentario_no_entrega,
  v."Motivonoentrega" AS motivo_no_entrega,
  v."LPN" AS lpn,
  v."LPN_Container" AS lpn_container,
  {title_sql(strip_sql('v."Commerce"'))} AS commerce,
  v."ParentOrder" AS parent_order,
  CASE WHEN v."Activa" = 'True' THEN true WHEN v."Activa" = 'False' THEN false END AS activa,
  try_cast({strip_sql("replace(v.\"Volumen\", '\"', '')")} AS DOUBLE) AS volumen
FROM viajes_diarios v LEFT JOIN {row_seq_sql('viajes_diarios')} f ON v.archivo = f.archivo
"""

# Silver trips with delay and flags, as a CTE named silver.
SILVER_TRIPS_CTE = f"""
silver_base AS ({SILVER_TRIPS_SQL}),
silver_delay AS (
  SELECT *, {days_sql('fecha_entrega_real', 'fecha_pactada')} AS dias_retraso FROM silver_base
),
silver AS (
  SELECT *,
    CAST(CASE WHEN dias_retraso <= 0 THEN 1 ELSE 0 END AS INTEGER) AS entrega_on_time,
    CAST(CASE WHEN estado IS NOT DISTINCT FROM 'Terminado' THEN 0 ELSE 1 END AS INTEGER) AS flag_no_entregado
  FROM silver_delay
)
"""

SILVER_RETURNS_CTE = f"""
returns_base AS (
  SELECT
    CAST(f.r * 4294967296 + d.fila AS BIGINT) AS row_seq,
    d.archivo AS _archivo,
    d.nro_recepcion,
    {title_sql(strip_sql('d.seller'))} AS seller,
    d.nro_etiqueta,
    d.nro_oc,
    {title_sql(strip_sql('d.estado'))} AS estado_recepcion,
    {title_sql(strip_sql('d.observaciones'))} AS observaciones,
    {title_sql(strip_sql('d.patente'))} AS patente,
    {timestamp_sql('d.fecha_viaje')} AS fecha_viaje,
    {timestamp_sql('d.fecha_devolucion')} AS fecha_devolucion,
    {title_sql(strip_sql('d.estado_1'))} AS estado_devolucion
  FROM devoluciones d LEFT JOIN {row_seq_sql('devoluciones')} f ON d.archivo = f.archivo
),
silver_returns AS (
  SELECT *, {days_sql('fecha_devolucion', 'fecha_viaje')} AS dias_hasta_devolucion FROM returns_base
)
"""

# Placeholder run time that the SQL statements stamp, matching the jobs'
# default when no run time is configured.
RUN_TS_SQL = "'1970-01-01T00:00:00'"
