"""Row validation and de-duplication of the trips sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile import schemas
from lastmile.functions import is_decimal_text, parse_timestamp, strip_text, title_case
from lastmile.operators.columns import column
from lastmile.operators.sequencing import FILE_RANK_SHIFT
from lastmile.plans.sql_parts import SILVER_TRIPS_CTE, strip_sql, timestamp_sql, title_sql, row_seq_sql

KNOWN_STATUSES = ["Terminado", "Pendiente", "Planificado"]
# Plates are four upper-case ASCII letters followed by two digits.
PLATE_PATTERN = r"^[A-Z]{4}[0-9]{2}\z"


def trip_row_problems(bronze: DataFrame) -> dict[str, F.Column]:
    """Each validation rule of a Bronze trip row, keyed by its name, in the
    order the problems are listed."""
    sub = strip_text(column("Suborden"))
    status = title_case(strip_text(column("Estado")))
    promised, delivered = column("Fechapactada"), column("Fechaentregareal")
    vol, active, plate = column("Volumen"), column("Activa"), column("Patente")
    return {
        "sin_suborden": sub.isNull() | (sub == ""),
        "estado_invalido": status.isNull() | ~status.isin(KNOWN_STATUSES),
        "fecha_pactada_invalida": promised.isNotNull() & parse_timestamp(promised).isNull(),
        "fecha_entrega_invalida": delivered.isNotNull() & parse_timestamp(delivered).isNull(),
        "volumen_invalido": vol.isNotNull() & ~is_decimal_text(vol),
        "activa_invalida": active.isNotNull() & ~active.isin("True", "False"),
        "patente_invalida": plate.isNotNull() & ~plate.rlike(PLATE_PATTERN),
    }


def quarantine_bad_trip_rows(bronze: DataFrame) -> DataFrame:
    """Bronze trip rows breaking at least one rule, with their problems.

    A row-local projection and filter: no shuffle, and Bronze is untouched.
    """
    checks = trip_row_problems(bronze)
    problems = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]))
    flagged = bronze.select(
        "row_seq", "_archivo", F.pmod(F.col("row_seq"), F.lit(FILE_RANK_SHIFT)).alias("fila"), problems.alias("problemas")
    )
    return flagged.where(F.size("problemas") > 0)


# Silver columns that carry the 25 cleaned sheet cells.
SHEET_SILVER_COLUMNS = [c for c in schemas.TRIP_HEADERS.values()]


def dedupe_silver_trips(trips: DataFrame) -> DataFrame:
    """Silver trips with exact repeats collapsed to their first-seen copy.

    Repeats are rows equal in all 25 cleaned sheet columns (nulls equal).
    Grouping on them keeps re-sent sub-orders with a new status apart; the
    partial aggregate collapses copies inside each task before the shuffle,
    so a large group of copies does not overload one task.  The result has
    all Silver columns and can be de-duplicated again.
    """
    columns = [c for c in trips.columns if c != "copiado"]
    others = [c for c in columns if c not in SHEET_SILVER_COLUMNS and c != "row_seq"]
    grouped = trips.groupBy(*SHEET_SILVER_COLUMNS).agg(
        F.min(F.struct("row_seq", *others)).alias("_first"), F.count(F.lit(1)).alias("copiado")
    )
    return grouped.select("*", "_first.*").select(*columns, "copiado")


# Stop numbers written with more digits are no stop numbers.
STOP_PATTERN = r"^[0-9]{1,9}\z"


def route_stop_sequence_check(trips: DataFrame) -> DataFrame:
    """Routes whose stop numbers repeat or skip within one promised day.

    A stop repeats when different sub-orders carry it: their smallest and
    largest id then differ, so no ids are gathered or counted.
    """
    text = strip_text("posicion_ruta")
    numbered = trips.select(
        "id_ruta", F.to_date("fecha_pactada").alias("fecha"), F.when(text.rlike(STOP_PATTERN), text).cast("bigint").alias("stop"), "suborden"
    ).dropna(subset=["id_ruta", "fecha", "stop"])
    stops = numbered.groupBy("id_ruta", "fecha", "stop").agg((F.min("suborden") != F.max("suborden")).alias("repeated"))
    routes = stops.groupBy("id_ruta", "fecha").agg(
        F.count(F.lit(1)).alias("paradas"), F.min("stop").alias("primera"), F.max("stop").alias("ultima"),
        F.count_if("repeated").alias("repetidas"),
    )
    missing = F.col("ultima") - F.col("primera") + 1 - F.col("paradas")
    return routes.withColumn("faltantes", missing).where((F.col("repetidas") > 0) | (F.col("faltantes") > 0))


# The same results stated in plain SQL over the landed tables, for the tests.

QUARANTINE_BAD_TRIP_ROWS_SQL = f"""
WITH b AS (
  SELECT CAST(f.r * 4294967296 + v.fila AS BIGINT) AS row_seq, v.archivo AS _archivo, v.*
  FROM viajes_diarios v LEFT JOIN {row_seq_sql('viajes_diarios')} f ON v.archivo = f.archivo
),
c AS (
  SELECT row_seq, _archivo, CAST(row_seq % 4294967296 AS BIGINT) AS fila,
    list_filter([
      CASE WHEN "Suborden" IS NULL OR {strip_sql('"Suborden"')} = '' THEN 'sin_suborden' END,
      CASE WHEN coalesce({title_sql(strip_sql('"Estado"'))} NOT IN ('Terminado', 'Pendiente', 'Planificado'), true) THEN 'estado_invalido' END,
      CASE WHEN "Fechapactada" IS NOT NULL AND ({timestamp_sql('"Fechapactada"')}) IS NULL THEN 'fecha_pactada_invalida' END,
      CASE WHEN "Fechaentregareal" IS NOT NULL AND ({timestamp_sql('"Fechaentregareal"')}) IS NULL THEN 'fecha_entrega_invalida' END,
      CASE WHEN "Volumen" IS NOT NULL AND NOT regexp_full_match({strip_sql("replace(\"Volumen\", '\"', '')")}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'volumen_invalido' END,
      CASE WHEN "Activa" IS NOT NULL AND "Activa" NOT IN ('True', 'False') THEN 'activa_invalida' END,
      CASE WHEN "Patente" IS NOT NULL AND NOT regexp_full_match("Patente", '[A-Z]{{4}}[0-9]{{2}}') THEN 'patente_invalida' END
    ], lambda x: x IS NOT NULL) AS problemas
  FROM b
)
SELECT * FROM c WHERE len(problemas) > 0
"""

DEDUPE_SILVER_TRIPS_SQL = f"""
WITH {SILVER_TRIPS_CTE}
SELECT min(row_seq) AS row_seq, suborden, estado, patente, commerce, fecha_pactada, fecha_entrega_real, dias_retraso,
  CAST(count(*) AS BIGINT) AS copiado
FROM silver
GROUP BY {', '.join(SHEET_SILVER_COLUMNS)}, dias_retraso
"""

ROUTE_STOP_SEQUENCE_CHECK_SQL = f"""
WITH {SILVER_TRIPS_CTE},
s AS (
  SELECT id_ruta, fecha_pactada::DATE AS fecha, suborden,
    CASE WHEN regexp_full_match({strip_sql('posicion_ruta')}, '[0-9]{{1,9}}') THEN CAST({strip_sql('posicion_ruta')} AS BIGINT) END AS stop
  FROM silver
),
g AS (
  SELECT id_ruta, fecha, stop, count(DISTINCT suborden) AS n FROM s
  WHERE id_ruta IS NOT NULL AND fecha IS NOT NULL AND stop IS NOT NULL GROUP BY 1, 2, 3
)
SELECT id_ruta, fecha, count(*) AS paradas, min(stop) AS primera, max(stop) AS ultima,
  count(*) FILTER (WHERE n > 1) AS repetidas, max(stop) - min(stop) + 1 - count(*) AS faltantes
FROM g GROUP BY 1, 2 HAVING repetidas > 0 OR faltantes > 0
"""
