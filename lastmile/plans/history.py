"""What was known about each sub-order at every cut-off of the sheets.

A sub-order is sent again in later workbooks while it is open.  Its history is
ordered by the cut-off of the workbooks, not by their arrival, so late files and
repeated deliveries leave it unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lastmile.functions.flags import COMPLETED
from lastmile.operators.grouping import group_metrics
from lastmile.operators.measures import rounded_rate
from lastmile.plans.reconciliation import workbook_cutoffs
from lastmile.plans.sql_parts import SILVER_TRIPS_CTE, rate_sql

# Status of a trip that has not been on the road yet.
PLANNED = "Planificado"


def _by_cutoff() -> WindowSpec:
    return Window.partitionBy("suborden").orderBy("corte")


def known_states(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per sub-order and cut-off: the last row sent with that cut-off.

    ``trips`` is Silver with ``_archivo``.  Rows without a sub-order and rows
    of workbooks that were never delivered are left out.
    """
    cutoffs = workbook_cutoffs(deliveries).select(F.col("archivo").alias("_archivo"), F.col("_corte").alias("corte"))
    sent = trips.where(F.col("suborden").isNotNull()).join(cutoffs, "_archivo")
    last = F.max(F.struct("row_seq", "estado", "empresa", "centro_transporte")).alias("_last")
    return sent.groupBy("suborden", "corte").agg(last).select(
        "suborden", "corte", "_last.estado", "_last.empresa", "_last.centro_transporte"
    )


def _with_changes(states: DataFrame) -> DataFrame:
    """Marks the states that differ from the sub-order's state before."""
    first = F.row_number().over(_by_cutoff()) == 1
    same = F.lag("estado").over(_by_cutoff()).eqNullSafe(F.col("estado"))
    return states.withColumn("_change", first | ~same)


def trip_status_history(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Periods of equal status per sub-order, without gaps or overlaps."""
    numbered = _with_changes(known_states(trips, deliveries)).withColumn(
        "_period", F.sum(F.col("_change").cast("int")).over(_by_cutoff())
    )
    periods = numbered.groupBy("suborden", "_period", "estado").agg(
        F.min("corte").alias("desde"), F.count(F.lit(1)).alias("cortes")
    )
    until = F.lead("desde").over(Window.partitionBy("suborden").orderBy("desde"))
    return periods.withColumn("hasta", until).select(
        "suborden", "estado", "desde", "hasta", F.col("hasta").isNull().alias("vigente"), "cortes"
    )


def first_attempt_success_by_carrier(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Sub-orders per carrier of the first attempt: delivered then, later or not.

    An attempt is a known state that is neither missing nor still planned.
    """
    attempts = known_states(trips, deliveries).where(F.col("estado") != PLANNED)
    done = F.col("estado") == COMPLETED
    orders = attempts.groupBy("suborden").agg(
        F.min(F.struct("corte", "empresa", done.alias("done"))).alias("_first"), F.max(done).alias("_ever")
    )
    at_once = F.col("_first.done")
    counts = group_metrics(
        orders.withColumn("empresa", F.col("_first.empresa")),
        "empresa",
        {
            "subordenes": F.count(F.lit(1)),
            "al_primero": F.count_if(at_once),
            "despues": F.count_if(~at_once & F.col("_ever")),
            "sin_entregar": F.count_if(~F.col("_ever")),
        },
    )
    return counts.withColumn("pct_al_primero", rounded_rate("al_primero", "subordenes")).orderBy("empresa")


def open_orders_by_centre_day(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Open sub-orders per centre at the end of every day.

    Only the days on which a sub-order changes are counted.  The days between
    two changes of a centre are filled in afterwards from the running total,
    on rows per centre and day.
    """
    states = _with_changes(known_states(trips, deliveries)).withColumn(
        "centro", F.first("centro_transporte").over(_by_cutoff())
    )
    changes = states.where("_change").withColumn("dia", F.to_date("corte"))
    last_of_day = ~F.lead("dia").over(_by_cutoff()).eqNullSafe(F.col("dia"))
    ends = changes.withColumn("_ends", last_of_day).where("_ends").withColumn(
        "open", ~F.col("estado").eqNullSafe(F.lit(COMPLETED))
    )
    before = F.coalesce(F.lag("open").over(_by_cutoff()), F.lit(False))
    daily = ends.withColumn("before", before).groupBy("centro", "dia").agg(
        F.count_if(F.col("open") & ~F.col("before")).alias("abren"),
        F.count_if(~F.col("open") & F.col("before")).alias("cierran"),
    )
    by_day = Window.partitionBy("centro").orderBy("dia")
    everywhere = Window.partitionBy()
    totals = (
        daily.withColumn("first_day", F.min("dia").over(everywhere))
        .withColumn("last_day", F.max("dia").over(everywhere))
        .where(F.col("centro").isNotNull())
        .withColumn("abiertas", F.sum(F.col("abren") - F.col("cierran")).over(by_day))
        .withColumn("from_day", F.when(F.row_number().over(by_day) == 1, F.col("first_day")).otherwise(F.col("dia")))
        .withColumn("to_day", F.coalesce(F.date_sub(F.lead("dia").over(by_day), 1), F.col("last_day")))
    )
    filled = totals.withColumn("fecha", F.explode(F.sequence("from_day", "to_day")))
    changed = F.col("fecha") == F.col("dia")
    return filled.select(
        F.col("centro").alias("centro_transporte"),
        "fecha",
        F.when(F.col("fecha") >= F.col("dia"), F.col("abiertas")).otherwise(0).alias("abiertas"),
        F.when(changed, F.col("abren")).otherwise(0).alias("abren"),
        F.when(changed, F.col("cierran")).otherwise(0).alias("cierran"),
    ).orderBy("centro_transporte", "fecha")


# The same results stated in plain SQL over the landed tables, for the tests.

_STATES_CTE = f"""
{SILVER_TRIPS_CTE},
cuts AS (SELECT archivo, max(fecha_corte) AS corte FROM planillas GROUP BY archivo),
sent AS (
  SELECT s.*, c.corte, row_number() OVER (PARTITION BY s.suborden, c.corte ORDER BY s.row_seq DESC) AS k
  FROM silver s JOIN cuts c ON s._archivo = c.archivo WHERE s.suborden IS NOT NULL
),
states AS (SELECT suborden, corte, estado, empresa, centro_transporte FROM sent WHERE k = 1),
marked AS (
  SELECT *, row_number() OVER w = 1 OR estado IS DISTINCT FROM lag(estado) OVER w AS change
  FROM states WINDOW w AS (PARTITION BY suborden ORDER BY corte)
),
periods AS (
  SELECT *, lead(corte) OVER (PARTITION BY suborden ORDER BY corte) AS hasta FROM marked WHERE change
)
"""

TRIP_STATUS_HISTORY_SQL = f"""
WITH {_STATES_CTE}
SELECT p.suborden, p.estado, p.corte AS desde, p.hasta, p.hasta IS NULL AS vigente, count(*) AS cortes
FROM periods p JOIN states s ON s.suborden = p.suborden AND s.corte >= p.corte AND (p.hasta IS NULL OR s.corte < p.hasta)
GROUP BY ALL
"""

FIRST_ATTEMPT_SUCCESS_BY_CARRIER_SQL = f"""
WITH {_STATES_CTE},
tries AS (SELECT * FROM states WHERE estado IS NOT NULL AND estado <> 'Planificado'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY suborden ORDER BY corte) AS n FROM tries),
firsts AS (
  SELECT r.empresa, r.estado = 'Terminado' AS once,
    EXISTS (SELECT 1 FROM ranked l WHERE l.suborden = r.suborden AND l.n > 1 AND l.estado = 'Terminado') AS later
  FROM ranked r WHERE n = 1
)
SELECT empresa, count(*) AS subordenes, count(*) FILTER (WHERE once) AS al_primero,
  count(*) FILTER (WHERE NOT once AND later) AS despues, count(*) FILTER (WHERE NOT once AND NOT later) AS sin_entregar,
  {rate_sql('count(*) FILTER (WHERE once)', 'count(*)')} AS pct_al_primero
FROM firsts WHERE empresa IS NOT NULL GROUP BY empresa
"""

OPEN_ORDERS_BY_CENTRE_DAY_SQL = f"""
WITH {_STATES_CTE},
days AS (
  SELECT CAST(unnest(generate_series(min(corte)::DATE, max(corte)::DATE, INTERVAL 1 DAY)) AS DATE) AS fecha FROM periods
),
centres AS (SELECT suborden, arg_min_null(centro_transporte, corte) AS centro FROM states GROUP BY suborden),
spans AS (
  SELECT c.centro, p.suborden, p.corte::DATE AS a, p.hasta::DATE AS b
  FROM periods p JOIN centres c USING (suborden)
  WHERE p.estado IS DISTINCT FROM 'Terminado' AND c.centro IS NOT NULL
),
held AS (
  SELECT DISTINCT s.centro, s.suborden, d.fecha FROM spans s JOIN days d ON d.fecha >= s.a AND (s.b IS NULL OR d.fecha < s.b)
),
moves AS (
  SELECT coalesce(t.centro, y.centro) AS centro, coalesce(t.fecha, y.fecha + 1) AS fecha,
    count(t.suborden) AS abiertas, count(*) FILTER (WHERE y.suborden IS NULL) AS abren,
    count(*) FILTER (WHERE t.suborden IS NULL) AS cierran
  FROM held t FULL JOIN held y ON t.suborden = y.suborden AND t.fecha = y.fecha + 1 GROUP BY 1, 2
)
SELECT g.centro AS centro_transporte, d.fecha, coalesce(m.abiertas, 0) AS abiertas, coalesce(m.abren, 0) AS abren,
  coalesce(m.cierran, 0) AS cierran
FROM (SELECT DISTINCT centro FROM centres WHERE centro IS NOT NULL) g CROSS JOIN days d
LEFT JOIN moves m ON m.centro = g.centro AND m.fecha = d.fecha
"""
