"""The status a sub-order had when its parcel came back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastmile.functions import elapsed_days, strip_text
from lastmile.plans.history import trip_status_history
from lastmile.plans.sql_parts import SILVER_RETURNS_CTE, SILVER_TRIPS_CTE, days_sql, strip_sql


def status_when_returned(trips: DataFrame, deliveries: DataFrame, returns: DataFrame) -> DataFrame:
    """Every return with the status its sub-order had at that moment.

    Periods and returns of a sub-order are put in one line by time, and every
    return takes the last period before it; one that begins at the very moment
    counts.  ``caso`` tells why a return has no status: the sub-order is unknown,
    the return has no date, or it lies before the first known status.
    """
    periods = trip_status_history(trips.withColumn("suborden", strip_text("suborden")), deliveries)
    known = periods.select(
        F.col("suborden").alias("key"), F.col("desde").alias("at"), F.lit(0).alias("kind"), F.struct("estado", "desde").alias("period")
    )
    # A return without label gets a key of its own, so that they don't all meet.
    label = F.nullif(strip_text("nro_etiqueta"), F.lit(""))
    own = F.concat(F.lit(" "), F.coalesce(F.col("row_seq").cast("string"), F.lit("")))
    asked = returns.select(
        F.coalesce(label, own).alias("key"), F.col("fecha_devolucion").alias("at"), F.lit(1).alias("kind"),
        "row_seq", "nro_etiqueta", "fecha_devolucion",
    )
    order = Window.partitionBy("key")
    last = F.last("period", ignorenulls=True).over(order.orderBy(F.asc_nulls_first("at"), "kind"))
    line = known.unionByName(asked, allowMissingColumns=True).withColumns(
        {"last": last, "has_history": F.min("kind").over(order) == 0}
    )
    case = (
        F.when(~F.col("has_history"), "sin historia")
        .when(F.col("fecha_devolucion").isNull(), "sin fecha")
        .when(F.col("last").isNull(), "antes")
        .otherwise("encontrado")
    )
    return line.where("kind = 1").select(
        "row_seq", "nro_etiqueta", "fecha_devolucion", case.alias("caso"), "last.estado", "last.desde",
        elapsed_days("fecha_devolucion", "last.desde").alias("dias_en_estado"),
    )


# The same result stated in plain SQL over the landed tables, for the tests.

STATUS_WHEN_RETURNED_SQL = f"""
WITH {SILVER_TRIPS_CTE}, {SILVER_RETURNS_CTE},
cuts AS (SELECT archivo, max(fecha_corte) AS corte FROM planillas GROUP BY archivo),
sent AS (
  SELECT {strip_sql('suborden')} AS so, corte, estado, row_number() OVER (PARTITION BY so, corte ORDER BY row_seq DESC) AS k
  FROM silver s JOIN cuts c ON s._archivo = c.archivo WHERE suborden IS NOT NULL
),
marked AS (
  SELECT *, row_number() OVER w = 1 OR estado IS DISTINCT FROM lag(estado) OVER w AS change
  FROM sent WHERE k = 1 WINDOW w AS (PARTITION BY so ORDER BY corte)
),
periods AS (SELECT so, estado, corte AS desde FROM marked WHERE change),
firsts AS (SELECT so, min(desde) AS first FROM periods GROUP BY so),
asked AS (SELECT *, nullif({strip_sql('nro_etiqueta')}, '') AS label FROM silver_returns)
SELECT r.row_seq, r.nro_etiqueta, r.fecha_devolucion,
  CASE WHEN f.so IS NULL THEN 'sin historia' WHEN r.fecha_devolucion IS NULL THEN 'sin fecha'
    WHEN r.fecha_devolucion < f.first THEN 'antes' ELSE 'encontrado' END AS caso,
  p.estado, p.desde, {days_sql('r.fecha_devolucion', 'p.desde')} AS dias_en_estado
FROM asked r LEFT JOIN firsts f ON r.label = f.so
ASOF LEFT JOIN periods p ON r.label = p.so AND r.fecha_devolucion >= p.desde
"""
