"""Reconciliation between the two sheets and the workbook delivery log.

Where two sheets meet, rows are counted in one aggregation over their union
instead of joined, and anti-joins run against the distinct key set only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastmile import schemas
from lastmile.functions import strip_text
from lastmile.functions.dates import wall_clock_micros
from lastmile.operators.grouping import group_metrics
from lastmile.operators.measures import count_present, count_rows, count_unique, count_where, rounded_mean, rounded_rate
from lastmile.plans.sql_parts import SILVER_RETURNS_CTE, SILVER_TRIPS_CTE, rate_sql, round_sql, row_seq_sql, strip_sql


def plate_key(c) -> F.Column:
    """Plate folded for matching across sheets: stripped and upper-cased."""
    return F.upper(strip_text(c))


def returns_by_vehicle(trips: DataFrame, returns: DataFrame) -> DataFrame:
    """Trip and return rows per folded plate; rows are counted, not matched."""
    t = trips.select(plate_key("patente").alias("patente"), F.lit(1).alias("_t"), F.lit(0).alias("_r"))
    r = returns.select(plate_key("patente").alias("patente"), F.lit(0).alias("_t"), F.lit(1).alias("_r"))
    counts = group_metrics(
        t.unionByName(r), "patente", {"viajes": F.sum("_t").cast("bigint"), "devoluciones": F.sum("_r").cast("bigint")}
    )
    return counts.select(
        "patente", "viajes", "devoluciones", rounded_rate("devoluciones", "viajes").alias("pct_devolucion")
    ).orderBy(F.desc("devoluciones"), F.asc("patente"))


def returns_by_seller(returns: DataFrame) -> DataFrame:
    """Return volume, timing and reason spread per cleaned seller."""
    parts = group_metrics(
        returns,
        "seller",
        {
            "devoluciones": count_rows(),
            "con_etiqueta": count_present("nro_etiqueta"),
            "_days_sum": F.sum("dias_hasta_devolucion"),
            "_days_n": F.count("dias_hasta_devolucion"),
            "motivos": count_unique("observaciones"),
            "abiertas": count_where(F.col("estado_devolucion") == "Abierto"),
        },
    )
    return parts.select(
        "seller",
        "devoluciones",
        "con_etiqueta",
        rounded_mean("_days_sum", "_days_n", 1).alias("dias_devolucion_prom"),
        "motivos",
        "abiertas",
    ).orderBy(F.desc("devoluciones"), F.asc("seller"))


def returns_without_trip(bronze_returns: DataFrame, bronze_trips: DataFrame) -> DataFrame:
    """Return rows whose stripped label matches no stripped trip sub-order.

    The trip side is reduced to its distinct keys before the anti-join, and
    adaptive execution splits a skewed label partition if one appears.
    """
    label = strip_text("nro_etiqueta")
    labelled = bronze_returns.where(label.isNotNull() & (label != "")).withColumn("_key", label)
    trip_keys = bronze_trips.select(strip_text("Suborden").alias("_key")).where(F.col("_key").isNotNull()).distinct()
    missing = labelled.join(trip_keys, "_key", "left_anti")
    return missing.select("row_seq", "_archivo", "nro_etiqueta", "nro_oc", "patente", "fecha_viaje", "observaciones")


def workbook_cutoffs(deliveries: DataFrame) -> DataFrame:
    """One cut-off per delivered workbook (its latest, if deliveries differ).

    It is broadcast when joined, so that sheet rows are not moved for it.
    """
    return F.broadcast(deliveries.groupBy(schemas.FILE_COLUMN).agg(F.max("fecha_corte").alias("_corte")))


def status_changes_between_sheets(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Sub-orders sent in two or more workbooks with first and last status.

    ``trips`` is Silver with ``_archivo``.  First and last are the rows with
    the earliest and latest cut-off (ties by row_seq), taken as min/max of
    (cut-off, row_seq, status) triples, so no sub-order's rows are gathered.
    """
    cut = workbook_cutoffs(deliveries).withColumnRenamed(schemas.FILE_COLUMN, "_archivo")
    versioned = trips.where(F.col("suborden").isNotNull()).join(cut, on="_archivo", how="inner")
    triple = F.struct(F.col("_corte").alias("c"), F.col("row_seq").alias("s"), F.col("estado").alias("e"))
    per_key = versioned.groupBy("suborden").agg(
        F.count_distinct("_archivo").alias("workbooks"),
        F.min(triple).alias("_first"),
        F.max(triple).alias("_last"),
    )
    changed = per_key.where(F.col("workbooks") >= 2)
    return changed.select(
        "suborden",
        "workbooks",
        F.col("_first.e").alias("primer_estado"),
        F.col("_last.e").alias("ultimo_estado"),
        F.col("_first.c").alias("primer_corte"),
        F.col("_last.c").alias("ultimo_corte"),
        (~F.col("_first.e").eqNullSafe(F.col("_last.e"))).alias("cambio"),
    ).orderBy("suborden")


def late_workbook_report(deliveries: DataFrame, limit_hours: float = 24.0) -> DataFrame:
    """Deliveries that arrived more than ``limit_hours`` after their cut-off,
    or before a delivery of the same centre and sheet with a later cut-off.

    Out-of-order is found with one window per (centre, sheet) over the
    deliveries sorted by cut-off: the earliest arrival among strictly later
    cut-offs, compared with the delivery's own arrival.  No pairs are built.
    """
    hours = wall_clock_micros("fecha_corte", "recibido_en") / F.lit(3_600_000_000.0)
    cut_micros = wall_clock_micros(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("fecha_corte"))
    later = Window.partitionBy("centro", "hoja").orderBy(F.col("_cut").desc()).rangeBetween(Window.unboundedPreceding, -1)
    flagged = (
        deliveries.withColumn("_cut", cut_micros)
        .withColumn("_first_later_arrival", F.min("recibido_en").over(later))
        .withColumn("horas_retraso", hours)
        .withColumn("fuera_de_orden", F.coalesce(F.col("_first_later_arrival") < F.col("recibido_en"), F.lit(False)))
    )
    return flagged.where((F.col("horas_retraso") > limit_hours) | F.col("fuera_de_orden")).select(
        "carga_id", "archivo", "hoja", "centro", "fecha_corte", "recibido_en", "horas_retraso", "fuera_de_orden"
    ).orderBy("carga_id")


# Days between two workbooks of one centre.
SHEET_DAYS = {schemas.TRIPS_SHEET: 1, schemas.RETURNS_SHEET: 7}


def missing_workbooks(deliveries: DataFrame) -> DataFrame:
    """Gaps between the cut-offs of each centre's workbooks, and centres that
    have stopped sending a sheet others still send."""
    known = deliveries.where(F.col("hoja").isin(list(SHEET_DAYS)))
    days = known.select("centro", "hoja", F.to_date("fecha_corte").alias("ultimo")).distinct()
    latest = days.groupBy("hoja").agg(F.max("ultimo").alias("latest"))
    following = F.lead("ultimo").over(Window.partitionBy("centro", "hoja").orderBy("ultimo"))
    step = F.when(F.col("hoja") == schemas.RETURNS_SHEET, SHEET_DAYS[schemas.RETURNS_SHEET]).otherwise(SHEET_DAYS[schemas.TRIPS_SHEET])
    gaps = days.withColumn("siguiente", following).join(latest, "hoja")
    # The workbook that ends a gap is there; at the end of the log it is missing too.
    whole_steps = F.floor(F.datediff(F.coalesce("siguiente", "latest"), "ultimo") / step)
    missing = whole_steps - F.when(F.col("siguiente").isNotNull(), 1).otherwise(0)
    return gaps.select("centro", "hoja", "ultimo", "siguiente", missing.cast("bigint").alias("faltantes")).where(
        "faltantes > 0"
    ).orderBy("centro", "hoja", "ultimo")


def redelivered_workbooks(deliveries: DataFrame, trips_sheet: DataFrame, returns_sheet: DataFrame) -> DataFrame:
    """Workbooks delivered two or more times, with the sheet rows each brought.

    The repeated workbooks are found first; the sheet rows are then reduced
    to those workbooks with a semi-join before they are counted.
    """
    f = schemas.FILE_COLUMN
    repeated = (
        deliveries.groupBy(f)
        .agg(
            F.min("hoja").alias("hoja"),
            F.count(F.lit(1)).alias("entregas"),
            F.min("recibido_en").alias("primera_recepcion"),
            F.max("recibido_en").alias("ultima_recepcion"),
        )
        .where(F.col("entregas") >= 2)
    )
    rows = trips_sheet.select(f, schemas.ROW_COLUMN, F.lit(schemas.TRIPS_SHEET).alias("hoja")).unionByName(
        returns_sheet.select(f, schemas.ROW_COLUMN, F.lit(schemas.RETURNS_SHEET).alias("hoja"))
    )
    keys = repeated.select(f, "hoja")
    counted = (
        rows.join(keys, on=[f, "hoja"], how="left_semi")
        .groupBy(f, "hoja")
        .agg(F.count(F.lit(1)).alias("filas"), F.count_distinct(schemas.ROW_COLUMN).alias("filas_distintas"))
    )
    joined = repeated.join(counted, [f, "hoja"], "left")
    return joined.select(
        f,
        "hoja",
        "entregas",
        "primera_recepcion",
        "ultima_recepcion",
        F.coalesce("filas", F.lit(0)).cast("bigint").alias("filas"),
        F.coalesce("filas_distintas", F.lit(0)).cast("bigint").alias("filas_distintas"),
    ).orderBy(f)


# The same results stated in plain SQL over the landed tables, for the tests.

RETURNS_BY_VEHICLE_SQL = f"""
WITH {SILVER_TRIPS_CTE}, {SILVER_RETURNS_CTE},
u AS (
  SELECT upper({strip_sql('patente')}) AS patente, 1 AS t, 0 AS r FROM silver
  UNION ALL SELECT upper({strip_sql('patente')}), 0, 1 FROM silver_returns
),
g AS (SELECT patente, sum(t) AS viajes, sum(r) AS devoluciones FROM u WHERE patente IS NOT NULL GROUP BY 1)
SELECT patente, CAST(viajes AS BIGINT) AS viajes, CAST(devoluciones AS BIGINT) AS devoluciones,
  {rate_sql('devoluciones', 'viajes')} AS pct_devolucion
FROM g ORDER BY devoluciones DESC, patente
"""

RETURNS_BY_SELLER_SQL = f"""
WITH {SILVER_RETURNS_CTE}
SELECT seller, CAST(count(*) AS BIGINT) AS devoluciones, CAST(count(nro_etiqueta) AS BIGINT) AS con_etiqueta,
  {round_sql('avg(dias_hasta_devolucion)', 1)} AS dias_devolucion_prom,
  CAST(count(DISTINCT observaciones) AS BIGINT) AS motivos,
  CAST(count(*) FILTER (WHERE estado_devolucion = 'Abierto') AS BIGINT) AS abiertas
FROM silver_returns WHERE seller IS NOT NULL GROUP BY seller ORDER BY devoluciones DESC, seller
"""

RETURNS_WITHOUT_TRIP_SQL = f"""
WITH r AS (
  SELECT CAST(f.r * 4294967296 + d.fila AS BIGINT) AS row_seq, d.archivo AS _archivo, d.nro_etiqueta, d.nro_oc,
    d.patente, d.fecha_viaje, d.observaciones, {strip_sql('d.nro_etiqueta')} AS k
  FROM devoluciones d LEFT JOIN {row_seq_sql('devoluciones')} f ON d.archivo = f.archivo
)
SELECT row_seq, _archivo, nro_etiqueta, nro_oc, patente, fecha_viaje, observaciones FROM r
WHERE k IS NOT NULL AND k <> ''
  AND k NOT IN (SELECT {strip_sql('"Suborden"')} FROM viajes_diarios WHERE "Suborden" IS NOT NULL)
"""

STATUS_CHANGES_BETWEEN_SHEETS_SQL = f"""
WITH {SILVER_TRIPS_CTE},
c AS (SELECT archivo, max(fecha_corte) AS corte FROM planillas GROUP BY 1),
v AS (SELECT s.*, c.corte FROM silver s JOIN c ON s._archivo = c.archivo WHERE s.suborden IS NOT NULL),
g AS (
  SELECT suborden, count(DISTINCT _archivo) AS workbooks,
    arg_min_null(estado, (corte, row_seq)) AS primer_estado, arg_max_null(estado, (corte, row_seq)) AS ultimo_estado,
    min(corte) AS primer_corte, max(corte) AS ultimo_corte
  FROM v GROUP BY suborden
)
SELECT suborden, CAST(workbooks AS BIGINT) AS workbooks, primer_estado, ultimo_estado, primer_corte, ultimo_corte,
  primer_estado IS DISTINCT FROM ultimo_estado AS cambio
FROM g WHERE workbooks >= 2 ORDER BY suborden
"""

LATE_WORKBOOK_REPORT_SQL = """
SELECT p.carga_id, p.archivo, p.hoja, p.centro, p.fecha_corte, p.recibido_en,
  datediff('second', p.fecha_corte, p.recibido_en) / 3600.0 AS horas_retraso,
  EXISTS (SELECT 1 FROM planillas q WHERE q.centro = p.centro AND q.hoja = p.hoja
          AND q.fecha_corte > p.fecha_corte AND q.recibido_en < p.recibido_en) AS fuera_de_orden
FROM planillas p
WHERE datediff('second', p.fecha_corte, p.recibido_en) / 3600.0 > 24
   OR EXISTS (SELECT 1 FROM planillas q WHERE q.centro = p.centro AND q.hoja = p.hoja
              AND q.fecha_corte > p.fecha_corte AND q.recibido_en < p.recibido_en)
ORDER BY p.carga_id
"""

REDELIVERED_WORKBOOKS_SQL = """
WITH r AS (
  SELECT archivo, min(hoja) AS hoja, count(*) AS entregas, min(recibido_en) AS primera_recepcion,
    max(recibido_en) AS ultima_recepcion
  FROM planillas GROUP BY archivo HAVING count(*) >= 2
),
s AS (
  SELECT archivo, fila, 'VIAJES DIARIOS' AS hoja FROM viajes_diarios
  UNION ALL SELECT archivo, fila, 'DEVOLUCIONES' FROM devoluciones
),
c AS (SELECT archivo, hoja, count(*) AS filas, count(DISTINCT fila) AS filas_distintas FROM s GROUP BY 1, 2)
SELECT r.archivo, r.hoja, CAST(r.entregas AS BIGINT) AS entregas, r.primera_recepcion, r.ultima_recepcion,
  CAST(coalesce(c.filas, 0) AS BIGINT) AS filas, CAST(coalesce(c.filas_distintas, 0) AS BIGINT) AS filas_distintas
FROM r LEFT JOIN c ON r.archivo = c.archivo AND r.hoja = c.hoja ORDER BY r.archivo
"""


# Days from trip to return, in display order: (label, lower, upper), bounds
# inclusive, None meaning open.
RETURN_LAG_BUCKETS = [
    ("< 0", None, -1),
    ("0-1", 0, 1),
    ("2-3", 2, 3),
    ("4-7", 4, 7),
    ("8-14", 8, 14),
    ("15-30", 15, 30),
    ("> 30", 31, None),
]
NO_LAG_LABEL = "sin dato"


def return_lag_distribution(returns: DataFrame) -> DataFrame:
    """Returns per bucket of whole days between the trip and the return,
    every bucket present, to size the reverse-logistics window.

    One global pass counts every bucket; the row is unpacked into one row per
    bucket, so empty buckets show 0 without a join.
    """
    lag = F.col("dias_hasta_devolucion")

    def inside(lo, hi):
        cond = lag.isNotNull()
        if lo is not None:
            cond = cond & (lag >= lo)
        if hi is not None:
            cond = cond & (lag <= hi)
        return cond

    preds = [(label, inside(lo, hi)) for label, lo, hi in RETURN_LAG_BUCKETS] + [(NO_LAG_LABEL, lag.isNull())]
    counts = returns.agg(count_rows().alias("_all"), *[F.count_if(p).alias(f"_b{i}") for i, (_, p) in enumerate(preds)])
    rows = F.inline(F.array(*[
        F.struct(F.lit(i + 1).cast("int").alias("orden"), F.lit(label).alias("tramo"), F.col(f"_b{i}").alias("devoluciones"))
        for i, (label, _) in enumerate(preds)
    ]))
    return counts.select("_all", rows).select(
        "orden", "tramo", "devoluciones", rounded_rate("devoluciones", "_all").alias("pct")
    ).orderBy("orden")


RETURN_LAG_DISTRIBUTION_SQL = f"""
WITH {SILVER_RETURNS_CTE},
b(orden, tramo, lo, hi) AS (VALUES (1, '< 0', NULL, -1), (2, '0-1', 0, 1), (3, '2-3', 2, 3), (4, '4-7', 4, 7),
  (5, '8-14', 8, 14), (6, '15-30', 15, 30), (7, '> 30', 31, NULL), (8, 'sin dato', NULL, NULL)),
c AS (
  SELECT b.orden, b.tramo, count(r.row_seq) AS devoluciones FROM b LEFT JOIN silver_returns r ON
    CASE WHEN b.orden = 8 THEN r.dias_hasta_devolucion IS NULL
    ELSE r.dias_hasta_devolucion IS NOT NULL AND (b.lo IS NULL OR r.dias_hasta_devolucion >= b.lo)
      AND (b.hi IS NULL OR r.dias_hasta_devolucion <= b.hi) END
  GROUP BY 1, 2
),
n AS (SELECT count(*) AS n FROM silver_returns)
SELECT CAST(orden AS INTEGER) AS orden, tramo, CAST(devoluciones AS BIGINT) AS devoluciones,
  {rate_sql('devoluciones', 'n.n')} AS pct
FROM c, n ORDER BY orden
"""

MISSING_WORKBOOKS_SQL = """
WITH d AS (
  SELECT DISTINCT centro, hoja, CAST(fecha_corte AS DATE) AS dia, CASE hoja WHEN 'DEVOLUCIONES' THEN 7 ELSE 1 END AS paso
  FROM planillas WHERE hoja IN ('VIAJES DIARIOS', 'DEVOLUCIONES')
),
n AS (SELECT *, (SELECT min(dia) FROM d x WHERE x.centro = d.centro AND x.hoja = d.hoja AND x.dia > d.dia) AS sig FROM d)
SELECT centro, hoja, dia AS ultimo, sig AS siguiente, CAST((sig - dia) // paso - 1 AS BIGINT) AS faltantes
FROM n WHERE (sig - dia) // paso > 1
UNION ALL
SELECT centro, hoja, dia, NULL, CAST(((SELECT max(dia) FROM d y WHERE y.hoja = n.hoja) - dia) // paso AS BIGINT)
FROM n WHERE sig IS NULL AND ((SELECT max(dia) FROM d y WHERE y.hoja = n.hoja) - dia) // paso > 0
"""
