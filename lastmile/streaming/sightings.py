"""Live results that depend on when a sheet's rows arrived.

A row arrives with the first delivery of its workbook.  Each micro-batch
stores what it brings in a partition of its own (``lote``), so a batch that is
replayed after a restart replaces itself, and results are read from all
partitions.  Neither the order of the files nor repeated rows matter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastmile import schemas
from lastmile.functions.flags import COMPLETED
from lastmile.plans.sql_parts import SILVER_TRIPS_CTE


def first_arrivals(deliveries: DataFrame) -> DataFrame:
    """When each workbook first arrived, and the cut-off it had then."""
    first = F.min(F.struct("recibido_en", "carga_id", "fecha_corte"))
    found = deliveries.groupBy(F.col(schemas.FILE_COLUMN).alias("_archivo")).agg(first.alias("_first"))
    return found.select("_archivo", F.col("_first.recibido_en").alias("llegada"), F.col("_first.fecha_corte").alias("corte"))


def store_batches(stream: DataFrame, store: Callable[[DataFrame, int], None], progress: str) -> None:
    """Hands every micro-batch that is available to ``store`` with its number."""
    query = stream.writeStream.option("checkpointLocation", progress).foreachBatch(store).trigger(availableNow=True).start()
    query.awaitTermination()


def write_batch(rows: DataFrame, path: str, number: int, *partitions: str) -> None:
    """Replaces what the batch ``number`` has stored at ``path``."""
    folder = f"{path}/lote={number}"
    writer = rows.write.mode("overwrite")
    (writer.partitionBy(*partitions) if partitions else writer).parquet(folder)


# Completed deliveries per centre and hour.

REPORT = ["centro_transporte", "suborden", "fecha_entrega_real"]


class HourlyDeliveries:
    """Counts deliveries that were reported in time, each once.

    A report is in time if it arrives at most ``limit_hours`` after the delivery.
    Which deliveries have been counted is kept on disk by their day, and a
    batch only reads the days that it reports about.
    """

    def __init__(self, root: str, limit_hours: int = 48):
        self.counted, self.counts, self.late = f"{root}/contadas", f"{root}/conteos", f"{root}/tardias"
        self.limit = F.expr(f"INTERVAL {limit_hours} HOURS")

    def store(self, trips: DataFrame, deliveries: DataFrame, number: int) -> None:
        """Counts what a batch of Silver trips (with ``_archivo``) reports."""
        spark = trips.sparkSession
        done = trips.where(F.col("estado") == COMPLETED).dropna(subset=REPORT)
        arrived = done.select("_archivo", *REPORT).distinct().join(first_arrivals(deliveries), "_archivo")
        in_time = F.col("llegada") <= F.col("fecha_entrega_real") + self.limit
        reports = arrived.groupBy(*REPORT).agg(F.max(in_time).alias("in_time")).withColumn("dia", F.to_date("fecha_entrega_real"))
        write_batch(reports.where(~F.col("in_time")).select(*REPORT), self.late, number)
        new = reports.where("in_time").drop("in_time")
        if number:
            known = self._read(spark, self.counted).where(F.col("lote") < number)
            new = new.join(known.select("dia", *REPORT), ["dia", *REPORT], "left_anti")
        write_batch(new, self.counted, number, "dia")
        stored = self._read(spark, self.counted).where(F.col("lote") == number)
        hour = F.date_trunc("hour", "fecha_entrega_real").cast("timestamp_ntz").alias("hora")
        write_batch(stored.groupBy("centro_transporte", hour).agg(F.count(F.lit(1)).alias("entregas")), self.counts, number)

    def _read(self, spark, path: str) -> DataFrame:
        types = ", ".join(f"{c} {'timestamp_ntz' if c == 'fecha_entrega_real' else 'string'}" for c in REPORT)
        return spark.read.schema(f"{types}, dia date, lote int").option("basePath", path).parquet(f"{path}/lote=*")

    def result(self, spark) -> DataFrame:
        counts = spark.read.schema("centro_transporte string, hora timestamp_ntz, entregas bigint").parquet(f"{self.counts}/lote=*")
        return counts.groupBy("centro_transporte", "hora").agg(F.sum("entregas").alias("entregas")).orderBy("centro_transporte", "hora")

    def set_aside(self, spark) -> DataFrame:
        """Deliveries that were only ever reported too late."""
        late = self._read(spark, self.late).select(*REPORT).distinct()
        return late.join(self._read(spark, self.counted).select(*REPORT), REPORT, "left_anti")


# Alerts for sub-orders without progress.

def order_sightings(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """What each workbook said about each sub-order, with its arrival and cut-off."""
    last = F.max(F.struct("_fila", "estado")).alias("last")
    rows = trips.where(F.col("suborden").isNotNull()).groupBy("suborden", "_archivo").agg(last)
    return rows.select("suborden", "_archivo", "last.*").join(first_arrivals(deliveries), "_archivo")


def stalled_order_alerts(sightings: DataFrame, now: dt.datetime | None, days: int = 3) -> DataFrame:
    """One alert for every time a sub-order stayed open with one status for
    ``days``, until ``now`` if it still does.

    At every arrival the workbook with the latest cut-off so far gives the
    status; the clock starts when that changes, not when it is sent again.
    """
    order = Window.partitionBy("suborden").orderBy("llegada")
    known = F.max(F.struct("corte", "_archivo", "_fila", "estado")).over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    moments = sightings.withColumn("known", known).select("suborden", "llegada", F.col("known.estado").alias("estado")).distinct()
    first = F.row_number().over(order) == 1
    changed = first | ~F.lag("estado").over(order).eqNullSafe(F.col("estado"))
    stays = moments.withColumn("changed", changed).where("changed").withColumn("ended", F.lead("llegada").over(order))
    due = F.col("llegada") + F.expr(f"INTERVAL {days} DAYS")
    open_status = ~F.col("estado").eqNullSafe(F.lit(COMPLETED))
    return (
        stays.where(open_status)
        .where(due <= F.coalesce("ended", F.lit(now and str(now)).cast("timestamp_ntz")))
        .select("suborden", "estado", F.col("llegada").alias("desde"), due.alias("avisado_en"))
    )


# The same results stated in plain SQL over the landed tables, for the tests.

_ARRIVALS_CTE = f"""
{SILVER_TRIPS_CTE},
arrivals AS (
  SELECT archivo, min(recibido_en) AS llegada, arg_min(fecha_corte, (recibido_en, carga_id)) AS corte FROM planillas GROUP BY archivo
),
seen AS (SELECT s.*, a.llegada, a.corte FROM silver s JOIN arrivals a ON s._archivo = a.archivo)
"""

STREAMING_HOURLY_DELIVERIES_SQL = f"""
WITH {_ARRIVALS_CTE}
SELECT centro_transporte, date_trunc('hour', fecha_entrega_real) AS hora, count(DISTINCT (suborden, fecha_entrega_real)) AS entregas
FROM seen
WHERE estado = 'Terminado' AND centro_transporte IS NOT NULL AND suborden IS NOT NULL
  AND llegada <= fecha_entrega_real + INTERVAL 48 HOURS
GROUP BY ALL
"""

STALLED_ORDER_ALERTS_SQL = f"""
WITH {_ARRIVALS_CTE},
moments AS (SELECT DISTINCT suborden, llegada FROM seen WHERE suborden IS NOT NULL),
known AS (
  SELECT m.suborden, m.llegada, s.estado, row_number() OVER (PARTITION BY m.suborden, m.llegada ORDER BY s.corte DESC, s.row_seq DESC) AS k
  FROM moments m JOIN seen s ON s.suborden = m.suborden AND s.llegada <= m.llegada
),
marked AS (
  SELECT *, row_number() OVER w = 1 OR estado IS DISTINCT FROM lag(estado) OVER w AS change
  FROM known WHERE k = 1 WINDOW w AS (PARTITION BY suborden ORDER BY llegada)
),
stays AS (SELECT *, lead(llegada) OVER (PARTITION BY suborden ORDER BY llegada) AS ended FROM marked WHERE change)
SELECT suborden, estado, llegada AS desde, llegada + INTERVAL 3 DAYS AS avisado_en
FROM stays
WHERE estado IS DISTINCT FROM 'Terminado' AND llegada + INTERVAL 3 DAYS <= coalesce(ended, (SELECT max(recibido_en) FROM planillas))
"""
