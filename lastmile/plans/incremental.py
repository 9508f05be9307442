"""Incremental loads driven by the workbook delivery log.

Deliveries are applied in arrival order (``recibido_en``, then
``carga_id``): all pending ones in one pass over the sheets, or a batch at a
time where a caller wants shorter steps.  Each batch writes one partition
(``lote=k``) of its output and one partition of the applied-deliveries log,
both with dynamic partition overwrite: re-running an interrupted batch
rewrites the same partitions, so a restart neither loses nor repeats a
delivery.  Readers resolve the current state on read: for every workbook
only the rows of its latest applied delivery count, so a re-delivered
workbook replaces its earlier rows instead of adding to them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lastmile import schemas
from lastmile.operators.sequencing import FILE_RANK_SHIFT
from lastmile.plans.reconciliation import workbook_cutoffs
from lastmile.plans.sql_parts import SILVER_TRIPS_CTE

# Order in which deliveries are applied.
ARRIVAL = ["recibido_en", "carga_id"]
LOG_COLUMNS = ["carga_id", "archivo", "hoja", "recibido_en", "fecha_corte"]


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _write_partition(df: DataFrame, path: str) -> None:
    """Replace only the ``lote`` partitions present in ``df``."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("lote").parquet(path)


def latest_delivery_per_workbook(log: DataFrame) -> DataFrame:
    """(archivo, carga_id) of the last applied delivery of each workbook,
    broadcast when joined."""
    last = F.max(F.struct(*[F.col(c) for c in ARRIVAL]))
    return F.broadcast(log.groupBy(schemas.FILE_COLUMN).agg(last["carga_id"].alias("carga_id")))


class DeliveryBatches:
    """Applies pending deliveries in batches and records them in a log.

    ``apply`` receives the batch (one row per delivery) and the batch number
    and writes that batch's output partition.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/cargas_aplicadas"

    def log(self) -> DataFrame | None:
        return _read_or_none(self.spark, self.log_path)

    def pending(self, deliveries: DataFrame) -> DataFrame:
        applied = self.log()
        todo = deliveries.select(*LOG_COLUMNS)
        if applied is not None:
            todo = todo.join(applied.select("carga_id"), "carga_id", "left_anti")
        return todo

    def _next_batch_number(self) -> int:
        applied = self.log()
        if applied is None:
            return 0
        top = applied.agg(F.max("lote")).first()[0]
        return 0 if top is None else int(top) + 1

    def step(self, deliveries: DataFrame, batch_size: int | None, apply: Callable[[DataFrame, int], None]) -> int:
        """Apply the next ``batch_size`` pending deliveries (None: all of
        them); return how many."""
        pending = self.pending(deliveries)
        if batch_size is not None:
            pending = pending.orderBy(*ARRIVAL).limit(batch_size)
        batch = pending.checkpoint(eager=True)
        n = batch.count()
        if n == 0:
            return 0
        number = self._next_batch_number()
        apply(batch, number)
        _write_partition(batch.withColumn("lote", F.lit(number)), self.log_path)
        return n

    def run(
        self,
        deliveries: DataFrame,
        batch_size: int | None,
        apply: Callable[[DataFrame, int], None],
        max_batches: int | None = None,
    ) -> int:
        """Apply batches until nothing is pending (or ``max_batches`` ran)."""
        done = 0
        while max_batches is None or done < max_batches:
            if self.step(deliveries, batch_size, apply) == 0:
                break
            done += 1
        return done


class WorkbookLoader:
    """Loads delivered workbooks' sheet rows into incremental Bronze tables."""

    SHEETS = {schemas.TRIPS_SHEET: "bronze_viajes_incremental", schemas.RETURNS_SHEET: "bronze_devoluciones_incremental"}

    def __init__(self, spark: SparkSession, root: str):
        self.batches = DeliveryBatches(spark, root)
        self.spark = spark
        self.root = self.batches.root

    def table_path(self, sheet: str) -> str:
        return f"{self.root}/{self.SHEETS[sheet]}"

    def run(
        self,
        deliveries: DataFrame,
        sheets: dict[str, DataFrame],
        batch_size: int | None = None,
        max_batches: int | None = None,
    ) -> int:
        """Apply pending deliveries; ``sheets`` maps sheet name to its rows."""

        def apply(batch: DataFrame, number: int) -> None:
            for sheet, rows in sheets.items():
                wanted = latest_delivery_per_workbook(batch.where(F.col("hoja") == sheet))
                loaded = (
                    rows.join(wanted, schemas.FILE_COLUMN)
                    .dropDuplicates([schemas.FILE_COLUMN, schemas.ROW_COLUMN])
                    .withColumn("lote", F.lit(number))
                )
                _write_partition(loaded, self.table_path(sheet))

        return self.batches.run(deliveries, batch_size, apply, max_batches)

    def current(self, sheet: str, sheet_columns: list[str]) -> DataFrame:
        """The loaded rows of ``sheet`` from each workbook's latest delivery."""
        data = _read_or_none(self.spark, self.table_path(sheet))
        log = self.batches.log()
        cols = ["carga_id", schemas.FILE_COLUMN, schemas.ROW_COLUMN, *sheet_columns]
        if data is None or log is None:
            return self.spark.createDataFrame([], self._empty_schema(cols))
        latest = latest_delivery_per_workbook(log.where(F.col("hoja") == sheet))
        return data.join(latest, on=[schemas.FILE_COLUMN, "carga_id"], how="left_semi").select(*cols)

    @staticmethod
    def _empty_schema(cols: list[str]) -> str:
        types = {"carga_id": "bigint", schemas.ROW_COLUMN: "bigint"}
        return ", ".join(f"`{c}` {types.get(c, 'string')}" for c in cols)


def sheet_row() -> F.Column:
    """A trip's row number in its sheet.  Unlike ``row_seq``, which also ranks
    the workbooks known so far, it can be stored and compared later on."""
    return F.col("row_seq").bitwiseAND(F.lit(FILE_RANK_SHIFT - 1))


def latest_orders(trips: DataFrame, deliveries: DataFrame, columns: list[str]) -> DataFrame:
    """``suborden`` and the given columns of every sub-order's latest version:
    the last row of the delivered workbook with the latest cut-off."""
    cut = workbook_cutoffs(deliveries).withColumnRenamed(schemas.FILE_COLUMN, "_archivo")
    sent = trips.where(F.col("suborden").isNotNull()).join(cut, "_archivo")
    last = F.max(F.struct("_corte", "row_seq", *columns)).alias("_last")
    return sent.groupBy("suborden").agg(last).select("suborden", *[F.col(f"_last.{c}") for c in columns])


# Current trip state keyed by sub-order.

STATE_COLUMNS = [
    "estado", "patente", "commerce", "fecha_pactada", "fecha_entrega_real", "dias_retraso",
    "entrega_on_time", "flag_no_entregado", "motivo_no_entrega",
]


def versioned_trips(trips: DataFrame, deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split Silver trips (with ``_archivo``) into rows that can be merged,
    each with its version time, and quarantined rows (no sub-order, or a
    workbook with no delivery)."""
    cut = workbook_cutoffs(deliveries).withColumnRenamed(schemas.FILE_COLUMN, "_archivo")
    joined = trips.join(cut, on="_archivo", how="left")
    ok = F.col("suborden").isNotNull() & F.col("_corte").isNotNull()
    return joined.where(ok), joined.where(~ok).drop("_corte")


def workbook_versions(rows: DataFrame) -> DataFrame:
    """Per (sub-order, workbook): its newest row and how many rows it had.

    The newest row is the max of (version, sheet row, values) structs, a
    partial aggregate, so a hot sub-order is reduced inside every task.
    """
    newest = F.max(F.struct(F.col("_corte").alias("version"), sheet_row().alias("fila"), *[F.col(c) for c in STATE_COLUMNS]))
    return rows.groupBy("suborden", F.col("_archivo").alias("archivo")).agg(
        newest.alias("_v"), F.count(F.lit(1)).alias("_n")
    )


def merge_state(versions: DataFrame) -> DataFrame:
    """Reduce workbook versions to one current row per sub-order.

    The reduction is a max and a sum, both order-free, so applying
    workbooks in any order (a late file with an older cut-off included)
    gives the same state.  Of workbooks with equal cut-offs, the one whose name
    comes last counts.
    """
    best = F.max(F.struct(F.col("_v.version"), F.col("archivo"), F.col("_v")))
    per_key = versions.groupBy("suborden").agg(best.alias("_b"), F.sum("_n").cast("bigint").alias("versiones"))
    return per_key.select(
        "suborden",
        F.col("_b.archivo").alias("archivo"),
        F.col("_b._v.version").alias("version"),
        "versiones",
        *[F.col(f"_b._v.{c}").alias(c) for c in STATE_COLUMNS],
    )


class TripStateMerger:
    """Merges delivered workbooks into the current trip state, batch by
    batch, keeping one version partition per batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.batches = DeliveryBatches(spark, root)
        self.spark = spark
        self.path = f"{self.batches.root}/versiones_viajes"

    def run(self, deliveries: DataFrame, trips: DataFrame, batch_size: int | None = None, max_batches: int | None = None) -> int:
        trip_rows, _ = versioned_trips(trips, deliveries)

        def apply(batch: DataFrame, number: int) -> None:
            names = batch.select(F.col("archivo").alias("_archivo"))
            rows = trip_rows.join(F.broadcast(names), "_archivo", "left_semi")
            _write_partition(workbook_versions(rows).withColumn("lote", F.lit(number)), self.path)

        return self.batches.run(deliveries, batch_size, apply, max_batches)

    def current(self) -> DataFrame | None:
        """One row per sub-order (None before any batch); a workbook's latest batch replaces its
        earlier ones, so re-delivery never counts rows twice."""
        versions = _read_or_none(self.spark, self.path)
        if versions is None:
            return None
        # Windows over (sub-order, workbook) pairs: a pair has one entry per
        # delivery of that workbook, so the partitions stay tiny.
        newest_batch = F.max("lote").over(Window.partitionBy("suborden", "archivo"))
        latest = versions.withColumn("_newest", newest_batch).where(F.col("lote") == F.col("_newest"))
        return merge_state(latest)


UPSERT_LATEST_TRIP_STATE_SQL = f"""
WITH {SILVER_TRIPS_CTE},
c AS (SELECT archivo, max(fecha_corte) AS corte FROM planillas GROUP BY 1),
v AS (SELECT s.*, c.corte FROM silver s JOIN c ON s._archivo = c.archivo WHERE s.suborden IS NOT NULL)
SELECT suborden,
  arg_max_null(_archivo, (corte, row_seq)) AS archivo,
  max(corte) AS version,
  CAST(count(*) AS BIGINT) AS versiones,
  {", ".join(f"arg_max_null({c}, (corte, row_seq)) AS {c}" for c in STATE_COLUMNS)}
FROM v GROUP BY suborden
"""

INCREMENTAL_INGEST_WORKBOOKS_SQL = f"""
WITH last AS (
  SELECT archivo, arg_max(carga_id, (recibido_en, carga_id)) AS carga_id
  FROM planillas WHERE hoja = 'VIAJES DIARIOS' GROUP BY archivo
),
rows AS (SELECT DISTINCT * FROM viajes_diarios)
SELECT last.carga_id, r.archivo, r.fila, {", ".join(f'r."{h}"' for h in schemas.TRIP_HEADERS)}
FROM rows r JOIN last ON r.archivo = last.archivo
"""
