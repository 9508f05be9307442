"""Scorecards per client, carrier and vehicle, kept current by deliveries.

Each sub-order counts once, by its latest version.  When a delivery brings a
newer version, the old one is taken out of its scorecards and the new one is
added to its own, so only the delivered workbooks and the versions they
replace are touched.  Which version is newer depends on the workbooks' cut-offs
alone: late and repeated deliveries lead to the same scorecards.

Every batch of deliveries writes its versions, then the scorecards, then the
log, each as one partition.  A batch that was cut short is not in the log and
is done again from the state before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile import schemas
from lastmile.operators.measures import rounded_rate
from lastmile.plans.incremental import DeliveryBatches, _read_or_none, _write_partition, sheet_row
from lastmile.plans.reconciliation import workbook_cutoffs
from lastmile.plans.sql_parts import SILVER_TRIPS_CTE, rate_sql

DIMENSIONS = ["commerce", "empresa", "patente"]
FLAGS = ["entrega_on_time", "flag_no_entregado"]
COUNTS = ["subordenes", "on_time", "no_entregados"]
CARDS = "dimension string, valor string, " + ", ".join(f"{c} bigint" for c in COUNTS)


def _entries(versions: DataFrame, version: str, sign: int) -> DataFrame:
    """What a version of each sub-order adds to its scorecards, or takes away."""
    v = F.col(version)
    dimensions = F.array(*(F.struct(F.lit(d).alias("dimension"), v[d].alias("valor")) for d in DIMENSIONS))
    counted = [F.lit(sign), *(v[flag] * sign for flag in FLAGS)]
    return (
        versions.where(v.isNotNull())
        .select(F.inline(dimensions), *(n.cast("bigint").alias(c) for c, n in zip(COUNTS, counted)))
        .where("valor is not null")
    )


class LiveScorecards:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.batches = DeliveryBatches(spark, root)
        self.versions_path = f"{self.batches.root}/versiones"
        self.cards_path = f"{self.batches.root}/tarjetas"

    def run(self, deliveries: DataFrame, trips: DataFrame, batch_size: int | None = None, max_batches: int | None = None) -> int:
        """Applies pending deliveries of ``trips`` (Silver with ``_archivo``), all
        at once or ``batch_size`` at a time; returns the number of batches."""

        def apply(batch: DataFrame, number: int) -> None:
            _write_partition(self._newer(batch, trips, number).withColumn("lote", F.lit(number)), self.versions_path)
            written = self.spark.read.parquet(self.versions_path).where(F.col("lote") == number)
            changes = _entries(written, "version", 1).unionByName(_entries(written, "replaced", -1))
            cards = self._cards(number - 1).unionByName(changes).groupBy("dimension", "valor").agg(
                *(F.sum(c).alias(c) for c in COUNTS)
            )
            _write_partition(cards.where("subordenes > 0").withColumn("lote", F.lit(number)), self.cards_path)

        return self.batches.run(deliveries, batch_size, apply, max_batches)

    def _newer(self, batch: DataFrame, trips: DataFrame, number: int) -> DataFrame:
        """Sub-orders with a newer version in a batch, and the version it replaces."""
        cutoffs = workbook_cutoffs(batch).withColumnRenamed(schemas.FILE_COLUMN, "_archivo")
        sent = trips.where(F.col("suborden").isNotNull()).join(cutoffs, "_archivo")
        values = F.struct("_corte", "_archivo", sheet_row().alias("fila"), *DIMENSIONS, *FLAGS)
        new = sent.groupBy("suborden").agg(F.max(values).alias("version"))
        stored = _read_or_none(self.spark, self.versions_path)
        if stored is None:
            return new.withColumn("replaced", F.lit(None).cast(new.schema["version"].dataType))
        # A batch that is done again must not see its own first attempt.
        before = stored.where(F.col("lote") < number).join(new.select("suborden"), "suborden", "left_semi")
        known = before.groupBy("suborden").agg(F.max("version").alias("replaced"))
        return new.join(known, "suborden", "left").where(F.col("replaced").isNull() | (F.col("version") > F.col("replaced")))

    def _cards(self, number: int) -> DataFrame:
        stored = _read_or_none(self.spark, self.cards_path)
        if stored is None:
            return self.spark.createDataFrame([], CARDS)
        return stored.where(F.col("lote") == number).drop("lote")

    def current(self) -> DataFrame:
        """The scorecards after the last completed batch."""
        log = self.batches.log()
        number = log.agg(F.max("lote")).first()[0] if log is not None else None
        cards = self._cards(-1 if number is None else number)
        return cards.select(
            "dimension", "valor", "subordenes", "on_time", rounded_rate("on_time", "subordenes").alias("pct_on_time"),
            "no_entregados", rounded_rate("no_entregados", "subordenes").alias("pct_no_entregado"),
        )


# The same result stated in plain SQL over the landed tables, for the tests.

MAINTAIN_SCORECARDS_SQL = f"""
WITH {SILVER_TRIPS_CTE},
cuts AS (SELECT archivo, max(fecha_corte) AS corte FROM planillas GROUP BY archivo),
latest AS (
  SELECT s.*, row_number() OVER (PARTITION BY suborden ORDER BY corte DESC, row_seq DESC) AS k
  FROM silver s JOIN cuts c ON s._archivo = c.archivo WHERE suborden IS NOT NULL
),
entries AS (
  {" UNION ALL ".join(f"SELECT '{d}' AS dimension, {d} AS valor, entrega_on_time AS o, flag_no_entregado AS n FROM latest WHERE k = 1" for d in DIMENSIONS)}
)
SELECT dimension, valor, count(*) AS subordenes, CAST(sum(o) AS BIGINT) AS on_time, {rate_sql('sum(o)', 'count(*)')} AS pct_on_time,
  CAST(sum(n) AS BIGINT) AS no_entregados, {rate_sql('sum(n)', 'count(*)')} AS pct_no_entregado
FROM entries WHERE valor IS NOT NULL GROUP BY dimension, valor
"""
