"""What vehicles do over time: routes at once, and vehicles in use lately."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastmile.functions.dates import wall_clock_micros
from lastmile.functions.flags import COMPLETED
from lastmile.plans.reconciliation import plate_key
from lastmile.plans.sql_parts import SILVER_TRIPS_CTE, strip_sql

MICROS_PER_MINUTE = 60_000_000.0


def vehicle_runs(trips: DataFrame) -> DataFrame:
    """Each vehicle's routes of a day with their first start and last delivery."""
    day = F.to_date("fecha_inicio_ruta")
    delivered = F.col("estado").eqNullSafe(COMPLETED) & (F.to_date("fecha_entrega_real") == day)
    known = trips.where("patente is not null and id_ruta is not null and fecha_inicio_ruta is not null")
    runs = known.groupBy(plate_key("patente").alias("patente"), day.alias("fecha"), "id_ruta").agg(
        F.min("fecha_inicio_ruta").alias("start"), F.max(F.when(delivered, F.col("fecha_entrega_real"))).alias("end")
    )
    return runs.where(F.col("end") > F.col("start"))


def double_booked_vehicles(trips: DataFrame) -> DataFrame:
    """Vehicles on two or more routes at the same time, per day.

    A run overlaps an earlier one if it starts before the latest end so far, and
    a later one if the next run starts before its own end.  How many runs are
    under way follows from a running total over all starts and ends.
    """
    runs = vehicle_runs(trips)
    vehicle_day = Window.partitionBy("patente", "fecha")
    by_start = vehicle_day.orderBy("start", "end", "id_ruta")
    latest_end = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    overlaps = F.coalesce(F.col("start") < latest_end, F.lit(False)) | F.coalesce(
        F.lead("start").over(by_start) < F.col("end"), F.lit(False)
    )
    routes = runs.withColumn("overlaps", overlaps).where("overlaps").groupBy("patente", "fecha").agg(F.count(F.lit(1)).alias("rutas"))

    borders = runs.select(
        "patente", "fecha", F.inline(F.array(*(F.struct(F.col(c).alias("at"), F.lit(n).alias("change")) for c, n in (("start", 1), ("end", -1)))))
    )
    # Runs that end and start at the same moment cancel out, so touching is no overlap.
    moments = borders.groupBy("patente", "fecha", "at").agg(F.sum("change").alias("change"))
    in_time = vehicle_day.orderBy("at")
    under_way = moments.select(
        "patente", "fecha", F.sum("change").over(in_time).alias("runs"), wall_clock_micros("at", F.lead("at").over(in_time)).alias("micros")
    )
    busy = under_way.where("runs > 1").groupBy("patente", "fecha").agg(
        F.max("runs").alias("max_simultaneas"), (F.sum("micros") / F.lit(MICROS_PER_MINUTE)).alias("minutos")
    )
    return routes.join(busy, ["patente", "fecha"]).select("patente", "fecha", "rutas", "max_simultaneas", "minutos").orderBy("patente", "fecha")


# Vehicles and routes in use, from daily sketches.

# Registers of a sketch as a power of two: an error of 0.8 %, so that none of
# very many estimates is off by 5 %.
SKETCH_SIZE = 14
COUNTED = {"patentes": "patente", "rutas": "id_ruta"}
WEEK = 7


def daily_fleet(trips: DataFrame) -> DataFrame:
    """One summary per centre and promised day: sketches of its distinct
    vehicles and routes."""
    dated = trips.where("centro_transporte is not null and fecha_pactada is not null")
    sketches = [F.hll_sketch_agg(c, SKETCH_SIZE).alias(n) for n, c in COUNTED.items()]
    return dated.groupBy("centro_transporte", F.to_date("fecha_pactada").alias("fecha")).agg(*sketches)


def _merged(sketches: DataFrame, keys: list[str]) -> DataFrame:
    return sketches.groupBy(*keys).agg(*(F.hll_union_agg(n).alias(n) for n in COUNTED))


def _shifted(sketches: DataFrame, last: int, step: int) -> DataFrame:
    """Every row counted for its own day and each ``step`` days later, up to ``last``."""
    days = F.sequence(F.col("fecha"), F.date_add("fecha", last), F.expr(f"INTERVAL {step} DAYS"))
    return sketches.withColumn("fecha", F.explode(days))


def active_fleet(summaries: DataFrame, start: str, end: str) -> DataFrame:
    """Distinct vehicles and routes per centre from ``start`` to ``end``, both included."""
    period = summaries.where(F.col("fecha").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    estimates = [F.hll_sketch_estimate(n).cast("double").alias(n) for n in COUNTED]
    return _merged(period, ["centro_transporte"]).select("centro_transporte", *estimates)


def active_fleet_trailing_days(summaries: DataFrame, weeks: tuple[int, ...] = (1, 4, 13)) -> DataFrame:
    """Distinct vehicles and routes of the weeks that end with each day.

    Summaries are merged to weeks first, one ending on every day, and longer
    periods from whole weeks: a quarter takes 13 of them, not 91 days.
    """
    keys = ["centro_transporte", "fecha"]
    bounds = summaries.agg(F.min("fecha"), F.max("fecha")).first()
    weekly = _merged(_shifted(summaries, WEEK - 1, 1), keys)
    periods = None
    for n in weeks:
        merged = _merged(_shifted(weekly, (n - 1) * WEEK, WEEK), keys).withColumn("dias", F.lit(n * WEEK))
        periods = merged if periods is None else periods.unionByName(merged)
    days = F.sequence(*(F.lit(b and str(b)).cast("date") for b in bounds))
    every = summaries.select("centro_transporte").distinct().withColumn("fecha", F.explode(days)).withColumn(
        "dias", F.explode(F.array(*(F.lit(n * WEEK) for n in weeks)))
    )
    estimates = [F.coalesce(F.hll_sketch_estimate(n), F.lit(0)).cast("double").alias(n) for n in COUNTED]
    return every.join(periods, [*keys, "dias"], "left").select(*keys, "dias", *estimates)


# The same result stated in plain SQL over the landed tables, for the tests.

DOUBLE_BOOKED_VEHICLES_SQL = f"""
WITH {SILVER_TRIPS_CTE},
runs AS (
  SELECT upper({strip_sql('patente')}) AS patente, CAST(fecha_inicio_ruta AS DATE) AS fecha, id_ruta, min(fecha_inicio_ruta) AS a,
    max(fecha_entrega_real) FILTER (WHERE estado = 'Terminado' AND CAST(fecha_entrega_real AS DATE) = CAST(fecha_inicio_ruta AS DATE)) AS b
  FROM silver WHERE patente IS NOT NULL AND id_ruta IS NOT NULL AND fecha_inicio_ruta IS NOT NULL GROUP BY ALL HAVING b > a
),
borders AS (SELECT patente, fecha, a AS t FROM runs UNION SELECT patente, fecha, b FROM runs),
pieces AS (SELECT *, lead(t) OVER (PARTITION BY patente, fecha ORDER BY t) AS u FROM borders),
held AS (
  SELECT p.patente, p.fecha, p.t, p.u, count(*) AS runs
  FROM pieces p JOIN runs r ON r.patente = p.patente AND r.fecha = p.fecha AND r.a <= p.t AND r.b >= p.u
  GROUP BY ALL HAVING count(*) > 1
),
busy AS (
  SELECT patente, fecha, max(runs) AS most, sum(datediff('microsecond', t, u)) / 60000000.0 AS minutos FROM held GROUP BY ALL
),
met AS (
  SELECT r.patente, r.fecha, count(*) AS rutas FROM runs r
  WHERE EXISTS (SELECT 1 FROM runs o WHERE o.patente = r.patente AND o.fecha = r.fecha AND o.id_ruta <> r.id_ruta AND o.a < r.b AND r.a < o.b)
  GROUP BY ALL
)
SELECT patente, fecha, rutas, most AS max_simultaneas, minutos FROM busy JOIN met USING (patente, fecha)
"""
