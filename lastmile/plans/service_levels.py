"""Service-level reports: subtotals from the whole operation down to the
route, breaks in a carrier's service, and whole orders delivered on time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastmile.functions.flags import COMPLETED
from lastmile.operators.grouping import group_metrics
from lastmile.operators.measures import count_rows, rounded_rate, total
from lastmile.plans.incremental import latest_orders
from lastmile.plans.sql_parts import SILVER_TRIPS_CTE, rate_sql

LEVELS = ["centro_transporte", "empresa", "id_ruta"]
COUNTS = ["viajes", "on_time", "no_entregados"]


def service_level_subtotals(trips: DataFrame) -> DataFrame:
    """One row for all trips, per centre, per carrier of it and per route of that.

    ``nivel`` counts the levels that a row is divided by, and so tells a missing
    value from a subtotal.  Trips are counted once per route; all levels above
    are sums of those counts.
    """
    routes = trips.groupBy(*LEVELS).agg(
        count_rows().alias("viajes"), total("entrega_on_time").alias("on_time"), total("flag_no_entregado").alias("no_entregados")
    )
    sums = [total(c).alias(c) for c in COUNTS]
    # A rollup numbers its levels by the columns left out: 7, 3, 1, 0.
    level = F.lit(len(LEVELS)) - F.bit_count(F.grouping_id())
    parts = routes.rollup(*LEVELS).agg(level.cast("int").alias("nivel"), *sums).where("nivel > 0")
    # The row of all trips is there even without any trip.
    everything = routes.agg(F.lit(0).alias("nivel"), *sums)
    return everything.unionByName(parts, allowMissingColumns=True).select(
        "nivel", *LEVELS, "viajes", "on_time", rounded_rate("on_time", "viajes").alias("pct_on_time"),
        "no_entregados", rounded_rate("no_entregados", "viajes").alias("pct_no_entregado"),
    ).orderBy("nivel", *LEVELS)


def carrier_service_breaks(trips: DataFrame) -> DataFrame:
    """Day on which each carrier's on-time rate began to fall.

    Day by day, a carrier's on-time trips are compared with what its overall
    rate would have given so far.  The lead is largest just before the fall.
    It is multiplied by the carrier's trips to stay a whole number.
    """
    dated = trips.where(F.col("fecha_pactada").isNotNull()).withColumn("dia", F.to_date("fecha_pactada"))
    daily = group_metrics(dated, ["empresa", "dia"], {"n": count_rows(), "on": total("entrega_on_time")})
    carrier = Window.partitionBy("empresa")
    so_far = carrier.orderBy("dia")
    sums = daily.select(
        "empresa",
        "dia",
        F.lead("dia").over(so_far).alias("next"),
        *(F.sum(c).over(so_far).alias(f"{c}_before") for c in ("n", "on")),
        *(F.sum(c).over(carrier).alias(f"{c}_all") for c in ("n", "on")),
    )
    n_before, on_before, n_all, on_all = (F.col(c).cast("decimal(18,0)") for c in ("n_before", "on_before", "n_all", "on_all"))
    leads = sums.where("next is not null").withColumn("lead", on_before * n_all - n_before * on_all)
    first_largest = F.max_by(F.struct("next", "n_before", "on_before", "n_all", "on_all"), F.struct("lead", -F.unix_date("dia")))
    breaks = leads.where("lead > 0").groupBy("empresa").agg(first_largest.alias("b")).select("empresa", "b.*")
    after = breaks.withColumn("n_after", F.col("n_all") - F.col("n_before")).withColumn("on_after", F.col("on_all") - F.col("on_before"))
    return after.select(
        "empresa",
        F.col("next").alias("inicio_caida"),
        F.col("n_before").alias("viajes_antes"),
        rounded_rate("on_before", "n_before").alias("pct_antes"),
        F.col("n_after").alias("viajes_despues"),
        rounded_rate("on_after", "n_after").alias("pct_despues"),
    ).orderBy("empresa")


def on_time_in_full_by_client(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Share of each client's orders whose sub-orders all arrived, and on time.

    Sub-orders count by their latest version; an order belongs to the client of
    its first sub-order that names one.
    """
    done = F.col("estado").eqNullSafe(COMPLETED)
    parts = latest_orders(trips, deliveries, ["estado", "commerce", "parent_order", "entrega_on_time"])
    client = F.min(F.when(F.col("commerce").isNotNull(), F.struct("suborden", "commerce")))["commerce"]
    orders = parts.where(F.col("parent_order").isNotNull()).groupBy("parent_order").agg(
        client.alias("commerce"), F.min(done).alias("all_done"), F.max(done).alias("any_done"), F.min("entrega_on_time").alias("on_time")
    )
    counts = group_metrics(
        orders,
        "commerce",
        {
            "pedidos": count_rows(),
            "completos": F.count_if("all_done"),
            "parciales": F.count_if(F.col("any_done") & ~F.col("all_done")),
            "a_tiempo_completos": F.count_if(F.col("all_done") & (F.col("on_time") == 1)),
        },
    )
    share = rounded_rate("a_tiempo_completos", "pedidos")
    return counts.withColumn("pct_a_tiempo_completos", share).orderBy("commerce")


# The same results stated in plain SQL over the landed tables, for the tests.

SERVICE_LEVEL_SUBTOTALS_SQL = f"""
WITH {SILVER_TRIPS_CTE},
levels AS (
  SELECT 0 AS nivel, NULL AS centro_transporte, NULL AS empresa, NULL AS id_ruta, entrega_on_time, flag_no_entregado FROM silver
  UNION ALL SELECT 1, centro_transporte, NULL, NULL, entrega_on_time, flag_no_entregado FROM silver
  UNION ALL SELECT 2, centro_transporte, empresa, NULL, entrega_on_time, flag_no_entregado FROM silver
  UNION ALL SELECT 3, centro_transporte, empresa, id_ruta, entrega_on_time, flag_no_entregado FROM silver
)
SELECT nivel, centro_transporte, empresa, id_ruta, count(*) AS viajes, CAST(sum(entrega_on_time) AS BIGINT) AS on_time,
  {rate_sql('sum(entrega_on_time)', 'count(*)')} AS pct_on_time, CAST(sum(flag_no_entregado) AS BIGINT) AS no_entregados,
  {rate_sql('sum(flag_no_entregado)', 'count(*)')} AS pct_no_entregado
FROM levels GROUP BY ALL
"""

CARRIER_SERVICE_BREAKS_SQL = f"""
WITH {SILVER_TRIPS_CTE},
t AS (
  SELECT empresa, CAST(fecha_pactada AS DATE) AS dia, entrega_on_time AS on_time
  FROM silver WHERE empresa IS NOT NULL AND fecha_pactada IS NOT NULL
),
days AS (SELECT DISTINCT empresa, dia FROM t),
sides AS (
  SELECT d.empresa, d.dia, count(*) FILTER (WHERE t.dia < d.dia) AS n1, count(*) FILTER (WHERE t.dia >= d.dia) AS n2,
    coalesce(sum(on_time) FILTER (WHERE t.dia < d.dia), 0) AS o1, coalesce(sum(on_time) FILTER (WHERE t.dia >= d.dia), 0) AS o2
  FROM days d JOIN t USING (empresa) GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY empresa ORDER BY o1 * (n1 + n2) - n1 * (o1 + o2) DESC, dia) AS k
  FROM sides WHERE n1 > 0 AND o1 * (n1 + n2) > n1 * (o1 + o2)
)
SELECT empresa, dia AS inicio_caida, n1 AS viajes_antes, {rate_sql('o1', 'n1')} AS pct_antes,
  n2 AS viajes_despues, {rate_sql('o2', 'n2')} AS pct_despues
FROM ranked WHERE k = 1
"""

ON_TIME_IN_FULL_BY_CLIENT_SQL = f"""
WITH {SILVER_TRIPS_CTE},
cuts AS (SELECT archivo, max(fecha_corte) AS corte FROM planillas GROUP BY archivo),
latest AS (
  SELECT s.*, row_number() OVER (PARTITION BY suborden ORDER BY corte DESC, row_seq DESC) AS k
  FROM silver s JOIN cuts c ON s._archivo = c.archivo WHERE suborden IS NOT NULL
),
orders AS (
  SELECT parent_order, arg_min(commerce, suborden) FILTER (WHERE commerce IS NOT NULL) AS commerce, count(*) AS parts,
    count(*) FILTER (WHERE estado = 'Terminado') AS done, sum(entrega_on_time) AS punctual
  FROM latest WHERE k = 1 AND parent_order IS NOT NULL GROUP BY parent_order
)
SELECT commerce, count(*) AS pedidos, count(*) FILTER (WHERE done = parts) AS completos,
  count(*) FILTER (WHERE done > 0 AND done < parts) AS parciales,
  count(*) FILTER (WHERE done = parts AND punctual = parts) AS a_tiempo_completos,
  {rate_sql('count(*) FILTER (WHERE done = parts AND punctual = parts)', 'count(*)')} AS pct_a_tiempo_completos
FROM orders WHERE commerce IS NOT NULL GROUP BY commerce
"""
