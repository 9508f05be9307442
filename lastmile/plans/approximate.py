"""Percentiles and distinct counts cheap enough to run on every refresh.

Both reduce rows inside each task before the shuffle (a delay histogram or
a quantile sketch, a HyperLogLog++ sketch), so a hot client or centre never
concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastmile.operators.grouping import group_metrics
from lastmile.operators.measures import count_rows
from lastmile.plans.sql_parts import SILVER_TRIPS_CTE

# Quantile sketch accuracy: rank error at most n / accuracy, i.e. 0.1 %,
# ten times inside the 1 % the scorecard needs.  The sketch grows with the
# accuracy, once per client in every task, so it is kept no larger.
PERCENTILE_ACCURACY = 1_000
# Relative standard deviation asked of the distinct-count sketch.  Spark
# sizes HyperLogLog++ from it: 0.0125 gives 2^13 registers, a standard
# error of about 1.15 %, so a 5 % error bound sits more than four standard
# errors away, at half the register memory of 0.01.
DISTINCT_RSD = 0.0125


PERCENTILES = [(50, "p50"), (90, "p90"), (99, "p99")]


def approx_delay_percentiles_by_client(trips: DataFrame, method: str = "histogram") -> DataFrame:
    """Median, 90th and 99th percentile of delay days per client.

    Delays are whole days, so each client has few distinct values.  The
    default ``histogram`` method counts rows per (client, delay), a partial
    aggregate, and picks exact nearest-rank percentiles (the smallest delay
    whose cumulative count reaches q·n) with a window over those histogram
    rows; no trip row is gathered.  ``sketch`` uses Spark's quantile
    summaries instead, for value domains too wide for a histogram.  ``n`` is
    the exact number of known delays either way.
    """
    known = trips.where(F.col("dias_retraso").isNotNull() & F.col("commerce").isNotNull())
    if method == "sketch":
        q = F.percentile_approx("dias_retraso", [p / 100 for p, _ in PERCENTILES], PERCENTILE_ACCURACY)
        parts = group_metrics(known, "commerce", {"n": count_rows(), "_q": q})
        return parts.select(
            "commerce", "n", *[F.col("_q")[i].cast("bigint").alias(name) for i, (_, name) in enumerate(PERCENTILES)]
        ).orderBy("commerce")
    hist = known.groupBy("commerce", "dias_retraso").agg(count_rows().alias("_c"))
    upto = Window.partitionBy("commerce").orderBy("dias_retraso").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.withColumn("_cum", F.sum("_c").over(upto)).withColumn("_n", F.sum("_c").over(Window.partitionBy("commerce")))
    # Integer comparison cum * 100 >= pct * n avoids floating-point ties.
    picks = [
        F.min(F.when(F.col("_cum") * 100 >= F.lit(pct) * F.col("_n"), F.col("dias_retraso"))).cast("bigint").alias(name)
        for pct, name in PERCENTILES
    ]
    return ranked.groupBy("commerce").agg(F.max("_n").cast("bigint").alias("n"), *picks).orderBy("commerce")


def approx_distinct_counts_by_centre(trips: DataFrame) -> DataFrame:
    """Estimated distinct sub-orders, plates and routes per transport centre."""
    parts = group_metrics(
        trips,
        "centro_transporte",
        {
            "filas": count_rows(),
            "subordenes": F.approx_count_distinct("suborden", DISTINCT_RSD).cast("double"),
            "patentes": F.approx_count_distinct("patente", DISTINCT_RSD).cast("double"),
            "rutas": F.approx_count_distinct("id_ruta", DISTINCT_RSD).cast("double"),
        },
    )
    return parts.orderBy("centro_transporte")


# Plain-SQL statement: exact nearest-rank percentiles, which the approximate
# scorecard also accepts.
APPROX_DELAY_PERCENTILES_BY_CLIENT_SQL = f"""
WITH {SILVER_TRIPS_CTE},
k AS (SELECT commerce, dias_retraso FROM silver WHERE dias_retraso IS NOT NULL AND commerce IS NOT NULL),
h AS (SELECT commerce, dias_retraso, count(*) AS c FROM k GROUP BY 1, 2),
r AS (SELECT *, sum(c) OVER (PARTITION BY commerce ORDER BY dias_retraso ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
        sum(c) OVER (PARTITION BY commerce) AS n FROM h)
SELECT commerce, CAST(max(n) AS BIGINT) AS n,
  CAST(min(dias_retraso) FILTER (WHERE cum * 100 >= 50 * n) AS BIGINT) AS p50,
  CAST(min(dias_retraso) FILTER (WHERE cum * 100 >= 90 * n) AS BIGINT) AS p90,
  CAST(min(dias_retraso) FILTER (WHERE cum * 100 >= 99 * n) AS BIGINT) AS p99
FROM r GROUP BY commerce ORDER BY commerce
"""
