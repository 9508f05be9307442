"""Sketch-based aggregates stay within their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from lastmile import jobs


def test_distinct_estimates_within_five_percent(spark, small_dir):
    got = {r["centro_transporte"]: r for r in jobs.approx_distinct_counts_by_centre(spark, small_dir).collect()}
    trips = jobs.silver_trips_from(spark, small_dir, order_key=False)
    exact = trips.where(F.col("centro_transporte").isNotNull()).groupBy("centro_transporte").agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_distinct("suborden").alias("subordenes"),
        F.count_distinct("patente").alias("patentes"),
        F.count_distinct("id_ruta").alias("rutas"),
    )
    for r in exact.collect():
        g = got[r["centro_transporte"]]
        assert g["filas"] == r["filas"]
        for c in ("subordenes", "patentes", "rutas"):
            assert abs(g[c] - r[c]) <= 0.05 * r[c] + 1e-9, (c, g[c], r[c])


def test_percentiles_are_values_within_rank_bound(spark, small_dir):
    got = {r["commerce"]: r for r in jobs.approx_delay_percentiles_by_client(spark, small_dir).collect()}
    trips = jobs.silver_trips_from(spark, small_dir, order_key=False)
    delays = trips.where(F.col("dias_retraso").isNotNull() & F.col("commerce").isNotNull()).groupBy("commerce").agg(
        F.sort_array(F.collect_list("dias_retraso")).alias("v")
    )
    for r in delays.collect():
        values, n = r["v"], len(r["v"])
        g = got[r["commerce"]]
        assert g["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = g[col]
            assert v in values
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (col, v, lo, hi, target)
