"""Hourly deliveries and stalled orders: late and repeated reports, restarts and
any order of batches.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from lastmile.plans import bronze, silver
from lastmile.streaming import sightings
from pyspark.sql import functions as F
from tests.sheets import trips_sheet

RUN = "2026-03-03T06:00:00"
NOON = dt.datetime(2026, 3, 1, 12)


def trips_of(spark, rows):
    cells = [
        {"archivo": a, "fila": n + 2, "Suborden": s, "Estado": e, "Ct": "CT01", "Fechaentregareal": d and str(d)}
        for n, (a, s, e, d) in enumerate(rows)
    ]
    raw = trips_sheet(spark, cells).withColumn("_fila", F.col("fila"))
    return silver.silver_trips(bronze.bronze_trips(raw, RUN, order_key=False), RUN, keep=("_archivo", "_fila"))


def log(spark, days):
    rows = [(n, a, NOON + dt.timedelta(days=d), NOON + dt.timedelta(days=c)) for n, (a, d, c) in enumerate(days)]
    return spark.createDataFrame(rows, "carga_id bigint, archivo string, recibido_en timestamp_ntz, fecha_corte timestamp_ntz")


def test_deliveries_count_once_if_reported_in_time(spark, scratch):
    # b arrives 48 hours after noon, c a day later; d was never delivered.
    deliveries = log(spark, [("b", 2, 2), ("c", 3, 3), ("b", 9, 2)])
    half_past, future = NOON + dt.timedelta(minutes=30), NOON + dt.timedelta(days=900)
    batches = [
        [("c", "SO1", "Terminado", NOON), ("c", "SO2", "Terminado", NOON), ("b", "SO9", "Terminado", future)],
        [("b", "SO1", "Terminado", NOON), ("b", "SO3", " TERMINADO", half_past), ("b", "SO3", "Terminado", half_past)],
        [("b", "SO3", "Terminado", half_past), ("b", "SO4", "Pendiente", NOON), ("d", "SO5", "Terminado", NOON)],
    ]
    for n, order in enumerate([(0, 1, 2), (2, 1, 0)]):
        counted = sightings.HourlyDeliveries(f"{scratch}/{n}")
        for number, at in enumerate(order):
            # Every batch is replayed once, as after a restart.
            for _ in range(2):
                counted.store(trips_of(spark, batches[at]), deliveries, number)
        assert [tuple(r) for r in counted.result(spark).collect()] == [("CT01", NOON, 2), ("CT01", future, 1)]
        assert [r["suborden"] for r in counted.set_aside(spark).collect()] == ["SO2"]


def test_alerts_follow_arrivals(spark):
    """SO1 stays pending although it is sent again, is delivered on day 5, and a
    late workbook with an old cut-off changes nothing; SO2 waits for 2 days only."""
    rows = [("a", "SO1", "Pendiente", None), ("b", "SO1", "Pendiente", None), ("c", "SO1", "Terminado", None)]
    rows += [("late", "SO1", "Planificado", None), ("b", "SO3", None, None), ("d", "SO2", "Pendiente", None)]
    deliveries = log(spark, [("a", 0, 0), ("b", 2, 2), ("c", 5, 5), ("late", 6, 1), ("d", 7, 7), ("a", 9, 0)])
    seen = sightings.order_sightings(trips_of(spark, rows), deliveries)
    day = [NOON + dt.timedelta(days=d) for d in range(12)]
    got = {tuple(r) for r in sightings.stalled_order_alerts(seen, day[9]).collect()}
    assert got == {("SO1", "Pendiente", day[0], day[3]), ("SO3", None, day[2], day[5])}
    later = {tuple(r) for r in sightings.stalled_order_alerts(seen, day[10]).collect()}
    assert later - got == {("SO2", "Pendiente", day[7], day[10])}
