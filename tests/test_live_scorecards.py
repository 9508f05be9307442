"""Scorecards and trip states kept by deliveries equal a rebuild, in any order.
All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from itertools import permutations

from pyspark.sql import functions as F

from lastmile.plans import bronze, incremental, silver
from lastmile.plans.live_scorecards import LiveScorecards
from tests.sheets import trips_sheet

RUN = "2026-03-03T06:00:00"
DAY = [dt.datetime(2026, 3, d, 8) for d in range(1, 8)]


def trips_of(spark, rows):
    cells = [
        {"archivo": a, "fila": i + 2, "Suborden": s, "Estado": e, "Commerce": c, "Patente": p, "Empresa": None}
        for i, (a, s, e, c, p) in enumerate(rows)
    ]
    return silver.silver_trips(bronze.bronze_trips(trips_sheet(spark, cells), RUN), RUN, keep=("_archivo",))


ROWS = [
    ("a.xlsx", "SO1", "Pendiente", "Acme", "AA11"), ("a.xlsx", "SO2", "Pendiente", "Acme", "AA11"),
    ("b.xlsx", "SO1", "Terminado", "Bravo", "BB22"), ("c.xlsx", "SO1", "Pendiente", "Acme", "CC33"),
    ("c.xlsx", None, "Pendiente", "Acme", "CC33"), ("never.xlsx", "SO2", "Terminado", "Acme", "AA11"),
]
# Workbook b has the latest cut-off; a was delivered twice.
CUTS = {"a.xlsx": DAY[0], "b.xlsx": DAY[4], "c.xlsx": DAY[2]}


def log(spark, order):
    rows = [(n, a, "VIAJES DIARIOS", DAY[0] + dt.timedelta(hours=n), CUTS[a]) for n, a in enumerate(order)]
    return spark.createDataFrame(rows, "carga_id bigint, archivo string, hoja string, recibido_en timestamp_ntz, fecha_corte timestamp_ntz")


def rows_of_cards(cards):
    return {(r["dimension"], r["valor"]): (r["subordenes"], r["no_entregados"]) for r in cards.current().collect()}


def test_each_delivery_takes_back_what_it_replaces(spark, scratch):
    trips, deliveries = trips_of(spark, ROWS), log(spark, ["a.xlsx", "c.xlsx", "b.xlsx", "a.xlsx"])
    cards = LiveScorecards(spark, scratch)
    seen = []
    while cards.run(deliveries, trips, batch_size=1, max_batches=1):
        seen.append(rows_of_cards(cards))
    first = {("commerce", "Acme"): (2, 2), ("patente", "AA11"): (2, 2)}
    second = {("commerce", "Acme"): (2, 2), ("patente", "AA11"): (1, 1), ("patente", "CC33"): (1, 1)}
    third = {("commerce", "Acme"): (1, 1), ("commerce", "Bravo"): (1, 0), ("patente", "AA11"): (1, 1), ("patente", "BB22"): (1, 0)}
    assert seen == [first, second, third, third]


def test_any_order_and_a_stop_lead_to_the_same_scorecards(spark, scratch):
    trips, results = trips_of(spark, ROWS), []
    for n, order in enumerate([["a.xlsx", "b.xlsx", "c.xlsx"], ["c.xlsx", "b.xlsx", "a.xlsx"]]):
        cards = LiveScorecards(spark, os.path.join(scratch, str(n)))
        cards.run(log(spark, order), trips, batch_size=2, max_batches=1)
        # A batch that wrote its versions and stopped before the log is redone.
        left = cards.batches.pending(log(spark, order)).withColumn("lote", F.lit(1))
        incremental._write_partition(cards._newer(left, trips, 1).withColumn("lote", F.lit(1)), cards.versions_path)
        cards.run(log(spark, order), trips)
        results.append(rows_of_cards(cards))
    assert results[0] == results[1] and results[0]["commerce", "Bravo"] == (1, 0)


def test_trip_state_does_not_depend_on_the_workbooks_known_so_far(spark, scratch):
    """Equal cut-offs: the workbook whose name comes last counts, whenever it came."""
    rows = [(f"{name}.xlsx", "SO1", "Pendiente", name, "AA11") for name in "abc"]
    found = []
    for n, order in enumerate(permutations("abc", 3)):
        merger = incremental.TripStateMerger(spark, os.path.join(scratch, str(n)))
        for known in (2, 3) if n % 2 else (3,):
            names = [f"{x}.xlsx" for x in order[:known]]
            deliveries = log(spark, names).withColumn("fecha_corte", F.lit(DAY[0]).cast("timestamp_ntz"))
            merger.run(deliveries, trips_of(spark, [r for r in rows if r[0] in names]))
        found.append([(r["archivo"], r["versiones"]) for r in merger.current().collect()])
    assert found == [[("c.xlsx", 3)]] * 6
