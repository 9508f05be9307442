"""Subtotals, service breaks, whole orders, double bookings, places, fleet in use
and missing workbooks on small tables with results worked out by hand.  All rows
are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from lastmile import jobs
from lastmile.plans import bronze, fleet, places, reconciliation, returned_status, service_levels, silver
from tests.helpers import duckdb_over
from tests.sheets import returns_sheet, trips_sheet

RUN = "2026-03-03T06:00:00"


def day(n):
    return dt.datetime(2026, 3, n)


def trips_of(spark, rows):
    cells = [{"archivo": "a.xlsx", "fila": n + 2, **row} for n, row in enumerate(rows)]
    return silver.silver_trips(bronze.bronze_trips(trips_sheet(spark, cells), RUN), RUN, keep=("_archivo",))


def log(spark, rows, schema="archivo string, fecha_corte timestamp_ntz"):
    return spark.createDataFrame(rows, schema)


def test_subtotals_keep_missing_values_apart(spark):
    rows = [{"Ct": c, "Empresa": e, "Idruta": r, "Estado": "Terminado"} for c, e, r in [("C1", "N", "R1"), ("C1", None, None), (None, "N", "R1")]]
    got = [tuple(r)[:5] for r in service_levels.service_level_subtotals(trips_of(spark, rows)).collect()]
    assert got[0] == (0, None, None, None, 3) and len(got) == 9
    assert (1, None, None, None, 1) in got and (2, "C1", None, None, 1) in got and (3, "C1", None, None, 1) in got
    assert [tuple(r) for r in service_levels.service_level_subtotals(trips_of(spark, rows).where("false")).collect()] == [
        (0, None, None, None, 0, 0, None, 0, None)
    ]


def test_a_known_break_is_found(spark):
    rows = []
    for n in range(1, 21):
        for trip in range(10):
            # The made-up carrier is late once a day, from the 13th on 7 times;
            # the other one only gets better.
            late = trip < (1 if n < 13 else 7)
            rows.append({"Empresa": "Norte", "Fechapactada": str(day(n)), "Fechaentregareal": str(day(n + late))})
        rows.append({"Empresa": "Sur", "Fechapactada": str(day(n)), "Fechaentregareal": str(day(n + (n < 10)))})
    got = [tuple(r) for r in service_levels.carrier_service_breaks(trips_of(spark, rows)).collect()]
    assert got == [("Norte", dt.date(2026, 3, 13), 120, 90.0, 80, 30.0)]


def test_one_missing_parcel_spoils_an_order(spark):
    rows = [
        {"ParentOrder": p, "Suborden": s, "Estado": e, "Commerce": c, "Fechapactada": str(day(2)), "Fechaentregareal": str(day(d))}
        for p, s, e, c, d in [
            ("1", "SO1-1", "Terminado", None, 2), ("1", "SO1-2", "Terminado", "acme", 1), ("2", "SO2-1", "Terminado", "acme", 2),
            ("2", "SO2-2", None, "otro", 2), ("3", "SO3-1", "Terminado", "acme", 3), (None, "SO4-1", "Terminado", "acme", 2),
        ]
    ]
    got = service_levels.on_time_in_full_by_client(trips_of(spark, rows), log(spark, [("a.xlsx", day(1))])).collect()
    assert [tuple(r) for r in got] == [("Acme", 3, 2, 1, 1, 33.33)]


def test_runs_that_touch_do_not_overlap(spark):
    def run(plate, route, start, end):
        at = lambda hour: f"2026-03-02 {hour:02}:00:00"
        return {"Patente": plate, "Idruta": route, "Estado": "Terminado", "Fechainicioruta": at(start), "Fechaentregareal": at(end)}

    rows = [run("aa11 ", "R1", 8, 12), run("AA11", "R2", 10, 14), run("AA11", "R3", 11, 12), run("AA11", "R4", 14, 16), run("BB22", "R1", 8, 9),
            run("BB22", "R2", 9, 11), run("BB22", "R2", 9, 11)]
    got = [tuple(r) for r in fleet.double_booked_vehicles(trips_of(spark, rows)).collect()]
    assert got == [("AA11", dt.date(2026, 3, 2), 3, 3, 120.0)]


def test_returns_take_the_status_of_their_moment(spark):
    sent = trips_of(spark, [{"Suborden": " SO1", "Estado": "Pendiente"}, {"archivo": "b.xlsx", "Suborden": "SO1", "Estado": "Terminado"}])
    asked = [("SO1 ", 1), ("SO1", 2), ("SO1", 3), ("SO1", 5), ("SO1", None), ("so1", 5), (None, 5), (" ", None)]
    cells = [{"archivo": "r.xlsx", "fila": n, "nro_etiqueta": k, "fecha_devolucion": d and str(day(d))} for n, (k, d) in enumerate(asked)]
    returns = silver.silver_returns(bronze.bronze_returns(returns_sheet(spark, cells), RUN), RUN)
    found = returned_status.status_when_returned(sent, log(spark, [("a.xlsx", day(2)), ("b.xlsx", day(3))]), returns)
    assert [tuple(r)[3:] for r in found.orderBy("row_seq").collect()] == [
        ("antes", None, None, None), ("encontrado", "Pendiente", day(2), 0), ("encontrado", "Terminado", day(3), 0),
        ("encontrado", "Terminado", day(3), 2), ("sin fecha", None, None, None), *[("sin historia", None, None, None)] * 3,
    ]


def test_spellings_of_one_place(spark):
    streets = ["Av. Ñuñoa 12, depto 3", "av nunoa 12", "AV NUNOAS 12", "av munoas 12", "av nunoa 13", "av nunoa 1 2", "nunoa 12", None, " ,x"]
    rows = [{"Localidad": "Los Ríos", "Direccion": s, "Estado": "Terminado"} for s in streets] + [{"Localidad": "Otra", "Direccion": streets[1]}]
    got = {(r["localidad"], r["calle"]): tuple(r)[2:] for r in places.same_place_addresses(trips_of(spark, rows)).collect()}
    place = ("av munoas 12", 3, 4, 0)
    assert got == {
        ("los rios", "av nunoa 12"): place, ("los rios", "av nunoas 12"): place, ("los rios", "av munoas 12"): place,
        ("los rios", "av nunoa 13"): ("av nunoa 13", 1, 1, 0), ("los rios", "av nunoa 1 2"): ("av nunoa 1 2", 1, 1, 0),
        ("los rios", "nunoa 12"): ("nunoa 12", 1, 1, 0), ("otra", "av nunoa 12"): ("av nunoa 12", 1, 1, 1),
    }


def test_streets_are_linked_without_shuffling_their_texts(spark):
    streets = spark.createDataFrame([("rios", "nunoa 12", 1), ("rios", "nunoas 12", 2), ("otra", "nunoa 12", 3)], "localidad string, calle string, node bigint")
    links = places.spelling_links(streets)
    assert {frozenset(r) for r in links.collect()} == {frozenset((1, 2))}
    exchanges = [line for line in links._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("localidad" in e or "rest" in e for e in exchanges)


def test_fleet_estimates_are_close_to_exact_counts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = jobs.active_fleet_trailing_days(spark, folder).collect()
    exact = duckdb_over(folder).execute("""
        WITH t AS (SELECT DISTINCT "Ct" AS c, try_cast(trim(left("Fechapactada", 10)) AS DATE) AS d, "Patente" AS p, "Idruta" AS r FROM viajes_diarios
          WHERE regexp_full_match("Fechapactada", '\\d{4}-\\d\\d-\\d\\d( \\d\\d:\\d\\d:\\d\\d)?')),
        days AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS f FROM t),
        asked AS (SELECT c, f, n FROM (SELECT DISTINCT c FROM t WHERE c IS NOT NULL), days, (VALUES (7), (28), (91)) v(n))
        SELECT a.c, a.f, a.n, count(DISTINCT p), count(DISTINCT r) FROM asked a LEFT JOIN t ON t.c = a.c AND t.d <= a.f AND t.d > a.f - n
        GROUP BY ALL""").fetchall()
    want = {r[:3]: r[3:] for r in exact}
    assert len(got) == len(want)
    for r in got:
        for estimate, count in zip(r[3:], want[tuple(r[:3])]):
            assert abs(estimate - count) <= 0.05 * count


def test_any_period_comes_from_the_summaries(spark):
    rows = [{"Ct": "C1", "Patente": f"P{n % 3}", "Idruta": None, "Fechapactada": str(day(n))} for n in range(1, 9)]
    summaries = fleet.daily_fleet(trips_of(spark, rows))
    assert [tuple(r) for r in fleet.active_fleet(summaries, "2026-03-02", "2026-03-03").collect()] == [("C1", 2.0, 0.0)]
    assert fleet.active_fleet_trailing_days(summaries.where(F.lit(False))).count() == 0


def test_gaps_between_workbooks(spark):
    trips, returns = "VIAJES DIARIOS", "DEVOLUCIONES"
    sent = [("C1", trips, d) for d in (1, 2, 2, 5)] + [("C2", trips, 7), ("C1", returns, 1), ("C1", returns, 9), ("C1", returns, 23), ("C1", "Resumen", 1)]
    rows = log(spark, [(c, s, day(d)) for c, s, d in sent], "centro string, hoja string, fecha_corte timestamp_ntz")
    got = [tuple(r) for r in reconciliation.missing_workbooks(rows).collect()]
    date = lambda n: day(n).date()
    assert got == [("C1", returns, date(9), date(23), 1), ("C1", trips, date(2), date(5), 2), ("C1", trips, date(5), None, 2)]
