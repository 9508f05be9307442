"""Status history, backlog, first attempts, returns and stop numbers on small
sheets with results worked out by hand.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from lastmile.operators.sequencing import FILE_RANK_SHIFT, with_row_seq
from lastmile.plans import bronze, history, quality, returned_orders, silver
from tests.sheets import returns_sheet, trips_sheet

RUN = "2026-03-03T06:00:00"
DAY = [dt.datetime(2026, 3, d, 8) for d in range(1, 8)]


def trips(spark, rows):
    return silver.silver_trips(bronze.bronze_trips(trips_sheet(spark, rows), RUN), RUN, keep=("_archivo",))


def sent(spark):
    """SO1 fails on day 1, is sent unchanged on day 2 and delivered on day 4;
    SO2 is delivered at once on day 3; SO3 is only planned, on day 6."""
    rows = [
        ("d1.xlsx", "SO1", "Pendiente", "Norte"), ("d2.xlsx", "SO1", "PENDIENTE ", "Sur"), ("d4.xlsx", "SO1", "Terminado", "Sur"),
        ("d3.xlsx", "SO2", "Terminado", "Norte"), ("d6.xlsx", "SO3", "Planificado", "Norte"), ("never.xlsx", "SO1", "Planificado", "Sur"),
    ]
    cells = [
        {"archivo": a, "fila": i + 2, "Suborden": s, "Estado": e, "Empresa": c, "Ct": "CT01"} for i, (a, s, e, c) in enumerate(rows)
    ]
    # The workbook of day 4 arrived twice, and its row is copied.
    deliveries = [(f"d{d}.xlsx", DAY[d - 1]) for d in (4, 1, 2, 3, 6, 4)]
    return trips(spark, [*cells, cells[2]]), spark.createDataFrame(deliveries, "archivo string, fecha_corte timestamp_ntz")


def test_periods_follow_the_cutoffs(spark):
    got = sorted(tuple(r) for r in history.trip_status_history(*sent(spark)).collect())
    assert got == [
        ("SO1", "Pendiente", DAY[0], DAY[3], False, 2),
        ("SO1", "Terminado", DAY[3], None, True, 1),
        ("SO2", "Terminado", DAY[2], None, True, 1),
        ("SO3", "Planificado", DAY[5], None, True, 1),
    ]


def test_first_attempts_belong_to_their_carrier(spark):
    got = [tuple(r) for r in history.first_attempt_success_by_carrier(*sent(spark)).collect()]
    assert got == [("Norte", 2, 1, 1, 0, 50.0)]


def test_backlog_of_every_day(spark):
    got = [tuple(r) for r in history.open_orders_by_centre_day(*sent(spark)).collect()]
    days = [d.date() for d in DAY[:6]]
    assert got == [
        ("CT01", day, *counts)
        for day, counts in zip(days, [(1, 1, 0), (1, 0, 0), (1, 0, 0), (0, 0, 1), (0, 0, 0), (1, 1, 0)])
    ]


def test_returns_take_the_last_trip_row_and_count_once(spark):
    t = trips(
        spark,
        [
            {"archivo": "a.xlsx", "fila": 2, "Suborden": "SO1", "Commerce": "old"},
            {"archivo": "a.xlsx", "fila": 3, "Suborden": " SO1 ", "Commerce": "acme"},
            {"archivo": "a.xlsx", "fila": 4, "Suborden": "SO2", "Commerce": "acme"},
            {"archivo": "a.xlsx", "fila": 5, "Suborden": None, "Commerce": "acme"},
        ],
    )
    labels = [("SO1 ", "rota"), ("SO1", "vacía"), ("SO1", "vacía"), ("so2", "rota"), (None, "rota"), (" ", "rota")]
    raw = returns_sheet(
        spark, [{"archivo": "r.xlsx", "fila": i, "nro_etiqueta": k, "observaciones": o} for i, (k, o) in enumerate(labels)]
    )
    r = silver.silver_returns(bronze.bronze_returns(raw, RUN), RUN)
    facts = returned_orders.fact_returns(t, r).orderBy("row_seq").collect()
    assert [(f["con_viaje"], f["commerce"]) for f in facts] == [(True, "Acme")] * 3 + [(False, None)] * 3
    assert [tuple(x) for x in returned_orders.return_rate_by_client(t, r).collect()] == [("Acme", 2, 1, 50.0, "Vacía")]


def test_repeated_and_missing_stops(spark):
    stops = [("SO1", "07"), ("SO1", "7"), ("SO2", " 9 "), ("SO3", "9"), ("SO4", "x"), (None, "11"), ("SO5", "1234567890")]
    rows = [
        {"archivo": "a.xlsx", "fila": i, "Suborden": s, "Posicionruta": p, "Idruta": "R1", "Fechapactada": "2026-03-02"}
        for i, (s, p) in enumerate(stops)
    ]
    got = quality.route_stop_sequence_check(trips(spark, rows)).collect()
    assert [tuple(r) for r in got] == [("R1", dt.date(2026, 3, 2), 3, 7, 11, 1, 2)]


def test_ranks_run_on_over_ranges_of_names(spark):
    # Names shorter than a range's prefix, equal prefixes and other scripts.
    names = ["a", "viajes_CT01_202601", "viajes_CT01_20260102_1", "viajes_CT01_20260102_10", "viajes_CT02_20250101_1", "ñ", "😀"]
    rows = spark.createDataFrame([(n, 3) for n in reversed(names)] + [(None, 3)], "archivo string, fila bigint")
    got = {r["archivo"]: r["row_seq"] for r in with_row_seq(rows).collect()}
    assert got == {None: None} | {n: i * FILE_RANK_SHIFT + 3 for i, n in enumerate(names)}
