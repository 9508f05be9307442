"""The hand-computed edge fixture: dirty text, missing and junk dates,
quoted volumes, null keys, and the Gold rows they must give."""

from __future__ import annotations

import pytest

from lastmile.plans import bronze, gold, silver
from tests.helpers import rows_of
from tests.sheets import returns_sheet, trips_sheet

RUN = "2026-03-03T00:00:00"
FILE = "viajes_CT01_20260302_0.xlsx"


def day(d: str, t: str = "00:00:00") -> str:
    return f"2026-{d} {t}"


EDGE_TRIPS = [
    dict(fila=1, Suborden="S1", Estado=" terminado ", Patente="AA11", Idruta="R1", Region=" Norte ", Volumen='"0.5"',
         Fechapactada=day("03-02"), Fechaentregareal=day("03-02", "23:59:59"), Commerce="zeta"),
    dict(fila=2, Suborden="S2", Estado="TERMINADO", Patente="AA11", Idruta="R1", Region="Sur", Volumen=' "0.25" ',
         Fechapactada=day("03-02"), Fechaentregareal=day("03-03"), Commerce="acme.com"),
    dict(fila=3, Suborden="S3", Estado="Pendiente", Patente="AA11", Idruta="R2", Region="Norte", Volumen=None,
         Fechapactada=day("03-02"), Fechaentregareal=day("03-01", "23:00:00"), Commerce="ZETA"),
    dict(fila=4, Suborden="S4", Estado="Terminado", Patente="BB22", Idruta="R3", Region="Sur", Volumen="1",
         Fechapactada=day("03-02", "23:00:00"), Fechaentregareal=day("03-03", "01:00:00"), Commerce="acme.com"),
    dict(fila=5, Suborden=None, Estado=None, Patente="BB22", Idruta=None, Region="Sur", Volumen="0.125",
         Fechapactada=day("03-04"), Fechaentregareal="sin fecha", Commerce="acme.com"),
    dict(fila=6, Suborden="S6", Estado="Planificado", Patente=None, Idruta="R3", Region="Sur", Volumen="2",
         Fechapactada=None, Fechaentregareal=None, Commerce=None),
    dict(fila=7, Suborden="S7", Estado="Terminado", Patente="CC33", Idruta="R4", Region="Norte", Volumen=None,
         Fechapactada=day("03-01"), Fechaentregareal=None, Commerce="solo"),
]
EDGE_RETURNS = [
    dict(nro_etiqueta="E1", observaciones="TIENDA ERRÓNEA", fecha_viaje=day("03-02"), fecha_devolucion=day("03-03")),
    dict(nro_etiqueta="E2", observaciones=" tienda errónea", fecha_viaje=day("03-02"), fecha_devolucion=day("03-04")),
    dict(nro_etiqueta=None, observaciones="Tienda Errónea", fecha_viaje=day("03-02"), fecha_devolucion=day("03-08")),
    dict(nro_etiqueta="E4", observaciones="sin-moradores", fecha_viaje=day("03-02"), fecha_devolucion="x"),
    dict(nro_etiqueta="E5", observaciones=None, fecha_viaje=day("03-02"), fecha_devolucion=day("03-01")),
]


@pytest.fixture(scope="module")
def layers(spark):
    trips_raw = trips_sheet(spark, [dict(r, archivo=FILE) for r in EDGE_TRIPS])
    returns_raw = returns_sheet(
        spark, [dict(r, archivo="devoluciones_CT01_20260302_1.xlsx", fila=i + 2) for i, r in enumerate(EDGE_RETURNS)]
    )
    trips = silver.silver_trips(bronze.bronze_trips(trips_raw, RUN), RUN)
    returns = silver.silver_returns(bronze.bronze_returns(returns_raw, RUN), RUN)
    return trips, returns


def test_silver_delay_and_flags(layers):
    trips, _ = layers
    got = rows_of(trips.orderBy("row_seq").select("dias_retraso", "entrega_on_time", "flag_no_entregado"))
    assert got == [(0, 1, 0), (1, 0, 0), (-1, 1, 1), (0, 1, 0), (None, 0, 1), (None, 0, 1), (None, 0, 0)]


def test_overall_kpis(layers):
    trips, returns = layers
    row = rows_of(gold.kpi_deliveries(trips, returns, RUN))[0]
    assert row[:-1] == (7, 4, 3, 42.86, 42.86, 0.0, 5, 71.43, 4, 3, 3.875)
    assert row[-1] == RUN


def test_client_scorecard(layers):
    trips, _ = layers
    got = rows_of(gold.kpi_by_client(trips, RUN).drop("_gold_timestamp"))
    assert got == [
        ("Acme.Com", 2, 1, 33.33, 0.5, 1, 33.33, 1.375, 2, 2),
        ("Solo", 1, 0, 0.0, None, 0, 0.0, 0.0, 1, 1),
        ("Zeta", 2, 2, 100.0, -0.5, 1, 50.0, 0.5, 2, 1),
    ]


def test_vehicle_lists_in_first_seen_order(layers):
    trips, _ = layers
    got = {r[0]: r[1] for r in rows_of(gold.kpi_by_vehicle(trips, RUN).select("patente", "commerce_clientes"))}
    assert got == {"AA11": "Zeta, Acme.Com", "BB22": "Acme.Com", "CC33": "Solo"}


def test_return_reasons(layers):
    _, returns = layers
    got = rows_of(gold.kpi_return_reasons(returns, RUN).drop("_gold_timestamp"))
    assert got == [("Tienda Errónea", 2, 3.0, 66.67), ("Sin-Moradores", 1, None, 33.33)]


def test_calendar_spans_promised_dates(layers):
    trips, _ = layers
    got = [r[0] for r in rows_of(gold.dim_date(trips).select("fecha"))]
    assert got == ["2026-03-01", "2026-03-02", "2026-03-03", "2026-03-04"]
    keys = {r[0] for r in rows_of(gold.fact_trips(trips, RUN).select("fecha_key")) if r[0] is not None}
    assert keys <= set(got)


def test_empty_input_gives_zero_counts_and_null_rates(spark, layers):
    trips, returns = layers
    row = rows_of(gold.kpi_deliveries(trips.limit(0), returns.limit(0), RUN))[0]
    assert row[:-1] == (0, 0, 0, None, None, None, 0, None, 0, 0, 0.0)
    assert gold.dim_date(trips.limit(0)).count() == 0


def test_missing_header_fails_before_any_work(spark):
    raw = trips_sheet(spark, [dict(r, archivo=FILE) for r in EDGE_TRIPS]).drop("Volumen")
    with pytest.raises(ValueError, match="Volumen"):
        bronze.bronze_trips(raw, RUN)


def test_unparsable_volume_fails(spark):
    raw = trips_sheet(spark, [dict(EDGE_TRIPS[0], archivo=FILE, Volumen="0,5")])
    b = bronze.bronze_trips(raw, RUN)
    with pytest.raises(ValueError, match="0,5"):
        silver.check_volumes(b)
    with pytest.raises(Exception):
        silver.silver_trips(b, RUN).collect()
