"""Rows built to reproduce the operation's published totals (1,013 trips,
275 returns, 7 vehicles, 10 routes); all of them are made up for the test."""

from __future__ import annotations

import pytest

from lastmile.plans import bronze, gold, reports, silver
from tests.helpers import rows_of
from tests.sheets import returns_sheet, trips_sheet

RUN = "2026-03-02T20:00:00"
# vehicle, trips, completed, pending, planned, routes
FLEET = [
    ("V1", 249, 249, 0, 0, 2),
    ("V2", 154, 28, 126, 0, 2),
    ("V3", 150, 18, 132, 0, 2),
    ("V4", 191, 95, 0, 96, 1),
    ("V5", 189, 93, 1, 95, 1),
    ("V6", 53, 22, 31, 0, 1),
    ("V7", 27, 25, 2, 0, 1),
]
REASONS = [("Cliente ausente", 133), ("Dirección incorrecta", 115), ("Sin moradores", 41), ("Zona de riesgo", 2), ("Reprogramado", 1)]


def build_trips():
    rows, n, route = [], 0, 0
    reasons = [name for name, k in REASONS for _ in range(k)]
    pending_seen = 0
    for plate, total, done, pending, planned, routes in FLEET:
        statuses = ["Terminado"] * done + ["Pendiente"] * pending + ["Planificado"] * planned
        assert len(statuses) == total
        for i, status in enumerate(statuses):
            n += 1
            reason = None
            if status == "Pendiente":
                reason = reasons[pending_seen]
                pending_seen += 1
            client_b = n in (250, 278)
            rows.append(dict(
                archivo="viajes_CT01_20260302_0.xlsx", fila=n + 1, Suborden=f"SO{n}", Estado=status, Patente=plate,
                Idruta=f"R{route + 1 + (i % routes)}", Region="Region 2" if plate == "V7" else "Region 1",
                Volumen="0.003" if client_b else ("2.72" if n == 1 else "0.05"),
                Fechapactada="2026-03-02 00:00:00", Fechaentregareal="2026-03-02 12:00:00",
                Commerce="Client B" if client_b else "Client A", Motivonoentrega=reason, Activa="True",
            ))
        route += routes
    return rows


def build_returns():
    return [
        dict(archivo="devoluciones_CT01_20260302_1.xlsx", fila=i + 2, nro_etiqueta=f"SO{i + 1}",
             observaciones="Tienda Errónea" if i < 231 else None,
             fecha_viaje="2026-03-02 00:00:00", fecha_devolucion="2026-03-03 00:00:00")
        for i in range(275)
    ]


@pytest.fixture(scope="module")
def layers(spark):
    trips = silver.silver_trips(bronze.bronze_trips(trips_sheet(spark, build_trips()), RUN), RUN)
    returns = silver.silver_returns(bronze.bronze_returns(returns_sheet(spark, build_returns()), RUN), RUN)
    return trips, returns


def test_headline_kpis(layers):
    trips, returns = layers
    row = rows_of(gold.kpi_deliveries(trips, returns, RUN))[0]
    assert row[:-1] == (1013, 530, 1013, 100.0, 47.68, 0.0, 275, 27.15, 10, 7, 53.226)


def test_client_scorecards(layers):
    trips, _ = layers
    got = rows_of(gold.kpi_by_client(trips, RUN).drop("_gold_timestamp"))
    assert got == [
        ("Client A", 1011, 1011, 100.0, 0.0, 482, 47.68, 53.22, 10, 7),
        ("Client B", 2, 2, 100.0, 0.0, 1, 50.0, 0.006, 1, 1),
    ]


def test_return_reasons_drop_missing_reason(layers):
    _, returns = layers
    assert rows_of(gold.kpi_return_reasons(returns, RUN).drop("_gold_timestamp")) == [("Tienda Errónea", 231, 1.0, 100.0)]
    mix = rows_of(reports.return_reason_mix(returns))
    assert mix == [("Tienda Errónea", 231, 84.0), ("Sin observación", 44, 16.0)]


def test_dashboard_breakdowns(layers):
    trips, returns = layers
    status = rows_of(reports.status_distribution(trips))
    assert [(s, n) for s, n, _ in status] == [("Terminado", 530), ("Pendiente", 292), ("Planificado", 191)]
    reasons = rows_of(reports.failure_reasons(trips))
    assert [(r, n) for r, n, _ in reasons] == [(name, k) for name, k in REASONS]
    assert rows_of(reports.top_failure_reason(trips)) == [("Cliente ausente", 133, 27.54)]
    regions = rows_of(reports.region_coverage(trips))
    assert [(r, n) for r, n, _ in regions] == [("Region 1", 986), ("Region 2", 27)]
    bands = {p: (n, u) for p, n, u, *_ in rows_of(reports.vehicle_failure_rates(trips))}
    assert bands == {"V1": (249, 0), "V2": (154, 126), "V3": (150, 132), "V4": (191, 96), "V5": (189, 96),
                     "V6": (53, 31), "V7": (27, 2)}
    assert rows_of(reports.completed_on_time_rate(trips)) == [(530, 530, 100.0)]
    cards = rows_of(reports.headline_cards(trips, returns))[0]
    assert cards[:5] == (1013, 530, 292, 191, 483)
