"""The stored refresh: ten tables, idempotent reruns, no later layer written
after a failure, and BI-ready CSV exports."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from lastmile import schemas
from lastmile.plans import refresh
from lastmile.plans.audit import audit_stored_layers
from lastmile.sources import sheets
from lastmile.sources.store import TableStore, table_inventory
from tests.helpers import rows_of, same_rows

RUN = "2026-03-03T06:00:00"


def run_refresh(spark, folder, store, trips=None):
    trips = trips if trips is not None else sheets.read_trips_sheet(spark, folder)
    return refresh.refresh_all_layers(
        store, trips, sheets.read_returns_sheet(spark, folder), RUN, os.path.join(store.root, "exports")
    )


def test_refresh_writes_ten_tables_and_reruns_identically(spark, small_dir, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    first = rows_of(run_refresh(spark, small_dir, store))
    assert len(first) == 10
    counts = {t: n for t, _, n in first}
    trips_n = sheets.read_trips_sheet(spark, small_dir).count()
    returns_n = sheets.read_returns_sheet(spark, small_dir).count()
    assert counts[schemas.BRONZE_TRIPS] == counts[schemas.SILVER_TRIPS] == counts[schemas.GOLD_FACT_TRIPS] == trips_n
    assert counts[schemas.BRONZE_RETURNS] == counts[schemas.SILVER_RETURNS] == returns_n
    assert counts[schemas.GOLD_KPI_DELIVERIES] == 1
    layers = {t: c for t, c, _ in first}
    assert layers[schemas.BRONZE_TRIPS] == "bronze" and layers[schemas.GOLD_DIM_DATE] == "gold"
    snapshot = {t: rows_of(store.read(t)) for t in store.names()}
    second = rows_of(run_refresh(spark, small_dir, store))
    assert second == first
    for t, rows in snapshot.items():
        assert same_rows(rows_of(store.read(t)), rows), t


def test_bad_volume_stops_before_silver_and_keeps_gold(spark, small_dir, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    run_refresh(spark, small_dir, store)
    gold_before = rows_of(store.read(schemas.GOLD_KPI_DELIVERIES))
    silver_before = store.read(schemas.SILVER_TRIPS).count()
    # A made-up comma-decimal volume on one row.
    broken = sheets.read_trips_sheet(spark, small_dir).withColumn(
        "Volumen", F.when(F.col("fila") == 2, F.lit("0,5")).otherwise(F.col("Volumen"))
    )
    with pytest.raises(ValueError, match="unparsable volume"):
        run_refresh(spark, small_dir, store, trips=broken)
    assert rows_of(store.read(schemas.GOLD_KPI_DELIVERIES)) == gold_before
    assert store.read(schemas.SILVER_TRIPS).count() == silver_before


def test_csv_export_format(spark, small_dir, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    run_refresh(spark, small_dir, store)
    export = os.path.join(store.root, "exports")
    kpi_file = glob.glob(os.path.join(export, schemas.GOLD_KPI_DELIVERIES, "*.csv"))
    assert kpi_file
    with open(kpi_file[0], encoding="utf-8") as fh:
        text = fh.read()
    header, line = text.splitlines()[:2]
    assert header.startswith("﻿total_viajes,")
    assert "E-" not in line and "E+" not in line
    fact_files = glob.glob(os.path.join(export, schemas.GOLD_FACT_TRIPS, "*.csv"))
    with open(fact_files[0], encoding="utf-8") as fh:
        fact_lines = fh.read().splitlines()
    for file in fact_files:
        with open(file, encoding="utf-8") as fh:
            assert fh.readline() == "\ufeff" + fact_lines[0].lstrip("\ufeff") + "\n"
    cells = " ".join(fact_lines[1:200])
    assert ("True" in cells or "False" in cells) and " true" not in cells
    counts = rows_of(refresh.export_gold_csv(store, os.path.join(scratch, "again")))
    inventory = {t: n for t, _, n in rows_of(table_inventory(store))}
    assert {t: n for t, n in counts} == {t: inventory[t] for t in schemas.GOLD_TABLES}
    back = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(
        os.path.join(export, schemas.GOLD_KPI_CLIENT)
    )
    assert back.count() == store.read(schemas.GOLD_KPI_CLIENT).count()


def test_audit_finds_layers_that_disagree(spark, small_dir, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    run_refresh(spark, small_dir, store)
    assert {r["comprobacion"]: r["cumple"] for r in audit_stored_layers(store).collect()} == dict.fromkeys(
        ["viajes", "devoluciones", "hechos", "calendario", "clientes", "patentes", "motivos", "a_tiempo"], True
    )
    store.write(schemas.GOLD_KPI_RETURNS, store.read(schemas.GOLD_KPI_DELIVERIES).where("false"))
    failed = {r["comprobacion"]: r["hallado"] for r in audit_stored_layers(store).collect() if not r["cumple"]}
    assert failed == {"motivos": 0}


def test_other_sessions_see_each_refresh_and_readers_finish(spark, scratch):
    writer, reader = TableStore(spark.newSession(), scratch), TableStore(spark, scratch)
    writer.write("gold_x", writer.spark.range(3))
    before = reader.read("gold_x")
    assert before.count() == 3
    writer.write("gold_x", writer.spark.range(5))
    assert reader.read("gold_x").count() == 5 and reader.names() == ["gold_x"]
    # Whoever opened the table earlier still reads what it was then.
    assert before.count() == 3
    with pytest.raises(FileNotFoundError):
        reader.read("gold_y")
