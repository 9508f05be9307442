"""Incremental loads: a stop after any batch and a restart give the same
tables as one uninterrupted run; re-delivered workbooks replace rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lastmile import schemas
from lastmile.plans import bronze, incremental, silver
from lastmile.sources import sheets
from tests.helpers import rows_of, same_rows

RUN = "2026-03-03T00:00:00"


def sheet_map(spark, folder):
    return {
        schemas.TRIPS_SHEET: sheets.read_trips_sheet(spark, folder),
        schemas.RETURNS_SHEET: sheets.read_returns_sheet(spark, folder),
    }


def test_resume_after_stop_matches_one_run(spark, small_dir, scratch):
    deliveries = sheets.read_deliveries(spark, small_dir)
    cols = list(schemas.TRIP_HEADERS)
    whole = incremental.WorkbookLoader(spark, os.path.join(scratch, "whole"))
    # The whole backlog takes one pass.
    assert whole.run(deliveries, sheet_map(spark, small_dir)) == 1
    stopped = incremental.WorkbookLoader(spark, os.path.join(scratch, "stopped"))
    assert stopped.run(deliveries, sheet_map(spark, small_dir), batch_size=100, max_batches=1) == 1
    stopped.run(deliveries, sheet_map(spark, small_dir), batch_size=100)
    a = rows_of(whole.current(schemas.TRIPS_SHEET, cols))
    b = rows_of(stopped.current(schemas.TRIPS_SHEET, cols))
    assert same_rows(a, b)
    # Nothing pending: another run applies nothing and changes nothing.
    assert stopped.run(deliveries, sheet_map(spark, small_dir), batch_size=100) == 0
    # Every delivery was applied exactly once.
    log = stopped.batches.log()
    assert log.count() == deliveries.count() == log.select("carga_id").distinct().count()
    # One row per (archivo, fila) of delivered trip workbooks.
    delivered = deliveries.where(F.col("hoja") == schemas.TRIPS_SHEET).select("archivo").distinct()
    want = sheets.read_trips_sheet(spark, small_dir).join(delivered, "archivo").select("archivo", "fila").distinct().count()
    assert len(b) == want


def test_redelivery_replaces_rows(spark, small_dir, scratch):
    deliveries = sheets.read_deliveries(spark, small_dir)
    loader = incremental.WorkbookLoader(spark, os.path.join(scratch, "redelivery"))
    loader.run(deliveries, sheet_map(spark, small_dir), batch_size=1000)
    cols = list(schemas.TRIP_HEADERS)
    before = loader.current(schemas.TRIPS_SHEET, cols).count()
    again = deliveries.where(F.col("hoja") == schemas.TRIPS_SHEET).limit(3).withColumn(
        "carga_id", F.col("carga_id") + F.lit(10_000_000)
    ).withColumn("recibido_en", F.col("recibido_en") + F.expr("INTERVAL 30 DAYS"))
    loader.run(deliveries.unionByName(again), sheet_map(spark, small_dir), batch_size=1000)
    after = loader.current(schemas.TRIPS_SHEET, cols)
    assert after.count() == before
    assert after.where(F.col("carga_id") >= 10_000_000).count() > 0


def test_trip_state_is_order_free(spark, small_dir, scratch):
    trips = silver.silver_trips(bronze.bronze_trips(sheets.read_trips_sheet(spark, small_dir), RUN), RUN, keep=("_archivo",))
    deliveries = sheets.read_deliveries(spark, small_dir)
    forward = incremental.TripStateMerger(spark, os.path.join(scratch, "forward"))
    forward.run(deliveries, trips, batch_size=50)
    # Same deliveries arriving in reverse order: late files with older cut-offs.
    flipped = deliveries.withColumn("recibido_en", F.expr("timestamp_ntz'2100-01-01 00:00:00'") - (F.col("recibido_en") - F.expr("timestamp_ntz'2000-01-01 00:00:00'")))
    backward = incremental.TripStateMerger(spark, os.path.join(scratch, "backward"))
    backward.run(flipped, trips, batch_size=50)
    a, b = rows_of(forward.current()), rows_of(backward.current())
    assert same_rows(a, b)
    ok, quarantined = incremental.versioned_trips(trips, deliveries)
    assert len(a) == ok.select("suborden").distinct().count()
    assert ok.count() + quarantined.count() == trips.count()
    known = {r["archivo"] for r in deliveries.select("archivo").collect()}
    assert all(r["suborden"] is None or r["_archivo"] not in known for r in quarantined.collect())
