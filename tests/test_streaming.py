"""Streaming dashboards: results equal the batch reports once everything is
consumed, and a restart from saved progress counts every row exactly once."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lastmile.plans import bronze, reports, silver
from lastmile.sources import sheets
from lastmile.streaming import dashboards, runner
from tests.helpers import rows_of, same_rows

RUN = "2026-03-03T00:00:00"


def batch_bands(spark, landing):
    raw = spark.read.parquet(os.path.join(landing, "*.parquet"))
    trips = silver.silver_trips(bronze.bronze_trips(raw, RUN, order_key=False), RUN)
    return rows_of(reports.vehicle_failure_rates(trips))


def test_restart_counts_each_file_once(spark, small_dir, scratch):
    trips = sheets.read_trips_sheet(spark, small_dir)
    files = sorted(r[0] for r in trips.select("archivo").distinct().collect())
    first, second = files[: len(files) // 2], files[len(files) // 2 :]
    landing = os.path.join(scratch, "landing")
    trips.where(F.col("archivo").isin(first)).write.parquet(os.path.join(landing, "part_a"))
    schema = trips.schema
    output, progress = os.path.join(scratch, "result"), os.path.join(scratch, "progress")

    def run_once():
        raw = runner.sheet_stream(spark, os.path.join(landing, "*"), schema)
        state = dashboards.vehicle_band_state(dashboards.clean_trips(raw, RUN))
        runner.run_aggregate(state, dashboards.finish_vehicle_bands, output, progress)
        return rows_of(spark.read.parquet(output))

    got_first = run_once()
    assert same_rows(got_first, batch_bands(spark, os.path.join(landing, "part_a")))
    # Late file arrives (rows of earlier days included); restart from progress.
    trips.where(F.col("archivo").isin(second)).write.parquet(os.path.join(landing, "part_b"))
    got = run_once()
    all_rows = trips.where(F.col("archivo").isin(files))
    full = silver.silver_trips(bronze.bronze_trips(all_rows, RUN, order_key=False), RUN)
    assert same_rows(got, rows_of(reports.vehicle_failure_rates(full)))
    # A restart with nothing new changes nothing.
    assert same_rows(run_once(), got)


def test_daily_otd_stream_equals_batch(spark, small_dir, scratch):
    trips = sheets.read_trips_sheet(spark, small_dir)
    landing = os.path.join(scratch, "landing")
    trips.repartition(3).write.parquet(landing)
    raw = runner.sheet_stream(spark, landing, trips.schema, max_files_per_trigger=1)
    state = dashboards.daily_otd_state(dashboards.clean_trips(raw, RUN))
    output = os.path.join(scratch, "result")
    runner.run_aggregate(state, dashboards.finish_daily_otd, output, os.path.join(scratch, "progress"))
    full = silver.silver_trips(bronze.bronze_trips(trips, RUN, order_key=False), RUN)
    want = dashboards.finish_daily_otd(dashboards.daily_otd_state(full))
    assert same_rows(rows_of(spark.read.parquet(output)), rows_of(want))
