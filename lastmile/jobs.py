"""Runnable jobs: each takes a Spark session and the folder holding the
landed tables (``viajes_diarios``, ``devoluciones``, ``planillas`` as
Parquet) and returns the job's result as a DataFrame.

The run time stamped on the layers comes from ``spark.lastmile.runTs`` unless it
is passed explicitly.  Jobs that only aggregate skip the first-seen order
key, which saves the file-rank join.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile import schemas, settings
from lastmile.plans import (
    approximate,
    audit,
    bronze,
    fleet,
    gold,
    history,
    incremental,
    live_scorecards,
    places,
    quality,
    reconciliation,
    refresh,
    reports,
    returned_orders,
    returned_status,
    scorecards,
    service_levels,
    silver,
)
from lastmile.sources import sheets
from lastmile.streaming import dashboards, runner, sightings
from lastmile.sources.store import TableStore


def bronze_trips_from(spark: SparkSession, source_dir: str, run_ts: str | None = None, order_key: bool = True) -> DataFrame:
    return bronze.bronze_trips(sheets.read_trips_sheet(spark, source_dir), settings.run_ts(spark, run_ts), order_key)


def bronze_returns_from(spark: SparkSession, source_dir: str, run_ts: str | None = None, order_key: bool = True) -> DataFrame:
    return bronze.bronze_returns(sheets.read_returns_sheet(spark, source_dir), settings.run_ts(spark, run_ts), order_key)


def silver_trips_from(
    spark: SparkSession, source_dir: str, run_ts: str | None = None, order_key: bool = True, keep: tuple[str, ...] = ()
) -> DataFrame:
    ts = settings.run_ts(spark, run_ts)
    return silver.silver_trips(bronze_trips_from(spark, source_dir, ts, order_key), ts, keep)


def silver_returns_from(spark: SparkSession, source_dir: str, run_ts: str | None = None, order_key: bool = True) -> DataFrame:
    ts = settings.run_ts(spark, run_ts)
    return silver.silver_returns(bronze_returns_from(spark, source_dir, ts, order_key), ts)


# Gold tables and the joins and rankings built on them.

def kpi_deliveries(spark: SparkSession, source_dir: str, run_ts: str | None = None) -> DataFrame:
    """Overall delivery KPIs in one row."""
    ts = settings.run_ts(spark, run_ts)
    trips = silver_trips_from(spark, source_dir, ts, order_key=False)
    returns = silver_returns_from(spark, source_dir, ts, order_key=False)
    return gold.kpi_deliveries(trips, returns, ts)


def return_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rows as a percentage of trip rows."""
    return gold.return_rate(sheets.read_trips_sheet(spark, source_dir), sheets.read_returns_sheet(spark, source_dir))


def kpi_long(spark: SparkSession, source_dir: str, run_ts: str | None = None) -> DataFrame:
    """The overall KPI row as metric/value rows."""
    return gold.kpi_long_rows(kpi_deliveries(spark, source_dir, run_ts))


def kpi_by_client(spark: SparkSession, source_dir: str, run_ts: str | None = None) -> DataFrame:
    """Scorecard per retail client."""
    ts = settings.run_ts(spark, run_ts)
    return gold.kpi_by_client(silver_trips_from(spark, source_dir, ts, order_key=False), ts)


def kpi_by_vehicle(spark: SparkSession, source_dir: str, run_ts: str | None = None) -> DataFrame:
    """Scorecard per vehicle plate with clients and regions in first-seen order."""
    ts = settings.run_ts(spark, run_ts)
    return gold.kpi_by_vehicle(silver_trips_from(spark, source_dir, ts), ts)


def kpi_return_reasons(spark: SparkSession, source_dir: str, run_ts: str | None = None) -> DataFrame:
    """Returns per cleaned reason with mean days and share."""
    ts = settings.run_ts(spark, run_ts)
    return gold.kpi_return_reasons(silver_returns_from(spark, source_dir, ts, order_key=False), ts)


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar dimension over the promised dates."""
    return gold.dim_date(silver_trips_from(spark, source_dir, order_key=False))


def fact_trips(spark: SparkSession, source_dir: str, run_ts: str | None = None) -> DataFrame:
    """Trip fact table with its calendar key."""
    ts = settings.run_ts(spark, run_ts)
    return gold.fact_trips(silver_trips_from(spark, source_dir, ts, order_key=False), ts)


def fact_with_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip facts with their calendar attributes."""
    trips = silver_trips_from(spark, source_dir, order_key=False)
    ts = settings.run_ts(spark)
    return gold.fact_with_calendar(gold.fact_trips(trips, ts), gold.dim_date(trips))


def fact_with_client_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip facts with their client's scorecard."""
    trips = silver_trips_from(spark, source_dir, order_key=False)
    ts = settings.run_ts(spark)
    return gold.fact_with_client_kpis(gold.fact_trips(trips, ts), gold.kpi_by_client(trips, ts))


def top_vehicles_by_otd(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten plates with the best on-time rate."""
    return gold.top_vehicles_by_otd(kpi_by_vehicle(spark, source_dir), 10)


def top_return_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five commonest cleaned return reasons."""
    return gold.top_return_reasons(silver_returns_from(spark, source_dir, order_key=False), 5)


# Reports and dashboard datasets.

def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data-quality summary of Silver trips."""
    return reports.quality_report(silver_trips_from(spark, source_dir, order_key=False))


def status_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per cleaned trip status."""
    return reports.status_value_counts(silver_trips_from(spark, source_dir, order_key=False))


def client_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per cleaned client name."""
    return reports.client_value_counts(silver_trips_from(spark, source_dir, order_key=False))


def distinct_clients_first_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct cleaned clients in first-seen order."""
    return reports.distinct_clients_first_seen(silver_trips_from(spark, source_dir))


def null_date_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null count of each parsed trip date."""
    return reports.null_date_counts(silver_trips_from(spark, source_dir, order_key=False))


def promised_date_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest and latest promised date-time."""
    return reports.promised_date_bounds(silver_trips_from(spark, source_dir, order_key=False))


def _first_trip_rows(spark: SparkSession, source_dir: str, n: int) -> DataFrame:
    """The first rows of the trips sheet as Bronze.  They hold the first
    workbooks of all, so ranking just their names gives the same ``row_seq``."""
    first = sheets.read_trips_sheet(spark, source_dir).orderBy(schemas.FILE_COLUMN, schemas.ROW_COLUMN).limit(n)
    return bronze.bronze_trips(first, settings.run_ts(spark))


def preview_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """First five Bronze trip rows in sheet order."""
    return reports.preview_trips(_first_trip_rows(spark, source_dir, 5), 5)


def headline_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard headline figures."""
    return reports.headline_cards(
        silver_trips_from(spark, source_dir, order_key=False), silver_returns_from(spark, source_dir, order_key=False)
    )


def status_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and share per cleaned status."""
    return reports.status_distribution(silver_trips_from(spark, source_dir, order_key=False))


def failure_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Undelivered trips per stated failure reason."""
    return reports.failure_reasons(silver_trips_from(spark, source_dir, order_key=False))


def top_failure_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """The leading failure reason, as an alert."""
    return reports.top_failure_reason(silver_trips_from(spark, source_dir, order_key=False))


def return_reason_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and share of every return reason."""
    return reports.return_reason_mix(silver_returns_from(spark, source_dir, order_key=False))


def vehicle_failure_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Undelivered and on-time rates with a severity band per plate."""
    return reports.vehicle_failure_rates(silver_trips_from(spark, source_dir, order_key=False), 25.0, 75.0)


def client_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clients side by side."""
    return reports.client_comparison(silver_trips_from(spark, source_dir, order_key=False))


def region_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and share per region."""
    return reports.region_coverage(silver_trips_from(spark, source_dir, order_key=False))


def trip_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Display sample of the first 20 trips."""
    return reports.trip_detail(silver.silver_trips(_first_trip_rows(spark, source_dir, 20), settings.run_ts(spark)), 20)


def completed_on_time_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time rate among completed trips."""
    return reports.completed_on_time_rate(silver_trips_from(spark, source_dir, order_key=False))


# Scorecards along other dimensions and series.

def kpi_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scorecard per region."""
    return scorecards.kpi_by_region(silver_trips_from(spark, source_dir, order_key=False))


def kpi_by_transport_centre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scorecard per transport centre."""
    return scorecards.kpi_by_transport_centre(silver_trips_from(spark, source_dir, order_key=False))


def kpi_by_carrier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scorecard per carrier company."""
    return scorecards.kpi_by_carrier(silver_trips_from(spark, source_dir, order_key=False))


def kpi_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scorecard per route."""
    return scorecards.kpi_by_route(silver_trips_from(spark, source_dir, order_key=False))


def otd_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly service level."""
    return scorecards.otd_by_month(silver_trips_from(spark, source_dir, order_key=False))


def otd_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service level per weekday."""
    return scorecards.otd_by_weekday(silver_trips_from(spark, source_dir, order_key=False))


def monthly_client_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client scorecard per promised month."""
    return scorecards.monthly_client_scorecard(silver_trips_from(spark, source_dir, order_key=False))


def vehicle_daily_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily load per plate."""
    return scorecards.vehicle_daily_load(silver_trips_from(spark, source_dir, order_key=False))


def daily_trip_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, failures and volume on every day of the promised span."""
    return scorecards.daily_trip_volume(silver_trips_from(spark, source_dir, order_key=False))


def delay_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per delay bucket."""
    return scorecards.delay_distribution(silver_trips_from(spark, source_dir, order_key=False))


def late_trips_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips delivered more than two days late."""
    return scorecards.late_trips_report(silver_trips_from(spark, source_dir), 2)


def dim_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Route dimension."""
    return scorecards.dim_route(silver_trips_from(spark, source_dir))


def failure_reasons_by_vehicle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Undelivered trips per plate and failure reason."""
    return scorecards.failure_reasons_by_vehicle(silver_trips_from(spark, source_dir, order_key=False))


def normalize_region_accents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw region names with their folded form."""
    return scorecards.normalize_region_accents(bronze_trips_from(spark, source_dir, order_key=False))


def approx_delay_percentiles_by_client(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate delay percentiles per client."""
    return approximate.approx_delay_percentiles_by_client(silver_trips_from(spark, source_dir, order_key=False))


def approx_distinct_counts_by_centre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct counts per transport centre."""
    return approximate.approx_distinct_counts_by_centre(silver_trips_from(spark, source_dir, order_key=False))


# Reconciliation and validation.

def returns_by_vehicle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip and return rows per folded plate."""
    return reconciliation.returns_by_vehicle(
        silver_trips_from(spark, source_dir, order_key=False), silver_returns_from(spark, source_dir, order_key=False)
    )


def returns_by_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returns per seller account."""
    return reconciliation.returns_by_seller(silver_returns_from(spark, source_dir, order_key=False))


def returns_without_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returns whose label matches no trip sub-order."""
    return reconciliation.returns_without_trip(
        bronze_returns_from(spark, source_dir), bronze_trips_from(spark, source_dir, order_key=False)
    )


def status_changes_between_sheets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sub-orders sent in several workbooks with first and last status."""
    trips = silver_trips_from(spark, source_dir, keep=("_archivo",))
    return reconciliation.status_changes_between_sheets(trips, sheets.read_deliveries(spark, source_dir))


def late_workbook_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late or out-of-order workbook deliveries."""
    return reconciliation.late_workbook_report(sheets.read_deliveries(spark, source_dir), 24.0)


def redelivered_workbooks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Workbooks delivered more than once."""
    return reconciliation.redelivered_workbooks(
        sheets.read_deliveries(spark, source_dir),
        sheets.read_trips_sheet(spark, source_dir),
        sheets.read_returns_sheet(spark, source_dir),
    )




# Stored layers, exports and inventory.  Each job writes into its own store
# folder under the session's store root, so jobs never see each other's tables.

QUARANTINE_TABLE = "silver_viajes_cuarentena"
DEDUPED_TABLE = "silver_viajes_sin_repetidos"


def job_store(spark: SparkSession, job: str, source_dir: str) -> TableStore:
    digest = hashlib.sha1(source_dir.encode("utf-8")).hexdigest()[:10]
    return TableStore(spark, f"{settings.store_dir(spark)}/{job}_{digest}")


def ingest_bronze_trips(spark: SparkSession, source_dir: str, run_ts: str | None = None) -> DataFrame:
    """Land the trips sheet as the stored Bronze trips table."""
    store = job_store(spark, "ingest_bronze_trips", source_dir)
    return refresh.ingest_bronze_trips(store, sheets.read_trips_sheet(spark, source_dir), settings.run_ts(spark, run_ts))


def ingest_bronze_returns(spark: SparkSession, source_dir: str, run_ts: str | None = None) -> DataFrame:
    """Land the returns sheet as the stored Bronze returns table."""
    store = job_store(spark, "ingest_bronze_returns", source_dir)
    return refresh.ingest_bronze_returns(store, sheets.read_returns_sheet(spark, source_dir), settings.run_ts(spark, run_ts))


def land_workbook_trips(spark: SparkSession, source_dir: str, run_ts: str | None = None) -> DataFrame:
    """Land the trips sheet of the received workbook files as Bronze."""
    headers = {h: h for h in schemas.TRIP_HEADERS}
    return refresh.land_workbooks(
        job_store(spark, "land_workbook_trips", source_dir), sheets.read_landed(spark, source_dir, schemas.RECEIVED_TABLE),
        schemas.TRIPS_SHEET, headers, schemas.BRONZE_TRIPS, schemas.TRIPS_SOURCE, settings.run_ts(spark, run_ts),
    )


def land_workbook_returns(spark: SparkSession, source_dir: str, run_ts: str | None = None) -> DataFrame:
    """Land the returns sheet of the received workbook files as Bronze."""
    headers = {h: schemas.RETURN_HEADERS[n] for h, n in schemas.RETURN_WORKBOOK_HEADERS.items()}
    return refresh.land_workbooks(
        job_store(spark, "land_workbook_returns", source_dir), sheets.read_landed(spark, source_dir, schemas.RECEIVED_TABLE),
        schemas.RETURNS_SHEET, headers, schemas.BRONZE_RETURNS, schemas.RETURNS_SOURCE, settings.run_ts(spark, run_ts),
    )


def refine_silver_trips(spark: SparkSession, source_dir: str, run_ts: str | None = None) -> DataFrame:
    """Clean and type trips into the stored Silver trips table."""
    ts = settings.run_ts(spark, run_ts)
    store = job_store(spark, "refine_silver_trips", source_dir)
    return refresh.refine_silver_trips(store, bronze_trips_from(spark, source_dir, ts), ts)


def refine_silver_returns(spark: SparkSession, source_dir: str, run_ts: str | None = None) -> DataFrame:
    """Clean and type returns into the stored Silver returns table."""
    ts = settings.run_ts(spark, run_ts)
    store = job_store(spark, "refine_silver_returns", source_dir)
    return refresh.refine_silver_returns(store, bronze_returns_from(spark, source_dir, ts), ts)


def publish_gold_tables(spark: SparkSession, source_dir: str, run_ts: str | None = None) -> DataFrame:
    """Build, store and export the six Gold tables; their row counts."""
    ts = settings.run_ts(spark, run_ts)
    store = job_store(spark, "publish_gold_tables", source_dir)
    trips = refresh.refine_silver_trips(store, bronze_trips_from(spark, source_dir, ts), ts)
    returns = refresh.refine_silver_returns(store, bronze_returns_from(spark, source_dir, ts), ts)
    return refresh.publish_gold_tables(store, trips, returns, ts, f"{store.root}/exports")


def export_gold_csv(spark: SparkSession, source_dir: str, run_ts: str | None = None) -> DataFrame:
    """Export the Gold tables as BI-ready CSV; data lines per table."""
    ts = settings.run_ts(spark, run_ts)
    store = job_store(spark, "export_gold_csv", source_dir)
    # Six tables are built from the stored layer, so the sheets are cleaned once.
    trips = refresh.refine_silver_trips(store, bronze_trips_from(spark, source_dir, ts), ts)
    returns = refresh.refine_silver_returns(store, bronze_returns_from(spark, source_dir, ts), ts)
    refresh.write_gold(store, trips, returns, ts)
    return refresh.export_gold_csv(store, f"{store.root}/exports")


def refresh_all_layers(spark: SparkSession, source_dir: str, run_ts: str | None = None) -> DataFrame:
    """The whole refresh; returns the table inventory."""
    ts = settings.run_ts(spark, run_ts)
    store = job_store(spark, "refresh_all_layers", source_dir)
    return refresh.refresh_all_layers(
        store, sheets.read_trips_sheet(spark, source_dir), sheets.read_returns_sheet(spark, source_dir), ts,
        f"{store.root}/exports",
    )


def table_inventory(spark: SparkSession, source_dir: str, run_ts: str | None = None) -> DataFrame:
    """The stored tables with their layer and row count after a refresh."""
    ts = settings.run_ts(spark, run_ts)
    store = job_store(spark, "table_inventory", source_dir)
    return refresh.refresh_all_layers(
        store, sheets.read_trips_sheet(spark, source_dir), sheets.read_returns_sheet(spark, source_dir), ts,
        f"{store.root}/exports",
    )


def quarantine_bad_trip_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the quarantine table of trip rows breaking a rule, with their
    problems, and return it; Bronze and Silver are left unchanged."""
    store = job_store(spark, "quarantine_bad_trip_rows", source_dir)
    return store.write(QUARANTINE_TABLE, quality.quarantine_bad_trip_rows(bronze_trips_from(spark, source_dir)))


def dedupe_silver_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write Silver trips with exact repeats collapsed and return their main
    columns."""
    store = job_store(spark, "dedupe_silver_trips", source_dir)
    return store.write(DEDUPED_TABLE, quality.dedupe_silver_trips(silver_trips_from(spark, source_dir))).select(
        "row_seq", "suborden", "estado", "patente", "commerce", "fecha_pactada", "fecha_entrega_real", "dias_retraso", "copiado"
    )


# Streaming dashboards: the sheets' landing folder read as a file stream.

def _stream_paths(spark: SparkSession, name: str, source_dir: str) -> tuple[str, str]:
    """Result table and stream progress of one job, side by side in the
    durable store so they can never disagree after a restart."""
    digest = hashlib.sha1(source_dir.encode("utf-8")).hexdigest()[:10]
    folder = f"{settings.store_dir(spark)}/streams/{name}_{digest}"
    return f"{folder}/result", f"{folder}/progress"


def _run_stream(spark, name, source_dir, table, build, finish, order):
    schema = sheets.read_landed(spark, source_dir, table).schema
    raw = runner.sheet_stream(spark, f"{source_dir}/{table}.parquet*", schema)
    output, progress = _stream_paths(spark, name, source_dir)
    runner.run_aggregate(build(raw), finish, output, progress)
    return spark.read.parquet(output).orderBy(*order)


def streaming_daily_otd(spark: SparkSession, source_dir: str, run_ts: str | None = None) -> DataFrame:
    """On-time delivery per promised day from the trips sheet as a stream."""
    ts = settings.run_ts(spark, run_ts)
    build = lambda raw: dashboards.daily_otd_state(dashboards.clean_trips(raw, ts))
    return _run_stream(spark, "streaming_daily_otd", source_dir, schemas.TRIPS_TABLE, build,
                       dashboards.finish_daily_otd, ["fecha"])


def streaming_vehicle_failure_bands(spark: SparkSession, source_dir: str, run_ts: str | None = None) -> DataFrame:
    """Undelivered rate and severity band per plate from the trips stream."""
    ts = settings.run_ts(spark, run_ts)
    build = lambda raw: dashboards.vehicle_band_state(dashboards.clean_trips(raw, ts))
    return _run_stream(spark, "streaming_vehicle_failure_bands", source_dir, schemas.TRIPS_TABLE, build,
                       dashboards.finish_vehicle_bands, [F.desc("pct_no_entregado"), F.asc("patente")])


def streaming_return_reason_counts(spark: SparkSession, source_dir: str, run_ts: str | None = None) -> DataFrame:
    """Return counts, mean days and share per cleaned reason from the returns stream."""
    ts = settings.run_ts(spark, run_ts)
    build = lambda raw: dashboards.return_reason_state(dashboards.clean_returns(raw, ts))
    return _run_stream(spark, "streaming_return_reason_counts", source_dir, schemas.RETURNS_TABLE, build,
                       dashboards.finish_return_reasons, [F.desc("cantidad"), F.asc("observaciones")])


def _arrived_trips(spark: SparkSession, name: str, source_dir: str, store) -> str:
    """Stream the trips sheet, cleaned and with workbook and sheet row, into
    ``store(rows, folder, batch)``; returns the folder."""
    schema = sheets.read_trips_sheet(spark, source_dir).schema
    raw = runner.sheet_stream(spark, f"{source_dir}/{schemas.TRIPS_TABLE}.parquet*", schema)
    ts = settings.run_ts(spark)
    landed = bronze.bronze_trips(raw.withColumn("_fila", F.col(schemas.ROW_COLUMN)), ts, order_key=False)
    folder, progress = _stream_paths(spark, name, source_dir)
    sightings.store_batches(
        silver.silver_trips(landed, ts, keep=("_archivo", "_fila")), lambda rows, batch: store(rows, folder, batch), progress
    )
    return folder


def streaming_hourly_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed deliveries per centre and hour, from the trips stream."""
    deliveries = sheets.read_deliveries(spark, source_dir)
    folder = _arrived_trips(
        spark, "streaming_hourly_deliveries", source_dir,
        lambda rows, folder, batch: sightings.HourlyDeliveries(folder).store(rows, deliveries, batch),
    )
    return sightings.HourlyDeliveries(folder).result(spark)


def stalled_order_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sub-orders whose status has not moved for three days, from the trips stream."""
    deliveries = sheets.read_deliveries(spark, source_dir)
    folder = _arrived_trips(
        spark, "stalled_order_alerts", source_dir,
        lambda rows, folder, batch: sightings.write_batch(sightings.order_sightings(rows, deliveries), folder, batch),
    )
    now = deliveries.agg(F.max("recibido_en")).first()[0]
    return sightings.stalled_order_alerts(spark.read.parquet(folder), now)


# Incremental loads driven by the workbook delivery log.

STATE_TABLE = "estado_viajes"
STATE_QUARANTINE_TABLE = "estado_viajes_cuarentena"


def _job_root(spark: SparkSession, job: str, source_dir: str) -> str:
    settings.checkpoint_dir(spark)
    return job_store(spark, job, source_dir).root


def incremental_ingest_workbooks(
    spark: SparkSession, source_dir: str, batch_size: int | None = None, max_batches: int | None = None
) -> DataFrame:
    """Apply workbook deliveries to Bronze in arrival order; the current
    trips Bronze (latest delivery of each workbook)."""
    loader = incremental.WorkbookLoader(spark, _job_root(spark, "incremental_ingest_workbooks", source_dir))
    loader.run(
        sheets.read_deliveries(spark, source_dir),
        {
            schemas.TRIPS_SHEET: sheets.read_trips_sheet(spark, source_dir),
            schemas.RETURNS_SHEET: sheets.read_returns_sheet(spark, source_dir),
        },
        batch_size,
        max_batches,
    )
    return loader.current(schemas.TRIPS_SHEET, list(schemas.TRIP_HEADERS))


def upsert_latest_trip_state(
    spark: SparkSession, source_dir: str, batch_size: int | None = None, max_batches: int | None = None
) -> DataFrame:
    """Merge delivered trip rows into the current state per sub-order and
    store it, with rows lacking a key or a delivery quarantined."""
    root = _job_root(spark, "upsert_latest_trip_state", source_dir)
    trips = silver_trips_from(spark, source_dir, keep=("_archivo",))
    deliveries = sheets.read_deliveries(spark, source_dir)
    merger = incremental.TripStateMerger(spark, root)
    merger.run(deliveries, trips, batch_size, max_batches)
    store = TableStore(spark, root)
    mergeable, quarantined = incremental.versioned_trips(trips, deliveries)
    store.write(STATE_QUARANTINE_TABLE, quarantined)
    # Before the first delivery the state is empty.
    nothing = incremental.merge_state(incremental.workbook_versions(mergeable.where(F.lit(False))))
    return store.write(STATE_TABLE, merger.current() or nothing)


def maintain_scorecards(
    spark: SparkSession, source_dir: str, batch_size: int | None = None, max_batches: int | None = None
) -> DataFrame:
    """Apply new deliveries to the stored client, carrier and vehicle scorecards."""
    cards = live_scorecards.LiveScorecards(spark, _job_root(spark, "maintain_scorecards", source_dir))
    trips = silver_trips_from(spark, source_dir, keep=("_archivo",))
    cards.run(sheets.read_deliveries(spark, source_dir), trips, batch_size, max_batches)
    return cards.current()


# Further scorecards of the same operation.

def carrier_monthly_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service level per carrier company and promised month."""
    return scorecards.carrier_monthly_scorecard(silver_trips_from(spark, source_dir, order_key=False))


def return_lag_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returns per bucket of days between trip and return."""
    return reconciliation.return_lag_distribution(silver_returns_from(spark, source_dir, order_key=False))


# History of sub-orders, and returns matched to their trips.

HISTORY_TABLE = "historial_estados"
FACT_RETURNS_TABLE = "gold_fact_devoluciones"


def _sent_trips(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return silver_trips_from(spark, source_dir, keep=("_archivo",)), sheets.read_deliveries(spark, source_dir)


def trip_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the periods of equal status of every sub-order."""
    store = job_store(spark, "trip_status_history", source_dir)
    return store.write(HISTORY_TABLE, history.trip_status_history(*_sent_trips(spark, source_dir)))


def first_attempt_success_by_carrier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sub-orders delivered at the first attempt, later or not, per carrier."""
    return history.first_attempt_success_by_carrier(*_sent_trips(spark, source_dir))


def open_orders_by_centre_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open sub-orders per transport centre at the end of every day."""
    return history.open_orders_by_centre_day(*_sent_trips(spark, source_dir))


def status_when_returned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every return with the status its sub-order had at that moment."""
    return returned_status.status_when_returned(*_sent_trips(spark, source_dir), silver_returns_from(spark, source_dir))


def on_time_in_full_by_client(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each client's orders delivered complete and on time."""
    return service_levels.on_time_in_full_by_client(*_sent_trips(spark, source_dir))


def service_level_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service level of the operation, its centres, their carriers and routes."""
    return service_levels.service_level_subtotals(silver_trips_from(spark, source_dir, order_key=False))


def carrier_service_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day on which each carrier's on-time rate began to fall."""
    return service_levels.carrier_service_breaks(silver_trips_from(spark, source_dir, order_key=False))


def double_booked_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles on two or more routes at the same time."""
    return fleet.double_booked_vehicles(silver_trips_from(spark, source_dir, order_key=False))


FLEET_TABLE = "resumen_flota_diario"


def active_fleet_trailing_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles and routes in use over the last week, four weeks and quarter, per
    centre and day, from daily summaries that are stored first."""
    store = job_store(spark, "active_fleet_trailing_days", source_dir)
    summaries = store.write(FLEET_TABLE, fleet.daily_fleet(silver_trips_from(spark, source_dir, order_key=False)))
    return fleet.active_fleet_trailing_days(summaries)


def same_place_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spellings of each street with the place they mean and its failed deliveries."""
    return places.same_place_addresses(silver_trips_from(spark, source_dir, order_key=False))


def missing_workbooks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days and weeks for which a centre sent no workbook."""
    return reconciliation.missing_workbooks(sheets.read_deliveries(spark, source_dir))


def fact_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the return facts with the attributes of their trips."""
    store = job_store(spark, "fact_returns", source_dir)
    facts = returned_orders.fact_returns(silver_trips_from(spark, source_dir), silver_returns_from(spark, source_dir))
    return store.write(FACT_RETURNS_TABLE, facts)


def return_rate_by_client(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each client's sub-orders that came back."""
    return returned_orders.return_rate_by_client(
        silver_trips_from(spark, source_dir), silver_returns_from(spark, source_dir, order_key=False)
    )


def route_stop_sequence_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routes with repeated or skipped stop numbers."""
    return quality.route_stop_sequence_check(silver_trips_from(spark, source_dir, order_key=False))


def audit_stored_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the layers that ``refresh_all_layers`` has stored agree."""
    return audit.audit_stored_layers(job_store(spark, "refresh_all_layers", source_dir))
