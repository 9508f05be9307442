"""The stored refresh: Bronze, Silver and Gold written in order with one
run time, CSV exports, and the table inventory.

Each layer is written only after the previous one succeeded, and every
check that can fail (required headers, unparsable volumes) runs before the
layer it guards is written.  Gold is built from the stored Silver, which
cuts the lineage back to the raw sheets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile import schemas
from lastmile.operators.columns import add_lineage, column
from lastmile.plans import bronze, gold, silver
from lastmile.sources.csv_export import export_csv
from lastmile.sources.store import TableStore, table_inventory
from lastmile.sources.workbooks import decode_received
from lastmile.plans.sql_parts import RUN_TS_SQL, SILVER_RETURNS_CTE, SILVER_TRIPS_CTE, row_seq_sql


def ingest_bronze_trips(store: TableStore, raw: DataFrame, run_ts: str) -> DataFrame:
    """Write ``bronze_viajes_diarios``; headers are checked before writing."""
    return store.write(schemas.BRONZE_TRIPS, bronze.bronze_trips(raw, run_ts))


def ingest_bronze_returns(store: TableStore, raw: DataFrame, run_ts: str) -> DataFrame:
    """Write ``bronze_devoluciones``."""
    return store.write(schemas.BRONZE_RETURNS, bronze.bronze_returns(raw, run_ts))


def land_workbooks(
    store: TableStore, books: DataFrame, sheet: str, headers: dict[str, str], table: str, source: str, run_ts: str
) -> DataFrame:
    """Write one sheet of the received workbooks as Bronze ``table``.

    ``headers`` maps the sheet's headers to Bronze names.  Workbooks that cannot
    be read are listed in ``<table>_ilegibles`` with the reason.  The decoded
    rows are stored first, so that each workbook is decoded once.
    """
    decoded = store.write(f"{table}_decodificado", decode_received(books, sheet, list(headers)))
    store.write(f"{table}_ilegibles", decoded.where(F.col("problema").isNotNull()).select("libro_id", "archivo", "problema"))
    rows = decoded.where(F.col("problema").isNull())
    landed = add_lineage(rows, source, run_ts, F.col("archivo"))
    names = [column(h).alias(n) for h, n in headers.items()]
    return store.write(table, landed.select("libro_id", "fila", *names, *schemas.LINEAGE_COLUMNS))


def refine_silver_trips(store: TableStore, bronze_trips: DataFrame, run_ts: str) -> DataFrame:
    """Write ``silver_viajes`` after checking every volume parses."""
    silver.check_volumes(bronze_trips)
    return store.write(schemas.SILVER_TRIPS, silver.silver_trips(bronze_trips, run_ts))


def refine_silver_returns(store: TableStore, bronze_returns: DataFrame, run_ts: str) -> DataFrame:
    """Write ``silver_devoluciones``."""
    return store.write(schemas.SILVER_RETURNS, silver.silver_returns(bronze_returns, run_ts))


def gold_tables(trips: DataFrame, returns: DataFrame, run_ts: str) -> dict[str, DataFrame]:
    """The six Gold tables, by stored name, in publishing order."""
    return {
        schemas.GOLD_KPI_DELIVERIES: gold.kpi_deliveries(trips, returns, run_ts),
        schemas.GOLD_KPI_CLIENT: gold.kpi_by_client(trips, run_ts),
        schemas.GOLD_KPI_VEHICLE: gold.kpi_by_vehicle(trips, run_ts),
        schemas.GOLD_KPI_RETURNS: gold.kpi_return_reasons(returns, run_ts),
        schemas.GOLD_DIM_DATE: gold.dim_date(trips),
        schemas.GOLD_FACT_TRIPS: gold.fact_trips(trips, run_ts),
    }


def write_gold(store: TableStore, trips: DataFrame, returns: DataFrame, run_ts: str) -> dict[str, DataFrame]:
    """Write the six Gold tables and return them as stored."""
    return {name: store.write(name, df) for name, df in gold_tables(trips, returns, run_ts).items()}


def _counts(store: TableStore, names: list[str]) -> DataFrame:
    inv = table_inventory(store)
    return inv.where(F.col("tabla").isin(names)).select("tabla", "filas")


def publish_gold_tables(
    store: TableStore, trips: DataFrame, returns: DataFrame, run_ts: str, export_dir: str
) -> DataFrame:
    """Write the six Gold tables, export them as CSV and return their row
    counts (tabla, filas)."""
    stored = write_gold(store, trips, returns, run_ts)
    export_csv(store.spark, stored, export_dir)
    return _counts(store, list(stored))


def export_gold_csv(store: TableStore, export_dir: str) -> DataFrame:
    """Export the stored Gold tables; (tabla, filas) counts lines read back."""
    stored = {name: store.read(name) for name in schemas.GOLD_TABLES}
    return export_csv(store.spark, stored, export_dir)


def refresh_all_layers(
    store: TableStore, trips_raw: DataFrame, returns_raw: DataFrame, run_ts: str, export_dir: str
) -> DataFrame:
    """Run Bronze, Silver and Gold in order with one run time, export the
    Gold CSVs and return the table inventory."""
    bt = ingest_bronze_trips(store, trips_raw, run_ts)
    br = ingest_bronze_returns(store, returns_raw, run_ts)
    st = refine_silver_trips(store, bt, run_ts)
    sr = refine_silver_returns(store, br, run_ts)
    publish_gold_tables(store, st, sr, run_ts, export_dir)
    return table_inventory(store)



# The same results stated in plain SQL over the landed tables, for the tests.

_TRIP_HEADER_LIST = ", ".join(f'v."{h}"' for h in schemas.TRIP_HEADERS)
_SILVER_TRIP_COLUMNS = (
    "row_seq, suborden, documento, estado, patente, empresa, id_ruta, posicion_ruta, centro_transporte, direccion, "
    "localidad, region, hora_inicio, hora_fin, fecha_inicio_ruta, fecha_pactada, fecha_entrega_real, fecha_estimada, "
    "comentario_no_entrega, motivo_no_entrega, lpn, lpn_container, commerce, parent_order, activa, volumen, "
    "dias_retraso, entrega_on_time, flag_no_entregado"
)

INGEST_BRONZE_TRIPS_SQL = f"""
SELECT CAST(f.r * 4294967296 + v.fila AS BIGINT) AS row_seq, {_TRIP_HEADER_LIST},
  {RUN_TS_SQL} AS _ingesta_timestamp, 'VIAJES_DIARIOS' AS _fuente, v.archivo AS _archivo
FROM viajes_diarios v LEFT JOIN {row_seq_sql('viajes_diarios')} f ON v.archivo = f.archivo
"""

INGEST_BRONZE_RETURNS_SQL = f"""
SELECT CAST(f.r * 4294967296 + d.fila AS BIGINT) AS row_seq, d.nro_recepcion, d.seller, d.nro_etiqueta, d.nro_oc,
  d.estado AS estado_recepcion, d.observaciones, d.patente, d.fecha_viaje, d.fecha_devolucion,
  d.estado_1 AS estado_devolucion, {RUN_TS_SQL} AS _ingesta_timestamp, 'DEVOLUCIONES' AS _fuente, d.archivo AS _archivo
FROM devoluciones d LEFT JOIN {row_seq_sql('devoluciones')} f ON d.archivo = f.archivo
"""

REFINE_SILVER_TRIPS_SQL = f"""
WITH {SILVER_TRIPS_CTE}
SELECT {_SILVER_TRIP_COLUMNS}, {RUN_TS_SQL} AS _silver_timestamp FROM silver
"""

REFINE_SILVER_RETURNS_SQL = f"""
WITH {SILVER_RETURNS_CTE}
SELECT row_seq, nro_recepcion, seller, nro_etiqueta, nro_oc, estado_recepcion, observaciones, patente,
  fecha_viaje, fecha_devolucion, estado_devolucion, dias_hasta_devolucion, {RUN_TS_SQL} AS _silver_timestamp
FROM silver_returns
"""

_GOLD_COUNTS = f"""
{SILVER_TRIPS_CTE}, {SILVER_RETURNS_CTE},
b AS (SELECT CAST(min(fecha_pactada) AS DATE) AS lo, CAST(max(fecha_pactada) AS DATE) AS hi FROM silver),
gold_counts AS (
  SELECT 'gold_kpi_entregas' AS tabla, 1 AS filas
  UNION ALL SELECT 'gold_kpi_por_commerce', count(DISTINCT commerce) FROM silver
  UNION ALL SELECT 'gold_kpi_por_patente', count(DISTINCT patente) FROM silver
  UNION ALL SELECT 'gold_kpi_devoluciones', count(DISTINCT observaciones) FROM silver_returns
  UNION ALL SELECT 'gold_dim_tiempo', coalesce(date_diff('day', lo, hi) + 1, 0) FROM b
  UNION ALL SELECT 'gold_fact_viajes', count(*) FROM silver
)
"""

PUBLISH_GOLD_TABLES_SQL = f"""
WITH {_GOLD_COUNTS}
SELECT tabla, CAST(filas AS BIGINT) AS filas FROM gold_counts ORDER BY tabla
"""

EXPORT_GOLD_CSV_SQL = PUBLISH_GOLD_TABLES_SQL

TABLE_INVENTORY_SQL = f"""
WITH {_GOLD_COUNTS},
all_counts AS (
  SELECT tabla, 'gold' AS capa, filas FROM gold_counts
  UNION ALL SELECT 'bronze_viajes_diarios', 'bronze', count(*) FROM viajes_diarios
  UNION ALL SELECT 'silver_viajes', 'silver', count(*) FROM viajes_diarios
  UNION ALL SELECT 'bronze_devoluciones', 'bronze', count(*) FROM devoluciones
  UNION ALL SELECT 'silver_devoluciones', 'silver', count(*) FROM devoluciones
)
SELECT tabla, capa, CAST(filas AS BIGINT) AS filas FROM all_counts ORDER BY tabla
"""

REFRESH_ALL_LAYERS_SQL = TABLE_INVENTORY_SQL
