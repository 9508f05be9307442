"""Sheet headers, their Silver names and the landed table layouts.

Column names stay Spanish because they are the interface of the stored tables
and of the BI model built on them; the Python API is in English.
"""

from __future__ import annotations

# Landing columns added by the workbook loader: file name and sheet row.
FILE_COLUMN = "archivo"
ROW_COLUMN = "fila"

TRIPS_SHEET = "VIAJES DIARIOS"
RETURNS_SHEET = "DEVOLUCIONES"

# Headers of the trips sheet, in sheet order, with their Silver names.
TRIP_HEADERS: dict[str, str] = {
    "Suborden": "suborden",
    "Do": "documento",
    "Estado": "estado",
    "Patente": "patente",
    "Empresa": "empresa",
    "Idruta": "id_ruta",
    "Posicionruta": "posicion_ruta",
    "Ct": "centro_transporte",
    "Direccion": "direccion",
    "Localidad": "localidad",
    "Region": "region",
    "Volumen": "volumen",
    "Horainicio": "hora_inicio",
    "Horafin": "hora_fin",
    "Fechainicioruta": "fecha_inicio_ruta",
    "Fechapactada": "fecha_pactada",
    "Fechaentregareal": "fecha_entrega_real",
    "Fechaestimada": "fecha_estimada",
    "Comentarionoentrega": "comentario_no_entrega",
    "Motivonoentrega": "motivo_no_entrega",
    "LPN": "lpn",
    "LPN_Container": "lpn_container",
    "Commerce": "commerce",
    "ParentOrder": "parent_order",
    "Activa": "activa",
}

# Headers of the returns sheet as landed (lower-case names; the second
# "Estado" header arrives as estado_1), with their Bronze/Silver names.
RETURN_HEADERS: dict[str, str] = {
    "nro_recepcion": "nro_recepcion",
    "seller": "seller",
    "nro_etiqueta": "nro_etiqueta",
    "nro_oc": "nro_oc",
    "estado": "estado_recepcion",
    "observaciones": "observaciones",
    "patente": "patente",
    "fecha_viaje": "fecha_viaje",
    "fecha_devolucion": "fecha_devolucion",
    "estado_1": "estado_devolucion",
}

# Workbook headers of the returns sheet, as the spreadsheet writes them
# (N° uses U+00B0, Nº uses U+00BA), and the landed names they become.
RETURN_WORKBOOK_HEADERS: dict[str, str] = {
    "N° Recepción": "nro_recepcion",
    "Seller": "seller",
    "Nº de Etiqueta": "nro_etiqueta",
    "Nº de OC": "nro_oc",
    "Estado": "estado",
    "Observaciones": "observaciones",
    "Patente": "patente",
    "Fecha viaje": "fecha_viaje",
    "Fecha devolución": "fecha_devolucion",
    "Estado_1": "estado_1",
}

TRIP_DATE_COLUMNS = ["fecha_inicio_ruta", "fecha_pactada", "fecha_entrega_real", "fecha_estimada"]
RETURN_DATE_COLUMNS = ["fecha_viaje", "fecha_devolucion"]
# Returns text fields that are stripped and title-cased in Silver.
RETURN_TITLED_COLUMNS = ["seller", "observaciones", "estado_recepcion", "estado_devolucion", "patente"]

LINEAGE_COLUMNS = ["_ingesta_timestamp", "_fuente", "_archivo"]
TRIPS_SOURCE = "VIAJES_DIARIOS"
RETURNS_SOURCE = "DEVOLUCIONES"

# Stored layer tables.
BRONZE_TRIPS = "bronze_viajes_diarios"
BRONZE_RETURNS = "bronze_devoluciones"
SILVER_TRIPS = "silver_viajes"
SILVER_RETURNS = "silver_devoluciones"
GOLD_KPI_DELIVERIES = "gold_kpi_entregas"
GOLD_KPI_CLIENT = "gold_kpi_por_commerce"
GOLD_KPI_VEHICLE = "gold_kpi_por_patente"
GOLD_KPI_RETURNS = "gold_kpi_devoluciones"
GOLD_DIM_DATE = "gold_dim_tiempo"
GOLD_FACT_TRIPS = "gold_fact_viajes"
GOLD_TABLES = [
    GOLD_KPI_DELIVERIES,
    GOLD_KPI_CLIENT,
    GOLD_KPI_VEHICLE,
    GOLD_KPI_RETURNS,
    GOLD_DIM_DATE,
    GOLD_FACT_TRIPS,
]

# Landed sheet tables and the workbook delivery log.
TRIPS_TABLE = "viajes_diarios"
RETURNS_TABLE = "devoluciones"
DELIVERIES_TABLE = "planillas"
# Workbook files received but not landed yet.
RECEIVED_TABLE = "libros_recibidos"
