"""Values that the landed sheets may hold some day: long decimals, local times
that a time zone skips, line breaks in plates, letters beyond Latin-1."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from lastmile import jobs
from lastmile.functions import fold_accents
from lastmile.operators.columns import dedupe_headers
from lastmile.operators.measures import volume_sum
from lastmile.plans import bronze, quality, silver
from lastmile.sources import sheets
from lastmile.sources.csv_export import BOM, export_csv
from lastmile.sources.store import TableStore
from tests.helpers import rows_of, same_rows

RUN = "2026-03-03T00:00:00"


def test_exported_values_survive_a_round_trip(spark, scratch):
    # The session's zone, America/Santiago, has no midnight on 2025-09-07.
    rows = [
        (1, 0.123456789012345, dt.datetime(2025, 9, 7), True),
        (2, 1e-13, None, False),
        (3, -1.5e9, dt.datetime(2025, 1, 1, 23, 59, 59), None),
        (4, 123456789.25, None, None),
        (5, 0.0, None, None),
    ]
    table = spark.createDataFrame(rows, "id int, volumen double, fecha timestamp_ntz, activa boolean").repartition(3)
    assert rows_of(export_csv(spark, {"t": table}, scratch)) == [("t", 5)]
    files = [f for f in os.listdir(os.path.join(scratch, "t")) if f.endswith(".csv")]
    read = {}
    for name in files:
        with open(os.path.join(scratch, "t", name), encoding="utf-8") as lines:
            assert next(lines) == f"{BOM}id,volumen,fecha,activa\n"
            read |= {int(cells[0]): cells[1:] for cells in (line.rstrip("\n").split(",") for line in lines)}
    assert {i: float(cells[0]) for i, cells in read.items()} == {r[0]: r[1] for r in rows}
    assert not any("E" in cells[0] for cells in read.values())
    assert read[1][1:] == ["2025-09-07 00:00:00", "True"] and read[2][1:] == ["", "False"]


def test_volume_totals_keep_every_digit(spark):
    table = spark.createDataFrame([(0.000000000123,), (20000000000.0,)], "v double")
    assert str(table.agg(volume_sum("v")).first()[0]).rstrip("0") == "20000000000.000000000123"


def test_numbered_headers_never_clash():
    assert dedupe_headers(["Estado", "Estado", "Estado_1", None, "Estado"]) == ["Estado", "Estado_2", "Estado_1", "", "Estado_3"]


def test_letters_of_any_script_lose_their_marks(spark):
    table = spark.createDataFrame([("ș ǎ ấ Ñuñoa",)], "t string")
    assert table.select(fold_accents("t")).first()[0] == "s a a Nunoa"


def test_plate_with_line_break_is_quarantined(spark, small_dir):
    sheet = sheets.read_trips_sheet(spark, small_dir).limit(20).withColumn("Patente", F.lit("ABCD12\n"))
    problems = quality.quarantine_bad_trip_rows(bronze.bronze_trips(sheet, RUN)).select("problemas").collect()
    assert len(problems) == 20 and all("patente_invalida" in r[0] for r in problems)


def test_deduplicated_trips_can_be_deduplicated_again(spark, small_dir):
    trips = silver.silver_trips(bronze.bronze_trips(sheets.read_trips_sheet(spark, small_dir), RUN), RUN)
    once = quality.dedupe_silver_trips(trips)
    assert once.columns == [*trips.columns, "copiado"]
    twice = quality.dedupe_silver_trips(once)
    assert same_rows(rows_of(twice.drop("copiado")), rows_of(once.drop("copiado")))
    assert twice.where("copiado != 1").count() == 0


def test_new_store_object_opens_tables_of_another_session(spark, scratch):
    store = TableStore(spark, scratch)
    store.write("silver_x", spark.range(3).toDF("n"))
    spark.sql(f"DROP TABLE {store.qualified('silver_x')}")  # as in a session that never wrote it
    later = TableStore(spark.newSession(), scratch)
    assert later.names() == ["silver_x"] and later.read("silver_x").count() == 3


def test_state_is_empty_without_deliveries(spark, small_dir, scratch):
    sheets.read_trips_sheet(spark, small_dir).write.parquet(f"{scratch}/viajes_diarios.parquet")
    sheets.read_deliveries(spark, small_dir).limit(0).write.parquet(f"{scratch}/planillas.parquet")
    assert jobs.upsert_latest_trip_state(spark, scratch).count() == 0


def test_stream_reads_a_folder_of_part_files(spark, small_dir, scratch):
    sheets.read_returns_sheet(spark, small_dir).repartition(3).write.parquet(f"{scratch}/devoluciones.parquet")
    parts, single = (jobs.streaming_return_reason_counts(spark, d) for d in (scratch, small_dir))
    assert same_rows(rows_of(parts), rows_of(single))
