"""Column functions against the cleaning rules they implement."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lastmile.functions import (
    calendar_attributes,
    elapsed_days,
    fold_accents,
    parse_boolean,
    parse_quoted_number,
    parse_timestamp,
    round_half_even,
    squeeze_spaces,
    strip_text,
    title_case,
)
from lastmile.functions.flags import on_time_flag, undelivered_flag


def one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_strip_removes_unicode_white_space(spark):
    values = [" a ", "\ta\t", " Norte ", " x y ", "\x1cz\x1f", "", None, "  "]
    assert one_column(spark, values, strip_text) == [v.strip() if v is not None else None for v in values]


def test_title_restarts_after_any_non_letter(spark):
    values = ["sin-moradores", "acme.com", "ab12cd", "TIENDA ERRÓNEA", " terminado ", "delmaña_shop", "a. b", None, ""]
    got = one_column(spark, values, title_case)
    assert got == [v.title() if v is not None else None for v in values]


LATIN = st.text(alphabet="abcdefghijklmnñopqrstuvwxyzáéíóúüABCDÉÑ0123456789 .-_'/,", max_size=20)


@settings(max_examples=60, deadline=None)
@given(st.lists(LATIN, min_size=1, max_size=20))
def test_title_and_strip_match_python_on_latin_text(spark, values):
    titled = one_column(spark, values, lambda c: title_case(strip_text(c)))
    assert titled == [v.strip().title() for v in values]


def test_dates_parse_iso_only(spark):
    values = [
        "2026-03-02", "2026-03-02 23:59:59", " 2026-03-02 10:00:00 ", "2026-02-30", "sin fecha",
        "02/03/2026 10:00", "2026-03-02T10:00:00", "2026-3-2", None, "",
    ]
    got = one_column(spark, values, parse_timestamp)
    assert got == [
        dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 2, 23, 59, 59), dt.datetime(2026, 3, 2, 10), None, None,
        None, None, None, None, None,
    ]


def test_volume_is_strict(spark):
    assert one_column(spark, ['"0.5"', ' "0.25" ', "1", None, "0.125"], parse_quoted_number) == [0.5, 0.25, 1.0, None, 0.125]
    for bad in ["0,5", "NaN", "1d", '""']:
        with pytest.raises(Exception):
            one_column(spark, [bad], parse_quoted_number)
    assert one_column(spark, ["0,5", "2"], lambda c: parse_quoted_number(c, strict=False)) == [None, 2.0]


def test_boolean_is_exact(spark):
    assert one_column(spark, ["True", "False", "true", "1", "yes", " True", None], parse_boolean) == [
        True, False, None, None, None, None, None
    ]


def test_days_are_floored_elapsed_time(spark):
    rows = [
        ("2026-03-02 00:00:00", "2026-03-02 23:59:59", 0),
        ("2026-03-02 00:00:00", "2026-03-03 00:00:00", 1),
        ("2026-03-02 00:00:00", "2026-03-01 23:00:00", -1),
        ("2026-03-02 23:00:00", "2026-03-03 01:00:00", 0),
        ("2026-03-02 00:00:00", "2026-02-28 00:00:00", -2),
    ]
    df = spark.createDataFrame(rows, "a string, b string, want long")
    out = df.select(elapsed_days(F.col("b").cast("timestamp_ntz"), F.col("a").cast("timestamp_ntz")).alias("d"), "want")
    assert all(r["d"] == r["want"] for r in out.collect())


def test_days_ignore_daylight_saving_changes(spark):
    # The session zone (America/Santiago) moved its clocks forward at
    # 2025-09-07 00:00; 24h30m on the wall clock is still one whole day.
    df = spark.createDataFrame([("2025-09-06 12:00:00", "2025-09-07 12:30:00"), ("2025-04-05 12:00:00", "2025-04-06 11:30:00")], "a string, b string")
    out = df.select(elapsed_days(F.col("b").cast("timestamp_ntz"), F.col("a").cast("timestamp_ntz")).alias("d"))
    assert [r["d"] for r in out.collect()] == [1, 0]


def test_flags_are_never_null(spark):
    df = spark.createDataFrame([(0, "Terminado"), (1, None), (None, "Pendiente"), (-3, "terminado")], "d long, e string")
    got = df.select(on_time_flag("d"), undelivered_flag("e")).collect()
    assert [tuple(r) for r in got] == [(1, 0), (0, 1), (0, 1), (1, 1)]


def test_rounding_matches_numpy_half_even(spark):
    values = [k / 20000 * 100 for k in range(0, 20001, 7)] + [3.125, 2.675, 0.125]
    got = one_column(spark, values, lambda c: round_half_even(c, 2), "double")
    assert got == [float(np.round(v, 2)) for v in values]
    assert one_column(spark, [3.125], lambda c: round_half_even(c, 2), "double") == [3.12]


def test_calendar_uses_iso_week_and_calendar_year(spark):
    df = spark.createDataFrame([(dt.date(2027, 1, 1),), (dt.date(2026, 3, 2),), (dt.date(2026, 3, 8),)], "d date")
    attrs = calendar_attributes("d")
    got = df.select(*[c.alias(n) for n, c in attrs.items()]).collect()
    assert (got[0]["anio"], got[0]["semana_anio"], got[0]["nombre_dia"]) == (2027, 53, "Friday")
    assert (got[1]["dia_semana"], got[1]["nombre_mes"], got[1]["es_fin_semana"]) == (0, "March", 0)
    assert (got[2]["dia_semana"], got[2]["es_fin_semana"], got[2]["anio_mes"]) == (6, 1, "2026-03")


def test_region_folding(spark):
    values = ["  Ñalotape   Valle ", "Nalotape Valle", "Ñalotape Valle", "Nalotape Valle", "Ñ" + "́" + "x"]
    got = one_column(spark, values, lambda c: fold_accents(squeeze_spaces(c)))
    assert got[:4] == ["Nalotape Valle"] * 4
    assert got[4] == "Nx"
