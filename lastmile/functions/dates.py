"""Date arithmetic, date keys and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastmile.functions._col import ColumnOrName, as_col

MICROS_PER_DAY = 86_400_000_000


def _micros_of_day(ts: Column) -> Column:
    seconds = F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)
    return (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("bigint") * F.lit(1_000_000) + seconds.cast("bigint")


def wall_clock_micros(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Microseconds from ``start`` to ``end`` on the wall clock.

    Built from calendar days and time of day of the ``timestamp_ntz``
    values, never through a zoned timestamp, so a daylight-saving change in
    the session time zone cannot add or remove an hour.
    """
    s, e = as_col(start), as_col(end)
    days = F.datediff(F.to_date(e), F.to_date(s)).cast("bigint")
    return days * F.lit(MICROS_PER_DAY) + (_micros_of_day(e) - _micros_of_day(s))


def elapsed_days(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Whole days elapsed from ``start`` to ``end``, floored and signed.

    One hour early gives -1 and 23:59 late gives 0.  ``datediff`` would count
    midnights and ``timestampdiff(DAY)`` truncates towards zero; this floors.
    Null when either side is null.
    """
    # The difference is referenced once, so a filter on the result (which
    # Spark evaluates without sharing subexpressions) parses each date once.
    # The double quotient floors exactly: times carry whole seconds and
    # stay within years 1..9999, far from the precision limit.
    return F.floor(wall_clock_micros(start, end) / F.lit(float(MICROS_PER_DAY))).cast("bigint")


def date_key(c: ColumnOrName) -> Column:
    """``yyyy-MM-dd`` text of a timestamp or date; null stays null."""
    return F.date_format(as_col(c), "yyyy-MM-dd")


def timestamp_text(c: ColumnOrName) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a timestamp, for storage and export."""
    return F.date_format(as_col(c), "yyyy-MM-dd HH:mm:ss")


def weekday_index(c: ColumnOrName) -> Column:
    """0 for Monday up to 6 for Sunday (``dayofweek`` starts on Sunday at 1)."""
    return F.weekday(as_col(c)).cast("int")


def calendar_attributes(day: ColumnOrName) -> dict[str, Column]:
    """Calendar columns of a date, keyed by output name, in output order.

    Names are English.  ``semana_anio`` is the ISO-8601 week while ``anio`` is
    the calendar year, so 2027-01-01 is week 53 of 2027.
    """
    d = as_col(day)
    dow = weekday_index(d)
    return {
        "fecha": date_key(d),
        "anio": F.year(d).cast("int"),
        "mes": F.month(d).cast("int"),
        "nombre_mes": F.date_format(d, "MMMM"),
        "dia": F.dayofmonth(d).cast("int"),
        "dia_semana": dow,
        "nombre_dia": F.date_format(d, "EEEE"),
        "semana_anio": F.weekofyear(d).cast("int"),
        "trimestre": F.quarter(d).cast("int"),
        "es_fin_semana": F.when(dow >= 5, 1).otherwise(0).cast("int"),
        "anio_mes": F.date_format(d, "yyyy-MM"),
    }
