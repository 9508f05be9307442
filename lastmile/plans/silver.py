"""Silver: cleaned and typed sheets with derived delay and flags.

Pure projections over Bronze (no shuffle): names to snake_case, Unicode
strip and title case, dates parsed to ``timestamp_ntz``, a strict volume,
an exact boolean, floored delay days and two 0/1 flags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile import schemas
from lastmile.functions import (
    elapsed_days,
    is_decimal_text,
    on_time_flag,
    parse_boolean,
    parse_quoted_number,
    parse_timestamp,
    strip_text,
    title_case,
    undelivered_flag,
)
from lastmile.operators.columns import column, drop_metadata, stamp_layer

_TRIP_TEXT = [n for n in schemas.TRIP_HEADERS.values() if n != "volumen"]


def _clean_trip_column(name: str, header: str):
    src = column(header)
    if name in ("estado", "commerce"):
        return title_case(strip_text(src))
    if name == "region":
        return strip_text(src)
    if name in schemas.TRIP_DATE_COLUMNS:
        return parse_timestamp(src)
    if name == "activa":
        return parse_boolean(src)
    return src


def silver_trips(bronze: DataFrame, run_ts: str, keep: Sequence[str] = ()) -> DataFrame:
    """Clean and type Bronze trips.

    ``keep`` names lineage columns to carry along (for example ``_archivo``
    for jobs that version rows by workbook); by default lineage is dropped.
    An unparsable volume raises when the rows are computed.
    """
    headers = {v: k for k, v in schemas.TRIP_HEADERS.items()}
    extras = [
        c for c in bronze.columns
        if c not in set(schemas.TRIP_HEADERS) and c != "row_seq" and not c.startswith("_")
    ]
    cleaned = bronze.select(
        F.col("row_seq"),
        *[_clean_trip_column(n, headers[n]).alias(n) for n in _TRIP_TEXT],
        *[column(c) for c in extras],
        parse_quoted_number(column("Volumen")).alias("volumen"),
        *[column(c) for c in keep],
    )
    delay = elapsed_days("fecha_entrega_real", "fecha_pactada")
    derived = cleaned.withColumn("dias_retraso", delay)
    out = derived.withColumns(
        {
            "entrega_on_time": on_time_flag("dias_retraso"),
            "flag_no_entregado": undelivered_flag("estado"),
            "_silver_timestamp": F.lit(run_ts),
        }
    )
    if keep:
        order = [c for c in out.columns if c not in set(keep)] + list(keep)
        out = out.select(*[column(c) for c in order])
    return out


def unparsable_volumes(bronze: DataFrame) -> DataFrame:
    """Bronze rows whose volume is present but not a decimal."""
    vol = column("Volumen")
    return bronze.where(vol.isNotNull() & ~is_decimal_text(vol))


def check_volumes(bronze: DataFrame) -> None:
    """Fail before anything is written when any volume cannot be parsed.

    Runs one pruned scan of the volume column; ``limit(1)`` stops at the
    first bad value.
    """
    bad = unparsable_volumes(bronze).select("row_seq", "Volumen").limit(1).collect()
    if bad:
        raise ValueError(f"unparsable volume {bad[0]['Volumen']!r} (row_seq {bad[0]['row_seq']})")


def silver_returns(bronze: DataFrame, run_ts: str) -> DataFrame:
    """Clean and type Bronze returns: two dates, five titled text fields and
    whole days from the trip to the return."""
    titled = set(schemas.RETURN_TITLED_COLUMNS)
    dates = set(schemas.RETURN_DATE_COLUMNS)
    names = [c for c in drop_metadata(bronze).columns if c != "row_seq"]

    def clean(name: str):
        if name in titled:
            return title_case(strip_text(column(name)))
        if name in dates:
            return parse_timestamp(column(name))
        return column(name)

    out = bronze.select(F.col("row_seq"), *[clean(n).alias(n) for n in names])
    derived = out.withColumn("dias_hasta_devolucion", elapsed_days("fecha_devolucion", "fecha_viaje"))
    return stamp_layer(derived, "silver", run_ts)
