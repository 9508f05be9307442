"""Bronze: the sheets as landed, every cell text, plus lineage and order.

No row is dropped and no cell is touched.  The only work is a projection and
the first-seen order key, whose file ranks are joined back by broadcast, so
Bronze adds no shuffle of sheet rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile import schemas
from lastmile.operators.columns import add_lineage, column, drop_unnamed_columns, rename_columns, require_columns
from lastmile.operators.sequencing import with_row_seq

_LANDING = (schemas.FILE_COLUMN, schemas.ROW_COLUMN)


def _land(df: DataFrame, sheet_columns: list[str], source: str, run_ts: str, order_key: bool) -> DataFrame:
    extras = [c for c in df.columns if c not in set(sheet_columns) and c not in _LANDING]
    if order_key:
        df = with_row_seq(df, schemas.FILE_COLUMN, schemas.ROW_COLUMN)
        seq = F.col("row_seq")
    else:
        # Aggregations that never order rows skip the rank join.
        seq = F.lit(None).cast("bigint").alias("row_seq")
    landed = df.select(
        seq,
        *[column(c) for c in sheet_columns],
        *[column(c) for c in extras],
        F.col(schemas.FILE_COLUMN).alias("_file"),
    )
    return add_lineage(landed, source, run_ts, F.col("_file")).drop("_file")


def bronze_trips(raw: DataFrame, run_ts: str, order_key: bool = True) -> DataFrame:
    """Land the trips sheet: 25 headers as text, lineage and ``row_seq``.

    Fails at once when a sheet header is missing; unknown extra columns pass
    through after the sheet columns.
    """
    require_columns(raw, [*_LANDING, *schemas.TRIP_HEADERS], "trips sheet")
    return _land(raw, list(schemas.TRIP_HEADERS), schemas.TRIPS_SOURCE, run_ts, order_key)


def bronze_returns(raw: DataFrame, run_ts: str, order_key: bool = True) -> DataFrame:
    """Land the returns sheet: renamed headers, blank headers dropped,
    cells as text, lineage and ``row_seq``."""
    require_columns(raw, [*_LANDING, *schemas.RETURN_HEADERS], "returns sheet")
    renamed = rename_columns(drop_unnamed_columns(raw), schemas.RETURN_HEADERS)
    return _land(renamed, list(schemas.RETURN_HEADERS.values()), schemas.RETURNS_SOURCE, run_ts, order_key)
