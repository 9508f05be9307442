"""Projection helpers: renames, header fixes, lineage and layer stamps."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Back-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    return F.col(quoted(name))


def require_columns(df: DataFrame, required: Iterable[str], what: str) -> None:
    """Fail before any work is scheduled when a required header is missing.

    Names are compared exactly and case-sensitively, unlike Spark's own
    resolution, which ignores case by default.
    """
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{what}: missing required columns {missing}")


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by exact, case-sensitive name; names not present are ignored."""
    exprs = [column(c).alias(mapping.get(c, c)) for c in df.columns]
    return df.select(*exprs)


def dedupe_headers(names: Sequence[str | None], sep: str = "_") -> list[str]:
    """Tell repeated headers apart by position: ``Estado``, ``Estado_1``, ...

    Blank headers become ``""`` so that :func:`drop_unnamed_columns` can
    remove them; they are never numbered.
    """
    taken = {str(n) for n in names if n is not None}
    seen: dict[str, int] = {}
    out = []
    for raw in names:
        name = "" if raw is None else str(raw)
        if not name.strip():
            out.append("")
            continue
        n = seen.get(name, 0)
        # A number that makes another header's name is passed over.
        while n and f"{name}{sep}{n}" in taken:
            n += 1
        seen[name] = n + 1
        out.append(name if n == 0 else f"{name}{sep}{n}")
    return out


def drop_unnamed_columns(df: DataFrame) -> DataFrame:
    """Remove columns whose header is blank."""
    keep = [c for c in df.columns if c.strip()]
    return df.select(*[column(c) for c in keep])


def add_lineage(df: DataFrame, source: str, run_ts: str, file_col: Column) -> DataFrame:
    """Append ``_ingesta_timestamp``, ``_fuente`` and ``_archivo``."""
    return df.withColumns(
        {
            "_ingesta_timestamp": F.lit(run_ts),
            "_fuente": F.lit(source),
            "_archivo": file_col,
        }
    )


def stamp_layer(df: DataFrame, layer: str, run_ts: str) -> DataFrame:
    """Append ``_<layer>_timestamp`` with the run time of the refresh."""
    return df.withColumn(f"_{layer}_timestamp", F.lit(run_ts))


def drop_metadata(df: DataFrame, prefix: str = "_") -> DataFrame:
    """Drop every column whose name starts with ``prefix``."""
    return df.select(*[column(c) for c in df.columns if not c.startswith(prefix)])


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()) -> DataFrame:
    """Keep the named columns in the given order, or all but ``drop``."""
    names = list(keep) if keep is not None else [c for c in df.columns if c not in set(drop)]
    return df.select(*[column(c) for c in names])


def map_columns(df: DataFrame, names: Iterable[str], fn: Callable[[Column], Column]) -> DataFrame:
    """Apply one cleaner to each named column that is present, in one projection."""
    present = set(df.columns)
    return df.withColumns({n: fn(column(n)) for n in names if n in present})
