"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold(doc_id, folds: int):
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def about(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of ``key``.

    Labels are few, so their counts are read on the driver; the rows stay
    where they are.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    chance = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / (1 << 30)
    chosen = F.lit(False)
    for r in counts:
        chosen = chosen | ((F.col(label) == r[label]) & (chance < per_label / r["count"]))
    return rows.where(chosen)
