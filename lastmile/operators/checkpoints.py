"""Intermediate tables kept on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lastmile import settings


def kept(df: DataFrame) -> DataFrame:
    """Computes a table once and keeps it in the shared checkpoint folder.

    Later steps read the files, so they see the same rows every time and a
    lost executor costs no more than reading them again.
    """
    spark = df.sparkSession
    folder = settings.checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()
