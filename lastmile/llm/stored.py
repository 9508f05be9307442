"""Folders for what a query stores on its way."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from lastmile import settings


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder on shared storage that goes when the application ends."""
    path = f"{settings.store_dir(spark)}/{name}/{uuid.uuid4().hex}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return path
