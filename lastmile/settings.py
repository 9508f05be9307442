"""Session-level settings the jobs read: run time, limits and shared folders.

Everything is read from the Spark session's configuration so a scheduler can
set it once per refresh (``spark.conf.set`` or ``--conf``).
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Run time stamped on every layer when the caller gives none.  A refresh
# should set ``spark.lastmile.runTs``; a fixed fallback keeps reruns identical.
RUN_TS_CONF = "spark.lastmile.runTs"
DEFAULT_RUN_TS = "1970-01-01T00:00:00"

# Root of the table store and of stream progress, on shared storage.
STORE_CONF = "spark.lastmile.storeDir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def run_ts(spark: SparkSession, value: str | None = None) -> str:
    if value is not None:
        return value
    return spark.conf.get(RUN_TS_CONF, DEFAULT_RUN_TS) or DEFAULT_RUN_TS


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stream progress.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    Only a local-mode session without one gets a fresh scratch folder, since
    there the local disk is the shared storage; on a cluster the setting is
    required.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="lastmile-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_CONF, folder)
    return folder


def store_dir(spark: SparkSession) -> str:
    """Root folder of the layer tables: ``spark.lastmile.storeDir``, or a
    ``lastmile_store`` folder inside the shared checkpoint folder.

    It must outlive the application: stream results and incremental load
    logs kept there are what a restarted job resumes from.
    """
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return os.path.join(checkpoint_dir(spark), "lastmile_store")
