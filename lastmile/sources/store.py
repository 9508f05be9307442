"""The layer store: one folder per table under a root folder, with one Parquet
folder in it for every time the table was written.

A write replaces a table entirely, so reruns never append.  It becomes visible
when it is complete: whoever opens a table, in whatever session, gets the
latest complete version, and whoever is still reading an older one can finish,
since that stays in place.  Old versions may be removed once nobody reads them.

The latest version is also registered in the session's catalog, for SQL.  The
catalog database is named after the root, so two stores never share tables.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Versions sort by the time of their write.
VERSION_PREFIX = "version-"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = "lastmile_" + hashlib.sha1(self.root.encode("utf-8")).hexdigest()[:12]
        # The database lives in the store itself, not in the session's
        # default warehouse folder.
        location = self.root.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{location}'")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def _folders(self, path: str) -> list[str]:
        """Names of the folders in a folder on any of Spark's file systems."""
        where = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        files = where.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return [f.getPath().getName() for f in files.listStatus(where) if f.isDirectory()] if files.exists(where) else []

    def _latest(self, name: str) -> str | None:
        """Folder of the latest version that was written completely."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for version in sorted(self._folders(self.path(name)), reverse=True):
            done = jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/{version}/_SUCCESS")
            if version.startswith(VERSION_PREFIX) and done.getFileSystem(conf).exists(done):
                return f"{self.path(name)}/{version}"
        return None

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the stored table."""
        version = f"{self.path(name)}/{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("overwrite").format("parquet").option("compression", "zstd").option("path", version)
        writer.saveAsTable(self.qualified(name))
        return self.spark.read.parquet(version)

    def read(self, name: str) -> DataFrame:
        """The latest version of a stored table, whichever session wrote it."""
        version = self._latest(name)
        if version is None:
            raise FileNotFoundError(f"no table {name} in {self.root}")
        return self.spark.read.parquet(version)

    def names(self) -> list[str]:
        """Names of the tables stored so far by any session, sorted."""
        return sorted(name for name in self._folders(self.root) if self._latest(name))


def layer_of(name: str) -> str:
    """``bronze`` or ``silver`` by name prefix; any other table is Gold."""
    if name.startswith("bronze"):
        return "bronze"
    if name.startswith("silver"):
        return "silver"
    return "gold"


def table_inventory(store: TableStore) -> DataFrame:
    """One row per stored table: name, layer and row count.

    The loop is over table names only; each count is a Spark aggregate
    (answered from Parquet footers), combined into one result.
    """
    names = store.names()
    if not names:
        schema = "tabla string, capa string, filas bigint"
        return store.spark.createDataFrame([], schema)
    parts = [
        store.read(n).agg(F.count(F.lit(1)).alias("filas")).select(
            F.lit(n).alias("tabla"), F.lit(layer_of(n)).alias("capa"), F.col("filas")
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("tabla")
