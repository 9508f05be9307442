"""Run a streaming aggregate to completion, or continuously, with its
result rewritten after every micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def sheet_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files of one sheet arriving at ``path``: a folder, or a glob
    pattern for files and folders."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_aggregate(
    aggregate: DataFrame,
    finish: Callable[[DataFrame], DataFrame],
    output_path: str,
    checkpoint_path: str,
    continuous_interval: str | None = None,
):
    """Start the streaming aggregate; after each micro-batch the finished
    complete result replaces the Parquet table at ``output_path``.

    Rewriting the whole result per batch makes a replayed batch harmless, so
    a restart from the checkpoint is exactly-once.  With no interval the
    query processes everything available and returns once done; with one it
    keeps running and the caller gets the running query.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(output_path)

    writer = (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write)
    )
    if continuous_interval:
        return writer.trigger(processingTime=continuous_interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
