"""Streaming sources and the micro-batch driver shared by the streaming jobs.

Extract exports arrive as Parquet files; a stream reads a folder (or a file
pattern) of them with the extract's fixed schema.  Jobs process everything
available and stop (``availableNow``), and keep their progress in a
checkpoint in the shared folder, so a restarted job neither loses nor
repeats a batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salesmart.schemas import EXTRACT_SCHEMAS


def extract_stream(
    spark: SparkSession,
    source_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files of one extract: ``<source_dir>/<name>.parquet`` or the parts inside it.

    A folder whose files arrive over time (one file per export) works the
    same way: each new file is picked up by the next micro-batch.
    """
    reader = spark.readStream.schema(EXTRACT_SCHEMAS[name]).option("basePath", source_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A file stream needs a glob when it reads one file; ``[e]rp_orders`` matches
    # only ``erp_orders`` itself and lets the extract folder be the base path.
    pattern = f"[{name[0]}]{name[1:]}.parquet"
    return reader.parquet(f"{source_dir.rstrip('/')}/{pattern}")


def folder_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a landing folder of Parquet files of one extract."""
    reader = spark.readStream.schema(EXTRACT_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def drain(
    stream: DataFrame,
    checkpoint: str,
    batch: Callable[[DataFrame, int], None] | None = None,
    sink: str | None = None,
    query_name: str | None = None,
) -> None:
    """Run a stream until everything available is processed, then stop.

    Either ``batch`` (a foreachBatch function) or ``sink`` (a Parquet folder
    to append to, exactly once through the file sink's log) must be given.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if query_name:
        writer = writer.queryName(query_name)
    if batch is not None:
        query = writer.foreachBatch(batch).start()
    else:
        query = writer.format("parquet").outputMode("append").start(sink)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
