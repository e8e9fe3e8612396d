"""Streaming readers and idempotent micro-batch sinks.

Every streaming job here writes each micro-batch into its own ``batch_id=N``
partition with a dynamic partition overwrite.  A batch replayed after a
restart (same offsets, recorded in the query checkpoint) rewrites exactly its
own partition, so the output holds every input row once, whatever the
batching and however often the query is stopped and restarted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablelearn.sources.tables import table_path


def read_stream(spark: SparkSession, folder: str, name: str, columns=None, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet table ``name`` of ``folder`` (a file or a folder of files)."""
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    if os.path.isdir(path) or "://" in path:
        df = reader.parquet(path)
    else:
        # A single file: match it with a one-file glob under its folder.
        df = reader.option("basePath", folder.rstrip("/")).parquet(path[:-1] + "[" + path[-1] + "]")
    return df if columns is None else df.select(*columns)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch as partition batch_id (replacing it if the batch is replayed)."""
    (df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id").parquet(path))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All written micro-batches (empty with ``schema`` before the first one)."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # no batch written yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema + ", batch_id long")
        raise


def run_available(query: StreamingQuery) -> None:
    """Wait for an availableNow query and surface its error, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
