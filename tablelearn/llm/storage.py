"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablelearn.session import fresh_dir


def stored(frame: DataFrame, **options: str) -> DataFrame:
    """Write ``frame`` to a new folder below ``spark.checkpoint.dir`` and return it as read from there.

    Like a checkpoint it cuts the lineage and outlives lost executors, but
    its columns are compressed.  ``options`` are those of the Parquet writer.
    """
    path = fresh_dir(frame.sparkSession, "stored")
    frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
