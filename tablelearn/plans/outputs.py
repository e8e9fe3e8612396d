"""Results that jobs leave in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame


def written(out_dir: str | None, name: str, result: DataFrame, **more: DataFrame) -> DataFrame:
    """Write ``result`` as ``name`` under ``out_dir``, return it as read from there, and write ``more`` tables beside it.

    Nothing is written without ``out_dir``, and nothing there is overwritten:
    a table that exists already is an error.  Tables in ``more`` may be
    functions of the result, which then read what was written.
    """
    if out_dir is None:
        return result
    result.write.parquet(f"{out_dir}/{name}")
    result = result.sparkSession.read.schema(result.schema).parquet(f"{out_dir}/{name}")
    for other, table in more.items():
        (table(result) if callable(table) else table).write.parquet(f"{out_dir}/{other}")
    return result
