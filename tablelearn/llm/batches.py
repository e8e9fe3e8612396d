"""Arrow batches inside tasks, cut so that a task's working arrays stay small."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablelearn.session import ship_package


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose ``column`` holds at most ``max_bytes`` (or one longer row)."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        row = 0
        while row < batch.num_rows:
            before = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(row, stop - row)
            row = stop


def utf8_rows(column: pa.Array) -> list[bytes | None]:
    """The rows of a string column as UTF-8 bytes."""
    return column.cast(pa.binary()).to_pylist()


def map_column(
    table: DataFrame, column: str, new: StructType, transform: Callable[[pa.Array], list[pa.Array]], max_bytes: int
) -> DataFrame:
    """Replace a string column by the ``new`` columns that ``transform`` makes of it, slice by slice, inside tasks.

    All other columns are kept, but for those that have the name of a new one.
    """
    ship_package(table.sparkSession)
    names = [f.name for f in new]
    taken = {n.lower() for n in [column, *names]}
    keep = ["`" + c.replace("`", "``") + "`" for c in table.columns if c.lower() not in taken]
    kept = F.struct(*keep) if keep else F.struct(F.lit(0).alias("none"))
    rows = table.select(kept.alias("kept"), F.col(column).alias("value"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "value", max_bytes):
            yield pa.RecordBatch.from_arrays([batch["kept"], *transform(batch["value"])], ["kept", *names])

    out = rows.mapInArrow(run, StructType([rows.schema["kept"], *new]))
    return out.select(*[F.col(f"kept.{c}") for c in keep], *names)
