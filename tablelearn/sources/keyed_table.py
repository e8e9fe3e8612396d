"""A stored table with one row for each key, in which later versions replace earlier ones."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class KeyedTable:
    """Parquet files in buckets of keys; an upsert rewrites only the buckets it touches.

    Every upsert is a generation: it writes new files for its buckets, and then
    one small file that names the valid files of each bucket.  Until that file
    is there, readers see the table as it was, so an upsert that breaks off
    changes nothing and can be repeated.  A generation that is already in the
    table is not applied again.  Nothing is overwritten or deleted: files that
    are no longer valid stay for readers that still use them.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, version: str, buckets: int = 32) -> None:
        self.spark, self.path, self.key, self.version, self.buckets = spark, path.rstrip("/"), key, version, buckets

    def _valid(self) -> tuple[int, dict[int, str]]:
        """The last generation (-1 before the first) and the name under which each bucket was last written."""
        try:
            lists = self.spark.read.parquet(f"{self.path}/valid")
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return -1, {}
            raise
        last = lists.agg(F.max("generation")).first()[0]
        return last, {r["bucket"]: r["valid"] for r in lists.where(F.col("generation") == last).collect()}

    def _rows(self, valid: dict[int, str]) -> DataFrame | None:
        paths = [f"{self.path}/rows/written={name}/bucket={b}" for b, name in sorted(valid.items())]
        if not paths:
            return None
        return self.spark.read.option("basePath", f"{self.path}/rows").parquet(*paths).drop("written", "bucket")

    def read(self) -> DataFrame | None:
        """The current rows, with ``versions``, the number of different versions seen; None before the first upsert."""
        rows = self._rows(self._valid()[1])
        return None if rows is None else rows.withColumn("versions", F.size("_seen").cast("long")).drop("_seen")

    def upsert(self, rows: DataFrame, generation: int | None = None) -> list[int]:
        """Merge ``rows`` into the table and return the buckets that were rewritten.

        ``generation`` numbers the upsert, for a stream its batch; by default it
        is the next one.
        """
        last, valid = self._valid()
        generation = last + 1 if generation is None else generation
        if generation <= last:
            return []
        values = [c for c in rows.columns if c != self.key]
        new = rows.select(self.key, *values, F.array(self.version).alias("_seen"))
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        touched = sorted(r[0] for r in rows.select(bucket).distinct().collect())
        if not touched:
            return []
        old = self._rows({b: name for b, name in valid.items() if b in touched})
        if old is not None:
            new = new.unionByName(old)
        latest = new.groupBy(self.key).agg(
            F.max_by(F.struct(*values), self.version).alias("_row"), F.array_distinct(F.flatten(F.collect_set("_seen"))).alias("_seen")
        )
        merged = latest.select(self.key, "_row.*", "_seen", bucket.alias("bucket")).repartition("bucket")
        name = f"{generation}-{uuid.uuid4().hex[:12]}"
        merged.write.partitionBy("bucket").parquet(f"{self.path}/rows/written={name}")
        valid |= dict.fromkeys(touched, name)
        lists = self.spark.createDataFrame(list(valid.items()), "bucket int, valid string").coalesce(1)
        lists.write.mode("append").parquet(f"{self.path}/valid/generation={generation}")
        return touched
