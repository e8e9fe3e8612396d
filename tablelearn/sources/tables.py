"""Readers for the Parquet tables a job works on.

Every reader selects only the columns the job needs, so Spark prunes the
Parquet scan to them (``ReadSchema`` in ``explain``) and pushes later filters
into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READING_FEATURES = ("x1", "x2", "x3", "x4")

VISIT_COLUMNS = (
    "visit_id",
    "visitor_id",
    "started_at",
    "received_at",
    "referrer",
    "location",
    "read_faq",
    "pages_viewed",
    "subscription",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Training observations: reading_id, x1..x4, y, flag."""
    return read_table(spark, folder, "readings", ["reading_id", *READING_FEATURES, "y", "flag"])


def probes(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows to score: probe_id, x1..x4, y, flag."""
    return read_table(spark, folder, "probes", ["probe_id", *READING_FEATURES, "y", "flag"])


def shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Feature vectors for clustering: shape_id, features."""
    return read_table(spark, folder, "shapes", ["shape_id", "features"])


def visits(spark: SparkSession, folder: str) -> DataFrame:
    """Raw session deliveries, every version and repeat included."""
    return read_table(spark, folder, "visits", list(VISIT_COLUMNS))


def visit_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV export lines: export_name, line_no, line."""
    return read_table(spark, folder, "visit_exports", ["export_name", "line_no", "line"])


def run_configs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_configs")
