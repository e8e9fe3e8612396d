"""Shared preparation of the numeric inputs: validity filters and standardisation.

Training readings are rows with four finite features and a present target;
repeated rows each count.  Probes and stored vectors are standardised with the
training statistics only, never their own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.vectors import array_columns
from tablelearn.operators.scaler import ScalerModel, fit_scaler
from tablelearn.operators.validation import usable, vector_reason
from tablelearn.sources import tables

FEATURES = list(tables.READING_FEATURES)

SHAPE_WIDTH = 7
SHAPE_FEATURES = [f"f{i}" for i in range(SHAPE_WIDTH)]


@dataclass
class Prepared:
    """Standardised training rows and query rows sharing one scaler."""

    scaler: ScalerModel
    train: DataFrame  # reading_id, x1..x4 (standardised), y, flag
    probes: DataFrame  # probe_id, x1..x4 (standardised, null where not finite), y, flag
    valid_probes: DataFrame  # probes whose four standardised features are all present

    @property
    def rows(self) -> int:
        return self.scaler.rows


def training_readings(spark: SparkSession, folder: str, target: str) -> DataFrame:
    return tables.readings(spark, folder).where(usable(FEATURES, target))


def prepare_readings(spark: SparkSession, folder: str, target: str = "y") -> Prepared:
    """Fit the scaler on usable readings and standardise both tables with it."""
    raw = training_readings(spark, folder, target)
    scaler = fit_scaler(raw, FEATURES)
    train = scaler.transform(raw, keep=["reading_id", "y", "flag"])
    pr = scaler.transform(tables.probes(spark, folder), keep=["probe_id", "y", "flag"])
    valid = pr.where(F.col("x1").isNotNull() & F.col("x2").isNotNull() & F.col("x3").isNotNull() & F.col("x4").isNotNull())
    return Prepared(scaler, train, pr, valid)


@dataclass
class PreparedShapes:
    scaler: ScalerModel
    shapes: DataFrame  # shape_id, f0..f6 standardised, valid rows only
    quarantine: DataFrame  # shape_id, reason for rows that cannot be used


def unrolled_shapes(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(valid shapes as shape_id, f0..f6; quarantined shape_id, reason)."""
    raw = tables.shapes(spark, folder).withColumn("_reason", vector_reason("features", SHAPE_WIDTH))
    valid = raw.where(F.col("_reason") == "ok").select("shape_id", *array_columns("features", SHAPE_WIDTH))
    bad = raw.where(F.col("_reason") != "ok").select("shape_id", F.col("_reason").alias("reason"))
    return valid, bad


def prepare_shapes(spark: SparkSession, folder: str, scaler: ScalerModel | None = None) -> PreparedShapes:
    """Valid 7-element shapes standardised with their own (or the given) statistics."""
    valid, bad = unrolled_shapes(spark, folder)
    if scaler is None:
        scaler = fit_scaler(valid, SHAPE_FEATURES)
    return PreparedShapes(scaler, scaler.transform(valid, keep=["shape_id"]), bad)
