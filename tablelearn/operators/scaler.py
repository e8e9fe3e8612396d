"""Standardisation with training statistics.

The scale of a feature is its population standard deviation (dividing by the
row count, as scikit-learn's default scaler does); a constant feature keeps
scale 1 so it maps to 0 instead of NaN.  MLlib's ``StandardScaler`` uses the
sample deviation and does not centre by default, so it is not used here.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.functions.vectors import expr, is_finite_sql, num, q


@dataclass(frozen=True)
class ScalerModel:
    features: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]
    rows: int

    @property
    def scales(self) -> tuple[float, ...]:
        return tuple(s if s != 0.0 else 1.0 for s in self.stds)

    def expressions_sql(self, inputs: Sequence[str] | None = None) -> list[str]:
        """Standardised value of each feature; null where the input is not finite."""
        names = self.features if inputs is None else tuple(inputs)
        out = []
        for name, mean, scale in zip(names, self.means, self.scales, strict=True):
            x = f"CAST({q(name)} AS DOUBLE)"
            out.append(f"CASE WHEN {is_finite_sql(x)} THEN ({x} - {num(mean)}) / {num(scale)} END")
        return out

    def expressions(self, inputs: Sequence[str] | None = None) -> list[Column]:
        return [expr(e) for e in self.expressions_sql(inputs)]

    def transform(self, df: DataFrame, keep: Sequence[str] = (), outputs: Sequence[str] | None = None) -> DataFrame:
        """Project ``keep`` columns plus the standardised features (renamed to ``outputs``)."""
        outputs = self.features if outputs is None else tuple(outputs)
        cols = [F.col(c) for c in keep]
        cols += [expr(f"{e} AS {q(o)}") for e, o in zip(self.expressions_sql(), outputs, strict=True)]
        return df.select(*cols)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (f, m, s, sc) for f, m, s, sc in zip(self.features, self.means, self.stds, self.scales)
        ]
        schema = T.StructType(
            [
                T.StructField("feature", T.StringType(), False),
                T.StructField("mean", T.DoubleType(), True),
                T.StructField("std", T.DoubleType(), True),
                T.StructField("scale", T.DoubleType(), True),
            ]
        )
        return spark.createDataFrame(rows, schema)


def fit_scaler(df: DataFrame, features: Sequence[str]) -> ScalerModel:
    """Mean and population deviation of each feature over ``df`` in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(features):
        x = F.col(f).cast("double")
        aggs.append(F.avg(x).alias(f"_m{i}"))
        aggs.append(F.stddev_pop(x).alias(f"_s{i}"))
    row = df.agg(*aggs).first()
    rows = int(row["_rows"])
    if rows < 1:
        raise ValueError("cannot fit a scaler on zero training rows")
    means = tuple(float(row[f"_m{i}"]) for i in range(len(features)))
    stds = tuple(float(row[f"_s{i}"]) for i in range(len(features)))
    return ScalerModel(tuple(features), means, stds, rows)
