"""Quality figures: accuracy and the squared-correlation r-squared.

r-squared here is the squared Pearson correlation of prediction and target,
so it ignores the offset, scale and sign of the predictions (unlike MLlib's
``RegressionEvaluator``, which reports 1 - SSE/SST).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.vectors import is_finite


def to_binary(prediction: Column, signed: bool) -> Column:
    """Map a sign class to 0/1: -1 -> 0, +1 -> 1, and 0 (no class) -> -1, which matches no label.

    Unsigned 0/1 predictions pass through unchanged.
    """
    if not signed:
        return prediction
    return F.when(prediction == -1, F.lit(0)).when(prediction == 1, F.lit(1)).when(
        prediction.isNotNull(), F.lit(-1)
    )


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row (rows, accuracy) over rows with both a label and a prediction."""
    scored = df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"),
    )


def r2(df: DataFrame, target: str = "y", prediction: str = "prediction") -> DataFrame:
    """One row (rows, r2): cov^2 / (var * var) over rows where both values are finite.

    Null when fewer than two rows or when either side is constant.
    """
    scored = df.where(is_finite(F.col(target)) & is_finite(F.col(prediction)))
    y = F.col(target).cast("double")
    p = F.col(prediction).cast("double")
    agg = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.covar_pop(y, p).alias("_c"),
        F.var_pop(y).alias("_vy"),
        F.var_pop(p).alias("_vp"),
    )
    denom = F.col("_vy") * F.col("_vp")
    value = F.when(
        (F.col("rows") >= 2) & (F.col("_vy") > 0) & (F.col("_vp") > 0),
        F.try_divide(F.col("_c") * F.col("_c"), denom),
    )
    return agg.select("rows", value.alias("r2"))
