"""Input checks run before fitting or scoring.

Models are fitted only on rows whose features are all finite and whose target
is present; everything else is listed with a reason so it can be inspected
rather than silently dropped.  Vectors stored as arrays must also have the
training width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.vectors import INF, all_finite

# Reasons a row is unusable, in the order they are checked.
ROW_REASONS = ("null_feature", "nan_feature", "infinite_feature", "null_target")

# Reasons a stored vector is unusable, in the order they are checked, then "ok".
VECTOR_REASONS = ("null_features", "wrong_width", "bad_element", "ok")


def usable(features: Sequence[str], target: str | None = None) -> Column:
    """Predicate for rows fit to train on: finite features and a present target."""
    cond = all_finite(list(features))
    if target is not None:
        cond = cond & F.col(target).isNotNull()
    return cond


def row_reason(features: Sequence[str], target: str | None = None) -> Column:
    """First reason a row is unusable, or null when it is usable."""
    cols = [F.col(f) for f in features]

    def any_of(pred):
        out = pred(cols[0])
        for c in cols[1:]:
            out = out | pred(c)
        return out

    expr = (
        F.when(any_of(lambda c: c.isNull()), F.lit("null_feature"))
        .when(any_of(lambda c: F.isnan(c)), F.lit("nan_feature"))
        .when(any_of(lambda c: F.abs(c) == F.lit(INF)), F.lit("infinite_feature"))
    )
    if target is not None:
        expr = expr.when(F.col(target).isNull(), F.lit("null_target"))
    return expr


def quarantine(df: DataFrame, key: str, features: Sequence[str], target: str | None = None) -> DataFrame:
    """(key, reason) for every unusable row; repeated rows each appear."""
    reason = row_reason(features, target)
    return df.select(F.col(key), reason.alias("reason")).where(F.col("reason").isNotNull())


def vector_reason(array_col: str, width: int) -> Column:
    """First reason a stored vector cannot be used, or 'ok'."""
    arr = F.col(array_col)
    elems = [F.get(arr, i) for i in range(width)]
    bad = elems[0].isNull() | F.isnan(elems[0]) | (F.abs(elems[0]) == F.lit(INF))
    for e in elems[1:]:
        bad = bad | e.isNull() | F.isnan(e) | (F.abs(e) == F.lit(INF))
    return (
        F.when(arr.isNull(), F.lit("null_features"))
        .when(F.size(arr) != F.lit(width), F.lit("wrong_width"))
        .when(bad, F.lit("bad_element"))
        .otherwise(F.lit("ok"))
    )


def vector_counts(spark: SparkSession, df: DataFrame, array_col: str, width: int) -> DataFrame:
    """One row per reason (all four always present) with its row count."""
    counted = df.select(vector_reason(array_col, width).alias("reason")).groupBy("reason").count()
    reasons = spark.createDataFrame([(r, i) for i, r in enumerate(VECTOR_REASONS)], "reason string, _o int")
    return (
        F.broadcast(reasons)
        .join(counted, "reason", "left")
        .select("reason", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("rows"), "_o")
        .orderBy("_o")
        .drop("_o")
    )


def require_width(array_col: str, width: int) -> Column:
    """The array itself, or a task failure for a wrong-width row (never a guess)."""
    arr = F.col(array_col)
    return F.when(
        arr.isNull() | (F.size(arr) == F.lit(width)), arr
    ).otherwise(F.raise_error(F.concat(F.lit(f"feature width must be {width}, got "), F.size(arr).cast("string"))))
