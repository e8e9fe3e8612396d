"""Class mixes and their impurity.

Pairwise gini is sum over class pairs i<j of pi*pj, which equals
(1 - sum p^2) / 2: half the textbook Gini index.  Entropy is -sum p log2 p.
Both are computed from per-class counts, so a group of any size costs one
small aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def class_distribution(df: DataFrame, group: str, label: str) -> DataFrame:
    """(group, label, rows, share): count of each label in each group and its share of the group."""
    counts = df.groupBy(group, label).agg(F.count(F.lit(1)).alias("rows"))
    # The window sees one row per (group, class), never the raw rows.
    total = F.sum("rows").over(Window.partitionBy(group))
    return counts.select(group, label, "rows", (F.col("rows") / total).alias("share"))


def gini_of_counts(counts: Column, total: Column) -> Column:
    """Pairwise gini from an array of class counts and their total."""
    return (F.lit(1.0) - F.aggregate(counts, F.lit(0.0), lambda acc, c: acc + (c / total) * (c / total))) / 2.0


def entropy_of_counts(counts: Column, total: Column) -> Column:
    """-sum p log2 p from an array of class counts (zero counts contribute 0)."""
    return -F.aggregate(
        counts, F.lit(0.0), lambda acc, c: acc + F.when(c > 0, (c / total) * F.log2(c / total)).otherwise(0.0)
    )


def group_impurity(df: DataFrame, group: str, label: str) -> DataFrame:
    """(group, rows, classes, gini, entropy) per group."""
    counts = df.groupBy(group, label).agg(F.count(F.lit(1)).alias("n"))
    per = counts.groupBy(group).agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).cast("int").alias("classes"),
        F.collect_list(F.col("n").cast("double")).alias("_c"),
    )
    total = F.col("rows").cast("double")
    # The lists hold one count per class present, so they are as long as the label set.
    return per.select(
        group,
        F.col("rows").cast("long").alias("rows"),
        "classes",
        (gini_of_counts(F.col("_c"), total) + F.lit(0.0)).alias("gini"),
        (entropy_of_counts(F.col("_c"), total) + F.lit(0.0)).alias("entropy"),
    )
