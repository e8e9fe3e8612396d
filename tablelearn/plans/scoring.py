"""Quality figures of the default classifier and regressor on the probes.

``score_accuracy`` scores the k-nearest-neighbour classifier's predictions and
``score_r2`` the k-nearest-neighbour regressor's; both accept any other
(probe_id, prediction) table through ``feature_jobs.score_accuracy_of`` and
``score_r2_of``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelearn.plans import feature_jobs, neighbor_jobs


def score_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """rows, accuracy of the kNN classifier (k=8, minkowski p=3, exponential) on labelled probes."""
    pred = neighbor_jobs.knn_classification(spark, folder).select("probe_id", "prediction")
    return feature_jobs.score_accuracy_of(spark, folder, pred)


def score_r2(spark: SparkSession, folder: str) -> DataFrame:
    """rows, r2 of the kNN regressor (k=10, minkowski p=3, inverse) on probes with finite y."""
    pred = neighbor_jobs.knn_regression(spark, folder).select("probe_id", "prediction")
    return feature_jobs.score_r2_of(spark, folder, pred)
