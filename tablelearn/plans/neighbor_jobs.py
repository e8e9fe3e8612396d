"""Nearest-neighbour jobs over readings (training) and probes (queries).

Default settings: regression uses k=10,
Minkowski p=3 and inverse-distance weights; classification uses k=8,
Minkowski p=3 and exponential weights.  Every probe appears in the output;
one with a null, NaN or infinite feature gets null predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.vectors import resolve_metric
from tablelearn.operators import metrics
from tablelearn.operators.neighbor_index import build_index
from tablelearn.operators.neighbors import (
    approximate_knn,
    classify,
    knn_join,
    neighbor_shares,
    pairwise_distances,
    resolve_weighting,
    weighted_mean,
)
from tablelearn.plans.outputs import written
from tablelearn.plans.prepare import FEATURES, Prepared, prepare_readings


def neighbor_train(prep: Prepared, label: str) -> DataFrame:
    return prep.train.select("reading_id", *FEATURES, F.col(label).alias(f"neighbor_{label}"))


def neighbors(prep: Prepared, k: int, p: float, label: str, prebuilt=None, queries: DataFrame | None = None
              ) -> DataFrame:
    """(probe_id, rank, reading_id, distance, neighbor_y|neighbor_flag) for valid probes."""
    return knn_join(
        neighbor_train(prep, label),
        prep.valid_probes if queries is None else queries,
        FEATURES,
        k,
        p,
        train_id="reading_id",
        query_id="probe_id",
        carry=[f"neighbor_{label}"],
        train_rows=prep.rows,
        prebuilt=prebuilt,
    )


def knn_join_query(spark: SparkSession, folder: str, k: int = 10, metric: str = "minkowski", p: float = 3.0) -> DataFrame:
    """Exact k nearest training readings of every valid probe, ranked by distance."""
    _, pv = resolve_metric(metric, p)
    prep = prepare_readings(spark, folder, "y")
    return neighbors(prep, k, pv, "y").select("probe_id", "rank", "reading_id", "distance", "neighbor_y")


def pairwise_distances_query(spark: SparkSession, folder: str, metric: str = "minkowski", p: float = 3.0) -> DataFrame:
    """Distance from every valid probe to every training reading (all pairs)."""
    _, pv = resolve_metric(metric, p)
    prep = prepare_readings(spark, folder, "y")
    return pairwise_distances(prep.valid_probes, prep.train, FEATURES, pv, "probe_id", "reading_id")


def knn_weights_query(
    spark: SparkSession, folder: str, k: int = 10, metric: str = "minkowski", p: float = 3.0, weighting: str = "inverse"
) -> DataFrame:
    """Each neighbour's share of its probe's total weight."""
    weighting = resolve_weighting(weighting)
    _, pv = resolve_metric(metric, p)
    prep = prepare_readings(spark, folder, "y")
    nb = neighbor_shares(neighbors(prep, k, pv, "y"), "probe_id", weighting)
    return nb.select("probe_id", "rank", "reading_id", "distance", "share")


def knn_predictions(
    prep: Prepared, k: int, p: float, weighting: str, label: str, index_cache: dict | None = None
) -> DataFrame:
    """(probe_id, value): weighted mean of neighbour labels for valid probes.

    ``index_cache`` (a dict) keeps the pivot index per (label, p), so runs
    that share training rows and distance build it once.
    """
    prebuilt = None
    if index_cache is not None:
        key = (label, float(p))
        if key not in index_cache:
            index_cache[key] = build_index(neighbor_train(prep, label), FEATURES, "reading_id", p, rows=prep.rows)
        prebuilt = index_cache[key]
    nb = neighbor_shares(neighbors(prep, k, p, label, prebuilt=prebuilt), "probe_id", weighting)
    return weighted_mean(nb, "probe_id", f"neighbor_{label}", "value")


def knn_regression(
    spark: SparkSession, folder: str, k: int = 10, metric: str = "minkowski", p: float = 3.0, weighting: str = "inverse",
    index_cache: dict | None = None, out_dir: str | None = None,
) -> DataFrame:
    """probe_id, prediction (weighted mean neighbour y), y for every probe.

    With ``out_dir``, predictions and their r-squared are written there.
    """
    weighting = resolve_weighting(weighting)
    _, pv = resolve_metric(metric, p)
    prep = prepare_readings(spark, folder, "y")
    pred = knn_predictions(prep, k, pv, weighting, "y", index_cache)
    out = prep.probes.select("probe_id", "y").join(pred, "probe_id", "left").select(
        "probe_id", F.col("value").alias("prediction"), "y"
    )
    return written(out_dir, "predictions", out, quality=metrics.r2)


def knn_regress_query(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return knn_regression(spark, folder, **kw).select("probe_id", "prediction")


def knn_classification(
    spark: SparkSession, folder: str, k: int = 8, metric: str = "minkowski", p: float = 3.0, weighting: str = "exponential",
    index_cache: dict | None = None, out_dir: str | None = None,
) -> DataFrame:
    """probe_id, probability of flag 1, prediction (probability > 0.5) and flag.

    With ``out_dir``, predictions and their accuracy are written there.
    """
    weighting = resolve_weighting(weighting)
    _, pv = resolve_metric(metric, p)
    prep = prepare_readings(spark, folder, "flag")
    prob = knn_predictions(prep, k, pv, weighting, "flag", index_cache)
    out = prep.probes.select("probe_id", "flag").join(prob, "probe_id", "left").select(
        "probe_id",
        F.col("value").alias("probability"),
        classify(F.col("value")).alias("prediction"),
        F.col("flag").cast("int").alias("flag"),
    )
    return written(out_dir, "predictions", out, quality=lambda p: metrics.accuracy(p, "flag"))


def knn_predict_proba_query(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return knn_classification(spark, folder, **kw).select("probe_id", "probability")


def knn_classify_query(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return knn_classification(spark, folder, **kw).select("probe_id", "prediction")


def prediction_report(
    spark: SparkSession, folder: str, rows: int = 10, k: int = 10, metric: str = "minkowski", p: float = 3.0,
    weighting: str = "inverse",
) -> DataFrame:
    """The first ``rows`` probes by probe_id with target, prediction and each neighbour."""
    weighting = resolve_weighting(weighting)
    _, pv = resolve_metric(metric, p)
    prep = prepare_readings(spark, folder, "y")
    first = prep.probes.orderBy("probe_id").limit(rows)
    first_valid = first.where(
        F.col("x1").isNotNull() & F.col("x2").isNotNull() & F.col("x3").isNotNull() & F.col("x4").isNotNull()
    )
    sub = Prepared(prep.scaler, prep.train, first, first_valid)
    nb = neighbor_shares(neighbors(sub, k, pv, "y"), "probe_id", weighting)
    pred = nb.groupBy("probe_id").agg(F.sum(F.col("share") * F.col("neighbor_y")).alias("prediction"))
    nb = nb.join(pred, "probe_id")
    out = first.select("probe_id", "y").join(nb, "probe_id", "left")
    return out.select(
        "probe_id",
        "rank",
        "y",
        "prediction",
        F.col("reading_id").alias("neighbor_id"),
        "neighbor_y",
        "distance",
    )


def knn_regress_approx(
    spark: SparkSession, folder: str, k: int = 10, reach: float = 0.5
) -> DataFrame:
    """Approximate euclidean kNN regression with equal weights over distinct readings.

    Each probe searches only the cells close around it, so its work does not
    grow with the training set; distances of the returned pairs are exact.
    """
    prep = prepare_readings(spark, folder, "y")
    train = prep.train.dropDuplicates(["reading_id"]).select("reading_id", *FEATURES, F.col("y").alias("neighbor_y"))
    nb = approximate_knn(
        train, prep.valid_probes, FEATURES, k, 2.0, "reading_id", "probe_id", ["neighbor_y"], reach
    )
    pred = nb.groupBy("probe_id").agg(F.avg("neighbor_y").alias("prediction"))
    return nb.join(pred, "probe_id").select("probe_id", "rank", "reading_id", "distance", "prediction")
