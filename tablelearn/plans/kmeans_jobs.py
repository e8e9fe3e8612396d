"""K-means jobs over the shapes table.

Valid shapes have exactly seven non-null, finite elements; the others are
quarantined with a reason.  Each dimension is standardised with the valid
rows' mean and population deviation.  Default settings:
k=60, at most 200 iterations, tol 0.001, and a seeded uniform random start.

The fit persists the standardised rows for its passes and releases them at
the end; only centroids (k x 7), cluster sizes and the inertia history reach
the driver.
"""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tablelearn.operators import kmeans
from tablelearn.operators.kmeans import KMeansModel, KMeansState
from tablelearn.operators.scaler import ScalerModel
from tablelearn.plans.outputs import written
from tablelearn.plans.prepare import SHAPE_FEATURES, PreparedShapes, prepare_shapes, unrolled_shapes
from tablelearn.session import fresh_dir

K = 60
SEED = 12346
MAX_ITER = 200
TOL = 0.001


def _prepared(spark, folder) -> PreparedShapes:
    return prepare_shapes(spark, folder)


def start(prep: PreparedShapes, k: int = K, seed: int = SEED):
    return kmeans.init_centroids(prep.shapes, SHAPE_FEATURES, "shape_id", k, seed, prep.scaler.rows)


def fit_shapes(prep: PreparedShapes, k=K, seed=SEED, max_iter=MAX_ITER, tol=TOL, **kw) -> KMeansModel:
    _, cent = start(prep, k, seed)
    rows = prep.shapes.select(*SHAPE_FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kmeans.fit(rows, SHAPE_FEATURES, cent, max_iter, tol, **kw)
    finally:
        rows.unpersist()


def kmeans_init(spark: SparkSession, folder: str, k: int = K, seed: int = SEED) -> DataFrame:
    """cluster, shape_id and standardised centroid of k distinct random valid shapes."""
    prep = _prepared(spark, folder)
    ids, cent = start(prep, k, seed)
    rows = [(j, i, list(c)) for j, (i, c) in enumerate(zip(ids, cent))]
    return spark.createDataFrame(rows, "cluster int, shape_id bigint, centroid array<double>")


def kmeans_assign(spark: SparkSession, folder: str, k: int = K, seed: int = SEED) -> DataFrame:
    """Nearest and second-nearest starting centroid of every valid shape, with distances."""
    prep = _prepared(spark, folder)
    _, cent = start(prep, k, seed)
    return kmeans.assign(prep.shapes, SHAPE_FEATURES, cent, keep=["shape_id"]).select(
        "shape_id", "cluster", "distance", "runner_up", "runner_up_distance"
    )


def kmeans_update(spark: SparkSession, folder: str, k: int = K, seed: int = SEED) -> DataFrame:
    """The starting centroids moved to their members' means: cluster, centroid, members."""
    prep = _prepared(spark, folder)
    _, cent = start(prep, k, seed)
    assigned = kmeans.assign(prep.shapes, SHAPE_FEATURES, cent)
    new, members = kmeans.update(assigned, SHAPE_FEATURES, cent)
    rows = [(j, list(c), m) for j, (c, m) in enumerate(zip(new, members))]
    return spark.createDataFrame(rows, "cluster int, centroid array<double>, members bigint")


def kmeans_inertia(spark: SparkSession, folder: str, k: int = K, seed: int = SEED) -> DataFrame:
    """rows and inertia of the nearest assignment to the starting centroids."""
    prep = _prepared(spark, folder)
    _, cent = start(prep, k, seed)
    return kmeans.inertia(prep.shapes, SHAPE_FEATURES, cent)


def kmeans_fit(spark: SparkSession, folder: str, k: int = K, seed: int = SEED) -> DataFrame:
    """Final centroids with members, iterations and final inertia (the last two on every row)."""
    model = fit_shapes(_prepared(spark, folder), k, seed)
    rows = [(j, list(c), m, model.iterations, model.inertia) for j, (c, m) in enumerate(zip(model.centroids,
                                                                                        model.members))]
    return spark.createDataFrame(rows, "cluster int, centroid array<double>, members bigint, iterations int, "
                                       "inertia double")


def kmeans_inertia_history(spark: SparkSession, folder: str, k: int = K, seed: int = SEED) -> DataFrame:
    """iteration (-1 is the baseline), inertia and largest centroid move of the default fit."""
    return fit_shapes(_prepared(spark, folder), k, seed).history_frame(spark)


def predict(spark: SparkSession, folder: str, scaler: ScalerModel, centroids) -> DataFrame:
    """shape_id and nearest centroid for valid shapes standardised with the model's statistics."""
    prep = prepare_shapes(spark, folder, scaler)
    return kmeans.nearest(prep.shapes, SHAPE_FEATURES, centroids, keep=["shape_id"])


def kmeans_predict(spark: SparkSession, folder: str, k: int = K, seed: int = SEED) -> DataFrame:
    """Every valid shape labelled with its nearest fitted centroid (the given rows, not training labels)."""
    prep = _prepared(spark, folder)
    model = fit_shapes(prep, k, seed)
    return predict(spark, folder, prep.scaler, model.centroids)


def _fitted_assignment(spark, folder, k, seed):
    prep = _prepared(spark, folder)
    model = fit_shapes(prep, k, seed)
    return model, kmeans.assign(prep.shapes, SHAPE_FEATURES, model.centroids, keep=["shape_id"])


def kmeans_silhouette(spark: SparkSession, folder: str, k: int = K, seed: int = SEED) -> DataFrame:
    """rows and the centroid silhouette of the fitted clustering."""
    _, assigned = _fitted_assignment(spark, folder, k, seed)
    return kmeans.silhouette(assigned)


def kmeans_summary(spark: SparkSession, folder: str, k: int = K, seed: int = SEED) -> DataFrame:
    """Per fitted cluster: size, centroid, cluster inertia, with total inertia and silhouette."""
    model, assigned = _fitted_assignment(spark, folder, k, seed)
    return kmeans.summary(spark, assigned, model.centroids)


def kmeans_clustering_job(spark: SparkSession, folder: str, k: int = K, seed: int = SEED,
                          out_dir: str | None = None) -> DataFrame:
    """Nearest and second-nearest final centroid of every valid shape.

    With ``out_dir``, the result, the quarantined shapes, the final centroids,
    the inertia history and a summary of the clusters are written there.
    """
    prep = _prepared(spark, folder)
    model = fit_shapes(prep, k, seed)
    assigned = kmeans.assign(prep.shapes, SHAPE_FEATURES, model.centroids, keep=["shape_id"]).select(
        "shape_id", "cluster", "distance", "runner_up", "runner_up_distance"
    )
    return written(out_dir, "clusters", assigned, quarantine=unrolled_shapes(spark, folder)[1],
                   centroids=model.centroid_frame(spark), inertia_history=model.history_frame(spark),
                   summary=lambda a: kmeans.summary(spark, a, model.centroids))


def kmeans_elbow(spark: SparkSession, folder: str, ks=range(10, 101, 10), seed: int = SEED) -> DataFrame:
    """k, rows, inertia, silhouette and centroids of a full fit for every k, to choose k by.

    The shapes are prepared once for all fits.  A k above the number of valid shapes gives nulls.
    """
    prep = _prepared(spark, folder)
    shapes = prep.shapes.persist(StorageLevel.MEMORY_AND_DISK)
    out = []
    try:
        for k in ks:
            if k > prep.scaler.rows:
                out.append((k, prep.scaler.rows, None, None, None))
                continue
            _, cent = kmeans.init_centroids(shapes, SHAPE_FEATURES, "shape_id", k, seed, prep.scaler.rows)
            model = kmeans.fit(shapes, SHAPE_FEATURES, cent, MAX_ITER, TOL)
            total = kmeans.summary(spark, kmeans.assign(shapes, SHAPE_FEATURES, model.centroids), model.centroids).first()
            out.append((k, prep.scaler.rows, total["total_inertia"], total["silhouette"], [list(c) for c in model.centroids]))
    finally:
        shapes.unpersist()
    return spark.createDataFrame(out, "k int, rows bigint, inertia double, silhouette double, centroids array<array<double>>")


# ---------------------------------------------------------------- resumable fit


def save_state(spark: SparkSession, path: str, state: KMeansState, settings: dict) -> None:
    """Write centroids, sizes, history and the settings they belong to, beside earlier states in ``path``."""
    rec = {
        "settings": settings,
        "centroids": [list(c) for c in state.centroids],
        "members": list(state.members),
        "iterations": state.iterations,
        "stopped": state.stopped,
        "history": [list(h) for h in state.history],
    }
    spark.createDataFrame([(json.dumps(rec),)], "state string").coalesce(1).write.mode("append").text(path)


def load_state(spark: SparkSession, path: str, settings: dict) -> KMeansState:
    """The state in ``path`` that got farthest."""
    rec = max((json.loads(r["value"]) for r in spark.read.text(path).collect()), key=lambda s: s["iterations"])
    if rec["settings"] != json.loads(json.dumps(settings)):
        raise ValueError(f"saved k-means state has settings {rec['settings']}, not {settings}")
    return KMeansState(
        tuple(tuple(c) for c in rec["centroids"]),
        [tuple(h) for h in rec["history"]],
        tuple(rec["members"]),
        int(rec["iterations"]),
        bool(rec["stopped"]),
    )


def kmeans_resume_after_stop(spark: SparkSession, folder: str, stop_after: int = 3, k: int = K, seed: int = SEED,
                             state_dir: str | None = None) -> DataFrame:
    """Inertia history of a fit stopped after ``stop_after`` iterations, saved, then resumed.

    The state is saved after every iteration under the session's shared
    checkpoint folder; resuming loads it and refuses one from other settings.
    """
    prep = _prepared(spark, folder)
    settings = {"k": k, "seed": seed, "max_iter": MAX_ITER, "tol": TOL, "rows": prep.scaler.rows,
                "means": list(prep.scaler.means), "scales": list(prep.scaler.scales)}
    path = state_dir or fresh_dir(spark, "kmeans-state")
    first = fit_shapes(prep, k, seed, on_iteration=lambda st: save_state(spark, path, st, settings),
                       stop_after=stop_after)
    if isinstance(first, KMeansState):
        state = load_state(spark, path, settings)
        rows = prep.shapes.select(*SHAPE_FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            model = kmeans.fit(rows, SHAPE_FEATURES, state.centroids, MAX_ITER, TOL, state=state,
                               on_iteration=lambda st: save_state(spark, path, st, settings))
        finally:
            rows.unpersist()
    else:
        model = first
    return model.history_frame(spark)


def shape_neighbors(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k nearest valid shapes of every valid shape (Euclidean, standardised; itself included).

    One row per (shape_id, rank): neighbor_id and distance, ordered by
    distance then neighbor_id.  Uses the exact pivot-partitioned join, so
    no shape is compared with every other.
    """
    from tablelearn.operators.neighbors import knn_join

    prep = _prepared(spark, folder)
    s = prep.shapes.select("shape_id", *SHAPE_FEATURES)
    train = s.withColumnRenamed("shape_id", "neighbor_id")
    nb = knn_join(train, s, SHAPE_FEATURES, k, 2.0, train_id="neighbor_id", query_id="shape_id",
                  train_rows=prep.scaler.rows)
    return nb.select("shape_id", "rank", "neighbor_id", "distance")
