"""Quality figures and predictions of the default jobs, recomputed from their parts."""

import numpy as np
import pytest

from tablelearn.plans import kmeans_jobs, linear_jobs, neighbor_jobs, scoring
from tablelearn.plans.prepare import FEATURES, prepare_readings


def test_scores_are_those_of_the_predictions(spark, sf0001):
    classes = neighbor_jobs.knn_classification(spark, sf0001).toPandas().dropna(subset=["prediction", "flag"])
    accuracy = scoring.score_accuracy(spark, sf0001).first()
    assert accuracy.rows == len(classes)
    assert accuracy.accuracy == pytest.approx((classes.prediction == classes.flag).mean())
    values = neighbor_jobs.knn_regression(spark, sf0001).toPandas().dropna()
    r2 = scoring.score_r2(spark, sf0001).first()
    assert r2.rows == len(values)
    assert r2.r2 == pytest.approx(np.corrcoef(values.prediction, values.y)[0, 1] ** 2)


def test_linear_predictions_apply_the_fitted_coefficients(spark, sf0001):
    theta = [r.value for r in linear_jobs.linreg_fit(spark, sf0001).orderBy("term").collect()]
    probes = prepare_readings(spark, sf0001, "y").probes.toPandas().set_index("probe_id").sort_index()
    got = linear_jobs.linreg_predict(spark, sf0001).toPandas().set_index("probe_id").sort_index().prediction
    assert np.allclose(got, theta[0] + probes[FEATURES].to_numpy(float) @ theta[1:], equal_nan=True)


def test_shapes_belong_to_their_nearest_centroid(spark, sf0001):
    got = kmeans_jobs.kmeans_predict(spark, sf0001).toPandas().set_index("shape_id")
    prep = kmeans_jobs._prepared(spark, sf0001)
    centroids = np.array(kmeans_jobs.fit_shapes(prep, kmeans_jobs.K, kmeans_jobs.SEED).centroids)
    shapes = prep.shapes.toPandas().set_index("shape_id").loc[got.index]
    distance = np.linalg.norm(shapes.to_numpy()[:, None] - centroids[None], axis=2)
    assert len(got) == prep.shapes.count()
    assert np.allclose(distance[np.arange(len(got)), got.cluster], distance.min(axis=1))
