import math

import numpy as np
import pytest

from helpers import assert_same, run_sql
from tablelearn.plans import kmeans_jobs as kj
from tablelearn.plans import kmeans_sql as ks


@pytest.mark.parametrize(
    "fn,sql",
    [
        (kj.kmeans_init, ks.KMEANS_INIT_SQL),
        (kj.kmeans_assign, ks.KMEANS_ASSIGN_SQL),
        (kj.kmeans_update, ks.KMEANS_UPDATE_SQL),
        (kj.kmeans_inertia, ks.KMEANS_INERTIA_SQL),
    ],
)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_kmeans_steps_match_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_same(fn(spark, folder), run_sql(folder, sql), rel=1e-9, abs_=1e-9)


def _points(spark, xs):
    return spark.createDataFrame([(i, float(x)) for i, x in enumerate(xs)], "id long, x double")


def test_fit_matches_numpy_lloyd(spark, sf0001):
    prep = kj._prepared(spark, sf0001)
    model = kj.fit_shapes(prep, k=5, seed=3)
    pdf = prep.shapes.toPandas().sort_values("shape_id")
    X = pdf[[f"f{i}" for i in range(7)]].to_numpy()
    _, start = kj.start(prep, 5, 3)
    C = np.array(start)

    def nearest(C):
        d = np.sqrt(((X[:, None, :] - C[None, :, :]) ** 2).sum(-1))
        return d.argmin(1), d

    a, d = nearest(C)
    hist = [d.min(1).sum()]
    for it in range(200):
        a, _ = nearest(C)
        newC = np.array([X[a == j].mean(0) if (a == j).any() else C[j] for j in range(len(C))])
        inert = np.sqrt(((X - newC[a]) ** 2).sum(1)).sum()
        C = newC
        hist.append(inert)
        if not (hist[-2] - inert >= 0.001):
            break
    assert np.allclose([h[1] for h in model.history], hist, rtol=1e-9)
    assert np.allclose(np.array(model.centroids), C, rtol=1e-9, atol=1e-12)


def test_resume_equals_uninterrupted(spark, sf0001, tmp_path):
    whole = kj.kmeans_resume_after_stop(spark, sf0001, stop_after=10**6, k=6, seed=5,
                                        state_dir=str(tmp_path / "a")).toPandas()
    resumed = kj.kmeans_resume_after_stop(spark, sf0001, stop_after=2, k=6, seed=5,
                                          state_dir=str(tmp_path / "b")).toPandas()
    assert len(whole) >= 3
    assert np.allclose(whole.sort_values("iteration").to_numpy(), resumed.sort_values("iteration").to_numpy())
    with pytest.raises(ValueError):
        kj.load_state(spark, str(tmp_path / "b"), {"k": 7})


def test_clustering_job_laws(spark, sf0001):
    out = kj.kmeans_clustering_job(spark, sf0001, k=8).toPandas()
    assert (out.distance <= out.runner_up_distance + 1e-12).all()
    summ = kj.kmeans_summary(spark, sf0001, k=8).toPandas()
    assert summ["size"].sum() == len(out)
    assert 0 <= summ.silhouette.iloc[0] <= 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_shape_neighbors_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(kj.shape_neighbors(spark, folder), run_sql(folder, ks.SHAPE_NEIGHBORS_SQL), rel=1e-9, abs_=1e-9)


def test_elbow_scores_follow_from_its_centroids(spark, sf0001):
    rows = kj.kmeans_elbow(spark, sf0001, ks=(2, 5, 10**6)).collect()
    prep = kj.prepare_shapes(spark, sf0001)
    x = np.array(prep.shapes.select(*kj.SHAPE_FEATURES).collect(), float)
    for row in rows[:2]:
        d = np.sort(np.linalg.norm(x[:, None] - np.array(row.centroids)[None], axis=2), axis=1)
        assert (row.rows, len(row.centroids)) == (len(x), row.k)
        assert math.isclose(row.inertia, d[:, 0].sum(), rel_tol=1e-9)
        assert math.isclose(row.silhouette, ((d[:, 1] - d[:, 0]) / d[:, 1]).mean(), rel_tol=1e-9)
    assert (rows[2].inertia, rows[2].silhouette, rows[2].centroids) == (None, None, None)
