"""What jobs write into a folder, read back."""

import pytest

from tablelearn.operators import metrics
from tablelearn.plans import kmeans_jobs, linear_jobs, neighbor_jobs, tree_jobs


@pytest.mark.parametrize(
    ("job", "tables", "score"),
    [
        (neighbor_jobs.knn_regression, {"predictions", "quality"}, ("quality", metrics.r2)),
        (neighbor_jobs.knn_classification, {"predictions", "quality"}, ("quality", lambda p: metrics.accuracy(p, "flag"))),
        (linear_jobs.linear_regression_job, {"predictions", "coefficients", "quality"}, ("quality", metrics.r2)),
        (linear_jobs.logistic_regression_job, {"predictions", "coefficients", "quality"}, ("quality", lambda p: metrics.accuracy(p, "flag"))),
        (tree_jobs.tree_numeric_job, {"predictions", "nodes", "accuracy"}, ("accuracy", lambda p: metrics.accuracy(p, "flag"))),
        (tree_jobs.subscription_tree_job, {"predictions", "nodes"}, None),
        (kmeans_jobs.kmeans_clustering_job, {"clusters", "quarantine", "centroids", "inertia_history", "summary"}, None),
    ],
)
def test_outputs_are_written_and_read_back(spark, sf0001, tmp_path, job, tables, score):
    result = job(spark, sf0001, out_dir=f"{tmp_path}/out")
    assert {p.name for p in (tmp_path / "out").iterdir()} == tables
    stored = {name: spark.read.parquet(f"{tmp_path}/out/{name}") for name in tables}
    main = next(stored[n] for n in ("predictions", "clusters", "quarantine") if n in stored)
    assert main.columns == result.columns and main.count() == result.count() > 0
    if score:
        name, measure = score
        assert stored[name].collect() == measure(result).collect()
        assert stored[name].first()[1] > 0.5
    if "coefficients" in stored:
        assert {r.converged for r in stored["coefficients"].collect()} == {True}
    if "fit" in stored:
        assert stored["fit"].first().converged and stored["support_vectors"].count() > 0
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        job(spark, sf0001, out_dir=f"{tmp_path}/out")
