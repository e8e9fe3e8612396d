import numpy as np
import pytest

from tablelearn.plans import neighbor_jobs
from tablelearn.plans.saved_models import model_prediction_report, saved_model_scoring_job, score
from tablelearn.sources import tables


def test_report_shows_the_first_probes_under_every_model(spark, sf0001):
    report = model_prediction_report(spark, sf0001).toPandas()
    first = tables.probes(spark, sf0001).orderBy("probe_id").limit(10).toPandas().set_index("probe_id")
    assert sorted(report.model.unique()) == ["knn_classifier", "linear", "logistic", "svm", "tree"]
    assert len(report) == 50 and set(report.probe_id) == set(first.index)
    knn = neighbor_jobs.knn_classification(spark, sf0001).toPandas().set_index("probe_id")
    for r in report.itertuples():
        probe = first.loc[r.probe_id]
        target = probe.y if r.model == "linear" else 2 * probe.flag - 1 if r.model == "svm" else probe.flag
        assert r.target == target or (np.isnan(r.target) and np.isnan(target))
        if r.model == "knn_classifier" and r.neighbor_flags is not None:
            assert r.prediction == knn.loc[r.probe_id].prediction
            assert len(r.neighbor_flags) == 8 and list(r.neighbor_distances) == sorted(r.neighbor_distances)
        elif r.model != "knn_classifier":
            assert r.neighbor_flags is None and r.neighbor_distances is None
