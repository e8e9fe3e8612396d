import math

import numpy as np
import pytest

from helpers import assert_same, run_sql
from tablelearn.operators import linear
from tablelearn.plans import linear_jobs as lj
from tablelearn.plans import linear_sql as ls
from tablelearn.plans.prepare import FEATURES


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_gd_steps_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(lj.linreg_gd_step(spark, folder), run_sql(folder, ls.LINREG_GD_STEP_SQL), rel=1e-9)
    assert_same(lj.logreg_gd_step(spark, folder), run_sql(folder, ls.LOGREG_GD_STEP_SQL), rel=1e-9)


def test_linear_worked_example(spark):
    df = spark.createDataFrame([(0, -1.0, 1.0), (1, 1.0, 5.0)], "id long, x double, y double")
    new = linear.step(df, ["x"], "y", (0.0, 1.0), 0.1, 0.2)
    assert math.isclose(new[0], 0.3) and math.isclose(new[1], 1.0)
    model = linear.fit(df, ["x"], "y", "linear", 0.1, 0.2, "exact")
    assert np.allclose(model.theta, (3.0, 1.0)) and model.converged
    gd = linear.fit(df, ["x"], "y", "linear", 0.1, 0.2, "gd", tol=1e-12, max_iter=100000)
    assert np.allclose(gd.theta, (3.0, 1.0), atol=1e-9)
    free = linear.fit(df, ["x"], "y", "linear", 0.1, 0.0, "exact")
    assert np.allclose(free.theta, (3.0, 2.0))


def test_logistic_worked_example(spark):
    df = spark.createDataFrame([(0, -1.0, 0.0), (1, 1.0, 1.0)], "id long, x double, y double")
    new = linear.step(df, ["x"], "y", (0.0, 0.0), 0.1, 0.0, "logistic")
    assert math.isclose(new[0], 0.0, abs_tol=1e-15) and math.isclose(new[1], 0.05)
    p = df.select(linear.predict_column("logistic", new, ["x"]).alias("p")).collect()
    assert math.isclose(p[1]["p"], 0.512497, abs_tol=1e-6)
    # A score of exactly 0 gives probability 0.5, which is class 0.
    c = df.select(linear.classify(linear.predict_column("logistic", (0.0, 0.0), ["x"])).alias("c")).collect()
    assert [r["c"] for r in c] == [0, 0]


def _training(spark, folder, target):
    prep = lj._prepared(spark, folder, "linear" if target == "y" else "logistic")
    pdf = prep.train.toPandas()
    X = np.column_stack([np.ones(len(pdf))] + [pdf[f].to_numpy() for f in FEATURES])
    return X, pdf[target].to_numpy(dtype=float)


def test_linreg_fit_is_the_fixed_point(spark, sf0001):
    rows = lj.linreg_fit(spark, sf0001).collect()
    theta = np.array([r["value"] for r in sorted(rows, key=lambda r: r["term"])])
    assert all(r["converged"] for r in rows)
    X, y = _training(spark, sf0001, "y")
    r = y - X @ theta
    assert abs(r.sum()) < 1e-6 * len(y)
    assert np.allclose(X[:, 1:].T @ r, (10 / 0.0003) * theta[1:], rtol=1e-6, atol=1e-6)


def test_logreg_fit_is_the_fixed_point(spark, sf0001):
    rows = lj.logreg_fit(spark, sf0001).collect()
    theta = np.array([r["value"] for r in sorted(rows, key=lambda r: r["term"])])
    assert all(r["converged"] for r in rows)
    X, y = _training(spark, sf0001, "flag")
    r = y - 1 / (1 + np.exp(-(X @ theta)))
    assert abs(r.sum()) < 1e-6
    assert np.allclose(X[:, 1:].T @ r, (1 / 0.01) * theta[1:], atol=1e-6)


def test_sgd_with_full_sample_equals_gd(spark, sf0001):
    for kind in ("linear", "logistic"):
        prep = lj._prepared(spark, sf0001, kind)
        train = lj._train(prep, kind)
        theta = (0.1, -0.2, 0.3, 0.0, 0.5)
        gd = linear.step(train, FEATURES, "label", theta, 0.01, 1.0, kind)
        sgd, counts = linear.sgd_step(train, FEATURES, "label", "reading_id", theta, 0.01, 1.0, 1.0, 7, 0, kind)
        assert min(counts) == prep.rows
        assert np.allclose(gd, sgd, rtol=1e-12, atol=1e-15)


@pytest.mark.parametrize("kind", ["linear", "logistic"])
def test_chunked_sgd_replays_the_single_steps(spark, sf0001, kind):
    """The in-task replay draws the same samples as the per-step aggregate."""
    prep = lj._prepared(spark, sf0001, kind)
    train = lj._train(prep, kind)
    th = (0.0,) * 5
    for s in range(6):
        th, _ = linear.sgd_step(train, FEATURES, "label", "reading_id", th, 0.01, 1.0, 0.2, 5, s, kind, prep.rows)
    chunked = linear.fit(train, FEATURES, "label", kind, 0.01, 1.0, "sgd", tol=0.0, max_iter=6, id_col="reading_id",
                         fraction=0.2, seed=5, m=prep.rows)
    assert chunked.iterations == 6 and not chunked.converged
    assert np.allclose(chunked.theta, th, rtol=1e-10, atol=1e-12)
    one_per_pass = linear.fit(train, FEATURES, "label", kind, 0.01, 1.0, "sgd", tol=0.0, max_iter=6,
                              id_col="reading_id", fraction=0.2, seed=5, budget_rows=1, m=prep.rows)
    assert np.allclose(one_per_pass.theta, th, rtol=1e-10, atol=1e-12)


def test_logistic_passes_follow_the_single_steps(spark, sf0001):
    """Many steps on the sums of one pass stay within a hundredth of tol each."""
    prep = lj._prepared(spark, sf0001, "logistic")
    train = lj._train(prep, "logistic").cache()
    settings = dict(max_iter=40, id_col="reading_id", fraction=0.2, seed=5, m=prep.rows)
    one = linear.fit(train, FEATURES, "label", "logistic", 0.01, 1.0, "sgd", tol=1e-6, budget_rows=1, **settings)
    many = linear.fit(train, FEATURES, "label", "logistic", 0.01, 1.0, "sgd", tol=1e-6, **settings)
    train.unpersist()
    assert one.iterations == many.iterations == 40
    assert np.allclose(one.theta, many.theta, rtol=0, atol=40 * 1e-8)


def test_resume_equals_uninterrupted(spark, sf0001, tmp_path):
    a = lj.linreg_resume_after_stop(spark, sf0001, stop_after=50, state_dir=str(tmp_path / "s1")).collect()
    b = lj.linreg_resume_after_stop(spark, sf0001, stop_after=10**9, state_dir=str(tmp_path / "s2")).collect()
    va = [r["value"] for r in sorted(a, key=lambda r: r["term"])]
    vb = [r["value"] for r in sorted(b, key=lambda r: r["term"])]
    assert np.allclose(va, vb, rtol=1e-12)
    with pytest.raises(ValueError):
        lj.load_state(spark, str(tmp_path / "s1"), {"a": 1})


def test_full_batch_logistic_steps_share_passes(spark, sf0001, monkeypatch):
    prep = lj._prepared(spark, sf0001, "logistic")
    train = lj._train(prep, "logistic").persist()
    th = (0.0,) * 5
    for _ in range(30):
        th = linear.step(train, FEATURES, "label", th, 0.01, 1.0, "logistic", prep.rows)
    passes, sums = [], linear._sample_sums
    monkeypatch.setattr(linear, "_sample_sums", lambda *args: passes.append(1) or sums(*args))
    model = linear.fit(train, FEATURES, "label", "logistic", 0.01, 1.0, "gd", tol=1e-4, max_iter=30, m=prep.rows)
    train.unpersist()
    assert model.iterations == 30 and not model.converged and model.method == "gd"
    assert np.allclose(model.theta, th, atol=1e-5) and len(passes) <= 10
