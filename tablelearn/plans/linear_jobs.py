"""Linear (ridge) and logistic regression jobs over readings (training) and probes.

Default settings: linear uses learning rate
0.0003 and L2 strength 10; logistic uses 0.01 and 1 (0.003 and 1 for the
stochastic job).  Features are standardised with the training readings'
statistics on both sides.  Fits bring back only coefficients and moment
matrices; scoring is a projection with the coefficients inlined as literals,
so it needs no shuffle.
"""

from __future__ import annotations

import json
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators import linear, metrics
from tablelearn.operators.linear import LinearModel
from tablelearn.plans.outputs import written
from tablelearn.plans.prepare import FEATURES, Prepared, prepare_readings
from tablelearn.session import fresh_dir

log = logging.getLogger(__name__)

LINEAR_DEFAULTS = {"a": 0.0003, "lam": 10.0}
LOGISTIC_DEFAULTS = {"a": 0.01, "lam": 1.0}


def _target(kind: str) -> str:
    return "y" if kind == "linear" else "flag"


def _prepared(spark, folder, kind) -> Prepared:
    return prepare_readings(spark, folder, _target(kind))


def _train(prep: Prepared, kind: str) -> DataFrame:
    return prep.train.select("reading_id", *FEATURES, F.col(_target(kind)).cast("double").alias("label"))


def _theta(theta, n=len(FEATURES)):
    return tuple(0.0 for _ in range(n + 1)) if theta is None else tuple(float(t) for t in theta)


def gd_step_job(spark, folder, kind, theta=None, a=None, lam=None) -> DataFrame:
    d = LINEAR_DEFAULTS if kind == "linear" else LOGISTIC_DEFAULTS
    a = d["a"] if a is None else a
    lam = d["lam"] if lam is None else lam
    prep = _prepared(spark, folder, kind)
    new = linear.step(_train(prep, kind), FEATURES, "label", _theta(theta), a, lam, kind, prep.rows)
    return LinearModel(kind, new, False, 1, "gd").coefficients(spark)


def sgd_step_job(spark, folder, kind, theta=None, a=None, lam=None, fraction=0.01, seed=1234, step_no=0):
    d = LINEAR_DEFAULTS if kind == "linear" else LOGISTIC_DEFAULTS
    a = d["a"] if a is None else a
    lam = d["lam"] if lam is None else lam
    prep = _prepared(spark, folder, kind)
    new, _ = linear.sgd_step(
        _train(prep, kind), FEATURES, "label", "reading_id", _theta(theta), a, lam, fraction, seed, step_no, kind,
        prep.rows,
    )
    return LinearModel(kind, new, False, 1, "sgd").coefficients(spark)


def fit_model(spark, folder, kind, method=None, a=None, lam=None, tol=1e-4, max_iter=100000, fraction=0.01,
              seed=1234) -> tuple[Prepared, LinearModel]:
    """Fit on the training readings; the training rows stay persisted only during the fit."""
    d = LINEAR_DEFAULTS if kind == "linear" else LOGISTIC_DEFAULTS
    a = d["a"] if a is None else a
    lam = d["lam"] if lam is None else lam
    method = method or ("exact" if kind == "linear" else "newton")
    prep = _prepared(spark, folder, kind)
    train = _train(prep, kind)
    multi_pass = not (kind == "linear" and method in ("exact", "gd"))
    if method == "sgd":
        # each row takes part in many steps, so even a small file is work for every core
        train = train.repartition(spark.sparkContext.defaultParallelism)
    if multi_pass:
        train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = linear.fit(train, FEATURES, "label", kind, a, lam, method, tol, max_iter, None, "reading_id",
                           fraction, seed, m=prep.rows)
    finally:
        if multi_pass:
            train.unpersist()
    return prep, model


def predictions(prep: Prepared, model: LinearModel) -> DataFrame:
    """probe_id, prediction (linear) or probability (logistic), with the probes' targets."""
    value = linear.predict_column(model.kind, model.theta, FEATURES)
    return prep.probes.select("probe_id", value.alias("value"), F.col("y"), F.col("flag").cast("int").alias("flag"))


# --------------------------------------------------------------------------- linear


def linreg_gd_step(spark: SparkSession, folder: str) -> DataFrame:
    """One full-batch step from zero coefficients (a=0.0003, lam=10): term, value."""
    return gd_step_job(spark, folder, "linear")


def linreg_sgd_step(spark: SparkSession, folder: str) -> DataFrame:
    """One stochastic step from zero coefficients, 1% sample per term: term, value."""
    return sgd_step_job(spark, folder, "linear")


def linreg_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge coefficients at the update rule's fixed point: term, value, converged, iterations."""
    _, model = fit_model(spark, folder, "linear")
    return model.fit_frame(spark)


def linear_regression_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """probe_id, prediction and y for every probe under the fitted ridge model.

    With ``out_dir``, predictions, coefficients and quality are written there.
    """
    prep, model = fit_model(spark, folder, "linear")
    return _linear_outputs(spark, prep, model, out_dir)


def _linear_outputs(spark: SparkSession, prep: Prepared, model: LinearModel, out_dir: str | None) -> DataFrame:
    out = predictions(prep, model).select("probe_id", F.col("value").alias("prediction"), "y")
    return written(out_dir, "predictions", out, coefficients=model.fit_frame(spark), quality=metrics.r2)


def _logistic_outputs(spark: SparkSession, prep: Prepared, model: LinearModel, out_dir: str | None) -> DataFrame:
    classes = linear.classify(F.col("value")).alias("prediction")
    out = predictions(prep, model).select("probe_id", F.col("value").alias("probability"), classes, "flag")
    return written(out_dir, "predictions", out, coefficients=model.fit_frame(spark), quality=lambda p: metrics.accuracy(p, "flag"))


def linreg_predict(spark: SparkSession, folder: str) -> DataFrame:
    """probe_id and prediction from the fitted coefficients and training statistics."""
    return linear_regression_job(spark, folder).select("probe_id", "prediction")


def linreg_sgd_job(spark: SparkSession, folder: str, max_iter: int = 20000, out_dir: str | None = None) -> DataFrame:
    """Stochastic fit (a=0.0003, lam=10, 1% samples, tol 1e-4, at most 20,000 steps) and its predictions.

    With ``out_dir``, predictions, coefficients (with the converged flag and
    the number of steps) and quality are written there.
    """
    prep, model = fit_model(spark, folder, "linear", method="sgd", max_iter=max_iter)
    log.info("linear sgd: converged=%s after %d steps", model.converged, model.iterations)
    return _linear_outputs(spark, prep, model, out_dir)


def linreg_resume_after_stop(spark: SparkSession, folder: str, stop_after: int = 1000, tol: float = 1e-9,
                             max_iter: int = 5_000_000, state_dir: str | None = None) -> DataFrame:
    """Full-batch fit stopped after ``stop_after`` steps, saved, and resumed to the end.

    The saved state (coefficients, step count and the settings they belong to)
    is written under the session's shared checkpoint folder; resuming refuses
    a state from different settings.
    """
    prep = _prepared(spark, folder, "linear")
    m, XtX, Xty = linear.moments(_train(prep, "linear"), FEATURES, "label")
    a, lam = LINEAR_DEFAULTS["a"], LINEAR_DEFAULTS["lam"]
    settings = {"a": a, "lam": lam, "tol": tol, "rows": m, "features": FEATURES}
    state_dir = state_dir or fresh_dir(spark, "linreg-state")
    th, ok, it = linear.linear_gd_on_moments(m, XtX, Xty, _theta(None), a, lam, tol, min(stop_after, max_iter))
    if not ok:
        save_state(spark, state_dir, th, it, settings)
        th0, it0 = load_state(spark, state_dir, settings)
        th, ok, it = linear.linear_gd_on_moments(m, XtX, Xty, th0, a, lam, tol, max_iter, start_iteration=it0)
    return LinearModel("linear", tuple(float(v) for v in th), ok, it, "gd").coefficients(spark)


def save_state(spark: SparkSession, path: str, theta, steps: int, settings: dict) -> None:
    rows = [(i, float(v), int(steps), json.dumps(settings, sort_keys=True)) for i, v in enumerate(theta)]
    spark.createDataFrame(rows, "term int, value double, steps int, settings string").coalesce(1).write.mode(
        "append"
    ).parquet(path)


def load_state(spark: SparkSession, path: str, settings: dict):
    """The coefficients and steps of the state in ``path`` that got farthest."""
    rows = spark.read.parquet(path).collect()
    rows = sorted((r for r in rows if r["steps"] == max(x["steps"] for x in rows)), key=lambda r: r["term"])
    stored = json.loads(rows[0]["settings"])
    if stored != json.loads(json.dumps(settings, sort_keys=True)):
        raise ValueError(f"saved state belongs to different settings: {stored} != {settings}")
    return tuple(r["value"] for r in rows), int(rows[0]["steps"])


# --------------------------------------------------------------------------- logistic


def logreg_gd_step(spark: SparkSession, folder: str) -> DataFrame:
    """One full-batch logistic step from zero coefficients (a=0.01, lam=1): term, value."""
    return gd_step_job(spark, folder, "logistic")


def logreg_sgd_step(spark: SparkSession, folder: str) -> DataFrame:
    """One stochastic logistic step from zero coefficients, 1% sample per term."""
    return sgd_step_job(spark, folder, "logistic")


def logreg_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Penalised logistic coefficients at the update rule's fixed point."""
    _, model = fit_model(spark, folder, "logistic")
    return model.fit_frame(spark)


def logistic_regression_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """probe_id, probability, prediction (probability > 0.5) and flag for every probe.

    With ``out_dir``, predictions, coefficients and quality are written there.
    """
    prep, model = fit_model(spark, folder, "logistic")
    return _logistic_outputs(spark, prep, model, out_dir)


def logreg_predict_proba(spark: SparkSession, folder: str) -> DataFrame:
    return logistic_regression_job(spark, folder).select("probe_id", "probability")


def logreg_predict(spark: SparkSession, folder: str) -> DataFrame:
    return logistic_regression_job(spark, folder).select("probe_id", "prediction")


def logreg_sgd_job(spark: SparkSession, folder: str, max_iter: int = 100000, out_dir: str | None = None) -> DataFrame:
    """Stochastic logistic fit (a=0.003, lam=1, 1% samples, tol 1e-4) and its classes."""
    prep, model = fit_model(spark, folder, "logistic", method="sgd", a=0.003, lam=1.0, max_iter=max_iter)
    log.info("logistic sgd: converged=%s after %d steps", model.converged, model.iterations)
    return _logistic_outputs(spark, prep, model, out_dir)
