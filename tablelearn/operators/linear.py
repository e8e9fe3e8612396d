"""Linear (ridge) and logistic regression with a fixed gradient update rule.

One gradient step from coefficients theta (term 0 is the intercept, x0 = 1):

    r       = y - f(theta . x)          f = identity (linear) or sigmoid (logistic)
    theta_0 = theta_0 + (a/m) * sum r
    theta_j = theta_j + (a/m) * sum r*x_j - (lam/m) * theta_j      j >= 1

The shrink term is not multiplied by the learning rate a and the intercept is
not shrunk, so the fixed point solves X'r = (lam/a) * D theta with
D = diag(0, 1, ..., 1): the learning rate changes the fitted model.

How each method runs on Spark:

* ``step`` / ``sgd_step`` -- one aggregate pass (n+1 partial sums per task).
* linear ``gd`` -- every step depends on the data only through the moments
  X'X and X'y, so one pass collects them and the exact trajectory is iterated
  on the driver on an (n+1)x(n+1) system.
* linear ``exact`` -- the fixed point solved on the same moments.
* logistic ``newton`` -- Newton passes on the penalised log-likelihood whose
  stationary point is the update rule's fixed point; each pass is one
  aggregate of the gradient and the (n+1)x(n+1) weighted moment matrix.
* logistic ``gd`` -- a pass adds up slopes and curvatures around its
  coefficients, on which steps are replayed until one could be off by more
  than a hundredth of ``tol`` (capped by ``max_iter``).
* ``sgd`` -- each term of each step uses its own Bernoulli(f) sample drawn by
  a seeded hash.  A row draws once for 1/f steps the one that it takes part in,
  so the work grows with the samples and not with rows times steps.  One pass
  adds up the samples of the next steps, at most ``budget_rows`` of them; the
  steps are replayed on these sums.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.hashing import in_sample, sample_turn_np, sample_turns
from tablelearn.functions.vectors import num
from tablelearn.session import ship_package

KINDS = ("linear", "logistic")
UPDATE_METHODS = ("exact", "newton", "gd", "sgd")


@dataclass
class LinearModel:
    """Fitted coefficients plus how the fit ended."""

    kind: str
    theta: tuple[float, ...]
    converged: bool
    iterations: int
    method: str
    history: list = field(default_factory=list)

    def coefficients(self, spark: SparkSession) -> DataFrame:
        rows = [(i, float(v)) for i, v in enumerate(self.theta)]
        return spark.createDataFrame(rows, "term int, value double")

    def fit_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i, float(v), bool(self.converged), int(self.iterations)) for i, v in enumerate(self.theta)]
        return spark.createDataFrame(rows, "term int, value double, converged boolean, iterations int")


def score_sql(theta: Sequence[float], features: Sequence[str]) -> str:
    """theta0 + sum theta_j * x_j as SQL text over the feature columns."""
    parts = [num(theta[0])] + [f"{num(t)} * `{f}`" for t, f in zip(theta[1:], features, strict=True)]
    return "(" + " + ".join(parts) + ")"


def sigmoid(c: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-c))


def link(kind: str, z: Column) -> Column:
    return z if kind == "linear" else sigmoid(z)


def predict_column(kind: str, theta: Sequence[float], features: Sequence[str]) -> Column:
    """Prediction (linear) or probability (logistic); null when a feature is null."""
    return link(kind, F.expr(score_sql(theta, features)))


def classify(probability: Column) -> Column:
    """1 when the probability is strictly above 0.5, else 0; null stays null."""
    return F.when(probability.isNull(), F.lit(None).cast("int")).otherwise((probability > 0.5).cast("int"))


def _check(kind: str):
    if kind not in KINDS:
        raise ValueError(f"unknown model kind {kind!r}")


def _finite_theta(theta):
    if not all(math.isfinite(v) for v in theta):
        raise ArithmeticError(f"coefficients became non-finite: {list(theta)}")


def step(
    df: DataFrame, features: Sequence[str], label: str, theta: Sequence[float], a: float, lam: float,
    kind: str = "linear", m: int | None = None,
) -> tuple[float, ...]:
    """One full-batch step from ``theta``: a single aggregate of n+1 sums."""
    _check(kind)
    r = F.col(label).cast("double") - predict_column(kind, theta, features)
    aggs = [F.count(F.lit(1)).alias("m"), F.sum(r).alias("g0")]
    aggs += [F.sum(r * F.col(f)).alias(f"g{j + 1}") for j, f in enumerate(features)]
    row = df.agg(*aggs).first()
    mm = int(row["m"]) if m is None else m
    if mm < 1:
        raise ValueError("no training rows")
    g = [float(row[f"g{j}"]) for j in range(len(features) + 1)]
    return _apply(theta, g, [mm] * len(g), a, lam, mm, mean=False)


def _apply(theta, g, counts, a, lam, m, mean: bool):
    """New coefficients from per-term gradient sums (mean=False) or sample sums (mean=True)."""
    out = []
    for j, (t, gj, cj) in enumerate(zip(theta, g, counts, strict=True)):
        if mean:
            grad = a * gj / cj if cj > 0 else 0.0
        else:
            grad = (a / m) * gj
        shrink = (lam / m) * t if j > 0 else 0.0
        out.append(t + grad - shrink)
    return tuple(out)


def sgd_step(
    df: DataFrame, features: Sequence[str], label: str, id_col: str, theta: Sequence[float], a: float, lam: float,
    fraction: float, seed: int, step_no: int = 0, kind: str = "linear", m: int | None = None,
) -> tuple[tuple[float, ...], tuple[int, ...]]:
    """One stochastic step: term j uses the rows of its own sample (``in_sample``).

    Returns the new coefficients and each term's realised sample size; an
    empty sample adds no gradient.
    """
    _check(kind)
    r = F.col(label).cast("double") - predict_column(kind, theta, features)
    xs = [F.lit(1.0)] + [F.col(f) for f in features]
    aggs = [F.count(F.lit(1)).alias("m")]
    for j, x in enumerate(xs):
        inside = in_sample(seed, step_no, j, F.col(id_col), fraction)
        aggs.append(F.count_if(inside).alias(f"c{j}"))
        aggs.append(F.sum(F.when(inside, r * x)).alias(f"g{j}"))
    row = df.agg(*aggs).first()
    mm = int(row["m"]) if m is None else m
    counts = tuple(int(row[f"c{j}"]) for j in range(len(xs)))
    g = [float(row[f"g{j}"] or 0.0) for j in range(len(xs))]
    return _apply(theta, g, counts, a, lam, mm, mean=True), counts


# ----------------------------------------------------------------------------
# Moments and the linear model on them


def moments(df: DataFrame, features: Sequence[str], label: str, weight_theta=None):
    """(m, X'X, X'y) with an intercept column, from one aggregate.

    With ``weight_theta`` (logistic), also the gradient X'(y - s) and the
    weighted matrix X'WX with W = s(1 - s) at those coefficients.
    """
    n1 = len(features) + 1
    xs = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    y = F.col(label).cast("double")
    aggs = [F.count(F.lit(1)).alias("m")]
    if weight_theta is None:
        aggs += [F.sum(xs[i] * xs[j]).alias(f"a_{i}_{j}") for i in range(n1) for j in range(i, n1)]
        aggs += [F.sum(y * xs[i]).alias(f"b_{i}") for i in range(n1)]
    else:
        s = predict_column("logistic", weight_theta, features)
        w = s * (F.lit(1.0) - s)
        aggs += [F.sum(w * xs[i] * xs[j]).alias(f"a_{i}_{j}") for i in range(n1) for j in range(i, n1)]
        aggs += [F.sum((y - s) * xs[i]).alias(f"b_{i}") for i in range(n1)]
    row = df.agg(*aggs).first()
    m = int(row["m"])
    A = np.zeros((n1, n1))
    for i in range(n1):
        for j in range(i, n1):
            A[i, j] = A[j, i] = float(row[f"a_{i}_{j}"] or 0.0)
    b = np.array([float(row[f"b_{i}"] or 0.0) for i in range(n1)])
    return m, A, b


def _penalty(n1: int, a: float, lam: float) -> np.ndarray:
    d = np.full(n1, lam / a if a > 0 else 0.0)
    d[0] = 0.0
    return np.diag(d)


def linear_exact(m, XtX, Xty, a, lam) -> np.ndarray:
    """Fixed point of the update: (X'X + (lam/a) D) theta = X'y."""
    lhs = XtX + _penalty(len(Xty), a, lam)
    try:
        return np.linalg.solve(lhs, Xty)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(lhs, Xty, rcond=None)[0]


def linear_gd_on_moments(m, XtX, Xty, theta, a, lam, tol, max_iter, start_iteration=0):
    """Full-batch steps replayed on the moments: the exact trajectory of ``step``.

    Stops when no coefficient (intercept included) moves by more than tol.
    Returns (theta, converged, iterations).
    """
    n1 = len(Xty)
    shrink = np.full(n1, lam / m)
    shrink[0] = 0.0
    th = np.asarray(theta, dtype=float).copy()
    it = start_iteration
    while it < max_iter:
        new = th + (a / m) * (Xty - XtX @ th) - shrink * th
        it += 1
        moved = np.max(np.abs(new - th))
        th = new
        if not np.all(np.isfinite(th)):
            raise ArithmeticError(f"coefficients became non-finite after {it} steps")
        if moved <= tol:
            return th, True, it
    return th, False, it


# ----------------------------------------------------------------------------
# Fitting


def fit(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    kind: str = "linear",
    a: float = 0.0003,
    lam: float = 10.0,
    method: str = "exact",
    tol: float = 1e-4,
    max_iter: int = 100000,
    theta: Sequence[float] | None = None,
    id_col: str | None = None,
    fraction: float = 0.01,
    seed: int = 1234,
    budget_rows: int = 50_000,
    m: int | None = None,
) -> LinearModel:
    """Fit coefficients by ``method`` (see the module docstring).

    ``df`` holds standardised, finite features and a non-null label; persist
    it first when the method takes more than one pass.
    """
    _check(kind)
    if method not in UPDATE_METHODS:
        raise ValueError(f"unknown update method {method!r}; expected one of {UPDATE_METHODS}")
    n1 = len(features) + 1
    th0 = tuple(0.0 for _ in range(n1)) if theta is None else tuple(float(t) for t in theta)
    if method == "exact" and kind == "logistic":
        method = "newton"
    if method == "newton" and kind == "linear":
        method = "exact"
    if method in ("exact", "gd") and kind == "linear":
        mm, XtX, Xty = moments(df, features, label)
        if mm < 1:
            raise ValueError("no training rows")
        if method == "exact":
            th = linear_exact(mm, XtX, Xty, a, lam)
            _finite_theta(th)
            # One replayed step from the solution confirms it is a fixed point.
            _, ok, _ = linear_gd_on_moments(mm, XtX, Xty, th, a, lam, tol, 1)
            return LinearModel(kind, tuple(float(v) for v in th), bool(ok), 1, method)
        th, ok, it = linear_gd_on_moments(mm, XtX, Xty, th0, a, lam, tol, max_iter)
        return LinearModel(kind, tuple(float(v) for v in th), ok, it, method)
    if method == "newton":
        return _newton(df, features, label, a, lam, th0, max_iter=min(max_iter, 100))
    if method == "gd":
        # a full-batch step is one whose samples hold every row
        df, fraction = df.withColumn("_id", F.lit(0)), 1.0
        return replace(_sgd(df, features, label, "_id", kind, a, lam, tol, max_iter, th0, fraction, seed, budget_rows, m), method=method)
    if id_col is None:
        raise ValueError("stochastic fits need a row id column")
    return _sgd(df, features, label, id_col, kind, a, lam, tol, max_iter, th0, fraction, seed, budget_rows, m)


def _newton(df, features, label, a, lam, theta, max_iter=100, tol=1e-10) -> LinearModel:
    n1 = len(features) + 1
    P = _penalty(n1, a, lam)
    th = np.asarray(theta, dtype=float)
    for it in range(1, max_iter + 1):
        m, XtWX, resid = moments(df, features, label, weight_theta=tuple(th))
        if m < 1:
            raise ValueError("no training rows")
        grad = resid - P @ th
        H = XtWX + P
        try:
            delta = np.linalg.solve(H, grad)
        except np.linalg.LinAlgError:
            delta = np.linalg.lstsq(H, grad, rcond=None)[0]
        th = th + delta
        if not np.all(np.isfinite(th)) or np.max(np.abs(th)) > 1e6:
            return LinearModel("logistic", tuple(float(v) for v in th), False, it, "newton")
        if np.max(np.abs(delta)) <= tol * (1.0 + np.max(np.abs(th))):
            return LinearModel("logistic", tuple(float(v) for v in th), True, it, "newton")
    return LinearModel("logistic", tuple(float(v) for v in th), False, max_iter, "newton")


# ----------------------------------------------------------------------------
# Stochastic steps in chunks


#: Steps of the first pass of a logistic fit, and a bound on the sigmoid's third derivative over 3!.
FIRST_STEPS, THIRD = 64, 1 / 48


def _sample_sums(features, label, id_col, kind, theta, seed, start, steps, fraction):
    """mapInArrow body: sums over the task's rows of each (step, term) sample.

    They describe x_j * r near ``theta``: the rows (c), the value there (g),
    the slopes by each coefficient (s) and, for the logistic model, the
    curvatures (q) and x_j * |x|^3 (e), which bounds the rest.
    """
    n1, turns = len(features) + 1, sample_turns(fraction)
    pairs = [(i, k) for i in range(n1) for k in range(i, n1)]

    def run(batches):
        sums = None
        for batch in batches:
            X = np.stack([np.ones(batch.num_rows), *[np.asarray(batch[f], float) for f in features]], axis=1)
            ids, z = np.asarray(batch[id_col]), X @ theta
            value = np.asarray(batch[label], float) - z
            about = [np.ones_like(z), *X.T]
            if kind == "logistic":
                p = 1.0 / (1.0 + np.exp(-z))
                value, slope = np.asarray(batch[label], float) - p, p * (1 - p)
                about = [np.ones_like(z), *(slope * X.T)]
                about += [slope * (0.5 - p) * X[:, i] * X[:, k] * (1 if i == k else 2) for i, k in pairs]
                about.append(np.linalg.norm(X, axis=1) ** 3)
            about = np.stack([about[0], value, *about[1:]], axis=1)
            if sums is None:
                sums = np.zeros((steps, n1, about.shape[1]))
            for j in range(n1):
                by_row = np.ascontiguousarray((about * X[:, j : j + 1]).T)
                by_row[0] = 1
                if kind == "logistic":
                    by_row[-1] = np.abs(by_row[-1])
                for round_ in range(start // turns, (start + steps - 1) // turns + 1):
                    first, end = max(start, round_ * turns), min(start + steps, (round_ + 1) * turns)
                    step = sample_turn_np(seed, round_, j, ids, fraction) + (round_ * turns - first)
                    values = by_row
                    if end - first < turns or fraction * turns < 1:
                        inside = np.flatnonzero((step >= 0) & (step < end - first))
                        step, values = step[inside], by_row[:, inside]
                    for i, column in enumerate(values):
                        sums[first - start : end - start, j, i] += np.bincount(step, column, end - first)
        if sums is not None:
            of_step, of_term = np.divmod(np.arange(steps * n1), n1)
            columns = [pa.array(c) for c in (of_step, of_term, *sums.reshape(steps * n1, -1).T)]
            yield pa.RecordBatch.from_arrays(columns, ["_step", "_term", *[f"_{i}" for i in range(sums.shape[2])]])

    return run


def _sgd(df, features, label, id_col, kind, a, lam, tol, max_iter, theta, fraction, seed, budget_rows, m):
    """Each pass adds up the samples of the next steps, which are then taken one after the other.

    Sums describe a linear model's samples completely.  A logistic pass ends
    early, before a step could be off by more than a hundredth of ``tol``.
    Samples that hold every row are the same for all steps and added up once.
    """
    n1 = len(features) + 1
    mm = df.count() if m is None else m
    if mm < 1:
        raise ValueError("no training rows")
    ship_package(df.sparkSession)
    src = df.select(F.col(id_col).cast("long").alias(id_col), *[F.col(f).cast("double") for f in features],
                    F.col(label).cast("double").alias(label))
    pairs = np.array([(i, k) for i in range(n1) for k in range(i, n1)])
    width = 2 + n1 + (len(pairs) + 1 if kind == "logistic" else 0)
    names = [f"_{i}" for i in range(width)]
    schema = ", ".join(["_step long", "_term long", *[f"{c} double" for c in names]])
    shrink = np.full(n1, lam / mm)
    shrink[0] = 0.0
    most = max(1, budget_rows // n1)
    th, it, ahead = np.asarray(theta, float), 0, most if kind == "linear" else FIRST_STEPS
    while it < max_iter:
        steps = 1 if fraction >= 1 else min(ahead, most, max_iter - it)
        parts = src.mapInArrow(_sample_sums(features, label, id_col, kind, th, seed, it, steps, fraction), schema)
        total = parts.groupBy("_step", "_term").agg(*[F.sum(c).alias(c) for c in names]).toArrow()
        sums = np.zeros((steps, n1, width))
        sums[np.asarray(total["_step"]), np.asarray(total["_term"])] = np.stack([np.asarray(total[c]) for c in names], axis=1)
        if fraction >= 1:
            sums = np.broadcast_to(sums, (max_iter - it, n1, width))
        start, before = th, it
        for of_step in sums:
            counts, moved = of_step[:, 0], th - start
            change = of_step[:, 1] - of_step[:, 2 : 2 + n1] @ moved
            if kind == "logistic":
                rest = a * THIRD * np.linalg.norm(moved) ** 3 * np.max(of_step[:, -1] / np.maximum(counts, 1))
                if rest > tol / 100:
                    break
                change -= of_step[:, 2 + n1 : -1] @ (moved[pairs[:, 0]] * moved[pairs[:, 1]])
            new = th + a * change / np.maximum(counts, 1) - shrink * th
            it += 1
            _finite_theta(new)
            still = np.max(np.abs(new - th)) <= tol and counts.min() > 0
            th = new
            if still:
                return LinearModel(kind, tuple(map(float, th)), True, it, "sgd")
        ahead = 2 * (it - before)
    return LinearModel(kind, tuple(map(float, th)), False, it, "sgd")
