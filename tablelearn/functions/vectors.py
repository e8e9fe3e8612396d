"""Expression builders for vectors held as plain numeric columns.

Vectors are unrolled into one column per dimension so distances, dot products
and kernels compile to ordinary arithmetic inside whole-stage codegen.  The
other operand may be a list of column names or a list of Python floats (a
centroid, pivot or coefficient vector inlined as double literals).

Builders return Spark SQL text and :func:`expr` turns it into a Column in a
single call; composing hundreds of Column objects one operator at a time costs
one round trip to the JVM per operator, which dominates planning time for
wide expressions such as distances to every centroid.
"""

from __future__ import annotations

import logging
import math
import warnings
from collections.abc import Sequence
from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

Operand = Union[str, float, int]

INF = float("inf")


def q(name: str) -> str:
    """Quote a column name for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def num(v: float) -> str:
    """A double literal in Spark SQL."""
    v = float(v)
    if math.isnan(v):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(v):
        return "CAST('Infinity' AS DOUBLE)" if v > 0 else "CAST('-Infinity' AS DOUBLE)"
    return f"({v!r}D)"


def term(x: Operand) -> str:
    return q(x) if isinstance(x, str) else num(x)


def expr(sql: str) -> Column:
    return F.expr(sql)


def is_finite_sql(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT isnan({x}) AND abs({x}) != {num(INF)})"


def is_finite(c: Union[str, Column]) -> Column:
    """True for a non-null value that is neither NaN nor +/-infinity."""
    if isinstance(c, str):
        return expr(is_finite_sql(q(c)))
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def all_finite_sql(names: Sequence[str]) -> str:
    return "(" + " AND ".join(is_finite_sql(q(n)) for n in names) + ")"


def all_finite(names: Sequence[str]) -> Column:
    return expr(all_finite_sql(names))


def dot_sql(a: Sequence[Operand], b: Sequence[Operand]) -> str:
    return "(" + " + ".join(f"{term(x)} * {term(y)}" for x, y in zip(a, b, strict=True)) + ")"


def squared_euclidean_sql(a: Sequence[Operand], b: Sequence[Operand]) -> str:
    parts = []
    for x, y in zip(a, b, strict=True):
        d = f"({term(x)} - {term(y)})"
        parts.append(f"{d} * {d}")
    return "(" + " + ".join(parts) + ")"


def minkowski_sql(a: Sequence[Operand], b: Sequence[Operand], p: float) -> str:
    """(sum_j |a_j - b_j|^p)^(1/p); p=1 and p=2 use the exact special forms."""
    return norm_sql([f"({term(x)} - {term(y)})" for x, y in zip(a, b, strict=True)], p)


def norm_sql(parts: Sequence[str], p: float) -> str:
    """(sum_j |part_j|^p)^(1/p) of SQL expressions."""
    p = float(p)
    if p == 1.0:
        return "(" + " + ".join(f"abs({x})" for x in parts) + ")"
    if p == 2.0:
        return "sqrt(" + " + ".join(f"({x}) * ({x})" for x in parts) + ")"
    inner = " + ".join(f"pow(abs({x}), {num(p)})" for x in parts)
    return f"pow({inner}, {num(1.0 / p)})"


def minkowski(a: Sequence[Operand], b: Sequence[Operand], p: float) -> Column:
    return expr(minkowski_sql(a, b, p))


def dot(a: Sequence[Operand], b: Sequence[Operand]) -> Column:
    return expr(dot_sql(a, b))


# Distance names accepted by the nearest-neighbour estimators and their p.
METRICS = {"manhattan": 1.0, "euclidean": 2.0, "minkowski": None}


def resolve_metric(metric: str | None, p: float | None = None) -> tuple[str, float]:
    """Map a metric name to (name, p).  Unknown names fall back to euclidean."""
    name = "minkowski" if metric is None else metric
    if name not in METRICS:
        msg = f"unknown metric {metric!r}; falling back to euclidean"
        warnings.warn(msg, stacklevel=2)
        log.warning(msg)
        return "euclidean", 2.0
    if name == "minkowski":
        pv = 3.0 if p is None or (isinstance(p, float) and math.isnan(p)) else float(p)
        if pv < 1.0:
            raise ValueError(f"minkowski p must be >= 1, got {pv}")
        return name, pv
    return name, METRICS[name]


# Kernel names: "gaussian" is an alias of "rbf", which uses the unsquared
# Euclidean distance: exp(-gamma * ||x - z||); "poly" ignores gamma.
KERNELS = ("linear", "rbf", "gaussian", "poly")


def resolve_kernel(kernel: str | None) -> str:
    name = "linear" if kernel is None else kernel
    if name not in KERNELS:
        msg = f"unknown kernel {kernel!r}; falling back to linear"
        warnings.warn(msg, stacklevel=2)
        log.warning(msg)
        return "linear"
    return "rbf" if name == "gaussian" else name


def kernel_sql(
    a: Sequence[Operand],
    b: Sequence[Operand],
    name: str = "linear",
    gamma: float = 0.1,
    degree: int = 3,
    offset: float = 0.0,
) -> str:
    """Kernel similarity: linear x.z, rbf exp(-gamma*||x-z||), poly (offset + x.z)^degree."""
    name = resolve_kernel(name)
    if name == "linear":
        return dot_sql(a, b)
    if name == "rbf":
        return f"exp({num(-float(gamma))} * sqrt({squared_euclidean_sql(a, b)}))"
    return f"pow({num(offset)} + {dot_sql(a, b)}, {num(degree)})"


def kernel(a, b, name="linear", gamma=0.1, degree=3, offset=0.0) -> Column:
    return expr(kernel_sql(a, b, name, gamma, degree, offset))


def kernel_local(a, b, name="linear", gamma=0.1, degree=3, offset=0.0):
    """NumPy version of :func:`kernel_sql` for model-sized blocks (rows of a vs rows of b)."""
    import numpy as np

    name = resolve_kernel(name)
    a = np.asarray(a, dtype=float)
    b = np.asarray(b, dtype=float)
    if name == "linear":
        return a @ b.T
    if name == "rbf":
        acc = np.zeros((a.shape[0], b.shape[0]))
        for i in range(a.shape[1]):
            d = a[:, i, None] - b[None, :, i]
            acc += d * d
        return np.exp(-float(gamma) * np.sqrt(acc))
    return (float(offset) + a @ b.T) ** float(degree)


def array_columns(array_col: str, width: int, prefix: str = "f") -> list[Column]:
    """Unroll the first ``width`` elements of an array column into named columns."""
    return [expr(f"get({q(array_col)}, {i}) AS {q(prefix + str(i))}") for i in range(width)]
