"""Column-expression builders shared by the operators."""
from tablelearn.functions.vectors import (
    all_finite,
    dot,
    is_finite,
    kernel,
    minkowski,
    resolve_kernel,
    resolve_metric,
)

__all__ = [
    "all_finite",
    "dot",
    "is_finite",
    "kernel",
    "minkowski",
    "resolve_kernel",
    "resolve_metric",
]
