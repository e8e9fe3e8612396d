import math

import numpy as np
import pytest
from tablelearn.functions.vectors import kernel_local


def test_kernel_worked_examples():
    a, b = np.array([[1.0, 2.0]]), np.array([[4.0, 6.0]])
    assert kernel_local(a, b, "linear")[0, 0] == 16.0
    assert kernel_local(a, b, "poly", degree=2, offset=1.0)[0, 0] == 289.0
    assert math.isclose(kernel_local(a, b, "rbf", gamma=0.1)[0, 0], 0.606531, abs_tol=1e-6)
    assert math.isclose(kernel_local(a, b, "gaussian", gamma=0.1)[0, 0], 0.606531, abs_tol=1e-6)
