import math

import pytest


def test_impurity_worked_example(spark):
    from tablelearn.operators.impurity import group_impurity

    rows = [("g", "None")] * 7 + [("g", "Basic")] * 6 + [("g", "Premium")] * 3 + [("h", "a")]
    df = spark.createDataFrame(rows, "grp string, label string")
    got = {r["grp"]: r for r in group_impurity(df, "grp", "label").collect()}
    assert math.isclose(got["g"]["gini"], 0.316406, abs_tol=1e-6)
    assert math.isclose(got["g"]["entropy"], 1.505241, abs_tol=1e-6)
    assert got["h"]["gini"] == 0.0 and got["h"]["entropy"] == 0.0
