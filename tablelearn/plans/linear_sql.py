"""Reference SQL for one full-batch gradient step from zero coefficients."""

from tablelearn.plans.neighbor_sql import training_sql


def gd_step_sql(kind: str, a: float, lam: float) -> str:
    target = "y" if kind == "linear" else "flag"
    pred = "0.0" if kind == "linear" else "0.5"
    return f"""WITH {training_sql(target)}, g AS (
  SELECT count(*) AS m, sum(r) AS g0, sum(r * x1) AS g1, sum(r * x2) AS g2, sum(r * x3) AS g3, sum(r * x4) AS g4
  FROM (SELECT *, CAST({target} AS DOUBLE) - {pred} AS r FROM t)
)
SELECT 0 AS term, 0.0 + ({a} / m) * g0 AS value FROM g
UNION ALL SELECT 1, ({a} / m) * g1 FROM g
UNION ALL SELECT 2, ({a} / m) * g2 FROM g
UNION ALL SELECT 3, ({a} / m) * g3 FROM g
UNION ALL SELECT 4, ({a} / m) * g4 FROM g"""


LINREG_GD_STEP_SQL = gd_step_sql("linear", 0.0003, 10.0)
LOGREG_GD_STEP_SQL = gd_step_sql("logistic", 0.01, 1.0)
