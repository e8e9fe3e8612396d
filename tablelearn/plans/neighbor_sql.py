"""Reference SQL for the nearest-neighbour jobs, written as brute-force queries.

Each constant is a complete query over views named after the tables
(``readings``, ``probes``); it states the result by comparing every probe with
every training reading, which the Spark jobs never do.  Tests run these in
DuckDB and compare.
"""

from __future__ import annotations


def _finite(cols):
    return " AND ".join(f"{c} IS NOT NULL AND isfinite({c})" for c in cols)


FEATS = ("x1", "x2", "x3", "x4")


def training_sql(target: str) -> str:
    """CTEs train (usable readings), stats (mean, std, scale) and t (standardised)."""
    stats = ",\n       ".join(
        f"avg({x}) AS m_{x}, stddev_pop({x}) AS sd_{x}, "
        f"CASE WHEN stddev_pop({x}) = 0 THEN 1.0 ELSE stddev_pop({x}) END AS s_{x}"
        for x in FEATS
    )
    z = ", ".join(f"({x} - m_{x}) / s_{x} AS {x}" for x in FEATS)
    return f"""train AS (
  SELECT reading_id, x1, x2, x3, x4, y, flag FROM readings
  WHERE {_finite(FEATS)} AND {target} IS NOT NULL
), stats AS (
  SELECT count(*) AS n, {stats} FROM train
), t AS (
  SELECT reading_id, {z}, y, flag FROM train, stats
), pz AS (
  SELECT probe_id,
         {", ".join(f"CASE WHEN {x} IS NOT NULL AND isfinite({x}) THEN ({x} - m_{x}) / s_{x} END AS {x}" for x in FEATS)},
         y, flag
  FROM probes, stats
), q AS (
  SELECT * FROM pz WHERE x1 IS NOT NULL AND x2 IS NOT NULL AND x3 IS NOT NULL AND x4 IS NOT NULL
)"""


def distance_sql(p: float, a: str = "q", b: str = "t") -> str:
    if p == 1.0:
        return " + ".join(f"abs({a}.{x} - {b}.{x})" for x in FEATS)
    if p == 2.0:
        return "sqrt(" + " + ".join(f"({a}.{x} - {b}.{x}) * ({a}.{x} - {b}.{x})" for x in FEATS) + ")"
    return "pow(" + " + ".join(f"pow(abs({a}.{x} - {b}.{x}), {p})" for x in FEATS) + f", {1.0 / p})"


def weight_sql(weighting: str) -> str:
    if weighting == "equal":
        return "1.0"
    if weighting == "inverse":
        return (
            "CASE WHEN min(distance) OVER (PARTITION BY probe_id) = 0 "
            "THEN CASE WHEN distance = 0 THEN 1.0 ELSE 0.0 END ELSE 1.0 / distance END"
        )
    return "exp(min(distance) OVER (PARTITION BY probe_id) - distance)"


def neighbors_sql(target: str, k: int, p: float, weighting: str) -> str:
    """CTEs up to nb: (probe_id, rank, reading_id, distance, label, share)."""
    return f"""WITH {training_sql(target)}, d AS (
  SELECT q.probe_id, t.reading_id, t.{target} AS label, {distance_sql(p)} AS distance FROM q, t
), r AS (
  SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY distance, reading_id) AS rank FROM d
  QUALIFY rank <= {k}
), w AS (
  SELECT *, {weight_sql(weighting)} AS weight FROM r
), nb AS (
  SELECT *, weight / sum(weight) OVER (PARTITION BY probe_id) AS share FROM w
)"""


KNN_REGRESSION_SQL = neighbors_sql("y", 10, 3.0, "inverse") + """
SELECT p.probe_id, pr.prediction, p.y
FROM probes p LEFT JOIN (SELECT probe_id, sum(share * label) AS prediction FROM nb GROUP BY probe_id) pr
  USING (probe_id)"""

KNN_REGRESS_SQL = neighbors_sql("y", 10, 3.0, "inverse") + """
SELECT p.probe_id, pr.prediction
FROM probes p LEFT JOIN (SELECT probe_id, sum(share * label) AS prediction FROM nb GROUP BY probe_id) pr
  USING (probe_id)"""

KNN_CLASSIFICATION_SQL = neighbors_sql("flag", 8, 3.0, "exponential") + """
SELECT p.probe_id, pr.probability,
       CAST(CASE WHEN pr.probability IS NULL THEN NULL WHEN pr.probability > 0.5 THEN 1 ELSE 0 END AS INTEGER)
         AS prediction,
       CAST(p.flag AS INTEGER) AS flag
FROM probes p LEFT JOIN (SELECT probe_id, sum(share * label) AS probability FROM nb GROUP BY probe_id) pr
  USING (probe_id)"""

KNN_PREDICT_PROBA_SQL = neighbors_sql("flag", 8, 3.0, "exponential") + """
SELECT p.probe_id, pr.probability
FROM probes p LEFT JOIN (SELECT probe_id, sum(share * label) AS probability FROM nb GROUP BY probe_id) pr
  USING (probe_id)"""

KNN_CLASSIFY_SQL = neighbors_sql("flag", 8, 3.0, "exponential") + """
SELECT p.probe_id,
       CAST(CASE WHEN pr.probability IS NULL THEN NULL WHEN pr.probability > 0.5 THEN 1 ELSE 0 END AS INTEGER)
         AS prediction
FROM probes p LEFT JOIN (SELECT probe_id, sum(share * label) AS probability FROM nb GROUP BY probe_id) pr
  USING (probe_id)"""

KNN_JOIN_SQL = neighbors_sql("y", 10, 3.0, "equal") + """
SELECT probe_id, CAST(rank AS INTEGER) AS rank, reading_id, distance, label AS neighbor_y FROM nb"""

KNN_WEIGHTS_SQL = neighbors_sql("y", 10, 3.0, "inverse") + """
SELECT probe_id, CAST(rank AS INTEGER) AS rank, reading_id, distance, share FROM nb"""

PAIRWISE_DISTANCES_SQL = f"""WITH {training_sql("y")}
SELECT q.probe_id, t.reading_id, {distance_sql(3.0)} AS distance FROM q, t"""

PREDICTION_REPORT_SQL = neighbors_sql("y", 10, 3.0, "inverse") + """,
first AS (SELECT probe_id, y FROM probes ORDER BY probe_id LIMIT 10),
pred AS (SELECT probe_id, sum(share * label) AS prediction FROM nb GROUP BY probe_id)
SELECT f.probe_id, CAST(nb.rank AS INTEGER) AS rank, f.y, pred.prediction, nb.reading_id AS neighbor_id,
       nb.label AS neighbor_y, nb.distance
FROM first f LEFT JOIN nb USING (probe_id) LEFT JOIN pred USING (probe_id)"""

SCORE_ACCURACY_SQL = KNN_CLASSIFICATION_SQL.replace(
    "\nSELECT p.probe_id, pr.probability,", "\n, scored AS (SELECT p.probe_id, pr.probability,", 1
) + """)
SELECT CAST(count(*) AS BIGINT) AS rows, avg(CASE WHEN prediction = flag THEN 1.0 ELSE 0.0 END) AS accuracy
FROM scored WHERE flag IS NOT NULL AND prediction IS NOT NULL"""

SCORE_R2_SQL = KNN_REGRESSION_SQL.replace(
    "\nSELECT p.probe_id, pr.prediction, p.y", "\n, scored AS (SELECT p.probe_id, pr.prediction, p.y", 1
) + """)
SELECT CAST(count(*) AS BIGINT) AS rows,
       CASE WHEN count(*) >= 2 AND var_pop(y) > 0 AND var_pop(prediction) > 0
            THEN covar_pop(y, prediction) * covar_pop(y, prediction) / (var_pop(y) * var_pop(prediction)) END AS r2
FROM scored WHERE y IS NOT NULL AND isfinite(y) AND prediction IS NOT NULL AND isfinite(prediction)"""
