"""Reference SQL for the preparation jobs, over views named after the tables."""

from tablelearn.plans.neighbor_sql import FEATS, training_sql

ASSEMBLE_FEATURES_SQL = """
SELECT reading_id, [x1, x2, x3, x4]::DOUBLE[] AS features, y AS label FROM readings"""

VALIDATE_FEATURES_SQL = """
WITH r AS (
  SELECT CASE WHEN features IS NULL THEN 'null_features'
              WHEN len(features) != 7 THEN 'wrong_width'
              WHEN len(list_filter(features, lambda e: e IS NULL OR NOT isfinite(e))) > 0 THEN 'bad_element'
              ELSE 'ok' END AS reason
  FROM shapes
), reasons(reason) AS (VALUES ('null_features'), ('wrong_width'), ('bad_element'), ('ok'))
SELECT reasons.reason, CAST(count(r.reason) AS BIGINT) AS rows
FROM reasons LEFT JOIN r USING (reason) GROUP BY reasons.reason"""

READINGS_QUARANTINE_SQL = """
SELECT reading_id, reason FROM (
  SELECT reading_id,
    CASE WHEN x1 IS NULL OR x2 IS NULL OR x3 IS NULL OR x4 IS NULL THEN 'null_feature'
         WHEN isnan(x1) OR isnan(x2) OR isnan(x3) OR isnan(x4) THEN 'nan_feature'
         WHEN isinf(x1) OR isinf(x2) OR isinf(x3) OR isinf(x4) THEN 'infinite_feature'
         WHEN y IS NULL THEN 'null_target' END AS reason
  FROM readings) WHERE reason IS NOT NULL"""

BINARY_LABEL_SQL = """
SELECT probe_id, sign_label, CAST((sign_label + 1) / 2 AS INTEGER) AS binary FROM (
  SELECT probe_id, CAST(CASE WHEN y IS NULL OR isnan(y) THEN NULL WHEN y > 0 THEN 1 WHEN y < 0 THEN -1 END AS INTEGER)
    AS sign_label FROM probes)"""

SCALER_FIT_SQL = f"WITH {training_sql('y')}\n" + "\nUNION ALL\n".join(
    f"SELECT '{x}' AS feature, m_{x} AS mean, sd_{x} AS std, s_{x} AS scale FROM stats" for x in FEATS
)

SCALER_TRANSFORM_SQL = f"WITH {training_sql('y')}\n" + (
    "SELECT probe_id, x1 AS z1, x2 AS z2, x3 AS z3, x4 AS z4 FROM pz"
)
