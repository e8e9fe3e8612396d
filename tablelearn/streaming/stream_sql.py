"""Reference SQL for the final results of the streaming jobs that have one."""

from tablelearn.plans.neighbor_sql import KNN_REGRESSION_SQL

STREAM_CLASS_DISTRIBUTION_SQL = """WITH cur AS (
  SELECT * FROM (
    SELECT visit_id, started_at, subscription,
           row_number() OVER (PARTITION BY visit_id ORDER BY received_at DESC) AS rn
    FROM visits) WHERE rn = 1 AND subscription IS NOT NULL
), d AS (
  SELECT CAST(timezone('UTC', started_at) AS DATE) AS day, subscription, count(*) AS sessions FROM cur GROUP BY ALL
)
SELECT day, subscription, CAST(sessions AS BIGINT) AS sessions, sessions / sum(sessions) OVER (PARTITION BY day) AS share
FROM d"""

STREAM_PROBE_KNN_SCORING_SQL = KNN_REGRESSION_SQL
