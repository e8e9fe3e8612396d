"""Reference SQL for the session jobs, over a view named ``visits``."""

CURRENT_CTE = """current AS (
  SELECT visit_id, visitor_id, started_at, received_at, referrer, location, read_faq, pages_viewed, subscription,
         versions
  FROM (
    SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY received_at DESC) AS rn,
           count(DISTINCT received_at) OVER (PARTITION BY visit_id) AS versions
    FROM visits)
  WHERE rn = 1
), train AS (SELECT * FROM current WHERE subscription IS NOT NULL)"""

VISITS_CURRENT_VERSION_SQL = f"""WITH {CURRENT_CTE}
SELECT visit_id, visitor_id, started_at, received_at, referrer, location, read_faq, pages_viewed, subscription,
       CAST(versions AS BIGINT) AS versions
FROM current"""

CLASS_DISTRIBUTION_SQL = f"""WITH {CURRENT_CTE}, c AS (
  SELECT location, subscription, count(*) AS rows FROM train GROUP BY location, subscription)
SELECT location, subscription, CAST(rows AS BIGINT) AS rows,
       rows / sum(rows) OVER (PARTITION BY location) AS share
FROM c"""

GROUP_IMPURITY_SQL = f"""WITH {CURRENT_CTE}, c AS (
  SELECT location, subscription, count(*) AS n FROM train GROUP BY location, subscription
), p AS (SELECT *, n / sum(n) OVER (PARTITION BY location) AS p, sum(n) OVER (PARTITION BY location) AS total FROM c)
SELECT location, CAST(max(total) AS BIGINT) AS rows, CAST(count(*) AS INTEGER) AS classes,
       (1 - sum(p * p)) / 2 AS gini, -sum(p * log2(p)) AS entropy
FROM p GROUP BY location"""
