"""Reference SQL for the root split of the subscription tree, over a view named ``visits``.

True-side class counts come from a range join (x >= v) or an equality join
(x = v) of every candidate with every training session.
"""

from tablelearn.plans.visit_sql import CURRENT_CTE

_CAND = f"""{CURRENT_CTE}, u AS (
  SELECT 0 AS f, 'referrer' AS feature, referrer AS s, CAST(NULL AS DOUBLE) AS v, subscription AS label FROM train
  UNION ALL SELECT 1, 'location', location, NULL, subscription FROM train
  UNION ALL SELECT 2, 'read_faq', NULL, read_faq, subscription FROM train
  UNION ALL SELECT 3, 'pages_viewed', NULL, pages_viewed, subscription FROM train
), labels AS (
  SELECT subscription AS label, count(*) AS n FROM train GROUP BY subscription
), vals AS (
  SELECT DISTINCT f, feature, s, v FROM u WHERE s IS NOT NULL OR v IS NOT NULL
), tc AS (
  SELECT vals.f, vals.s, vals.v, u.label, count(*) AS n
  FROM vals JOIN u ON u.f = vals.f AND ((vals.s IS NOT NULL AND u.s = vals.s) OR (vals.v IS NOT NULL AND u.v >= vals.v))
  GROUP BY ALL
), side AS (
  SELECT vals.f, vals.feature, vals.s, vals.v, labels.label, coalesce(tc.n, 0) AS t, labels.n - coalesce(tc.n, 0) AS fl,
         labels.n AS total
  FROM vals CROSS JOIN labels LEFT JOIN tc ON tc.f = vals.f AND tc.label = labels.label
       AND tc.s IS NOT DISTINCT FROM vals.s AND tc.v IS NOT DISTINCT FROM vals.v
), per AS (
  SELECT *, sum(t) OVER c AS tr, sum(fl) OVER c AS fr, sum(total) OVER c AS nr,
         count(*) FILTER (WHERE t > 0) OVER c AS ct, count(*) FILTER (WHERE fl > 0) OVER c AS cf
  FROM side WINDOW c AS (PARTITION BY f, s, v)
), cand AS (
  SELECT f, feature, s, v, coalesce(s, CAST(CAST(v AS BIGINT) AS VARCHAR)) AS value,
         CAST(max(tr) AS BIGINT) AS true_rows, CAST(max(fr) AS BIGINT) AS false_rows,
         map_from_entries(list((label, CAST(t AS BIGINT)) ORDER BY label) FILTER (WHERE t > 0)) AS true_counts,
         map_from_entries(list((label, CAST(fl AS BIGINT)) ORDER BY label) FILTER (WHERE fl > 0)) AS false_counts,
         (1 - sum((t / tr) * (t / tr))) / 2 AS gini_t, (1 - sum((fl / fr) * (fl / fr))) / 2 AS gini_f,
         (1 - sum((total / nr) * (total / nr))) / 2 AS gini_n,
         max(ct) AS ct, max(cf) AS cf
  FROM per GROUP BY f, feature, s, v
), kept AS (SELECT * FROM cand WHERE true_rows >= 1 AND false_rows >= 1)"""

TREE_SPLIT_CANDIDATES_SQL = f"""WITH {_CAND}
SELECT feature, value, true_rows, false_rows, true_counts, false_counts FROM kept"""

TREE_SPLIT_SCORES_SQL = f"""WITH {_CAND}
SELECT feature, value,
       gini_n - (true_rows * gini_t + false_rows * gini_f) / (true_rows + false_rows) + 0.0 AS score
FROM kept"""

TREE_BEST_SPLIT_SQL = f"""WITH {_CAND}, s AS (
  SELECT f, s, v, feature, value,
         gini_n - (true_rows * gini_t + false_rows * gini_f) / (true_rows + false_rows) + 0.0 AS score
  FROM kept)
SELECT feature, value, score FROM s WHERE score > 1e-12
ORDER BY round(score, 12) DESC, f, v, s LIMIT 1"""
