"""Reference SQL for the k-means steps from the seeded random start.

The start is the k valid shapes with the smallest md5('seed:shape_id'), which
both engines compute identically.  Distances compare every shape with every
centroid, which the Spark jobs do as a projection over inlined centroids.
"""

K, SEED = 60, 12346

_DIMS = range(1, 8)

SHAPES_CTE = f"""valid AS (
  SELECT shape_id, {", ".join(f"features[{i}] AS f{i}" for i in _DIMS)} FROM shapes
  WHERE features IS NOT NULL AND len(features) = 7
    AND len(list_filter(features, lambda e: e IS NULL OR NOT isfinite(e))) = 0
), st AS (
  SELECT {", ".join(f"avg(f{i}) AS m{i}, CASE WHEN stddev_pop(f{i}) = 0 THEN 1.0 ELSE stddev_pop(f{i}) END AS s{i}"
                    for i in _DIMS)}
  FROM valid
), z AS (
  SELECT shape_id, {", ".join(f"(f{i} - m{i}) / s{i} AS f{i}" for i in _DIMS)} FROM valid, st
), c AS (
  SELECT CAST(row_number() OVER (ORDER BY md5(concat_ws(':', '{SEED}', CAST(shape_id AS VARCHAR))), shape_id) - 1
              AS INTEGER) AS cluster, *
  FROM z ORDER BY md5(concat_ws(':', '{SEED}', CAST(shape_id AS VARCHAR))), shape_id LIMIT {K}
), d AS (
  SELECT z.shape_id, c.cluster,
         sqrt({" + ".join(f"(z.f{i} - c.f{i}) * (z.f{i} - c.f{i})" for i in _DIMS)}) AS distance
  FROM z, c
), r AS (
  SELECT *, row_number() OVER (PARTITION BY shape_id ORDER BY distance, cluster) AS rk FROM d
)"""

KMEANS_INIT_SQL = f"""WITH {SHAPES_CTE}
SELECT cluster, shape_id, [{", ".join(f"f{i}" for i in _DIMS)}]::DOUBLE[] AS centroid FROM c"""

KMEANS_ASSIGN_SQL = f"""WITH {SHAPES_CTE}
SELECT a.shape_id, a.cluster, a.distance, b.cluster AS runner_up, b.distance AS runner_up_distance
FROM (SELECT * FROM r WHERE rk = 1) a LEFT JOIN (SELECT * FROM r WHERE rk = 2) b USING (shape_id)"""

KMEANS_UPDATE_SQL = f"""WITH {SHAPES_CTE}, m AS (
  SELECT r.cluster, count(*) AS members, {", ".join(f"avg(z.f{i}) AS f{i}" for i in _DIMS)}
  FROM r JOIN z USING (shape_id) WHERE rk = 1 GROUP BY r.cluster
)
SELECT c.cluster,
       CASE WHEN m.cluster IS NULL THEN [{", ".join(f"c.f{i}" for i in _DIMS)}]
            ELSE [{", ".join(f"m.f{i}" for i in _DIMS)}] END::DOUBLE[] AS centroid,
       CAST(coalesce(m.members, 0) AS BIGINT) AS members
FROM c LEFT JOIN m USING (cluster)"""

KMEANS_INERTIA_SQL = f"""WITH {SHAPES_CTE}
SELECT CAST(count(*) AS BIGINT) AS rows, coalesce(sum(distance), 0.0) AS inertia FROM r WHERE rk = 1"""

SHAPE_NEIGHBORS_SQL = f"""WITH {SHAPES_CTE[: SHAPES_CTE.index("), c AS (")]}
), nd AS (
  SELECT a.shape_id, b.shape_id AS neighbor_id,
         sqrt({" + ".join(f"(a.f{i} - b.f{i}) * (a.f{i} - b.f{i})" for i in _DIMS)}) AS distance
  FROM z a, z b
), rk AS (
  SELECT *, row_number() OVER (PARTITION BY shape_id ORDER BY distance, neighbor_id) AS rank FROM nd
)
SELECT shape_id, CAST(rank AS INTEGER) AS rank, neighbor_id, distance FROM rk WHERE rank <= 5"""
