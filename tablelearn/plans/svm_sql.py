"""Reference SQL for the kernel matrix of valid standardised shapes (linear kernel)."""

from tablelearn.plans.kmeans_sql import SHAPES_CTE

_Z = SHAPES_CTE[: SHAPES_CTE.index("), c AS (")] + ")"

KERNEL_MATRIX_SQL = f"""WITH {_Z}
SELECT a.shape_id AS shape_i, b.shape_id AS shape_j,
       {" + ".join(f"a.f{i} * b.f{i}" for i in range(1, 8))} AS value
FROM z a, z b"""
