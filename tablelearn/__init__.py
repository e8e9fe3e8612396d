"""tablelearn: classical models fitted, applied and scored as Spark DataFrame jobs.

Every estimator keeps its per-row work on the executors (scans, projections,
hash aggregates, joins and windows) and brings only model-sized state back to
the driver: feature statistics, centroids, coefficients, moment matrices, tree
nodes and bounded SVM working sets.

Layout:

* ``sources``   -- table readers, current-version merge, CSV export parsing
* ``functions`` -- column-expression builders (finiteness, distances, kernels,
                   seeded hashes); pure ``pyspark.sql.functions`` so plans stay
                   inside whole-stage codegen
* ``operators`` -- scaler, validation, nearest neighbours, linear/logistic
                   models, k-means, decision tree, SVM and scoring
* ``plans``     -- end-to-end jobs over the project tables, each a function of
                   ``(spark, folder)`` returning a DataFrame
* ``streaming`` -- Structured Streaming versions of the scoring jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
