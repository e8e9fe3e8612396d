"""k-nearest-neighbour joins, neighbour weights and kNN predictions.

No query is compared with every training row.  The rows lie in small cells of
a stored two-level index (:mod:`tablelearn.operators.neighbor_index`).  For
each query:

* the k-th distance among the rows of its own group is an upper bound on the
  distance of its k-th neighbour;
* only groups and cells whose box comes within that bound can hold a nearer
  row, and only their rows are compared with the query.  Each group meets its
  queries in one place and sends back k rows for each at most.

Every row within the bound survives, so the k nearest (ties broken by the
smaller training id) are exact.  Cells keep their size as the table grows, and
so does the number of rows that a query is compared with.  The metric is any
Minkowski distance with p >= 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.functions.vectors import expr, minkowski_sql
from tablelearn.operators.neighbor_index import NeighborIndex, build_index, nearest_rows

WEIGHTINGS = ("equal", "inverse", "exponential")


def knn_join(
    train: DataFrame | None,
    query: DataFrame,
    features: Sequence[str],
    k: int,
    p: float = 2.0,
    train_id: str = "id",
    query_id: str = "qid",
    carry: Sequence[str] = (),
    train_rows: int | None = None,
    prebuilt: NeighborIndex | None = None,
    reach: float = 1.0,
) -> DataFrame:
    """k nearest training rows of every query row; exact unless ``reach`` is below 1.

    ``train`` and ``query`` hold the same (already standardised, finite)
    feature columns.  Returns (query_id, rank, train_id, distance, *carry),
    rank 1..k ordered by (distance, train_id).  Repeated training rows each
    count, and a query row may be its own neighbour.  ``prebuilt`` is an index
    from :func:`build_index`, reused across calls that share the training rows
    (for example the micro-batches of a stream); ``train`` is not read then.
    """
    if k < 1:
        raise ValueError(f"k must be >= 1, got {k}")
    rows = prebuilt.size if prebuilt else train.count() if train_rows is None else train_rows
    if k > rows:
        raise ValueError(f"k={k} exceeds the {rows} training rows")
    index = prebuilt or build_index(train, features, train_id, p, rows)
    asked = query.select(F.col(query_id).alias("_qid"), *[F.col(f).cast("double").alias(f"_q_{f}") for f in features])
    near = nearest_rows(asked, index, k, train_id, carry, reach)
    w = Window.partitionBy("_qid").orderBy(F.col("distance"), F.col(train_id))
    ranked = near.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(k))
    return ranked.select(
        F.col("_qid").alias(query_id),
        F.col("rank").cast("int").alias("rank"),
        F.col(train_id),
        F.col("distance"),
        *[F.col(c) for c in carry],
    )


def resolve_weighting(weighting: str | None) -> str:
    name = "equal" if weighting is None else weighting
    if name not in WEIGHTINGS:
        raise ValueError(f"unknown weighting {weighting!r}; expected one of {WEIGHTINGS}")
    return name


def neighbor_shares(neighbors: DataFrame, query_id: str, weighting: str) -> DataFrame:
    """Add ``weight`` and ``share`` (weight over the query's total) to a neighbour table.

    equal: 1; inverse: 1/d, except that when any neighbour is at distance 0
    those weigh 1 and the rest 0; exponential: e^-d, computed as
    e^(d_min - d) so large distances do not underflow (the shares are equal).
    """
    weighting = resolve_weighting(weighting)
    w = Window.partitionBy(query_id)
    d = F.col("distance")
    if weighting == "equal":
        weight = F.lit(1.0)
    elif weighting == "inverse":
        dmin = F.min(d).over(w)
        weight = F.when(dmin == 0.0, F.when(d == 0.0, 1.0).otherwise(0.0)).otherwise(1.0 / d)
    else:
        weight = F.exp(F.min(d).over(w) - d)
    return neighbors.withColumn("weight", weight).withColumn("share", F.col("weight") / F.sum("weight").over(w))


def weighted_mean(shares: DataFrame, query_id: str, value_col: str, out: str = "prediction") -> DataFrame:
    """sum(share * value) per query; the input is already partitioned by query."""
    return shares.groupBy(query_id).agg(F.sum(F.col("share") * F.col(value_col)).alias(out))


def classify(probability: Column) -> Column:
    """1 when the probability is strictly above 0.5, else 0; null stays null."""
    return F.when(probability.isNull(), F.lit(None).cast("int")).otherwise((probability > 0.5).cast("int"))


def approximate_knn(
    train: DataFrame,
    query: DataFrame,
    features: Sequence[str],
    k: int,
    p: float = 2.0,
    train_id: str = "id",
    query_id: str = "qid",
    carry: Sequence[str] = (),
    reach: float = 0.5,
) -> DataFrame:
    """Approximate k nearest neighbours: search only the cells that reach close to the query.

    Of the cells that an exact search reads, only those within ``reach`` times
    the bound on the k-th distance are read, so neighbours that lie far over a
    cell's border can be missed.
    Distances are exact for the returned pairs, and every query gets k rows as
    long as the training set has k rows.
    """
    rows = train.count()
    index = build_index(train, features, train_id, p, rows) if k <= rows else None
    return knn_join(train, query, features, k, p, train_id, query_id, carry, rows, index, reach)


def pairwise_distances(
    left: DataFrame,
    right: DataFrame,
    features: Sequence[str],
    p: float,
    left_id: str,
    right_id: str,
) -> DataFrame:
    """Distance of every (left, right) pair: the output is |left| x |right| rows by definition.

    Only use this when the full distance table is the wanted result; the
    neighbour joins above never build it.
    """
    lf = [F.col(f).alias(f"_l_{f}") for f in features]
    rf = [F.col(f).alias(f"_r_{f}") for f in features]
    pairs = left.select(F.col(left_id), *lf).crossJoin(right.select(F.col(right_id), *rf))
    dist = minkowski_sql([f"_l_{f}" for f in features], [f"_r_{f}" for f in features], p)
    return pairs.select(F.col(left_id), F.col(right_id), expr(f"{dist} AS distance"))
