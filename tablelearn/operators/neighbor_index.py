"""A stored two-level index of training rows for nearest-neighbour searches.

Rows are grouped under coarse pivots drawn from the rows themselves, and within
a group they are halved at medians into cells of at most ``LEAF`` rows.  A box,
the smallest and largest value of each feature, tells how close a cell or group
can come to a query.  With N rows there are about sqrt(N / LEAF) groups and as
many cells in each, so a row or query is compared with few boxes at both
levels: the groups' travel with the tasks (a billion rows need fewer than
3,000), the cells' are a table that is joined on the number of the group.

Everything is written as Parquet under the session's shared folder, or under
``path``, where :func:`open_index` finds it again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.functions.vectors import minkowski_sql, norm_sql, q
from tablelearn.session import fresh_dir, ship_package

#: Rows in a cell at most, and about the rows that one task deals to cells.
LEAF, CHUNK = 64, 1_000_000
#: About the queries that one task compares with a group, and the distances it holds at once.
ASKED, HELD = 200_000, 2_000_000


@dataclass(frozen=True)
class NeighborIndex:
    """Boxes of the groups on the driver; cells and rows as tables."""

    features: tuple[str, ...]
    p: float
    counts: np.ndarray  # rows of each group
    low: np.ndarray  # smallest features of each group, one line for each
    high: np.ndarray
    parts: np.ndarray  # tasks that each group was dealt to
    cells: DataFrame  # _group, _cell, _n, _low_<feature>, _high_<feature>
    rows: DataFrame  # the training columns, _group, _cell, _copy

    @property
    def size(self) -> int:
        return int(self.counts.sum())


def _part() -> Column:
    """The part of its group that a cell belongs to, which its number tells."""
    return F.shiftright("_cell", 24).bitwiseAND(0xFFFF).cast("int")


def _norm(parts: list[np.ndarray], p: float) -> np.ndarray:
    # powers take much longer than products
    total = sum(d if p == 1.0 else d * d if p == 2.0 else d * d * d if p == 3.0 else d**p for d in parts)
    return total if p == 1.0 else np.sqrt(total) if p == 2.0 else total ** (1.0 / p)


def _matrix(table: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    return np.stack([np.asarray(table[c], float) for c in columns], axis=1)


def _grouped(table: DataFrame, features: Sequence[str], pivots: np.ndarray, p: float) -> DataFrame:
    """Add the number of each row's nearest pivot (_group)."""

    def run(batches):
        for batch in batches:
            X = _matrix(batch, features)
            nearest = np.zeros(len(X), np.int32)
            step = max(1, 4_000_000 // len(pivots))
            for low in range(0, len(X), step):
                parts = [np.abs(X[low : low + step, i, None] - pivots[None, :, i]) for i in range(X.shape[1])]
                nearest[low : low + step] = _norm(parts, p).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest)], [*batch.schema.names, "_group"])

    return table.mapInArrow(run, T.StructType([*table.schema, T.StructField("_group", T.IntegerType())]))


def halved(X: np.ndarray, leaf: int) -> np.ndarray:
    """Number rows so that at most ``leaf`` share a number: parts are cut at the median of their widest feature."""
    number, found, open_ = np.zeros(len(X), np.int64), 0, [np.arange(len(X))]
    while open_:
        rows = open_.pop()
        spread = np.ptp(X[rows], axis=0) if len(rows) > leaf else np.zeros(1)
        if not spread.max() > 0:
            number[rows], found = found, found + 1
            continue
        order = rows[np.argpartition(X[rows, spread.argmax()], len(rows) // 2)]
        open_ += [order[: len(rows) // 2], order[len(rows) // 2 :]]
    return number


def build_index(
    train: DataFrame,
    features: Sequence[str],
    id_col: str,
    p: float,
    rows: int | None = None,
    leaf: int = LEAF,
    seed: int = 17,
    path: str | None = None,
) -> NeighborIndex:
    """Store ``train`` (finite feature columns, an id and any others) in cells of at most ``leaf`` rows.

    Only rows that are equal in all features can fill a larger cell.  They are
    numbered by id (``_copy``): a search for k neighbours needs the first k.
    """
    spark = train.sparkSession
    ship_package(spark)
    features = list(features)
    rows = train.count() if rows is None else rows
    groups = max(1, ceil(sqrt(rows / leaf)))
    hashed = train.select(*features, F.xxhash64(F.lit(seed), F.col(id_col)).alias("_hash"), id_col)
    drawn = hashed.orderBy("_hash", id_col).limit(2 * groups).collect()
    points = list(dict.fromkeys(tuple(float(r[f]) for f in features) for r in drawn))[:groups]
    placed = _grouped(train, features, np.array(points, float).reshape(-1, len(features)), p)

    # Groups with very many rows, such as copies of one, are dealt out to several tasks.
    share = max(1, rows // 1_000_000)
    sizes = placed.where(F.pmod(F.xxhash64(F.lit(seed + 1), F.col(id_col)), F.lit(share)) == 0).groupBy("_group").count().collect()
    parts = {r["_group"]: 1 + r["count"] * share // CHUNK for r in sizes}
    dealt = F.element_at(F.lit([parts.get(i, 1) for i in range(len(points))] or [1]), F.col("_group") + 1)
    placed = placed.withColumn("_part", F.pmod(F.xxhash64(id_col), dealt))

    def place(ours: pa.Table) -> pa.Table:
        X = _matrix(ours, features)
        first = ours["_group"][0].as_py() << 40 | ours["_part"][0].as_py() << 24
        frame = pd.DataFrame(X).assign(id=ours[id_col].to_pandas()).sort_values("id", kind="stable")
        copy = frame.groupby(list(range(X.shape[1]))).cumcount().sort_index().to_numpy()
        ours = ours.drop(["_part"]).append_column("_cell", pa.array(first + halved(X, leaf)))
        return ours.append_column("_copy", pa.array(copy, pa.int32()))

    new = [T.StructField("_cell", T.LongType()), T.StructField("_copy", T.IntegerType())]
    schema = T.StructType([*placed.drop("_part").schema, *new])
    folder = path or fresh_dir(spark, "neighbors")
    placed.groupBy("_group", "_part").applyInArrow(place, schema).write.parquet(f"{folder}/rows")

    ends = [end(f).cast("double").alias(f"_{name}_{f}") for f in features for name, end in (("low", F.min), ("high", F.max))]
    cells = spark.read.parquet(f"{folder}/rows").groupBy("_group", "_cell").agg(F.count("*").alias("_n"), *ends)
    cells.write.parquet(f"{folder}/cells")
    settings = spark.createDataFrame([(float(p), features)], "p double, features array<string>")
    settings.coalesce(1).write.parquet(f"{folder}/settings")
    return open_index(spark, folder)


def open_index(spark: SparkSession, path: str) -> NeighborIndex:
    """An index that :func:`build_index` has stored."""
    p, features = spark.read.parquet(f"{path}/settings").first()
    cells = spark.read.parquet(f"{path}/cells")
    low, high = [f"_low_{f}" for f in features], [f"_high_{f}" for f in features]
    boxes = cells.groupBy("_group").agg(F.max(_part()), F.sum("_n"), *[F.min(q(c)) for c in low], *[F.max(q(c)) for c in high]).collect()
    table = np.zeros((max((r[0] for r in boxes), default=-1) + 1, 1 + 2 * len(features)))
    parts = np.zeros(len(table), np.int64)
    for r in boxes:
        parts[r[0]], table[r[0]] = r[1] + 1, r[2:]
    counts, low, high = table[:, 0].astype(np.int64), table[:, 1 : 1 + len(features)], table[:, 1 + len(features) :]
    return NeighborIndex(tuple(features), p, counts, low, high, parts, cells, spark.read.parquet(f"{path}/rows"))


def _certain_bound(queries: DataFrame, index: NeighborIndex, k: int) -> DataFrame:
    """Add the nearest group with k rows (_home) and a distance within which k rows lie for certain (_bound)."""
    counts = index.counts

    def choose(part: pa.RecordBatch, near: np.ndarray, far: np.ndarray) -> pa.RecordBatch:
        order = far.argsort(axis=1)
        enough = (np.cumsum(counts[order], axis=1) >= k).argmax(axis=1)
        line = np.arange(len(far))
        home = np.where(counts >= k, near + 1e-3 * far, np.inf).argmin(axis=1)
        arrays = [*part.columns, pa.array(home, pa.int32()), pa.array(far[line, order[line, enough]])]
        return pa.RecordBatch.from_arrays(arrays, [*part.schema.names, "_home", "_bound"])

    new = [T.StructField("_home", T.IntegerType()), T.StructField("_bound", T.DoubleType())]
    return _with_boxes(queries, index, choose, new)


def _groups_within(queries: DataFrame, index: NeighborIndex, home: bool = True) -> DataFrame:
    """One row for each group (_group) with rows that may lie within a query's _look, with or without its _home."""

    def choose(part: pa.RecordBatch, near: np.ndarray, far: np.ndarray) -> pa.RecordBatch:
        within = near <= np.asarray(part["_look"], float)[:, None]
        within[np.arange(len(near)), np.asarray(part["_home"])] = home
        line, group = np.nonzero(within & np.isfinite(far))
        part = part.take(pa.array(line))
        return pa.RecordBatch.from_arrays([*part.columns, pa.array(group, pa.int32())], [*part.schema.names, "_group"])

    return _with_boxes(queries, index, choose, [T.StructField("_group", T.IntegerType())])


def _with_boxes(queries: DataFrame, index: NeighborIndex, choose, new: list[T.StructField]) -> DataFrame:
    """Call ``choose`` with queries and the least and largest distance that each group's rows can have from them."""
    features = [f"_q_{f}" for f in index.features]
    counts, low, high, p = index.counts, index.low, index.high, index.p

    def run(batches):
        for batch in batches:
            step = max(1, 2_000_000 // len(counts))
            for first in range(0, batch.num_rows, step):
                part = batch.slice(first, step)
                under = [low[None, :, i] - x[:, None] for i, x in enumerate(_matrix(part, features).T)]
                over = [x[:, None] - high[None, :, i] for i, x in enumerate(_matrix(part, features).T)]
                near = _norm([np.maximum(np.maximum(a, b), 0.0) for a, b in zip(under, over)], p)
                far = _norm([np.maximum(np.abs(a), np.abs(b)) for a, b in zip(under, over)], p)
                yield choose(part, np.where(counts > 0, near, np.inf), np.where(counts > 0, far, np.inf))

    return queries.mapInArrow(run, T.StructType([*queries.schema, *new]))


def cells_to_search(queries: DataFrame, index: NeighborIndex, k: int, reach: float = 1.0) -> DataFrame:
    """The cells in which each query's k nearest rows can lie.

    ``queries`` has _qid and _q_<feature>.  Returns these columns, _bound, an
    upper bound on the distance of the k-th neighbour, and _cell and _n for
    each cell.  The bound comes from the rows of the nearest cell with k rows.
    With ``reach`` below 1 only cells that come within that part of the bound
    are returned, and the nearest.
    """
    ship_package(queries.sparkSession)
    features = [f"_q_{f}" for f in index.features]
    gaps = [f"greatest({q(f'_low_{f}')} - {q(f'_q_{f}')}, {q(f'_q_{f}')} - {q(f'_high_{f}')}, 0D)" for f in index.features]
    middle = [f"({q(f'_low_{f}')} + {q(f'_high_{f}')}) / 2 - {q(f'_q_{f}')}" for f in index.features]
    to_cell, to_middle = (F.expr(norm_sql(parts, index.p)) for parts in (gaps, middle))
    first = _certain_bound(queries, index, k)
    near = first.withColumnRenamed("_home", "_group").join(index.cells.where(F.col("_n") >= k), "_group")
    nearest = F.min(F.struct(to_cell.alias("_d"), to_middle.alias("_m"), "_cell", *features)).alias("_near")
    near = near.groupBy("_qid").agg(nearest).select("_qid", "_near._cell", *[F.col("_near")[f].alias(f) for f in features])
    rows = index.rows.where(F.col("_copy") < k).select("_cell", *[F.col(f).alias(f"_t_{f}") for f in index.features])
    to_row = F.expr(minkowski_sql(features, [f"_t_{f}" for f in index.features], index.p))
    kth = near.join(rows, "_cell").select("_qid", "_cell", to_row.alias("_d"))
    kth = kth.groupBy("_qid").agg(F.first("_cell").alias("_first"), F.get(F.array_sort(F.collect_list("_d")), F.lit(k - 1)).alias("_kth"))
    bound = F.least("_bound", "_kth") * (1 + 1e-9) + 1e-12  # rounding must not drop a neighbour
    bounded = first.join(kth, "_qid", "left").withColumn("_bound", bound)
    bounded = bounded.withColumn("_look", F.when(F.col("_first").isNull(), F.col("_bound")).otherwise(F.col("_bound") * reach))
    asked = _groups_within(bounded, index).join(index.cells, "_group")
    within = (to_cell <= F.col("_look")) | F.coalesce(F.col("_cell") == F.col("_first"), F.lit(False))
    return asked.where(within).select("_qid", *features, "_bound", "_cell", "_n")


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


class _Cells:
    """The rows of a part of a group, cell by cell."""

    def __init__(self, rows: pa.Table, features: Sequence[str], id_col: str, p: float):
        cell = np.asarray(rows["_cell"])
        self.order = np.argsort(cell, kind="stable")
        self.p, self.X, self.ids = p, _matrix(rows, features)[self.order], np.asarray(rows[id_col])[self.order]
        self.starts = np.flatnonzero(np.diff(cell[self.order], prepend=-1))
        self.sizes = np.diff(self.starts, append=len(cell))
        self.low, self.high = np.minimum.reduceat(self.X, self.starts), np.maximum.reduceat(self.X, self.starts)

    def _compared(self, Q: np.ndarray, query: np.ndarray, cell: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, row and distance for the rows of each pair of a query and a cell."""
        query, row = np.repeat(query, self.sizes[cell]), _ranges(self.starts[cell], self.sizes[cell])
        return query, row, _norm([np.abs(Q[query, i] - self.X[row, i]) for i in range(Q.shape[1])], self.p)

    def nearest(self, Q: np.ndarray, look: np.ndarray, bound: np.ndarray, k: int, first: float | None):
        """Query, row, distance and reach for each query's k nearest rows within ``bound``, from cells that come within ``look``.

        With ``first`` the k-th distance in the nearest cell with k rows replaces
        the bound, and ``first`` times that distance is how far other cells are read.
        """
        step = max(1, HELD // len(self.starts))
        for begin in range(0, len(Q), step):
            q, reach, within = Q[begin : begin + step], look[begin : begin + step], bound[begin : begin + step]
            gaps = [np.maximum(np.maximum(self.low[None, :, i] - x[:, None], x[:, None] - self.high[None, :, i]), 0.0) for i, x in enumerate(q.T)]
            near = _norm(gaps, self.p)
            nearest = np.zeros(near.shape, bool)
            if first is not None and (self.sizes >= k).any():
                cell = np.where(self.sizes >= k, near, np.inf).argmin(axis=1)
                nearest[np.arange(len(q)), cell] = True
                line, _, d = self._compared(q, np.arange(len(q)), cell)
                d = d[np.lexsort((d, line))]
                kth = d[np.searchsorted(line, np.arange(len(q))) + k - 1] * (1 + 1e-9) + 1e-12
                within = np.minimum(within, kth)
                reach = within * first
            line, cell = np.nonzero((near <= reach[:, None]) | nearest)
            held = np.cumsum(self.sizes[cell]) // HELD
            # a query's cells stay together, so that its rows can be ranked
            held = held[np.searchsorted(line, line)]
            for some in np.split(np.arange(len(line)), np.flatnonzero(np.diff(held)) + 1):
                found, row, d = self._compared(q, line[some], cell[some])
                good = d <= within[found]
                found, row, d = found[good], row[good], d[good]
                order = np.lexsort((self.ids[row], d, found))
                found, row, d = found[order], row[order], d[order]
                best = np.arange(len(found)) - np.searchsorted(found, found) < k
                yield begin + found[best], self.order[row[best]], d[best], reach[found[best]]


def _search_groups(asked: DataFrame, index: NeighborIndex, k: int, id_col: str, carry: Sequence[str], first: float | None = None) -> DataFrame:
    """_qid, the ids, ``carry`` and distances of the k nearest rows that each query finds in its _group, and how far it looked (_reach).

    A group and its queries meet in one task, or in several if either are very many.
    """
    spark, features, p = asked.sparkSession, list(index.features), index.p
    many = {r["_group"]: 1 + r["count"] // ASKED for r in asked.groupBy("_group").count().collect()}
    groups = spark.createDataFrame([(g, n, int(index.parts[g])) for g, n in many.items()], "_group int, _deals int, _parts int")
    key = ["_group", "_part", "_deal"]
    asked = asked.join(F.broadcast(groups), "_group").withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    asked = asked.withColumn("_deal", F.pmod(F.xxhash64("_qid"), F.col("_deals")).cast("int"))
    asked = asked.select(*key, "_qid", *[f"_q_{f}" for f in features], "_look", "_bound")
    rows = index.rows.where(F.col("_copy") < k).join(F.broadcast(groups), "_group").withColumn("_part", _part())
    rows = rows.withColumn("_deal", F.explode(F.sequence(F.lit(0), F.col("_deals") - 1)))
    kept = list(dict.fromkeys([id_col, *carry]))
    rows = rows.select(*key, "_cell", *dict.fromkeys([*features, *kept]))

    def search(queries: pa.Table, ours: pa.Table) -> pa.Table:
        found = [schema_of(queries, ours)]
        if queries.num_rows and ours.num_rows:
            cells = _Cells(ours, features, id_col, p)
            Q = _matrix(queries, [f"_q_{f}" for f in features])
            for q, row, d, reach in cells.nearest(Q, np.asarray(queries["_look"]), np.asarray(queries["_bound"]), k, first):
                near = ours.select(kept).take(pa.array(row))
                found.append(pa.table([queries["_qid"].take(pa.array(q)), pa.array(d), pa.array(reach), *near.columns], ["_qid", "distance", "_reach", *kept]))
        return pa.concat_tables(found)

    def schema_of(queries: pa.Table, ours: pa.Table) -> pa.Table:
        fields = [queries.schema.field("_qid"), pa.field("distance", pa.float64()), pa.field("_reach", pa.float64()), *[ours.schema.field(c) for c in kept]]
        return pa.schema([f.with_nullable(True) for f in fields]).empty_table()

    schema = T.StructType([asked.schema["_qid"], T.StructField("distance", T.DoubleType()), T.StructField("_reach", T.DoubleType()), *[rows.schema[c] for c in kept]])
    return asked.groupBy(*key).cogroup(rows.groupBy(*key)).applyInArrow(search, schema)


def nearest_rows(queries: DataFrame, index: NeighborIndex, k: int, id_col: str, carry: Sequence[str], reach: float = 1.0) -> DataFrame:
    """_qid, ``id_col``, distance and ``carry`` of rows among which are each query's k nearest.

    ``queries`` has _qid and _q_<feature>.  Each query first finds the k nearest
    rows of its own group.  Only groups that come within the last one's distance
    are then asked for nearer rows, so what is shuffled grows with the rows and
    the queries.  With ``reach`` below 1 only the nearest cell is read, and those
    that come within that part of the k-th distance there.
    """
    spark = queries.sparkSession
    ship_package(spark)
    start = _certain_bound(queries, index, k).withColumn("_bound", F.col("_bound") * (1 + 1e-9) + 1e-12)
    path = fresh_dir(spark, "nearest")
    own = _search_groups(start.withColumn("_group", F.col("_home")).withColumn("_look", F.col("_bound")), index, k, id_col, carry, reach)
    own.write.parquet(path)
    own = spark.read.schema(own.schema).parquet(path)
    kth = own.groupBy("_qid").agg(F.get(F.array_sort(F.collect_list("distance")), F.lit(k - 1)).alias("_kth"), F.min("_reach").alias("_reach"))
    # rounding must not drop a neighbour
    bound = F.least("_bound", F.col("_kth") * (1 + 1e-9) + 1e-12)
    bounded = start.join(kth, "_qid", "left").withColumn("_bound", bound).withColumn("_look", F.least("_bound", "_reach"))
    others = _search_groups(_groups_within(bounded, index, home=False), index, k, id_col, carry)
    return own.unionByName(others).drop("_reach")
