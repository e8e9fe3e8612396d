"""Hard negatives for contrastive training, found by a vertical scan of the vectors' dimensions.

For an anchor and each of its nearest vectors of the same label (positives),
the best vectors of other labels are wanted whose inner product with the anchor
lies in a window below the positive's.  Vectors are dealt to segments that hold
one column for each dimension.  A segment is read in the order in which the
anchor's components fall in magnitude.  The smallest and largest values of the
columns not read yet bound what they can still add to a score, and vectors that
can no longer come into a result are dropped, until those left have exact
scores.  Segments and blocks of anchors meet in groups of bounded size, and the
best results of all segments are merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablelearn.session import ship_package

#: Vectors in a segment, and anchors that meet a segment at once.
SEGMENT, BLOCK = 8192, 4096
#: Dimensions read between two looks at the bounds.
STRIDE = 8


class Segment:
    """Vectors of equal width as columns, with each column's extremes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels = ids[order], labels[order]
        self.columns = np.ascontiguousarray(vectors[order].T)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, alive: np.ndarray, useful: Callable[[np.ndarray, np.ndarray], np.ndarray]):
        """Rows out of ``alive`` that ``useful`` keeps to the end, with their exact scores.

        ``useful`` takes a lower and an upper bound of every row's score and
        says which rows can still matter.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.low, anchor * self.high])[:, order]
        least, most = (np.append(np.cumsum(e[::-1])[::-1], 0) for e in (ends.min(axis=0), ends.max(axis=0)))
        scores = np.zeros(len(alive), anchor.dtype)
        for read in range(0, len(order), STRIDE):
            dims = order[read : read + STRIDE]
            scores = scores + anchor[dims] @ self.columns[dims[:, None], alive]
            after = min(read + STRIDE, len(order))
            kept = useful(scores + least[after], scores + most[after])
            alive, scores = alive[kept], scores[kept]
            if not len(alive):
                break
        return alive, scores


def _best(low: np.ndarray, high: np.ndarray, k: int) -> np.ndarray:
    """Rows that may be among the k highest."""
    if len(low) <= k:
        return np.ones(len(low), bool)
    return high >= np.partition(low, len(low) - k)[len(low) - k]


def _first(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties by place: rows stand by ascending id."""
    return np.argsort(-scores, kind="stable")[:k]


def _number_type(*vectors: np.ndarray) -> type:
    """Doubles where they hold every score exactly, else Python's integers."""
    top = [float(np.abs(v).max(initial=0)) for v in vectors]
    return np.float64 if top[0] * top[1] * vectors[0].shape[1] < 2**52 else object


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy().reshape(len(values), -1)


def _meet(rows: DataFrame, n_rows: int, anchors: DataFrame, n_anchors: int, ask: Callable, schema: str) -> DataFrame:
    """Call ``ask(segment, anchor vector, anchor row)`` for every anchor and segment of equal width.

    Every vector goes to each block of anchors and every anchor to each
    segment, so a group holds a bounded part of both.
    """
    segments, blocks = 1 + n_rows // SEGMENT, 1 + n_anchors // BLOCK
    width = F.size("vector").alias("width")

    def number(column: str, count: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = rows.select("*", width, number("id", segments).alias("segment"), every(blocks).alias("block"))
    right = anchors.toDF(*anchors.columns).select("*", width, every(segments).alias("segment"), number("id", blocks).alias("block"))
    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(vectors: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if vectors.num_rows and asked.num_rows:
            ours, theirs = _matrix(vectors["vector"]), _matrix(asked["vector"])
            kind = _number_type(ours, theirs)
            segment = Segment(vectors["id"].to_numpy(), vectors["label"].to_numpy(), ours.astype(kind))
            for anchor, row in zip(theirs.astype(kind), asked.drop(["vector"]).to_pylist(), strict=True):
                found += ask(segment, anchor, row)
        return pa.Table.from_pylist(found, schema=out)

    keys = ["width", "segment", "block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, schema)


def _positives(count: int) -> Callable[..., Iterator[dict]]:
    def ask(segment: Segment, anchor: np.ndarray, row: dict) -> Iterator[dict]:
        alive = np.flatnonzero((segment.labels == row["label"]) & (segment.ids != row["id"]))
        alive, scores = segment.scan(anchor, alive, lambda low, high: _best(low, high, count))
        for i in _first(scores, count):
            yield {"id": row["id"], "positive_id": int(segment.ids[alive[i]]), "positive_score": int(scores[i])}

    return ask


def _negatives(count: int, least: int, most: int) -> Callable[..., Iterator[dict]]:
    def ask(segment: Segment, anchor: np.ndarray, row: dict) -> Iterator[dict]:
        windows = [(-(-least * p["score"] // 100), most * p["score"] // 100) for p in row["positives"]]

        def useful(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            kept = np.zeros(len(low), bool)
            for floor, ceiling in {w for w in windows if w[0] <= w[1]}:
                fits = (high >= floor) & (low <= ceiling)
                sure = low[(low >= floor) & (high <= ceiling)]
                if len(sure) > count:
                    fits &= high >= np.partition(sure, len(sure) - count)[len(sure) - count]
                kept |= fits
            return kept

        alive, scores = segment.scan(anchor, np.flatnonzero(segment.labels != row["label"]), useful)
        for positive, (floor, ceiling) in zip(row["positives"], windows, strict=True):
            inside = np.flatnonzero((scores >= floor) & (scores <= ceiling))
            for i in inside[_first(scores[inside], count)]:
                yield {
                    "anchor_id": row["id"],
                    "positive_id": positive["id"],
                    "negative_id": int(segment.ids[alive[i]]),
                    "positive_score": positive["score"],
                    "negative_score": int(scores[i]),
                }

    return ask


def _ranked(table: DataFrame, keys: list[str], score: str, other: str, count: int) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return table.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= count)


def mine(
    vectors: DataFrame, anchors: Column, scale: int = 256, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90
) -> DataFrame:
    """Return anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id (long), label and embedding; ``anchors`` says which
    of its rows are anchors.  Components are multiplied by ``scale`` and
    rounded down; a score is the integer inner product with the anchor, higher
    ones come first, and ties go to the smaller vec_id.  An anchor has up to
    ``positives`` other vectors of its label.  For each, the first
    ``negatives`` vectors of other labels are returned whose score is from
    ``least`` to ``most`` percent of the positive's.

    Rows with a null id or label, or a null, empty or not wholly finite vector
    take no part; of rows that share a vec_id, the least by label and vector
    does.  Vectors are compared with those of the same length.  Scores must
    fit 64 bits.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = (
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & sound)
        .select(F.col("vec_id").cast("long").alias("id"), F.struct("label", whole.alias("vector"), anchors.alias("asked")).alias("row"))
        .groupBy("id")
        .agg(F.min("row").alias("row"))
        .select("id", "row.*")
    )
    size = rows.agg(F.count("*"), F.count_if("asked")).first()
    asked = rows.where("asked").drop("asked")
    rows = rows.drop("asked")
    near = _meet(rows, size[0], asked, size[1], _positives(positives), "id long, positive_id long, positive_score long")
    pairs = _ranked(near, ["id"], "positive_score", "positive_id", positives)
    windows = pairs.groupBy("id").agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")
    )
    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    far = _meet(rows, size[0], asked.join(windows, "id"), size[1], _negatives(negatives, least, most), schema)
    ranked = _ranked(far, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
