"""Near-duplicate embeddings from a neighbour graph that is refined through neighbours of neighbours."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.llm.components import connected_components
from tablelearn.llm.storage import stored
from tablelearn.session import shared_dir, ship_package

_LOG = logging.getLogger(__name__)
#: Most vectors that a task compares with each other at once.
BLOCK = 512
#: Searches with new cells before giving up.
ATTEMPTS = 8


def valid_vectors(vectors: DataFrame) -> DataFrame:
    """The distinct usable vectors: id (smallest vec_id), vector and copies.

    A vector that is null, all zero or has a null or non-finite component is
    not usable, nor is one whose length is not the table's most frequent.
    """
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0) & finite)
    usual = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return (
        usable.where(F.size("embedding") == (usual.n if usual else 0))
        .groupBy(F.transform("embedding", lambda x: x.cast("float")).alias("vector"))
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        .select("id", "vector", "copies")
    )


def unit_rows(vectors: pa.ListArray) -> np.ndarray:
    """A column of vectors as rows of length 1, in double precision."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _forest(linked: np.ndarray) -> tuple[list[int], list[int]]:
    """Links that connect what the matrix ``linked`` connects, in linear number."""
    a, b, left = [], [], np.flatnonzero(linked.any(axis=1))
    while len(left) > 1:
        root, frontier, left = left[0], left[:1], left[1:]
        while len(frontier) and len(left):
            near = linked[np.ix_(frontier, left)].any(axis=0)
            frontier, left = left[near], left[~near]
            a += [root] * len(frontier)
            b += frontier.tolist()
    return a, b


def _compare(blocks: DataFrame, keep: int, threshold: float) -> DataFrame:
    """Compare the members (id, vector, floor) of each block with each other.

    Returns rows (v, u, similarity, link): the ``keep`` best partners of each
    member that beat its ``floor``, and with ``link`` set a connecting set of
    the pairs at or above ``threshold``.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list[np.ndarray]] = [[], [], [], []]
            for members in batch["members"]:
                ids, vectors, floor = members.values.flatten()
                ids, rows = ids.to_numpy(), unit_rows(vectors)
                similar = rows @ rows.T
                np.fill_diagonal(similar, -2)
                a, b = _forest(similar >= threshold)
                k = min(keep, len(ids) - 1)
                best = np.argpartition(-similar, k - 1, axis=1)[:, :k]
                value = np.take_along_axis(similar, best, 1)
                v, at = np.nonzero(value > floor.to_numpy()[:, None])
                for column, part in zip(
                    out,
                    (
                        np.concatenate((ids[v], ids[a])),
                        np.concatenate((ids[best[v, at]], ids[b])),
                        np.concatenate((value[v, at], similar[a, b])),
                        np.arange(len(v) + len(a)) >= len(v),
                    ),
                    strict=True,
                ):
                    column.append(part)
            if out[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], ["v", "u", "similarity", "link"])

    return blocks.where(F.size("members") > 1).select("members").mapInArrow(run, "v long, u long, similarity double, link boolean")


def _in_blocks(rows: DataFrame, key: list[str], size: int) -> DataFrame:
    """Collect (id, vector, floor) by ``key``; keys with more than ``size`` rows are dealt to several blocks by id."""
    counts = rows.groupBy(*key).agg(F.ceil(F.count("*") / size).alias("parts"))
    part = F.pmod(F.xxhash64("id", *key), F.col("parts"))
    return rows.join(counts, key).groupBy(*key, part.alias("part")).agg(F.collect_list(F.struct("id", "vector", "floor")).alias("members"))


def _projection_keys(vectors: DataFrame, trees: range, bits: int) -> DataFrame:
    """Rows (id, vector, floor, tree, key): on which sides of ``bits`` random planes a vector lies, for each tree."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = unit_rows(batch["vector"])
            for tree in trees:
                planes = np.random.default_rng(tree).normal(size=(rows.shape[1], bits))
                key = (rows @ planes > 0) @ (1 << np.arange(bits))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], batch["vector"], pa.array(np.full(len(rows), -2.0)), pa.array(np.full(len(rows), tree)), pa.array(key.astype(np.int64))],
                    ["id", "vector", "floor", "tree", "key"],
                )

    return vectors.select("id", "vector").mapInArrow(run, "id long, vector array<float>, floor double, tree long, key long")


def _best(candidates: DataFrame, size: int) -> DataFrame:
    """The ``size`` most similar distinct partners of each v; ``new`` tells whether a pair was found just now."""
    once = candidates.groupBy("v", "u").agg(F.max("similarity").alias("similarity"), F.min("new").alias("new"))
    rank = F.row_number().over(Window.partitionBy("v").orderBy(F.desc("similarity"), "u"))
    return once.withColumn("rank", rank).where(F.col("rank") <= size).drop("rank")


def threshold_links(
    vectors: DataFrame, threshold: float, neighbours: int = 8, trees: int = 8, settled: float = 0.002, audit: int = 200
) -> DataFrame:
    """Links (a, b) that connect all ``vectors`` (id, vector) connected by cosines of at least ``threshold``.

    Starts from the best partners within random-projection cells, then lets
    the neighbours of each vector get to know each other until hardly any
    list changes.  The links of ``audit`` vectors are then compared with a search
    of all rows; while any of them is missing, the search goes on with new cells,
    and with lists of twice the length if some are full of links.  Each audit
    takes vectors that none has looked at before, so that links it added
    cannot speak for the others.  Raises RuntimeError if no audit passes.
    """
    spark, n = vectors.sparkSession, vectors.count()
    bits = max(0, math.ceil(math.log2(max(1, n) / (BLOCK / 4))))
    graph, links = None, []
    for attempt in range(ATTEMPTS):
        cells = _in_blocks(_projection_keys(vectors, range(attempt * trees, (attempt + 1) * trees), bits), ["tree", "key"], BLOCK)
        found = _compare(cells, neighbours, threshold).checkpoint()
        while True:
            new = found.where("not link").select("v", "u", "similarity", F.lit(True).alias("new"))
            links.append(found.where("link").select(F.col("v").alias("a"), F.col("u").alias("b")))
            graph = _best(graph.withColumn("new", F.lit(False)).union(new) if graph else new, neighbours).checkpoint()
            changed = graph.where("new").count()
            _LOG.info("%d of %d neighbours changed", changed, n * neighbours)
            if changed <= settled * n * neighbours:
                break
            floor = graph.groupBy("v").agg(F.min("similarity").alias("floor"))
            known = vectors.join(floor, F.col("id") == F.col("v")).select("id", "vector", "floor")
            both = graph.select(F.col("v").alias("centre"), F.col("u").alias("id"), "new").union(graph.select("u", "v", "new"))
            fresh = both.groupBy("centre").agg(F.max("new").alias("any_new")).where("any_new").select("centre")
            around = both.select("centre", "id").distinct().join(fresh, "centre", "left_semi").join(known, "id")
            found = _compare(_in_blocks(around, ["centre"], 8 * neighbours), neighbours // 2, threshold).checkpoint()
        groups = connected_components(reduce(DataFrame.union, links)).checkpoint()
        sample = vectors.orderBy(F.xxhash64("id"), "id").offset(attempt * audit).limit(audit).select("id", "vector").collect()
        missing = _missing_links(spark, vectors, groups, sample, threshold)
        if not missing:
            return groups
        _LOG.info("%d links of the audited vectors were missing", len(missing))
        links.append(spark.createDataFrame(missing, "a long, b long"))
        full = graph.groupBy("v").agg(F.count("*").alias("n"), F.min("similarity").alias("worst")).where((F.col("n") >= neighbours) & (F.col("worst") >= threshold))
        neighbours *= 1 if full.isEmpty() else 2
    if n <= ATTEMPTS * audit:
        # every vector has been compared with all others
        return connected_components(reduce(DataFrame.union, links)).checkpoint()
    raise RuntimeError(f"after {ATTEMPTS} searches, {len(missing)} links of {len(sample)} newly audited vectors were still missing")


def _missing_links(spark, vectors: DataFrame, groups: DataFrame, sample: list, threshold: float) -> list[tuple[int, int]]:
    """For audited vectors, links to components that they are not in: one for each such component."""
    if not sample:
        return []
    ids = np.array([r.id for r in sample])
    rows = np.array([r.vector for r in sample], np.float64)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = np.nonzero(rows @ unit_rows(batch["vector"]).T >= threshold)
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), batch["id"].take(pa.array(b))], ["a", "b"])

    pairs = vectors.select("id", "vector").mapInArrow(run, "a long, b long").where("a != b")
    named = pairs.join(groups.toDF("a", "of_a"), "a", "left").join(groups.toDF("b", "of_b"), "b", "left")
    named = named.select("a", "b", F.coalesce("of_a", "a").alias("of_a"), F.coalesce("of_b", "b").alias("of_b"))
    apart = named.where("of_a != of_b").groupBy("of_a", "of_b").agg(F.min(F.struct("a", "b")).alias("pair"))
    return [(r.pair.a, r.pair.b) for r in apart.collect()]


def count_links(members: DataFrame, threshold: float) -> DataFrame:
    """(id, links): how many vectors, copies counted, each of ``members`` (id, vector, copies, component) is linked to.

    Within a component, all vectors within half the threshold angle of its
    middle are linked with each other, so they are only counted.  What lies
    further out is compared with the whole component, block by block.
    """
    # one row a component; stored, so that Spark can split a large component's rows in the joins with it
    sized = stored(members.groupBy("component").agg(F.count("*").alias("n")))
    spread = F.pmod(F.xxhash64("id"), F.greatest(F.lit(1), F.col("n") / 64).cast("long")) == 0
    # at least the component's first vector, and about 64 of them, give its middle
    some = members.join(sized, "component").where(spread | (F.col("id") == F.col("component")))
    middles = stored(some.groupBy("component").agg(F.collect_list("vector").alias("some"), F.first("n").alias("n")))
    half = math.cos(math.acos(threshold) / 2) + 1e-9

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = unit_rows(batch["vector"]) if batch.num_rows else np.zeros((0, 1))
            inner = [float(row @ (m := unit_rows(some.values).sum(axis=0))) >= half * float(np.linalg.norm(m)) for row, some in zip(rows, batch["some"])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(inner, pa.bool_())], [*batch.schema.names[:-1], "inner"])

    schema = "id long, vector array<float>, copies long, component long, n long, inner boolean"
    placed = members.join(middles, "component").select("id", "vector", "copies", "component", "n", "some").mapInArrow(place, schema).checkpoint()
    parts = placed.groupBy("component").agg(
        F.sum(F.when(F.col("inner"), F.col("copies"))).alias("core"),
        F.ceil(F.count(F.when(~F.col("inner"), 1)) / BLOCK).cast("int").alias("outer_blocks"),
    )
    placed = placed.join(stored(parts), "component")
    counted = placed.where("inner").select("id", F.col("core").alias("links"))

    blocks = placed.where("outer_blocks > 0").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    member = F.struct("id", "vector", "copies", "inner")
    own = F.pmod(F.xxhash64("id"), F.when(F.col("inner"), F.col("blocks")).otherwise(F.col("outer_blocks"))).cast("int")
    # every outer block meets every block, its own included
    left = blocks.where("not inner").select("component", own.alias("i"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("j"), member.alias("m"), F.lit(True).alias("left"))
    right_block = F.pmod(F.xxhash64("id", F.lit("right")), F.col("blocks")).cast("int")
    right = blocks.select("component", F.explode(F.sequence(F.lit(0), F.col("outer_blocks") - 1)).alias("i"), right_block.alias("j"), member.alias("m"), F.lit(False).alias("left"))
    met = left.union(right).groupBy("component", "i", "j").agg(
        F.collect_list(F.when(F.col("left"), F.col("m"))).alias("outer"), F.collect_list(F.when(~F.col("left"), F.col("m"))).alias("all")
    )

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, links = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for outer_rows, all_rows in zip(batch["outer"], batch["all"], strict=True):
                if not len(outer_rows) or not len(all_rows):
                    continue
                a_id, a, a_copies, _ = outer_rows.values.flatten()
                b_id, b, b_copies, b_inner = all_rows.values.flatten()
                linked = unit_rows(a) @ unit_rows(b).T >= threshold
                linked |= a_id.to_numpy()[:, None] == b_id.to_numpy()[None, :]
                inner = b_inner.to_numpy(zero_copy_only=False)
                ids += [a_id.to_numpy(), b_id.to_numpy()[inner]]
                links += [linked @ b_copies.to_numpy(), (a_copies.to_numpy() @ linked)[inner]]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(links))], ["id", "links"])

    compared = met.select("outer", "all").mapInArrow(multiply, "id long, links long")
    return counted.union(compared).groupBy("id").agg(F.sum("links").alias("links"))


def near_duplicates(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Group ``vectors`` (vec_id, embedding) whose cosine is at least ``threshold``, directly or through others.

    Returns one row per input row: vec_id, n_links (other vectors linked
    directly), component_id (the smallest vec_id reachable) and kept (whether
    that is the row's own).  Vectors that cannot be compared (see
    ``valid_vectors``) have no links and are kept.  Rows that repeat a vec_id
    are further copies of their vector; other columns are ignored.
    """
    shared_dir(vectors.sparkSession)
    ship_package(vectors.sparkSession)
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    distinct = valid_vectors(vectors).checkpoint()
    groups = threshold_links(distinct, threshold)
    members = distinct.join(groups, F.col("id") == F.col("node")).select("id", "vector", "copies", "component")
    named = (
        distinct.join(count_links(members, threshold), "id", "left")
        .join(groups, F.col("id") == F.col("node"), "left")
        .select("vector", (F.coalesce("links", "copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    own = F.transform("embedding", lambda x: x.cast("float"))
    return vectors.join(named, own == F.col("vector"), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"),
    )
