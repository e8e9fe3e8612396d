"""Exact top-k text search: BM25 over an inverted index in shards, pruned by block maxima."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.llm.batches import slices
from tablelearn.llm.storage import stored
from tablelearn.session import fresh_dir, ship_package

#: Text in one shard, and documents in one block of a posting list.
SHARD_BYTES, BLOCK = 8 << 20, 32
#: Saturation of term counts and weight of document lengths.
K1, B = 1.2, 0.75
#: Terms and result places of the queries that one pass over the index answers.
PASS_SIZE = 2_000_000
#: A shard is a row of several megabytes.  By default Parquet buffers a hundred rows before it looks at their size.
ROW_BY_ROW = {"parquet.block.row.count.limit": "1", "parquet.page.row.count.limit": "1"}

WORD = re.compile(r"\w+")
INDEX = "ids binary, lengths binary, terms array<string>, sizes array<int>, docs binary, counts binary, n_docs long, n_words long"


@dataclass
class QueryBlock:
    """Queries of one pass: query i has terms[numbers[j]] with weights[j] for starts[i] <= j < starts[i + 1]."""

    ids: np.ndarray
    starts: np.ndarray
    terms: pa.Array
    numbers: np.ndarray
    weights: np.ndarray


def _words(text: str | None) -> Counter:
    return Counter(WORD.findall((text or "").lower()))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def build_index(docs: DataFrame) -> DataFrame:
    """Write an inverted index of ``docs`` (doc_id, text), one row for each shard of neighbouring rows.

    Shards need no shuffle.  Within one, documents are ordered by their most
    frequent word, which brings texts of one language into the same blocks.
    Rows without doc_id are left out; null texts are empty.
    """
    ship_package(docs.sparkSession)

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SHARD_BYTES):
            vocabulary: dict[str, int] = {}
            found = []
            for doc, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                # as arrays at once: the words of a whole shard would take many times the text's memory
                words = _words(text)
                numbers = np.fromiter((vocabulary.setdefault(w, len(vocabulary)) for w in words), np.int32, len(words))
                found.append((max(words, key=words.get, default=""), doc, numbers, np.fromiter(words.values(), np.int32, len(words))))
            found.sort(key=lambda f: f[:2])
            term = np.concatenate([numbers for _, _, numbers, _ in found])
            count = np.concatenate([counts for *_, counts in found])
            doc = np.repeat(np.arange(len(found), dtype=np.int32), [len(counts) for *_, counts in found])
            order = np.argsort(term, kind="stable")
            lengths = np.array([counts.sum() for *_, counts in found], np.int64)
            row = {
                "ids": np.array([d for _, d, *_ in found], np.int64).tobytes(),
                "lengths": lengths.tobytes(),
                "terms": list(vocabulary),
                "sizes": np.bincount(term, minlength=len(vocabulary)).astype(np.int32),
                "docs": doc[order].tobytes(),
                "counts": count[order].tobytes(),
                "n_docs": len(found),
                "n_words": int(lengths.sum()),
            }
            types = [pa.binary(), pa.binary(), pa.list_(pa.string()), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    return stored(rows.mapInArrow(build, INDEX), **ROW_BY_ROW)


def _query_terms(queries: DataFrame) -> DataFrame:
    """(query_id, term, n) of all queries; rows with one query_id form one query."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SHARD_BYTES):
            found = [_words(text) for text in part["text"].to_pylist()]
            ids = np.repeat(part["query_id"].to_numpy(), [len(words) for words in found])
            terms = pa.array([w for words in found for w in words], pa.string())
            counts = pa.array([n for words in found for n in words.values()], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), terms, counts], ["query_id", "term", "n"])

    rows = queries.select(F.col("query_id").cast("long"), F.col("text").cast("string")).where("query_id is not null").distinct()
    return rows.mapInArrow(count, "query_id long, term string, n long").groupBy("query_id", "term").agg(F.sum("n").alias("n"))


class Shard:
    """Posting lists of the terms that a block of queries asks for, cut at every BLOCK documents."""

    def __init__(self, row: dict, queries: QueryBlock, mean_length: float):
        self.ids = np.frombuffer(row["ids"], np.int64)
        number = pc.fill_null(pc.index_in(row["terms"], value_set=queries.terms), -1).to_numpy(zero_copy_only=False)
        sizes = row["sizes"].to_numpy(zero_copy_only=False)
        asked = np.flatnonzero(number >= 0)
        at = _ranges((np.cumsum(sizes) - sizes)[asked], sizes[asked])
        self.docs = np.frombuffer(row["docs"], np.int32)[at].astype(np.int64)
        count = np.frombuffer(row["counts"], np.int32)[at]
        norm = K1 * (1 - B + B * np.frombuffer(row["lengths"], np.int64) / mean_length)
        self.impact = count * (K1 + 1) / (count + norm[self.docs])
        # runs of postings of one term in one block, each with its greatest impact
        term = np.repeat(np.arange(len(asked)), sizes[asked])
        key = term * (len(self.ids) // BLOCK + 1) + self.docs // BLOCK
        self.run = np.flatnonzero(np.diff(key, prepend=-1))
        self.run_size = np.diff(self.run, append=len(key))
        self.run_block = self.docs[self.run] // BLOCK
        self.run_most = np.maximum.reduceat(self.impact, self.run) if len(key) else self.impact
        runs = np.bincount(term[self.run], minlength=len(asked))
        self.first_run, self.runs = np.zeros(len(queries.terms), np.int64), np.zeros(len(queries.terms), np.int64)
        self.first_run[number[asked]], self.runs[number[asked]] = np.cumsum(runs) - runs, runs

    def improve(self, terms: np.ndarray, weights: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Put this shard's better documents into the best ``scores`` and ``ids`` found so far, worst last.

        A block is read only if its terms' greatest impacts together reach the
        worst of the best scores; the most promising blocks come first.
        """
        sizes = self.runs[terms]
        run = _ranges(self.first_run[terms], sizes)
        weight = np.repeat(weights, sizes)
        # the margin covers rounding, as sums are taken in different orders
        block = self.run_block[run]
        bound = np.bincount(block, weight * self.run_most[run], len(self.ids) // BLOCK + 1) * (1 + 1e-9)
        order = np.argsort(-bound)
        done, step = 0, 4
        while done < len(order):
            chosen = order[done : done + step]
            chosen = chosen[(bound[chosen] >= scores[-1]) & (bound[chosen] > 0)]
            if not len(chosen):
                return
            read = np.zeros(len(bound), bool)
            read[chosen] = True
            here = np.flatnonzero(read[block])
            size = self.run_size[run[here]]
            at = _ranges(self.run[run[here]], size)
            score = np.bincount(self.docs[at], np.repeat(weight[here], size) * self.impact[at], len(self.ids))
            worst = max(scores[-1], np.partition(score, -len(scores))[-len(scores)] if len(score) > len(scores) else 0)
            good = np.flatnonzero((score >= worst) & (score > 0))
            if len(good):
                new_scores = np.concatenate((scores, score[good]))
                new_ids = np.concatenate((ids, self.ids[good]))
                best = np.lexsort((new_ids, -new_scores))[: len(scores)]
                scores[:], ids[:] = new_scores[best], new_ids[best]
            done, step = done + step, len(order)


@contextmanager
def rows_one_by_one(spark: SparkSession) -> Iterator[None]:
    """Let Python tasks that run meanwhile receive single rows, as thousands of large ones would not fit in memory."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _answer(index: DataFrame, queries: QueryBlock, mean_length: float, k: int) -> DataFrame:
    """Each task's best k documents for each query.

    There is one task for each core: it reads its shards one by one and
    carries the best scores along, which prunes later shards and keeps the
    number of partial results in line with the queries.
    """
    spark = index.sparkSession
    shared = spark.sparkContext.broadcast(queries)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        scores, ids = np.full((len(asked.ids), k), -np.inf), np.zeros((len(asked.ids), k), np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch[c][i].values if c in ("terms", "sizes") else batch[c][i].as_buffer() for c in ("ids", "lengths", "terms", "sizes", "docs", "counts")}
                shard = Shard(row, asked, mean_length)
                for q, (start, end) in enumerate(zip(asked.starts[:-1], asked.starts[1:])):
                    shard.improve(asked.numbers[start:end], asked.weights[start:end], scores[q], ids[q])
        query, place = np.nonzero(scores > -np.inf)
        for part in range(0, len(query), 100_000):
            q, p = query[part : part + 100_000], place[part : part + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(asked.ids[q]), pa.array(ids[q, p]), pa.array(scores[q, p])], ["query_id", "doc_id", "score"])

    return index.coalesce(spark.sparkContext.defaultParallelism).mapInArrow(run, "query_id long, doc_id long, score double")


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of an index with the highest BM25 scores for each row of ``queries`` (query_id, text).

    Returns query_id, rank (from 1), doc_id and score; equal scores rank by
    doc_id.  Words are compared in lower case, and a word that a query repeats
    counts as often.  Only documents that share a word with the query are
    found, so null and empty queries find none.  A doc_id on several rows can
    be found as often.  Queries are answered in blocks of bounded size, each
    in one pass over the index, with counts of all documents.
    """
    spark = index.sparkSession
    ship_package(spark)
    size = index.agg(F.sum("n_docs").alias("docs"), F.sum("n_words").alias("words")).first()
    frequency = index.select(F.inline(F.arrays_zip(F.col("terms").alias("term"), F.col("sizes").alias("size")))).toDF("term", "size")
    found_in = frequency.groupBy("term").agg(F.sum("size").alias("df"))
    rarity = F.log(1 + (F.lit(size.docs or 0) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    asked = stored(_query_terms(queries).join(found_in, "term").select("query_id", "term", (F.col("n") * rarity).alias("weight")))
    terms, ids = asked.agg(F.count("*"), F.count_distinct("query_id")).first()
    passes = -(-(terms + k * ids) // PASS_SIZE)
    path = fresh_dir(spark, "found")
    spark.createDataFrame([], "query_id long, doc_id long, score double").write.parquet(path)
    for number in range(passes):
        part = asked.where(F.pmod(F.xxhash64("query_id"), F.lit(passes)) == number).toArrow().sort_by([("query_id", "ascending"), ("term", "ascending")])
        if part.num_rows:
            names = part["term"].combine_chunks().dictionary_encode()
            query = part["query_id"].to_numpy()
            starts = np.flatnonzero(np.diff(query, prepend=query[0] - 1))
            block = QueryBlock(query[starts], np.append(starts, len(query)), names.dictionary, names.indices.to_numpy(), part["weight"].to_numpy())
            with rows_one_by_one(spark):
                _answer(index, block, size.words / size.docs, k).write.mode("append").parquet(path)
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    found = spark.read.schema("query_id long, doc_id long, score double").parquet(path)
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
