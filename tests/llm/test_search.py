import math
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablelearn.llm import search


def brute_force(docs, queries, k):
    """Scores of every query with every document, by the formula alone."""
    words = [(doc, Counter(re.findall(r"\w+", (text or "").lower()))) for doc, text in docs if doc is not None]
    mean = sum(w.total() for _, w in words) / len(words)
    df = Counter(t for _, w in words for t in w)
    found = {}
    for query, text in queries:
        scored = []
        for doc, w in words:
            score = 0.0
            for t, n in sorted(Counter(re.findall(r"\w+", (text or "").lower())).items()):
                if w[t]:
                    idf = math.log(1 + (len(words) - df[t] + 0.5) / (df[t] + 0.5))
                    score += n * idf * w[t] * 2.2 / (w[t] + 1.2 * (0.25 + 0.75 * w.total() / mean))
            if score:
                scored.append((-round(score, 8), doc))
        found[query] = sorted(scored)[:k]
    return {q: f for q, f in found.items() if f}


@pytest.mark.parametrize("pass_size", [2_000_000, 500])
def test_best_matches_equal_brute_force(spark, corpus, prose, monkeypatch, pass_size):
    monkeypatch.setattr(search, "PASS_SIZE", pass_size)
    monkeypatch.setattr(search, "SHARD_BYTES", 20_000)
    docs = corpus + [(1000 + i, prose(i % 150, 5 + i % 90)) for i in range(400)] + [(None, "the of")]
    queries = [(i, t) for i, t in docs if i is not None and i % 7 == 0] + [(-1, "the the OF"), (-2, "unheardof"), (-3, None), (-4, "")]
    frame = spark.createDataFrame([(d, t, 1.0) for d, t in docs], "doc_id long, text string, score double")
    asked = spark.createDataFrame([(d, t, "x") for d, t in queries], "query_id long, text string, term string")
    found = {}
    for r in search.search(search.build_index(frame.repartition(3)), asked, 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((-round(r.score, 8), r.doc_id))
    assert found == brute_force(docs, queries, 5)


def test_empty_tables_find_nothing(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "query_id long, text string")
    assert search.search(search.build_index(nothing), some).count() == 0
    assert search.search(search.build_index(some.toDF("doc_id", "text")), nothing.toDF("query_id", "text")).count() == 0


def test_shards_are_written_one_by_one(spark, corpus, monkeypatch):
    monkeypatch.setattr(search, "SHARD_BYTES", 500)
    index = search.build_index(spark.createDataFrame(corpus, "doc_id long, text string").coalesce(1))
    files = [pq.ParquetFile(f.removeprefix("file:")).metadata for f in index.inputFiles()]
    assert sum(f.num_rows for f in files) > 1
    assert all(f.num_row_groups == f.num_rows for f in files)


def test_tasks_receive_shards_one_by_one(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    with search.rows_one_by_one(spark):
        assert [r.n for r in spark.range(5).coalesce(1).mapInArrow(sizes, "n long").collect()] == [1] * 5
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before
