import random

import numpy as np

from tablelearn.llm.periodic_runs import find_runs, runs_of


def brute_force(words):
    """All runs of a list, from its definition: (start, length, period)."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        same = [words[i] == words[i + q] for i in range(len(words) - q)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                length = i - start + q
                if length >= max(12, 2 * q):
                    found.setdefault((start, length), q)
                start = i + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def test_runs_equal_brute_force():
    r = random.Random(1)
    for _ in range(1500):
        letters, n = r.choice([1, 2, 2, 3, 4, 8]), r.randint(0, 120)
        words = [r.randrange(letters) for _ in range(n)]
        if n > 8 and r.random() < 0.5:
            p, s = r.randint(1, n // 2), r.randrange(n - 1)
            words = [w if i < s else words[s + (i - s) % p] for i, w in enumerate(words)]
        assert list(zip(*map(list, runs_of(np.array([*words, -1]))))) == brute_force(words)


def test_work_does_not_grow_with_the_square_of_a_repetition():
    words = [0] * 300_000 + [1, 2] * 200_000 + [2, 1] * 100_000 + [-1]
    start, length, period = runs_of(np.array(words))
    assert (start[0], length[0], period[0]) == (0, 300_000, 1)
    assert len(start) > 90_000  # every odd length repeats around the middle of "1 2 1 2 2 1 2 1"


def test_documents_are_searched_one_by_one(spark, corpus):
    texts = [*corpus, (100, "a b c " * 4), (100, "a b c " * 4), (101, "a b c " * 3 + "a b"), (102, "é x " * 12), (None, "x " * 12)]
    docs = spark.createDataFrame([(i, t, 7, "n") for i, t in texts], "doc_id long, text string, `odd.name` int, Runs string").coalesce(1)
    for slice_bytes in (100, 4 << 20):
        rows = find_runs(docs, slice_bytes=slice_bytes).collect()
        assert [r.doc_id for r in rows] == [i for i, _ in texts]
        for r, (_, text) in zip(rows, texts):
            words = (text or "").encode().split()
            runs = brute_force(words) if len(words) < 2000 else None
            assert r["odd.name"] == 7 and r.n_words == len(words)
            assert runs is None or [tuple(x) for x in r.runs] == runs
            dropped = {i for s, n, q in r.runs for i in range(s + q, s + n)}
            assert r.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)
    assert find_runs(docs.where("false")).count() == 0
