import re
from collections import Counter

import numpy as np
import pytest

from tablelearn.llm import embedding_dedup, repeated_bytes, repeated_passages, simhash
from tablelearn.llm.components import connected_components
from tablelearn.llm.suffix_array import suffix_array

SCHEMA = "doc_id long, text string"


def components(linked):
    labels = np.arange(len(linked))
    while True:
        new = np.minimum(labels, np.where(linked, labels[None, :], len(labels)).min(axis=1, initial=len(labels)))
        if (new == labels).all():
            return labels
        labels = new


def test_components_name_the_smallest_node(spark):
    chain = [(i + 1, i) for i in range(10, 60)] + [(100, 200), (200, 100), (7, 7), (None, 3)]
    rows = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {**dict.fromkeys(range(10, 61), 10), 100: 100, 200: 100}
    assert len(rows) == 53


def test_masks_cover_every_pair_within_the_radius():
    masks = simhash.covering_masks(3)
    r = np.random.default_rng(0)
    for _ in range(3000):
        difference = sum(1 << int(b) for b in r.choice(64, size=r.integers(0, 4), replace=False))
        assert any(difference & m == 0 for m in masks)


def test_simhash_groups_match_brute_force(spark, corpus, monkeypatch):
    docs = spark.createDataFrame([(i, t, "x") for i, t in corpus], SCHEMA + ", fingerprint string")
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = np.array([simhash.fingerprint(t.encode() if t else None, 3) for _, t in corpus], np.uint64)
    assert [rows[i].fingerprint for i, _ in corpus] == prints.view(np.int64).tolist()
    expected = components(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3)
    assert [rows[i].component_id for i, _ in corpus] == expected.tolist()
    kept = simhash.keep_first(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.tolist()))


def test_repeated_passages_match_brute_force(spark, corpus):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in corpus}
    windows = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    rows = repeated_passages.remove_repeated(spark.createDataFrame(corpus, SCHEMA)).collect()
    assert len(rows) == len(corpus)
    for r in rows:
        w = words[r.doc_id]
        gone = {j for k in range(len(w) - 34) if windows[tuple(w[k : k + 35])] > 1 for j in range(k, k + 35)}
        assert (r.n_words, r.n_removed) == (len(w), len(gone))
        assert r.kept == " ".join(x for j, x in enumerate(w) if j not in gone)


def test_rows_without_an_id_or_with_a_shared_one_keep_their_own_words(spark, prose):
    shared = prose("shared", 40)
    rows = [(1, f"{prose(1, 50)} {shared}"), (1, shared), (None, f"{shared} {prose(2, 60)}"), (None, prose(3, 70)), (1, prose(4, 9))]
    found = repeated_passages.remove_repeated(spark.createDataFrame(rows, SCHEMA)).collect()
    want = [(1, prose(1, 50)), (1, ""), (None, prose(2, 60)), (None, prose(3, 70)), (1, prose(4, 9))]
    assert sorted(((r.doc_id, r.kept) for r in found), key=str) == sorted(want, key=str)


def test_suffix_array_is_sorted():
    r = np.random.default_rng(1)
    for size in [0, 1, 2, *r.integers(3, 80, 300)]:
        x = [*r.integers(1, r.integers(2, 6), size).tolist(), 0]
        assert suffix_array(np.array(x)).tolist() == sorted(range(len(x)), key=lambda i: x[i:])


@pytest.mark.parametrize("crowd", [2, 20_000])
def test_repeated_bytes_match_brute_force(spark, corpus, monkeypatch, crowd):
    monkeypatch.setattr(repeated_bytes, "CROWD", crowd)
    first = {}
    rows = {r.doc_id: r for r in repeated_bytes.remove_repeated(spark.createDataFrame(corpus, SCHEMA)).collect()}
    assert len(rows) == len(corpus)
    for i, t in corpus:
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 49):
            if first.setdefault(data[k : k + 50], i) < i:
                gone[k : k + 50] = True
        assert rows[i].kept == np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert (rows[i].n_bytes, rows[i].n_removed) == (len(data), gone.sum())
        assert rows[i].n_spans == sum(1 for k in np.flatnonzero(gone) if k == 0 or not gone[k - 1])


def test_embedding_groups_match_brute_force(spark):
    r = np.random.default_rng(2)
    centres = r.normal(size=(30, 16))
    x = np.concatenate([centres + r.normal(scale=s, size=centres.shape) for s in (0, 0.1, 0.2, 0.3, 0.4)]).astype(np.float32)
    vectors = [*x.tolist(), x[0].tolist(), None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = embedding_dedup.near_duplicates(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")).collect()
    usable = np.zeros((len(vectors), 16))
    usable[: len(x)], usable[len(x)] = x, x[0]
    usable /= np.maximum(np.linalg.norm(usable, axis=1, keepdims=True), 1e-9)
    linked = usable @ usable.T >= 0.9
    np.fill_diagonal(linked, False)
    expected = components(linked).tolist()
    assert sorted((v.vec_id, v.n_links, v.component_id, v.kept) for v in rows) == [
        (i, int(n), c, i == c) for i, (n, c) in enumerate(zip(linked.sum(axis=1), expected, strict=True))
    ]


def test_embedding_search_goes_on_until_vectors_not_seen_before_have_their_links(spark):
    r = np.random.default_rng(5)
    x = r.normal(size=(2000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    away = r.normal(size=x.shape)
    away -= (away * x).sum(axis=1, keepdims=True) * x
    y = 0.93 * x + np.sqrt(1 - 0.93**2) * away / np.linalg.norm(away, axis=1, keepdims=True)
    vectors = spark.createDataFrame(list(enumerate(np.concatenate([x, y]).tolist())), "id long, vector array<float>").checkpoint()
    # one tree and no refinement find about half of the pairs at a time
    groups = embedding_dedup.threshold_links(vectors, 0.9, trees=1, settled=1.0, audit=40)
    assert groups.where("node != component").count() >= 0.95 * len(x)
    with pytest.raises(RuntimeError, match="still missing"):
        embedding_dedup.threshold_links(vectors, 0.9, trees=0, settled=1.0, audit=40)


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(docs).count() == 0
    assert repeated_passages.remove_repeated(docs).count() == 0
    assert repeated_bytes.remove_repeated(docs).count() == 0
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_equal_windows_are_dealt_alike():
    r = np.random.default_rng(4)
    phrases = [bytes(r.integers(97, 100, n).tolist()) for n in (5, 20, 30, 45, 60, 90)]
    text = b"".join(phrases[i] for i in r.integers(0, 6, 400)) + b"a" * 200
    *_, places, counts = repeated_bytes.stretches([text], 50)
    known_by, dealt = {}, []
    for place, count in zip(places.tolist(), counts.tolist(), strict=True):
        for a, b, known in repeated_bytes.by_surroundings(text[place : place + count + 49], 50):
            for i in range(place + a, place + b - 49):
                window = text[i : i + 50]
                assert known in window and known_by.setdefault(window, known) == known
                dealt.append(i)
    assert sorted(dealt) == list(range(len(text) - 49))
