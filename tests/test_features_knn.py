import math

import numpy as np

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, run_sql
from tablelearn.operators import neighbor_index
from tablelearn.operators.neighbor_index import build_index, cells_to_search, nearest_rows, open_index
from tablelearn.operators.neighbors import knn_join
from tablelearn.plans import neighbor_jobs as nj
from tablelearn.plans import neighbor_sql as ns


@pytest.mark.parametrize(
    "fn,sql",
    [
        (nj.knn_regression, ns.KNN_REGRESSION_SQL),
        (nj.knn_classification, ns.KNN_CLASSIFICATION_SQL),
        (nj.knn_join_query, ns.KNN_JOIN_SQL),
        (nj.knn_weights_query, ns.KNN_WEIGHTS_SQL),
        (nj.prediction_report, ns.PREDICTION_REPORT_SQL),
    ],
)
def test_knn_matches_brute_force(spark, odd, fn, sql):
    assert_same(fn(spark, odd), run_sql(odd, sql), rel=1e-9, abs_=1e-9)


def test_scaler_worked_example(spark):
    from tablelearn.operators.scaler import fit_scaler

    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    m = fit_scaler(df, ["x"])
    assert m.means[0] == 2.0
    assert math.isclose(m.stds[0], 0.816497, abs_tol=1e-6)
    out = sorted(r[0] for r in m.transform(df).collect())
    assert [round(v, 6) for v in out] == [-1.224745, 0.0, 1.224745]


def test_constant_feature_scales_by_one(spark):
    from tablelearn.operators.scaler import fit_scaler

    df = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    m = fit_scaler(df, ["x"])
    assert m.scales == (1.0,)
    assert [r[0] for r in m.transform(df).collect()] == [0.0, 0.0]


def test_knn_worked_example(spark):
    """Four training points; query (0,0), euclidean, k=2: ids 1 and 2 tie at 2, id 0 at 1."""
    from tablelearn.operators.neighbors import knn_join, neighbor_shares, weighted_mean

    train = spark.createDataFrame(
        [(0, 1.0, 0.0, 10.0), (1, 0.0, 2.0, 20.0), (2, -2.0, 0.0, 40.0), (3, 3.0, 4.0, 80.0)],
        "id long, a double, b double, y double",
    )
    query = spark.createDataFrame([(100, 0.0, 0.0), (101, 1.0, 0.0)], "qid long, a double, b double")
    nb = knn_join(train, query, ["a", "b"], 2, 2.0, carry=["y"])
    got = {(r["qid"], r["rank"]): (r["id"], r["distance"]) for r in nb.collect()}
    assert got[(100, 1)] == (0, 1.0) and got[(100, 2)] == (1, 2.0)
    expected = {"equal": 15.0, "inverse": 13.333333, "exponential": 12.689414}
    for weighting, value in expected.items():
        pred = {r["qid"]: r["prediction"] for r in weighted_mean(neighbor_shares(nb, "qid", weighting), "qid", "y").collect()}
        assert math.isclose(pred[100], value, abs_tol=1e-6)
    inv = {r["qid"]: r["prediction"] for r in weighted_mean(neighbor_shares(nb, "qid", "inverse"), "qid", "y").collect()}
    assert inv[101] == 10.0


def test_knn_invariant_to_partitioning(spark, sf0001):
    a = nj.knn_regression(spark, sf0001).toPandas().sort_values("probe_id").reset_index(drop=True)
    from tablelearn.plans.prepare import prepare_readings
    from tablelearn.plans.neighbor_jobs import knn_predictions

    prep = prepare_readings(spark, sf0001, "y")
    prep.train = prep.train.repartition(7)
    b = knn_predictions(prep, 10, 3.0, "inverse", "y").toPandas().set_index("probe_id")["value"]
    for pid, v in zip(a.probe_id, a.prediction):
        if v is not None and not math.isnan(v):
            assert math.isclose(v, b[pid], rel_tol=1e-12)


def test_approximate_knn_recall_and_true_distances(spark, sf001):
    exact = nj.knn_join_query(spark, sf001, k=10, metric="euclidean")
    approx = nj.knn_regress_approx(spark, sf001)
    e = exact.toPandas()
    a = approx.toPandas()
    assert (a.groupby("probe_id").size() == 10).all()
    kth = e.groupby("probe_id").distance.max()
    # A returned neighbour counts as exact when it is no farther than the exact k-th distance.
    hit = a.distance.to_numpy() <= kth.reindex(a.probe_id).to_numpy() + 1e-12
    assert hit.mean() >= 0.9
    pair = e.set_index(["probe_id", "reading_id"]).distance
    common = a.set_index(["probe_id", "reading_id"]).distance.align(pair, join="inner")
    assert np.allclose(common[0].to_numpy(), common[1].to_numpy(), rtol=1e-12)


def points(spark, count, seed=3):
    """Made-up points of four numbers, denser in the middle, as an array and a table."""
    rows = np.random.default_rng(seed).normal(size=(count, 4))
    return rows, spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(rows)], "id long, a double, b double, c double, d double")


COLUMNS = ["a", "b", "c", "d"]


def test_approximate_knn_keeps_its_recall_over_many_cells(spark):
    rows, train = points(spark, 9000)
    index = build_index(train, COLUMNS, "id", 2.0, leaf=32)
    assert index.cells.count() > 200
    query = train.where("id % 90 = 0").withColumnRenamed("id", "qid")
    found = knn_join(None, query, COLUMNS, 10, prebuilt=index, reach=0.5).toPandas()
    kth = [np.sort(np.linalg.norm(rows - rows[q], axis=1))[9] for q in found.qid]
    assert len(found) == 1000
    assert (found.distance.to_numpy() <= np.array(kth) + 1e-12).mean() >= 0.9
    asked = query.select(F.col("qid").alias("_qid"), *[F.col(c).alias(f"_q_{c}") for c in COLUMNS])
    assert cells_to_search(asked, index, 10, 0.5).count() < 0.2 * 100 * index.cells.count()


@pytest.mark.parametrize("p", [1.0, 2.0, 3.0])
def test_exact_knn_equals_brute_force_with_copies(spark, monkeypatch, p):
    monkeypatch.setattr(neighbor_index, "CHUNK", 300)  # deal coarse cells out to several tasks
    rows, train = points(spark, 2000)
    copies = train.where("id = 5").select(F.explode(F.sequence(F.lit(5000), F.lit(5999))).alias("id"), *COLUMNS)
    train = train.union(copies).union(train.where("id = 7"))
    query = train.where("id % 100 = 5 or id = 7").dropDuplicates(["id"]).withColumnRenamed("id", "qid").where("qid <= 5100")
    far = spark.createDataFrame([(-1, 90.0, -90.0, 0.0, 1.0)], query.schema)
    index = build_index(train, COLUMNS, "id", p, leaf=16)
    found = knn_join(None, query.union(far), COLUMNS, 12, prebuilt=index).toPandas().sort_values(["qid", "rank"])
    table = train.toPandas()
    for q in query.union(far).toPandas().itertuples(index=False):
        d = (np.abs(table[COLUMNS].to_numpy() - np.array(q[1:], float)) ** p).sum(axis=1) ** (1 / p)
        want = sorted(zip(d.round(9), table.id))[:12]
        mine = found[found.qid == q.qid]
        assert list(mine.id) == [i for _, i in want]
        assert np.allclose(mine.distance, [x for x, _ in want])


def test_rows_compared_for_a_query_hardly_grow_with_the_table(spark):
    compared = []
    for count in (5000, 50_000):
        _, train = points(spark, count)
        index = build_index(train, COLUMNS, "id", 2.0)
        _, queries = points(spark, 200, seed=4)
        asked = queries.select(F.col("id").alias("_qid"), *[F.col(c).alias(f"_q_{c}") for c in COLUMNS])
        compared.append(cells_to_search(asked, index, 10).agg(F.sum("_n")).first()[0] / 200)
    assert compared[1] < 2.5 * compared[0]  # of ten times the rows


def test_a_stored_index_is_found_again(spark, tmp_path):
    _, train = points(spark, 500)
    build_index(train, COLUMNS, "id", 3.0, path=f"{tmp_path}/index")
    index = open_index(spark, f"{tmp_path}/index")
    query = train.where("id < 5").withColumnRenamed("id", "qid")
    again = knn_join(None, query, COLUMNS, 3, prebuilt=index).collect()
    assert sorted(again) == sorted(knn_join(train, query, COLUMNS, 3, 3.0).collect())


def test_groups_send_back_few_rows_for_a_query(spark, monkeypatch):
    monkeypatch.setattr(neighbor_index, "ASKED", 30)  # deal the queries of a group out to several tasks
    monkeypatch.setattr(neighbor_index, "HELD", 2000)  # and compare them in small steps
    rows, train = points(spark, 4000)
    query = train.where("id % 20 = 0")
    asked = query.select(F.col("id").alias("_qid"), *[F.col(c).alias(f"_q_{c}") for c in COLUMNS])
    found = nearest_rows(asked, build_index(train, COLUMNS, "id", 2.0), 10, "id", ["a"]).toPandas()
    assert len(found) < 3 * 10 * 200
    for q, near in found.groupby("_qid"):
        distance = np.linalg.norm(rows - rows[q], axis=1)
        assert list(near.sort_values(["distance", "id"]).id[:10]) == list(np.lexsort((np.arange(4000), distance))[:10])
