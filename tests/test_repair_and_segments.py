import datetime as dt
import math
import random

import numpy as np
from tablelearn.plans.segments import visitor_segments_job


def test_visitors_fall_in_their_nearest_segment(spark, tmp_path):
    r = random.Random(8)
    rows = []
    for i in range(1500):  # made-up sessions
        visitor = int(r.expovariate(0.02))
        start = dt.datetime(2026, 1, 1) + dt.timedelta(hours=r.randrange(2000))
        row = (i, visitor, start, start, None, None, r.choice([0, 1, None]), r.choice([-1, None, visitor % 30, 5]), None)
        rows += [row] * r.choice([1, 1, 2])
    schema = "visit_id long, visitor_id long, started_at timestamp, received_at timestamp, referrer string, location string, read_faq int, pages_viewed int, subscription string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/visits.parquet")
    found = visitor_segments_job(spark, str(tmp_path), out_dir=f"{tmp_path}/out").toPandas()
    visits = {}
    for row in set(rows):
        visits.setdefault(row[1], []).append(row)
    assert sorted(found.visitor_id) == sorted(visits)
    for v in found.itertuples():
        own = visits[v.visitor_id]
        pages, faq = [x[7] for x in own if x[7] is not None and x[7] >= 0], [x[6] for x in own if x[6] is not None]
        assert (v.sessions, v.days) == (len(own), len({x[2].date() for x in own}))
        assert (math.isclose(v.pages, np.mean(pages)) if pages else math.isnan(v.pages)) and (math.isclose(v.faq, np.mean(faq)) if faq else math.isnan(v.faq))
    known = found.dropna(subset=["pages", "faq"])
    assert found.segment.notna().equals(found.pages.notna() & found.faq.notna()) and set(known.segment) == set(range(8))
    X = np.stack([np.log(known.sessions), np.log(known.days), np.log1p(known.pages), known.faq], axis=1)
    X = (X - X.mean(0)) / X.std(0)
    centroids = np.stack(known.groupby("segment").centroid.first().to_list())
    d = np.linalg.norm(X[:, None] - centroids[None], axis=2)
    assert np.allclose(d.min(1), known.distance) and (d.argmin(1) == known.segment).all()
    assert spark.read.parquet(f"{tmp_path}/out/summary").where("segment is not null").count() == 8
