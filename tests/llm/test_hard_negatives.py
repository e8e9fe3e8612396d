import math
import random

import pytest
from pyspark.sql import functions as F

from tablelearn.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def brute_force(rows, is_anchor, positives=5, negatives=10):
    """The definition over all pairs."""
    sound = {}
    for i, v, label, _ in rows:
        if None not in (i, v, label) and v and all(x is not None and math.isfinite(x) for x in v):
            item = (label, [math.floor(256 * x) for x in v])
            sound[i] = min(sound.get(i, item), item)
    found = set()
    for a, (label, va) in sound.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, other) for i, (other, v) in sound.items() if i != a and len(v) == len(va))
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            found |= {(a, positive, r + 1, i, -p, -n) for r, (n, i, _) in enumerate(fits)}
    return found


@pytest.mark.parametrize("scale", [1, 1e6])
def test_negatives_equal_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "SEGMENT", 150)
    monkeypatch.setattr(hard_negatives, "BLOCK", 20)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    r = random.Random(2)
    centres = [[r.gauss(0, 1) for _ in range(19)] for _ in range(4)]
    rows = [(i, [(c + r.gauss(0, 0.4)) * scale for c in centres[r.randrange(4)]], r.randrange(3), "x") for i in range(700)]
    rows += [(1000 + i, rows[5][1], i % 2, "copy") for i in range(60)] + [rows[10], rows[11]]
    rows += [(2000, None, 1, ""), (2010, [], 1, ""), (2020, [1.0, None], 1, ""), (2030, [math.nan] * 19, 1, ""), (2040, [math.inf] * 19, 1, "")]
    rows += [(2050, [0.0] * 19, 1, ""), (2060, [1.0], None, ""), (None, [1.0] * 19, 1, "")] + [(3000 + i, [1.0, i / 9], i % 2, "") for i in range(9)]
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = found.collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = brute_force(rows, lambda i: i % 10 == 0)
    assert len(got) == len(want) > 1000
    assert set(map(tuple, got)) == want


def test_nothing_to_mine(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(nothing, F.lit(True)).count() == 0
    alone = spark.createDataFrame([(1, [1.0], 1, ""), (2, [1.0], 2, "")], SCHEMA)
    assert hard_negatives.mine(alone, F.lit(True)).count() == 0
    assert hard_negatives.mine(alone, F.lit(False)).count() == 0
