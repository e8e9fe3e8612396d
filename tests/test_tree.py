import math

import numpy as np
import pytest

from helpers import assert_same, run_sql
from tablelearn.plans import tree_jobs as tj
from tablelearn.plans import tree_sql as ts


@pytest.mark.parametrize(
    "fn,sql",
    [
        (tj.tree_split_candidates, ts.TREE_SPLIT_CANDIDATES_SQL),
        (tj.tree_split_scores, ts.TREE_SPLIT_SCORES_SQL),
        (tj.tree_best_split, ts.TREE_BEST_SPLIT_SQL),
    ],
)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_root_split_matches_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_same(fn(spark, folder), run_sql(folder, sql), rel=1e-9, abs_=1e-12)


# ----------------------------------------------------------------- brute force


def _test(value, v, numeric):
    if value is None:
        return False
    if numeric:
        return not (isinstance(value, float) and math.isnan(value)) and value >= v
    return value == v


def _compare(model, expect):
    got = {nid: n for nid, n in model.nodes.items()}
    assert set(got) == set(expect)
    for nid, e in expect.items():
        g = got[nid]
        assert g.rows == e["rows"] and g.depth == e["depth"], nid
        assert {k: v for k, v in g.counts.items() if v} == e["counts"], nid
        if e["feature"] is None:
            assert g.is_leaf, nid
        else:
            assert model.features[g.feature].name == e["feature"], nid
            assert g.threshold == e["value"] or float(g.threshold) == float(e["value"]), nid


def _parse_line(line):
    out, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return [f[1:-1] if len(f) >= 2 and f.startswith('"') and f.endswith('"') else f for f in out]


def brute_csv(lines):
    import re

    by_file = {}
    for name, no, line in lines:
        by_file.setdefault(name, []).append((no, line))
    rows = []
    for name, items in by_file.items():
        items.sort()
        header = None
        for no, line in items:
            text = line[:-1] if line.endswith("\r") else line
            if no == 1:
                header = [h.strip().lower() for h in _parse_line(text)]
                hline = text.lower()
                continue
            if text.strip() == "" or (header is not None and text.lower() == hline):
                continue
            fields = _parse_line(text)
            if header is None or len(fields) != 5:
                continue
            rec = dict(zip(header, fields))
            ok = True
            for c in ("read_faq", "pages_viewed"):
                v = rec[c]
                if v == "":
                    rec[c] = None
                elif re.fullmatch(r"[+-]?[0-9]+", v.strip()):
                    rec[c] = int(v.strip())
                else:
                    ok = False
            if ok:
                rows.append((name, no, *[rec[c] if rec[c] != "" else None
                                         for c in ("subscription", "referrer", "location")],
                             rec["read_faq"], rec["pages_viewed"]))
    return rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_csv_source_matches_line_parser(spark, request, which):
    folder = request.getfixturevalue(which)
    lines = [tuple(r) for r in spark.read.parquet(f"{folder}/visit_exports.parquet").select(
        "export_name", "line_no", "line").collect()]
    expect = sorted(brute_csv(lines))
    got = sorted(tuple(r) for r in tj.csv_source(spark, folder).collect())
    assert got == expect
    q = tj.csv_quarantine(spark, folder).count()
    assert q > 0


def test_partition_follows_the_best_split(spark, sf0001):
    best = tj.tree_best_split(spark, sf0001).first()
    sessions = tj.training_sessions(spark, sf0001).toPandas().set_index("visit_id")
    got = tj.tree_partition(spark, sf0001).toPandas().set_index("visit_id").branch
    column = sessions.loc[got.index, best.feature]
    want = column == best.value if column.dtype == object else column >= float(best.value)
    assert len(got) == len(sessions) and (got == want.fillna(False)).all() and got.nunique() == 2
