"""Comparison of a Spark result with a DuckDB result, order-insensitive."""

import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        v = float(v)
        return None if math.isnan(v) else v
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.ndarray) and v.ndim == 0:
        return _norm(v.item())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    return v


def rows_of(df_pd, cols):
    out = []
    for rec in df_pd[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else x) for x in row)


def assert_same(spark_df, duck_pd, rel=1e-7, abs_=1e-9, keys=None):
    """Same columns, row count and values (doubles within tolerance), any row order."""
    got_pd = spark_df.toPandas()
    cols = list(spark_df.columns)
    assert list(duck_pd.columns) == cols, (list(duck_pd.columns), cols)
    got, exp = rows_of(got_pd, cols), rows_of(duck_pd, cols)
    assert len(got) == len(exp), (len(got), len(exp))
    if keys is not None:
        idx = [cols.index(k) for k in keys]
        sort = lambda r: tuple((r[i] is None, r[i]) for i in idx)
    else:
        sort = _key
    got.sort(key=sort)
    exp.sort(key=sort)
    bad = [(g, e) for g, e in zip(got, exp) if not _close_row(g, e, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def _close_row(g, e, rel, abs_):
    return len(g) == len(e) and all(_close(a, b, rel, abs_) for a, b in zip(g, e))


TABLES = ("readings", "probes", "shapes", "visits", "visit_exports", "run_configs")


def duck(folder):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def run_sql(folder, sql):
    """Run reference SQL in DuckDB over the folder's tables; Python values, nulls kept."""
    import pandas as pd

    cur = duck(folder).execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame.from_records(cur.fetchall(), columns=names)
