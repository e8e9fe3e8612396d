import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from helpers import assert_same, run_sql
from tablelearn.plans import tree_jobs
from tablelearn.streaming import jobs as sj
from tablelearn.streaming import stream_sql as ss
from tablelearn.streaming.sources import read_stream, run_available


def split_table(src_folder, name, dst_folder, parts, order):
    """Copy a table into ``parts`` files in ``order`` so a stream sees it in several batches."""
    t = pq.read_table(f"{src_folder}/{name}.parquet")
    t = t.take(pc.sort_indices(t, [(order, "ascending")]))
    os.makedirs(f"{dst_folder}/{name}.parquet", exist_ok=True)
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), f"{dst_folder}/{name}.parquet/part-{i:03d}.parquet")


def copy_tables(src, dst, names):
    for n in names:
        os.makedirs(dst, exist_ok=True)
        pq.write_table(pq.read_table(f"{src}/{n}.parquet"), f"{dst}/{n}.parquet")


def test_class_distribution_stream_matches_sql(spark, sf001, tmp_path):
    split_table(sf001, "visits", str(tmp_path / "in"), 5, "received_at")
    out = sj.stream_class_distribution(spark, str(tmp_path / "in"), work=str(tmp_path / "w"), max_files=1)
    assert_same(out, run_sql(sf001, ss.STREAM_CLASS_DISTRIBUTION_SQL), rel=1e-12)


def test_probe_stream_matches_batch_sql(spark, sf001, tmp_path):
    copy_tables(sf001, str(tmp_path / "in"), ["readings"])
    split_table(sf001, "probes", str(tmp_path / "in"), 3, "probe_id")
    out = sj.stream_probe_knn_scoring(spark, str(tmp_path / "in"), work=str(tmp_path / "w"), max_files=1)
    assert_same(out, run_sql(sf001, ss.STREAM_PROBE_KNN_SCORING_SQL), rel=1e-9, abs_=1e-9)


def test_visit_stream_restart_matches_batch(spark, sf0001, tmp_path):
    """Stop after the first files, add the rest, restart from the checkpoint: same final rows."""
    src = str(tmp_path / "src")
    split_table(sf0001, "visits", src, 4, "received_at")
    inp = tmp_path / "in" / "visits.parquet"
    os.makedirs(inp)
    files = sorted(os.listdir(f"{src}/visits.parquet"))
    model = tree_jobs.fit_sessions(spark, sf0001)
    work = str(tmp_path / "w")
    for batch in (files[:2], files[2:]):
        for f in batch:
            os.link(f"{src}/visits.parquet/{f}", inp / f)
        stream = read_stream(spark, str(tmp_path / "in"), "visits", list(sj.VISIT_COLUMNS), max_files=1)
        run_available(sj.start_visit_scoring(stream, model, f"{work}/scores", f"{work}/checkpoint"))
    got = sj.visit_scoring_result(spark, f"{work}/scores")
    expect = tree_jobs.subscription_tree_job(spark, sf0001).select("visit_id", "prediction")
    cur = sj.latest_per_visit(spark.read.parquet(f"{sf0001}/visits.parquet"), ["visit_id", "received_at"])
    expect = expect.join(cur, "visit_id").select("visit_id", "received_at", "prediction")
    assert_same(got, expect.toPandas())
    # Running again over the same input changes nothing.
    stream = read_stream(spark, str(tmp_path / "in"), "visits", list(sj.VISIT_COLUMNS), max_files=1)
    run_available(sj.start_visit_scoring(stream, model, f"{work}/scores", f"{work}/checkpoint"))
    assert sj.visit_scoring_result(spark, f"{work}/scores").count() == got.count()
