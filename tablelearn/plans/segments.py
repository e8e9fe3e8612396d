"""Groups of visitors who use the site alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators import kmeans
from tablelearn.operators.scaler import fit_scaler
from tablelearn.plans.kmeans_jobs import MAX_ITER, SEED, TOL
from tablelearn.plans.outputs import written
from tablelearn.sources import tables
from tablelearn.sources.visits import current_versions

HABITS = ["_sessions", "_days", "_pages", "_faq"]


def visitor_habits(sessions: DataFrame) -> DataFrame:
    """visitor_id with its sessions, days with sessions, mean pages (bad counts left out) and mean use of the FAQ."""
    day = F.floor(F.unix_micros("started_at") / 86_400_000_000)
    # First by visitor and day, so that a visitor with very many sessions does not meet in one task.
    pages = F.when(F.col("pages_viewed") >= 0, F.col("pages_viewed"))
    sums = [F.count("*").alias("n"), F.sum(pages).alias("p"), F.count(pages).alias("np"), F.sum("read_faq").alias("f"), F.count("read_faq").alias("nf")]
    daily = sessions.groupBy("visitor_id", day.alias("day")).agg(*sums)
    return daily.groupBy("visitor_id").agg(
        F.sum("n").alias("sessions"),
        F.count("*").alias("days"),
        F.try_divide(F.sum("p"), F.sum("np")).alias("pages"),
        F.try_divide(F.sum("f"), F.sum("nf")).alias("faq"),
    )


def visitor_segments_job(spark: SparkSession, folder: str, k: int = 8, seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Every visitor's habits, with the segment they fall in, its centroid and the distance to it.

    Segments are k-means clusters of the standardised logarithms of sessions,
    days and pages, and the use of the FAQ.  Visitors whose pages or FAQ use is
    unknown have none.  With ``out_dir`` the segments are written there, with
    the size and mean habits of each.
    """
    visitors = visitor_habits(current_versions(tables.visits(spark, folder), with_versions=False))
    logs = [F.log("sessions"), F.log("days"), F.log1p("pages"), F.col("faq")]
    known = visitors.select("visitor_id", *[c.cast("double").alias(h) for c, h in zip(logs, HABITS, strict=True)]).dropna()
    scaler = fit_scaler(known, HABITS)
    if scaler.rows < k:
        raise ValueError(f"{k} segments are wanted of {scaler.rows} visitors")
    rows = scaler.transform(known, keep=["visitor_id"]).persist()
    try:
        _, start = kmeans.init_centroids(rows, HABITS, "visitor_id", k, seed, scaler.rows)
        model = kmeans.fit(rows, HABITS, start, MAX_ITER, TOL)
    finally:
        rows.unpersist()
    centroids = F.lit([[float(x) for x in c] for c in model.centroids])
    near = kmeans.assign(rows, HABITS, model.centroids, keep=["visitor_id"])
    near = near.select("visitor_id", F.col("cluster").cast("int").alias("segment"), "distance", F.get(centroids, F.col("cluster").cast("int")).alias("centroid"))
    return written(out_dir, "segments", visitors.join(near, "visitor_id", "left"), summary=segment_summary)


def segment_summary(segments: DataFrame) -> DataFrame:
    """Visitors of each segment and their mean habits."""
    return segments.groupBy("segment").agg(F.count("*").alias("visitors"), *[F.avg(c).alias(c) for c in ("sessions", "days", "pages", "faq")])
