"""Structured Streaming versions of the scoring and reporting jobs.

Each job reads its table as a stream, does the per-batch work in
``foreachBatch`` (where the batch is an ordinary DataFrame, so joins, windows
and the fixed model apply as in the batch jobs) and writes the batch into its
own ``batch_id`` partition.  The query checkpoint records the source offsets,
so a stopped query restarts where it left off and a replayed batch only
rewrites its own partition.

Session streams keep one row for each visit in a keyed table that every batch
upserts: a later ``received_at`` replaces a row, exact repeats change nothing,
and a labelled latest version takes a visit out of the unlabelled predictions.
Reading a result reads the current rows only, not what earlier batches wrote.

Each ``stream_*`` function runs its query until the available input is
processed (``availableNow``) and returns the final result; the ``start_*``
functions take any streaming DataFrame and trigger, for long-running use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablelearn.operators import kmeans, tree
from tablelearn.operators.neighbor_index import build_index
from tablelearn.operators.neighbors import neighbor_shares, weighted_mean
from tablelearn.operators.scaler import ScalerModel
from tablelearn.operators.tree import TreeModel
from tablelearn.operators.validation import vector_reason
from tablelearn.plans import kmeans_jobs, neighbor_jobs, tree_jobs
from tablelearn.plans.prepare import FEATURES, SHAPE_FEATURES, SHAPE_WIDTH, prepare_readings
from tablelearn.session import fresh_dir
from tablelearn.sources.keyed_table import KeyedTable
from tablelearn.sources.tables import VISIT_COLUMNS
from tablelearn.streaming.sources import read_batches, read_stream, run_available, write_batch
from tablelearn.functions.vectors import array_columns


def _start(stream: DataFrame, handler, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


def utc_day(ts) -> F.Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86400000000)).cast("int"))


def latest_per_visit(df: DataFrame, columns) -> DataFrame:
    """One row per visit_id: the given columns of its greatest received_at."""
    cols = [c for c in columns if c != "visit_id"]
    return df.groupBy("visit_id").agg(F.max_by(F.struct(*cols), F.col("received_at")).alias("_v")).select(
        "visit_id", *[F.col(f"_v.{c}").alias(c) for c in cols])


def visit_table(spark: SparkSession, path: str) -> KeyedTable:
    """The keyed table in which a stream keeps the latest version of each visit."""
    return KeyedTable(spark, path, "visit_id", "received_at")


# ----------------------------------------------------------------------------- session scoring

VISIT_SCORES = "visit_id long, received_at timestamp, labelled boolean, prediction string"


def start_visit_scoring(stream: DataFrame, model: TreeModel, out: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Score each batch's latest delivery per visit with the fixed tree."""

    def handle(batch: DataFrame, batch_id: int):
        latest = latest_per_visit(batch, VISIT_COLUMNS)
        scored = tree.predict(model, latest, keep=["visit_id", "received_at", "subscription"])
        scored = scored.select("visit_id", "received_at", F.col("subscription").isNotNull().alias("labelled"), "prediction")
        visit_table(scored.sparkSession, out).upsert(scored, batch_id)

    return _start(stream, handle, checkpoint, trigger)


def visit_scoring_result(spark: SparkSession, out: str) -> DataFrame:
    """visit_id, received_at and prediction of every visit whose latest version is unlabelled."""
    cur = visit_table(spark, out).read()
    if cur is None:
        cur = spark.createDataFrame([], VISIT_SCORES)
    return cur.where(~F.col("labelled")).select("visit_id", "received_at", "prediction")


def stream_visit_scoring(spark: SparkSession, folder: str, work: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Stream the session deliveries through the subscription tree fitted on the whole table."""
    work = work or fresh_dir(spark, "stream-visit-scoring")
    model = tree_jobs.fit_sessions(spark, folder)
    stream = read_stream(spark, folder, "visits", list(VISIT_COLUMNS), max_files)
    run_available(start_visit_scoring(stream, model, f"{work}/scores", f"{work}/checkpoint"))
    return visit_scoring_result(spark, f"{work}/scores")


# ----------------------------------------------------------------------------- daily class mix

VISIT_LABELS = "visit_id long, received_at timestamp, started_at timestamp, subscription string"


def start_class_distribution(stream: DataFrame, out: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int):
        visit_table(batch.sparkSession, out).upsert(batch.select("visit_id", "received_at", "started_at", "subscription"), batch_id)

    return _start(stream, handle, checkpoint, trigger)


def class_distribution_result(spark: SparkSession, out: str) -> DataFrame:
    """day, subscription, sessions and share of the day's labelled sessions, over latest versions."""
    cur = visit_table(spark, out).read()
    if cur is None:
        cur = spark.createDataFrame([], VISIT_LABELS)
    daily = cur.where(F.col("subscription").isNotNull()).groupBy(
        utc_day(F.col("started_at")).alias("day"), "subscription").agg(F.count(F.lit(1)).alias("sessions"))
    from pyspark.sql import Window

    # One row per (day, class) reaches the window, never the sessions themselves.
    total = F.sum("sessions").over(Window.partitionBy("day"))
    return daily.select("day", "subscription", F.col("sessions").cast("long"),
                        (F.col("sessions") / total).alias("share"))


def stream_class_distribution(spark: SparkSession, folder: str, work: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Daily subscription counts and shares over the session stream, corrections applied."""
    work = work or fresh_dir(spark, "stream-class-distribution")
    stream = read_stream(spark, folder, "visits", ["visit_id", "received_at", "started_at", "subscription"],
                         max_files)
    run_available(start_class_distribution(stream, f"{work}/latest", f"{work}/checkpoint"))
    return class_distribution_result(spark, f"{work}/latest")


# ----------------------------------------------------------------------------- probe kNN scoring

PROBE_SCORES = "probe_id long, prediction double, y double"


def start_probe_knn_scoring(stream: DataFrame, spark: SparkSession, folder: str, out: str, checkpoint: str,
                            k: int = 10, p: float = 3.0, weighting: str = "inverse",
                            trigger: dict | None = None) -> StreamingQuery:
    """kNN regression of each batch of probes against the static training readings.

    The scaler and the index of the training rows are built and stored once,
    for the life of the query.
    """
    prep = prepare_readings(spark, folder, "y")
    train = neighbor_jobs.neighbor_train(prep, "y")
    index = build_index(train, FEATURES, "reading_id", p, rows=prep.rows)

    def handle(batch: DataFrame, batch_id: int):
        z = prep.scaler.transform(batch, keep=["probe_id", "y"])
        valid = z.where(F.col("x1").isNotNull() & F.col("x2").isNotNull() & F.col("x3").isNotNull()
                        & F.col("x4").isNotNull())
        nb = neighbor_jobs.neighbors(prep, k, p, "y", prebuilt=index, queries=valid)
        pred = weighted_mean(neighbor_shares(nb, "probe_id", weighting), "probe_id", "neighbor_y", "prediction")
        write_batch(z.select("probe_id", "y").join(pred, "probe_id", "left").select("probe_id", "prediction", "y"),
                    out, batch_id)

    return _start(stream, handle, checkpoint, trigger)


def probe_scoring_result(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, PROBE_SCORES).select("probe_id", "prediction", "y")


def stream_probe_knn_scoring(spark: SparkSession, folder: str, work: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Probes streamed through kNN regression (k=10, minkowski p=3, inverse weights)."""
    work = work or fresh_dir(spark, "stream-probe-knn")
    stream = read_stream(spark, folder, "probes", ["probe_id", *FEATURES, "y"], max_files)
    run_available(start_probe_knn_scoring(stream, spark, folder, f"{work}/scores", f"{work}/checkpoint"))
    return probe_scoring_result(spark, f"{work}/scores")


# ----------------------------------------------------------------------------- shape assignment

SHAPE_ROWS = "shape_id long, cluster int, distance double"
SHAPE_BAD = "shape_id long, reason string"


def start_shape_assignment(stream: DataFrame, scaler: ScalerModel, centroids, out: str, quarantine: str,
                           checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Assign each valid streamed shape to its nearest given centroid; quarantine the rest."""

    def handle(batch: DataFrame, batch_id: int):
        reasoned = batch.withColumn("_reason", vector_reason("features", SHAPE_WIDTH)).persist()
        try:
            write_batch(reasoned.where(F.col("_reason") != "ok").select("shape_id", F.col("_reason").alias("reason")),
                        quarantine, batch_id)
            valid = reasoned.where(F.col("_reason") == "ok").select(
                "shape_id", *array_columns("features", SHAPE_WIDTH))
            z = scaler.transform(valid, keep=["shape_id"])
            assigned = kmeans.assign(z, SHAPE_FEATURES, centroids, keep=["shape_id"])
            write_batch(assigned.select("shape_id", "cluster", "distance"), out, batch_id)
        finally:
            reasoned.unpersist()

    return _start(stream, handle, checkpoint, trigger)


def shape_assignment_result(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, SHAPE_ROWS).select("shape_id", "cluster", "distance")


def stream_shape_assignment(spark: SparkSession, folder: str, work: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Shapes streamed onto the centroids of the default k-means fit (its statistics and centroids)."""
    work = work or fresh_dir(spark, "stream-shape-assignment")
    prep = kmeans_jobs._prepared(spark, folder)
    model = kmeans_jobs.fit_shapes(prep)
    stream = read_stream(spark, folder, "shapes", ["shape_id", "features"], max_files)
    run_available(start_shape_assignment(stream, prep.scaler, model.centroids, f"{work}/assigned",
                                         f"{work}/quarantine", f"{work}/checkpoint"))
    return shape_assignment_result(spark, f"{work}/assigned")
