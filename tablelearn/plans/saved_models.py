"""Models fitted once, saved with all that scoring needs, and applied to new rows later.

Each model has its own folder: small parameters as one JSON text in a Parquet
table, so that any store Spark writes to will do; support vectors and
neighbour rows as tables.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.vectors import resolve_metric
from tablelearn.operators import linear, metrics, svm, tree
from tablelearn.operators.neighbor_index import build_index, open_index
from tablelearn.operators.neighbors import knn_join, neighbor_shares, weighted_mean
from tablelearn.operators.scaler import ScalerModel
from tablelearn.operators.svm import Kernel, SVMModel
from tablelearn.operators.tree import Feature, Node, TreeModel
from tablelearn.plans import linear_jobs, neighbor_jobs, svm_jobs, tree_jobs
from tablelearn.plans.prepare import FEATURES, prepare_readings
from tablelearn.session import fresh_dir
from tablelearn.sources import tables


def _write(spark: SparkSession, path: str, values: dict) -> None:
    spark.createDataFrame([(json.dumps(values),)], "parameters string").coalesce(1).write.parquet(f"{path}/parameters")


def _read(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.parquet(f"{path}/parameters").first()[0])


def _scaler_values(scaler: ScalerModel) -> dict:
    return {"features": scaler.features, "means": scaler.means, "stds": scaler.stds, "rows": scaler.rows}


def _scaler(values: dict) -> ScalerModel:
    return ScalerModel(tuple(values["features"]), tuple(values["means"]), tuple(values["stds"]), values["rows"])


def save_linear(spark: SparkSession, path: str, model: linear.LinearModel, scaler: ScalerModel) -> None:
    """Save a linear or logistic model."""
    _write(spark, path, {"kind": model.kind, "theta": model.theta, "scaler": _scaler_values(scaler)})


def save_svm(spark: SparkSession, path: str, model: SVMModel, scaler: ScalerModel) -> None:
    """Save a support vector machine; its support vectors stay a table."""
    kernel = {"name": model.kernel.name, "gamma": model.kernel.gamma, "degree": model.kernel.degree, "offset": model.kernel.offset}
    model.extras["support_frame"].select("_rid", "label", "alpha", *model.features).write.parquet(f"{path}/support")
    _write(spark, path, {"kernel": kernel, "C": model.C, "bias": model.bias, "converged": model.converged, "scaler": _scaler_values(scaler)})


def open_svm(spark: SparkSession, path: str) -> tuple[SVMModel, ScalerModel]:
    values = _read(spark, path)
    scaler = _scaler(values["scaler"])
    support = spark.read.parquet(f"{path}/support")
    count = support.count()
    model = SVMModel(
        Kernel(**values["kernel"]),
        values["C"],
        values["bias"],
        support.toPandas() if count <= svm.MAX_BROADCAST_SV else None,
        scaler.features,
        values["converged"],
        0,
        0.0,
        0.0,
        {"support_frame": support, "support_count": count},
    )
    return model, scaler


def save_tree(spark: SparkSession, path: str, model: TreeModel) -> None:
    nodes = [
        [n.node_id, n.depth, n.rows, [n.counts.get(label, 0) for label in model.labels], n.prediction, n.feature, n.threshold, n.score]
        for n in model.nodes.values()
    ]
    features = [[f.name, f.numeric] for f in model.features]
    _write(spark, path, {"features": features, "labels": model.labels, "criterion": model.criterion, "nodes": nodes})


def open_tree(spark: SparkSession, path: str) -> TreeModel:
    values = _read(spark, path)
    labels = tuple(values["labels"])
    nodes = {n[0]: Node(n[0], n[1], n[2], dict(zip(labels, n[3], strict=True)), *n[4:]) for n in values["nodes"]}
    return TreeModel(tuple(Feature(*f) for f in values["features"]), nodes, labels, values["criterion"])


def fit_and_save(spark: SparkSession, folder: str, path: str) -> None:
    """Fit the linear, logistic, neighbour, support vector and tree models on the readings and save them under ``path``."""
    for kind in ("linear", "logistic"):
        prep, model = linear_jobs.fit_model(spark, folder, kind)
        save_linear(spark, f"{path}/{kind}", model, prep.scaler)
    prep = prepare_readings(spark, folder, "y")
    settings = {"k": 10, "p": resolve_metric("minkowski", 3.0)[1], "weighting": "inverse"}
    build_index(neighbor_jobs.neighbor_train(prep, "y"), FEATURES, "reading_id", settings["p"], prep.rows, path=f"{path}/neighbors/index")
    _write(spark, f"{path}/neighbors", settings | {"scaler": _scaler_values(prep.scaler)})
    prep, machine, _ = svm_jobs.fit_readings(spark, folder)
    save_svm(spark, f"{path}/svm", machine, prep.scaler)
    save_tree(spark, f"{path}/tree", tree_jobs.fit_numeric(spark, folder))


def feature_columns(rows: DataFrame, names: tuple[str, ...], vector: str = "features") -> DataFrame:
    """Rows with one column for each feature, unrolled from an array column where they come as one.

    Rows that do not have the features a model was trained on are refused: a
    missing column at once, an array of another length when it is read.
    """
    if vector in rows.columns and not set(names) <= set(rows.columns):
        wrong = F.concat(F.lit(f"a row has not {len(names)} features but "), F.size(vector))
        checked = F.when(F.size(vector) == len(names), F.col(vector)).otherwise(F.raise_error(wrong).cast(rows.schema[vector].dataType))
        kept = F.when(F.col(vector).isNotNull(), checked)
        return rows.withColumn(vector, kept).select("*", *[F.get(vector, F.lit(i)).alias(n) for i, n in enumerate(names)])
    missing = [n for n in names if n not in rows.columns]
    if missing:
        raise ValueError(f"rows lack the features {missing}; the model was trained on {list(names)}")
    return rows


def score(spark: SparkSession, path: str, rows: DataFrame, id_col: str = "probe_id") -> DataFrame:
    """Apply the models saved under ``path``: id, linear, knn, probability, decision and tree for each row.

    Only the saved models and ``rows`` are read.  A null, NaN or infinite
    feature gives null in all but tree, where it fails its test.
    """
    grown = open_tree(spark, f"{path}/tree")
    rows = feature_columns(rows, tuple(f.name for f in grown.features))
    out = tree.predict(grown, rows, [id_col, *[f.name for f in grown.features]]).withColumn("tree", F.col("prediction").cast("int"))
    for kind, name in (("linear", "linear"), ("logistic", "probability")):
        values = _read(spark, f"{path}/{kind}")
        scaler = _scaler(values["scaler"])
        scaled = [f"_{f}" for f in scaler.features]
        columns = [c.alias(s) for c, s in zip(scaler.expressions(), scaled, strict=True)]
        out = out.select("*", *columns).withColumn(name, linear.predict_column(kind, values["theta"], scaled)).drop(*scaled)
    values = _read(spark, f"{path}/neighbors")
    scaled = _scaler(values["scaler"]).transform(rows, keep=[id_col]).dropna()
    near = knn_join(None, scaled, FEATURES, values["k"], train_id="reading_id", query_id=id_col, carry=["neighbor_y"],
                    prebuilt=open_index(spark, f"{path}/neighbors/index"))
    knn = weighted_mean(neighbor_shares(near, id_col, values["weighting"]), id_col, "neighbor_y", "knn")
    machine, scaler = open_svm(spark, f"{path}/svm")
    decided = svm.decision(machine, scaler.transform(rows, keep=[id_col]), [id_col])
    out = out.join(knn, id_col, "left").join(decided, id_col, "left")
    return out.select(id_col, "linear", "knn", "probability", "decision", "tree")


def quality(scored: DataFrame, targets: DataFrame, id_col: str = "probe_id") -> DataFrame:
    """model, measure and value: r2 of linear and knn, accuracy of the others, over the labelled rows."""
    both = scored.join(targets.select(id_col, "y", "flag"), id_col)
    classes = {
        "logistic": linear.classify(F.col("probability")),
        "svm": metrics.to_binary(svm.sign(F.col("decision")), True),
        "tree": F.col("tree"),
    }
    parts = [metrics.r2(both, "y", m).select(F.lit(m).alias("model"), F.lit("r2").alias("measure"), F.col("r2").alias("value")) for m in ("linear", "knn")]
    for name, predicted in classes.items():
        found = metrics.accuracy(both.withColumn("_class", predicted), "flag", "_class")
        parts.append(found.select(F.lit(name).alias("model"), F.lit("accuracy").alias("measure"), F.col("accuracy").alias("value")))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every


def saved_model_scoring_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fit and save five models, then score every probe with what was saved.

    Models, predictions and each model's quality are written under ``out_dir``
    (by default a new folder in the session's shared one), and the predictions
    returned from there.
    """
    out_dir = out_dir or fresh_dir(spark, "saved-models")
    fit_and_save(spark, folder, f"{out_dir}/models")
    probes = tables.probes(spark, folder)
    score(spark, f"{out_dir}/models", probes.select("probe_id", *FEATURES)).write.parquet(f"{out_dir}/predictions")
    scored = spark.read.parquet(f"{out_dir}/predictions")
    quality(scored, probes).write.parquet(f"{out_dir}/quality")
    return scored


def model_prediction_report(spark: SparkSession, folder: str, rows: int = 10) -> DataFrame:
    """model, probe_id, target and prediction of the first probes under five models.

    The neighbour classifier also shows its neighbours' flags and distances,
    nearest first.  The support vector machine's classes and targets are -1 and
    +1.
    """
    first = tables.probes(spark, folder).select("probe_id").orderBy("probe_id").limit(rows)
    last = first.agg(F.max("probe_id")).first()[0]
    shown = F.col("probe_id") <= (-1 if last is None else last)

    def part(model: str, scored: DataFrame, target, flags=None, distances=None) -> DataFrame:
        return scored.where(shown).select(
            F.lit(model).alias("model"),
            "probe_id",
            target.cast("double").alias("target"),
            F.col("prediction").cast("double").alias("prediction"),
            (F.lit(None) if flags is None else flags).cast("array<int>").alias("neighbor_flags"),
            (F.lit(None) if distances is None else distances).cast("array<double>").alias("neighbor_distances"),
        )

    prep = prepare_readings(spark, folder, "flag")
    prep.probes, prep.valid_probes = prep.probes.where(shown), prep.valid_probes.where(shown)
    near = neighbor_shares(neighbor_jobs.neighbors(prep, 8, 3.0, "flag"), "probe_id", "exponential")
    listed = F.array_sort(F.collect_list(F.struct("rank", F.col("neighbor_flag").cast("int").alias("flag"), "distance")))
    near = near.groupBy("probe_id").agg(listed.alias("near"), F.sum(F.col("share") * F.col("neighbor_flag")).alias("probability"))
    near = near.withColumn("prediction", linear.classify(F.col("probability")))
    knn = prep.probes.select("probe_id", "flag").join(near, "probe_id", "left")
    parts = [
        part("linear", linear_jobs.linear_regression_job(spark, folder), F.col("y")),
        part("logistic", linear_jobs.logistic_regression_job(spark, folder), F.col("flag")),
        part("knn_classifier", knn, F.col("flag"), F.col("near.flag"), F.col("near.distance")),
        part("svm", svm_jobs.svm_job(spark, folder), 2 * F.col("flag") - 1),
        part("tree", tree_jobs.tree_numeric_job(spark, folder), F.col("flag")),
    ]
    every = parts[0]
    for more in parts[1:]:
        every = every.unionByName(more)
    return every
