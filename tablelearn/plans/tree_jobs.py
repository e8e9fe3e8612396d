"""Decision-tree jobs: subscription trees on sessions and CSV exports, a numeric tree on readings.

Session trees use the columns referrer, location (text, compared exactly) and
read_faq, pages_viewed (numbers; -1 is an ordinary value), with the label
subscription as exact text (the text 'None' is a class).  The defaults follow
these settings: gini, max_depth 5, min_samples_split 2 and
min_samples_leaf 2.  The root-split jobs (candidates, scores, best split,
partition) inspect the first decision of that tree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators import metrics, tree
from tablelearn.operators.tree import TreeModel
from tablelearn.plans.outputs import written
from tablelearn.plans.prepare import FEATURES, training_readings
from tablelearn.plans.visit_jobs import training_sessions
from tablelearn.session import shared_dir
from tablelearn.sources import tables
from tablelearn.sources.csv_exports import parse_exports
from tablelearn.sources.visits import current_versions

SESSION_FEATURES = ("referrer", "location", "read_faq", "pages_viewed")
SESSION_TREE = {"criterion": "gini", "max_depth": 5, "min_samples_split": 2, "min_samples_leaf": 2}
NUMERIC_TREE = {"criterion": "entropy", "max_depth": 3, "min_samples_split": 2, "min_samples_leaf": 1}


def fit_sessions(spark: SparkSession, folder: str, **params) -> TreeModel:
    opts = {**SESSION_TREE, **params}
    return tree.fit(training_sessions(spark, folder), SESSION_FEATURES, "subscription", **opts)


def tree_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Node table of the subscription tree grown on labelled current sessions."""
    return fit_sessions(spark, folder).node_frame(spark)


def tree_predict(spark: SparkSession, folder: str) -> DataFrame:
    """visit_id, leaf majority class and its share for every current session."""
    model = fit_sessions(spark, folder)
    current = current_versions(tables.visits(spark, folder), with_versions=False)
    return tree.predict(model, current, keep=["visit_id"])


def subscription_tree_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Predicted subscription (and share) of every unlabelled current session.

    With ``out_dir``, predictions and the node table are written there.
    """
    model = fit_sessions(spark, folder)
    current = current_versions(tables.visits(spark, folder), with_versions=False)
    out = tree.predict(model, current.where(F.col("subscription").isNull()), keep=["visit_id"])
    return written(out_dir, "predictions", out, nodes=model.node_frame(spark))


# ------------------------------------------------------------------ root split


def _root_candidates(spark, folder, min_samples_leaf=1):
    train = training_sessions(spark, folder)
    feats = tree.resolve_features(train, SESSION_FEATURES)
    base = train.select(*SESSION_FEATURES, F.col("subscription").alias("_label")).withColumn(
        "_node", F.lit(0).cast("long"))
    # The visits are merged once for all the passes over them.
    shared_dir(spark)
    base = base.checkpoint()
    labels = tuple(sorted(r[0] for r in base.select("_label").distinct().collect()))
    if not labels:
        raise ValueError("no labelled sessions")
    totals = base.groupBy("_node").agg(*tree._class_columns(labels)).collect()
    tf = tree._totals_frame(spark, {0: [int(totals[0][f"_c{c}"]) for c in range(len(labels))]}, len(labels))
    bounds = tree.bucket_bounds(base, feats, tree.bucket_count(sum(totals[0][f"_c{c}"] for c in range(len(labels)))))
    cand = tree.candidates(base, feats, labels, tf, bounds, min_samples_leaf)
    return cand, labels, feats


def _value_text(feats) -> F.Column:
    names = F.element_at(F.array(*[F.lit(f.name) for f in feats]), F.col("_f") + 1)
    num = F.when((F.col("_num") == F.floor("_num")) & (F.abs("_num") < 1e15),
                 F.col("_num").cast("long").cast("string")).otherwise(F.col("_num").cast("string"))
    return names, F.coalesce(F.col("_str"), num)


def _counts_map(prefix: str, labels) -> F.Column:
    entries = F.array(*[F.struct(F.lit(lab).alias("k"), F.col(f"{prefix}{c}").alias("v"))
                        for c, lab in enumerate(labels)])
    kept = F.filter(entries, lambda e: e["v"] > 0)
    return F.map_from_entries(kept)


def tree_split_candidates(spark: SparkSession, folder: str, min_samples_leaf: int = 1) -> DataFrame:
    """Every root split of the training sessions with class counts on each side."""
    cand, labels, feats = _root_candidates(spark, folder, min_samples_leaf)
    names, value = _value_text(feats)
    return cand.select(
        names.alias("feature"), value.alias("value"), "true_rows", "false_rows",
        _counts_map("_t", labels).alias("true_counts"), _counts_map("_f", labels).alias("false_counts"),
    )


def tree_split_scores(spark: SparkSession, folder: str, criterion: str = "gini", rule: str = "gain") -> DataFrame:
    """Score of every root split candidate (gini or entropy; gain or child_impurity rule)."""
    cand, labels, feats = _root_candidates(spark, folder)
    names, value = _value_text(feats)
    return tree.scored(cand, len(labels), criterion, rule).select(
        names.alias("feature"), value.alias("value"), "score")


def tree_best_split(spark: SparkSession, folder: str, criterion: str = "gini", rule: str = "gain") -> DataFrame:
    """The winning root split: feature, value, score (no row when nothing scores above 1e-12)."""
    cand, labels, feats = _root_candidates(spark, folder)
    best = tree.best_splits(tree.scored(cand, len(labels), criterion, rule))
    names, value = _value_text(feats)
    return best.select(names.alias("feature"), value.alias("value"), "score")


def tree_partition(spark: SparkSession, folder: str, feature: str | None = None, value=None) -> DataFrame:
    """visit_id and branch (true when the split's test holds) for every training session.

    Without an explicit split the root's best split is used.
    """
    train = training_sessions(spark, folder)
    feats = tree.resolve_features(train, SESSION_FEATURES)
    if feature is None:
        row = tree_best_split(spark, folder).first()
        if row is None:
            raise ValueError("no root split scores above 1e-12")
        feature, value = row["feature"], row["value"]
    f = next(x for x in feats if x.name == feature)
    v = float(value) if f.numeric else str(value)
    return train.select("visit_id", tree.test_column(f, v).alias("branch"))


# ------------------------------------------------------------------ CSV exports


def csv_source(spark: SparkSession, folder: str) -> DataFrame:
    """Typed session rows parsed from the raw CSV export lines (rejected lines are quarantined)."""
    return parse_exports(tables.visit_exports(spark, folder)).rows


def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """export_name, line_no, line and reason of every rejected export line."""
    return parse_exports(tables.visit_exports(spark, folder)).quarantine


def csv_tree_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Subscription tree grown on the parsed exports, scored on its own training rows.

    Returns export_name, line_no, subscription and prediction per training
    row.  With ``out_dir``, predictions, the node table, the quarantine and the
    training accuracy are written there.
    """
    parsed = parse_exports(tables.visit_exports(spark, folder))
    train = parsed.rows.where(F.col("subscription").isNotNull())
    model = tree.fit(train, SESSION_FEATURES, "subscription", **SESSION_TREE)
    out = tree.predict(model, train, keep=["export_name", "line_no", "subscription"]).select(
        "export_name", "line_no", "subscription", "prediction")
    return written(out_dir, "predictions", out, nodes=model.node_frame(spark), quarantine=parsed.quarantine,
                   accuracy=lambda p: metrics.accuracy(p, "subscription"))


# ------------------------------------------------------------------ numeric tree


def fit_numeric(spark: SparkSession, folder: str, **params) -> TreeModel:
    opts = {**NUMERIC_TREE, **params}
    train = training_readings(spark, folder, "flag").select(*FEATURES, F.col("flag").cast("int").alias("flag"))
    return tree.fit(train, FEATURES, "flag", **opts)


def tree_numeric_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Entropy tree on unscaled x1..x4 predicting flag; probe_id, prediction and flag per probe.

    With ``out_dir``, predictions, the node table and the accuracy are written there.
    """
    model = fit_numeric(spark, folder)
    probes = tables.probes(spark, folder)
    out = tree.predict(model, probes.select("probe_id", *FEATURES, F.col("flag").cast("int").alias("flag")),
                       keep=["probe_id", "flag"])
    out = out.select("probe_id", F.col("prediction").cast("int").alias("prediction"), "flag")
    return written(out_dir, "predictions", out, nodes=model.node_frame(spark, "int"), accuracy=lambda p: metrics.accuracy(p, "flag"))
