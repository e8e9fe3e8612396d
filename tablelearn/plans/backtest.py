"""Test of the subscription tree month by month, on what was known when each month began."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.operators import tree
from tablelearn.plans.outputs import written
from tablelearn.plans.tree_jobs import SESSION_FEATURES, SESSION_TREE
from tablelearn.sources import tables
from tablelearn.sources.visits import current_versions, labelled


def month_number(moment: Column) -> Column:
    """Months since year 0 of a timestamp, by the UTC calendar."""
    utc = F.to_utc_timestamp(moment, F.current_timezone())
    return F.year(utc) * 12 + F.month(utc) - 1


def known_versions(deliveries: DataFrame, last_month: int) -> DataFrame:
    """Deliveries with the months (_from up to, not with, _until) at whose beginning they were a visit's latest version.

    A version counts from the month after its session started and it arrived,
    until one that arrived later counts.  Exact repeats count once.
    """
    since = month_number(F.greatest("started_at", "received_at")) + 1
    later = Window.partitionBy("visit_id").orderBy("received_at").rowsBetween(1, Window.unboundedFollowing)
    dated = deliveries.withColumn("_from", since)
    dated = dated.withColumn("_until", F.coalesce(F.min("_from").over(later), F.lit(last_month + 1)))
    return dated.where((F.col("_from") < F.col("_until")) & (F.col("_from") <= last_month))


def subscription_tree_backtest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """month, subscription, prediction and the number of sessions that have them.

    For every month a tree is grown on the labelled versions known when it
    began, and predicts the sessions that started in it.  All trees grow
    together.  With ``out_dir``, the result and each month's accuracy are written there.
    """
    deliveries = tables.visits(spark, folder)
    scored = labelled(current_versions(deliveries, with_versions=False)).withColumn("_month", month_number(F.col("started_at")))
    span = scored.agg(F.min("_month"), F.max("_month")).first()
    schema = "month date, subscription string, prediction string, sessions long"
    if span[0] is None:
        return spark.createDataFrame([], schema)
    first, last = span
    known = labelled(known_versions(deliveries, last))
    months = F.sequence(F.greatest(F.col("_from"), F.lit(first)), F.least(F.col("_until") - 1, F.lit(last)))
    train = known.where(F.col("_until") > first).select(*SESSION_FEATURES, "subscription", F.explode(months).alias("_month"))
    train = train.withColumn("_tree", F.col("_month") - first)
    if train.isEmpty():
        return spark.createDataFrame([], schema)
    model = tree.fit(train, SESSION_FEATURES, "subscription", **SESSION_TREE, tree="_tree")
    asked = scored.withColumn("_tree", F.col("_month") - first)
    found = tree.predict(model, asked, keep=["_month", "subscription"], tree="_tree").where(F.col("prediction").isNotNull())
    month = F.make_date((F.col("_month") / 12).cast("int"), (F.col("_month") % 12 + 1).cast("int"), F.lit(1)).alias("month")
    result = found.groupBy(month, "subscription", "prediction").agg(F.count("*").alias("sessions"))
    return written(out_dir, "sessions", result, accuracy=backtest_accuracy)


def backtest_accuracy(result: DataFrame) -> DataFrame:
    """month, sessions and the share of them predicted right."""
    right = F.sum(F.when(F.col("subscription") == F.col("prediction"), F.col("sessions")).otherwise(0))
    total = F.sum("sessions")
    return result.groupBy("month").agg(total.alias("sessions"), (right / total).alias("accuracy"))
