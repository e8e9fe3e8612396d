"""Choose documents so that a tree of sources meets target weights."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.session import shared_dir

#: Documents of a leaf are dealt to this many buckets of their seeded order, as a power of two.
BUCKET_BITS = 12


def word_count(text: str = "text") -> Column:
    """Number of words separated by white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def share_budget(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its children in proportion to ``weight``, none above its ``capacity``.

    What a full child cannot take goes to its siblings by their weights.
    Children are filled in order of capacity per weight: up to some child all
    are full, and the rest share what is left.  Replaces ``budget`` by the child's own.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), "weight")
    before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    full = F.col("capacity") <= F.col("weight") * F.col("level")
    level = F.first(F.when(~full, F.col("level")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        nodes.withColumn("level", (F.col("budget") - before) / after)
        .withColumn("shared", level)
        .withColumn("budget", F.when(full, F.col("capacity")).otherwise(F.col("weight") * F.col("shared")))
        .drop("level", "shared")
    )


def leaf_budgets(
    leaves: DataFrame, levels: list[str], weights: Mapping[str, Mapping[str, float]], total: float, max_epochs: int
) -> DataFrame:
    """Token budget of every leaf, passed down the tree level by level.

    A node's capacity is that of all leaves below it, so a shortage is made up
    by siblings first and reaches their ancestors' siblings only when a whole
    branch is used up.  Children not named in ``weights`` weigh 1.
    """
    nodes = leaves.withColumn("capacity", F.col("tokens") * float(max_epochs))
    budgets = nodes.sparkSession.range(1).select(F.lit(float(total)).alias("budget"), F.lit(0).alias("root"))
    above = ["root"]
    nodes = nodes.withColumn("root", F.lit(0))
    for depth, level in enumerate(levels):
        own = weights.get(level, {})
        pairs = [F.lit(x) for pair in own.items() for x in pair]
        weight = F.coalesce(F.create_map(*pairs)[F.col(level)], F.lit(1.0)) if pairs else F.lit(1.0)
        path = ["root", *levels[: depth + 1]]
        children = nodes.groupBy(*path).agg(F.sum("capacity").alias("capacity"))
        children = children.withColumn("weight", F.greatest(weight.cast("double"), F.lit(1e-9)))
        budgets = share_budget(children.join(budgets, above), above).select(*path, "budget")
        above = path
    return leaves.join(budgets.drop("root"), levels)


def mix(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, Mapping[str, float]],
    share: float = 0.8,
    max_epochs: int = 1,
    seed: int = 0,
    tokens: Column | None = None,
    broadcast_leaves: int = 100_000,
) -> DataFrame:
    """Add ``copies``, how often each document is used, and drop documents that are not used.

    ``levels`` names the levels of the source tree from the top and gives each
    one's value for a document (null counts as ``unknown``).  The mixture has
    ``share`` times the tokens of ``docs``; a source may be repeated up to
    ``max_epochs`` times.  Each leaf takes whole passes over its documents,
    then the longest prefix of their seeded order that fits its budget.
    All columns of ``docs`` (doc_id, text, ...) are kept; equal rows are used alike.
    """
    shared_dir(docs.sparkSession)
    names = [f"_{name}" for name in levels]
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)
    placed = docs.select(
        "*",
        *[F.coalesce(c.cast("string"), F.lit("unknown")).alias(n) for n, c in zip(names, levels.values(), strict=True)],
        place.alias("_place"),
    )
    bucket = F.shiftright("_place", 63 - BUCKET_BITS).alias("_bucket")
    sized = placed.select(*names, "_place", bucket, (word_count() if tokens is None else tokens).alias("tokens"))
    buckets = sized.groupBy(*names, "_bucket").agg(F.sum("tokens").alias("tokens")).checkpoint()
    leaves = buckets.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    total = buckets.agg(F.sum("tokens")).first()[0] or 0
    wanted = {f"_{level}": w for level, w in weights.items()}
    plan = (
        leaf_budgets(leaves, names, wanted, total * share, max_epochs)
        # the sum of shares may miss a whole number by a rounding error
        .withColumn("epochs", F.when(F.col("tokens") > 0, F.floor((F.col("budget") + 1e-6 * F.col("tokens")) / F.col("tokens"))).otherwise(0))
        .withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("epochs") * F.col("tokens")))
        .select(*names, "epochs", "rest")
        .checkpoint()
    )
    order = Window.partitionBy(*names).orderBy("_bucket")
    edge = (
        buckets.withColumn("upto", F.sum("tokens").over(order))
        .join(plan, names)
        .where("upto > rest")
        .groupBy(*names)
        .agg(F.min(F.struct("_bucket", (F.col("upto") - F.col("tokens")).alias("before"), "rest")).alias("edge"))
        .select(*names, "edge.*")
    )
    small = plan.count() <= broadcast_leaves
    hint = F.broadcast if small else (lambda frame: frame)
    inside = (
        sized.join(hint(edge), [*names, "_bucket"])
        .withColumn("upto", F.col("before") + F.sum("tokens").over(Window.partitionBy(*names).orderBy("_place")))
        .where("upto <= rest")
        .groupBy(*names)
        .agg(F.max("_place").alias("last"))
    )
    first_of_edge = F.shiftleft(F.col("_bucket").cast("long"), 63 - BUCKET_BITS) - 1
    cut = (
        plan.join(edge.drop("rest"), names, "left")
        .join(inside, names, "left")
        .select(*names, "epochs", F.coalesce("last", first_of_edge, F.lit((1 << 63) - 1)).alias("last"))
        .checkpoint()
    )
    copies = (F.col("epochs") + (F.col("_place") <= F.col("last")).cast("long")).alias("copies")
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "copies"]
    return placed.join(hint(cut), names).select(*kept, copies).where("copies > 0")
