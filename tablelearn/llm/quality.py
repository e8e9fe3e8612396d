"""Text quality by perplexity under a character model of trusted text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.batches import slices
from tablelearn.llm.storage import stored
from tablelearn.session import ship_package

#: Character classes; the most frequent characters have their own, the rest share the last eight.
CLASSES, SHARED = 48, 8
ORDER = 4


@dataclass
class CharacterModel:
    """Log-probability of each character class after each three others, at most CLASSES ** ORDER numbers."""

    alphabet: str
    log_probability: np.ndarray


def _classes(alphabet: str) -> np.ndarray:
    """Class of every code point: the alphabet's own, then shared ones for letters, digits, white space and other signs."""
    own = CLASSES - SHARED
    points = np.arange(0x110000)
    kind = np.fromiter(((0 if c.isalpha() else 3 if c.isdigit() else 4 if c.isspace() else 5) for c in map(chr, points)), np.uint8, len(points))
    classes = (own + kind + np.where((kind == 0) | (kind == 5), points % 3, 0)).astype(np.uint8)
    classes[[ord(c) for c in alphabet]] = np.arange(len(alphabet))
    return classes


def _grams(texts: list[str], classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all n-grams of the texts and how many each text has; a text begins after blanks."""
    pad = " " * (ORDER - 1)
    codes = classes[np.frombuffer(pad.join(["", *texts]).encode("utf-32-le", "surrogatepass"), np.uint32)].astype(np.int32)
    number = np.zeros(max(0, len(codes) - ORDER + 1), np.int32)
    for i in range(ORDER):
        number = number * CLASSES + codes[i : len(codes) - ORDER + 1 + i]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    own = np.repeat(np.arange(len(texts)) * (ORDER - 1), sizes) + np.arange(sizes.sum())
    return number[own], sizes


def smoothed(counts: np.ndarray) -> np.ndarray:
    """Interpolated modified Kneser-Ney probabilities of the last class given those before it.

    ``counts`` has one axis for each position.  Shorter contexts use the number
    of different classes seen before an n-gram in place of its count, and each order has
    discounts for n-grams counted once, twice and more often.
    """
    levels = [counts]
    while levels[0].ndim > 1:
        levels.insert(0, (levels[0] > 0).sum(axis=0))
    probability = np.full(counts.shape[-1], 1 / counts.shape[-1])
    for level in levels:
        once, twice, thrice, four = (max(1, int((level == i).sum())) for i in (1, 2, 3, 4))
        share = once / (once + 2 * twice)
        discounts = [
            min(max(n - (n + 1) * share * more / less, 0.1 * n), 0.95 * n)
            for n, (less, more) in enumerate(((once, twice), (twice, thrice), (thrice, four)), 1)
        ]
        discount = np.array([0.0, *discounts])[np.minimum(level, 3)]
        total = level.sum(axis=-1, keepdims=True)
        seen = total > 0
        total = np.maximum(total, 1)
        rest = np.where(seen, discount.sum(axis=-1, keepdims=True) / total, 1.0)
        probability = (level - discount) / total + rest * probability
    return probability


def fit(trusted: DataFrame, docs: DataFrame) -> CharacterModel:
    """Count the characters of all ``docs``, then the n-grams of all ``trusted`` texts across the cluster and smooth them.

    Each task counts before anything is shuffled.  What reaches the driver is
    one number for each n-gram of classes, however much text there is.
    """
    ship_package(trusted.sparkSession)

    def characters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0x110000, np.int64)
        for part in slices(batches, "text", 4 << 20):
            joined = "".join(t or "" for t in part["text"].to_pylist())
            counts += np.bincount(np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32), minlength=len(counts))
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["point", "n"])

    points = docs.select("text").mapInArrow(characters, "point long, n long").groupBy("point").agg(F.sum("n").alias("n"))
    alphabet = "".join(sorted(chr(r.point) for r in points.orderBy(F.desc("n"), "point").limit(CLASSES - SHARED).collect()))

    def grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, counts = _classes(alphabet), np.zeros(CLASSES**ORDER, np.int64)
        for part in slices(batches, "text", 2 << 20):
            np.add.at(counts, _grams([t or "" for t in part["text"].to_pylist()], classes)[0], 1)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["gram", "n"])

    total = trusted.select("text").mapInArrow(grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(CLASSES**ORDER, np.int64)
    counts[total["gram"].to_numpy()] = total["n"].to_numpy()
    return CharacterModel(alphabet, np.log(smoothed(counts.reshape((CLASSES,) * ORDER))).astype(np.float32).reshape(-1))


def perplexities(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """(doc_id, lang, perplexity) of every row of ``docs``; null for texts without characters."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = _classes(shared.value.alphabet)
        for part in slices(batches, "text", 2 << 20):
            numbers, sizes = _grams([t or "" for t in part["text"].to_pylist()], classes)
            sums = np.concatenate(([0.0], np.cumsum(shared.value.log_probability[numbers], dtype=np.float64)))
            ends = np.cumsum(sizes)
            value = np.exp((sums[ends - sizes] - sums[ends]) / np.maximum(sizes, 1))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["lang"], pa.array(value, mask=sizes == 0)], ["doc_id", "lang", "perplexity"]
            )

    return docs.select("doc_id", "lang", "text").mapInArrow(run, "doc_id long, lang string, perplexity double")


def _checked_broadcast(frame: DataFrame, most_rows: int = 2_000_000) -> DataFrame:
    """Mark ``frame`` for broadcast if it is small; a larger one is joined by shuffle."""
    return F.broadcast(frame) if frame.count() <= most_rows else frame


def classify(docs: DataFrame, trusted: DataFrame, quantile: float = 0.995, slack: float = 1.05) -> DataFrame:
    """Keep documents that read like trusted text of their language.

    ``docs`` has doc_id, text and lang, ``trusted`` the doc_ids of text known
    to be good.  A document is kept if its perplexity is at most ``slack``
    times the ``quantile`` of its language's trusted documents; languages without any (and
    a null lang) use all trusted documents.  Returns one row per input row:
    doc_id, lang, perplexity, threshold and kept.  Null and empty texts have no perplexity and are not kept.
    """
    known = _checked_broadcast(trusted.select(F.col("doc_id").cast("long")).distinct())
    marked = docs.select(F.col("doc_id").cast("long"), "text", F.col("lang").cast("string"))
    model = fit(marked.join(known, "doc_id", "left_semi"), marked)
    scored = stored(perplexities(marked, model))
    good = scored.join(known, "doc_id", "left_semi")
    limits = good.groupBy("lang").agg((F.percentile_approx("perplexity", quantile, 10_000) * slack).alias("own"))
    every = good.agg((F.percentile_approx("perplexity", quantile, 10_000) * slack).alias("common"))
    threshold = F.coalesce("own", "common").alias("threshold")
    # one row for each language, and one in all
    return (
        scored.join(_checked_broadcast(limits.where("lang is not null")), "lang", "left")
        .join(F.broadcast(every))
        .select("doc_id", "lang", "perplexity", threshold)
        .withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)))
    )
