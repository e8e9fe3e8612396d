"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.llm.batches import slices, utf8_rows
from tablelearn.llm.components import connected_components
from tablelearn.session import shared_dir, ship_package

#: Most fingerprints of one bucket that a task compares with each other at once.
BLOCK = 2048


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """64-bit SimHash of a text: each bit is the majority over its word shingles' hashes.

    A-Z are lower-cased and words are separated by ASCII white space.  A text
    shorter than a shingle counts as one shingle; a text without words (or
    null) has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words)) - 1
    shingles = [joined[s:e] for s, e in zip(starts[: len(words) - span].tolist(), ends[span:].tolist(), strict=True)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64, len(shingles))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = np.ones(len(hashes), np.float32) @ bits.astype(np.float32) if len(bits) < 4096 else bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every row of ``docs`` (doc_id, text); the unsigned bits are held in a long."""
    ship_package(docs.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 8 << 20):
            prints = np.array([fingerprint(t, shingle_words) for t in utf8_rows(part["text"])], np.uint64)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any two 64-bit values within ``radius`` bits agree under at least one of them.

    Each bit position gets a non-zero vector of radius + 1 bits, and each
    non-zero vector v of that length gives the mask of the positions whose
    vectors have an odd product with v.  At most ``radius`` differing
    positions cannot span the whole space, so some v is orthogonal to all of
    them and its mask leaves every differing bit out.
    """
    vectors = (1 << (radius + 1)) - 1
    return [
        sum(1 << bit for bit in range(64) if ((bit % vectors + 1) & v).bit_count() % 2) for v in range(1, vectors + 1)
    ]


def spanning_links(ids: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) that connect what links of at most ``radius`` differing bits connect, in linear number."""
    a, b = [], []
    while len(ids) > 1:
        root, frontier = ids[0], prints[:1]
        ids, prints = ids[1:], prints[1:]
        while len(frontier) and len(ids):
            near = np.zeros(len(ids), bool)
            for k in range(0, len(frontier), 256):
                near |= (np.bitwise_count(frontier[k : k + 256, None] ^ prints[None, :]) <= radius).any(axis=0)
            a.append(np.full(int(near.sum()), root))
            b.append(ids[near])
            frontier, ids, prints = prints[near], ids[~near], prints[~near]
    return (np.concatenate(a), np.concatenate(b)) if a else (ids[:0], ids[:0])


def fingerprint_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) between the ids of distinct ``prints`` (id, fingerprint) within ``radius`` bits.

    Not every pair is listed, but any two fingerprints that such pairs connect
    stay connected.  A bucket of more than ``BLOCK`` fingerprints is dealt to
    one task for each pair of its blocks.
    """
    ship_package(prints.sparkSession)
    keys = F.array(
        *(
            F.struct(F.lit(k).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key"))
            for k, m in enumerate(covering_masks(radius))
        )
    )
    keyed = prints.select("id", "fingerprint", F.inline(keys))
    shared = keyed.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    members = (
        keyed.join(shared, ["table", "key"])
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy("table", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .agg(F.collect_list("id").alias("ids"), F.collect_list("fingerprint").alias("prints"))
        .where(F.size("ids") > 1)
        .select("ids", "prints")
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum([0, *batch["ids"].value_lengths().to_pylist()])
            ids = batch["ids"].flatten().to_numpy()
            values = batch["prints"].flatten().to_numpy().view(np.uint64)
            found = [spanning_links(ids[s:e], values[s:e], radius) for s, e in zip(ends[:-1], ends[1:], strict=True)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["a", "b"])

    return members.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``radius`` bits, directly or through others.

    Takes ``docs`` (doc_id, text; other columns are ignored) and returns one
    row per input row: doc_id, fingerprint (long) and component_id, the
    smallest doc_id of its group.  Texts that are null or without words share
    fingerprint 0 and form a group.  Repeated rows are repeated in the result;
    a null doc_id takes part through its fingerprint but never names a group.
    """
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    links = fingerprint_links(first.where("id is not null"), radius)
    named = first.join(connected_components(links), F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def keep_first(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with only the row of the smallest doc_id of each group of near duplicates; all columns are kept.

    Of rows that repeat that doc_id one stays, and rows without a doc_id go.
    """
    groups = near_duplicates(docs, shingle_words, radius)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.length("text"), F.xxhash64("text")))
    return docs.join(first, "doc_id", "left_semi").withColumn("_rank", rank).where("_rank = 1").select(docs.columns)
