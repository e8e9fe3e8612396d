"""Remove byte strings that an earlier document already has, found with suffix arrays.

A suffix array over all texts would have to hold them all at once.  Instead,
neighbouring windows of a text that share their smallest k-mer hash travel
together as a stretch, and equal windows always meet under that hash.
Stretches that are equal as a whole are settled by their hashes, 128 bits of
them; only where texts begin to differ do the bytes themselves go into the
suffix array of a small shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.batches import slices, utf8_rows
from tablelearn.llm.rolling import narrow, prefix_sums, ranges, runs, scrambled, sliding_minimum, widen, window_hashes
from tablelearn.llm.storage import stored
from tablelearn.llm.suffix_array import suffix_array
from tablelearn.session import ship_package

KMER = 20
#: Bytes of text whose stretches one shard compares by hash.
SHARD_BYTES = 16 << 20
#: Stretches in one suffix array, and the most sharing a k-mer that a task's memory holds there.
SUFFIX_STRETCHES, CROWD = 8000, 1000

_BYTES = scrambled(np.arange(1, 257, dtype=np.uint64))
#: Bytes sent of each number; equal stretches agree in the first three.
_SENT = {"keys": 5, "contexts": 8, "checks": 3, "docs": 8, "places": 5, "counts": 1}
_SETTLED = {"span_docs": 8, "span_starts": 5, "span_ends": 5}


def merged(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join the spans of each document that touch or overlap; later spans must not end earlier."""
    order = np.lexsort((starts, docs))
    docs, starts, ends = docs[order], starts[order], ends[order]
    new = np.flatnonzero(np.concatenate(([True], (docs[1:] != docs[:-1]) | (starts[1:] > ends[:-1])))[: len(docs)])
    return docs[new], starts[new], ends[np.append(new[1:], len(docs)) - 1] if len(new) else ends


def stretches(texts: list[bytes], window: int) -> tuple[np.ndarray, ...]:
    """For each stretch: key, two hashes of its whole content, its text, first byte there and number of windows."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    joined = np.frombuffer(b"".join(texts), np.uint8)
    if len(joined) < window:
        none = np.zeros(0, np.int64)
        return *(none.astype(np.uint64) for _ in range(3)), none, none, none
    sums = prefix_sums(_BYTES[joined])
    keys = sliding_minimum(window_hashes(sums, KMER), window - KMER + 1)
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)[: len(keys)]
    inside = np.flatnonzero(np.arange(len(keys)) + window <= ends[text])
    keys, text = keys[inside], text[inside]
    at, counts = runs(keys, text, window - KMER + 1)
    keys, text, first = keys[at], text[at], inside[at]
    edges = window_hashes(sums, window)
    whole = scrambled(edges[first] + scrambled(edges[first + counts - 1] + counts.astype(np.uint64)))
    # a stretch has at most 2 * window - KMER bytes, which its first and its last half of that many cover
    half = window - KMER // 2
    parts = window_hashes(sums, half)
    check = scrambled(parts[first] + scrambled(parts[first + counts - 1 + window - half]))
    return keys, whole, check, text.astype(np.int64), first - (ends - sizes)[text], counts


def _earlier_copy(keys: np.ndarray, contexts: np.ndarray, checks: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the stretches by key, content and document, and whether a smaller document has the same stretch."""
    order = np.lexsort((docs, checks, contexts, keys))
    k, c, e, d = keys[order], contexts[order], checks[order], docs[order]
    new = np.concatenate(([True], (k[1:] != k[:-1]) | (c[1:] != c[:-1]) | (e[1:] != e[:-1])))[: len(order)]
    least = d[np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else d
    return order, d > least


def compare_stretches(docs: DataFrame, window: int) -> DataFrame:
    """Settle equal stretches of ``docs`` (doc_id, text) by hash.

    Returns spans (doc_id, start, end) that a smaller document also has, with
    ``key`` null, and the stretches whose k-mer other documents have in other
    surroundings, with ``key`` set and ``crowded`` telling whether very many do.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(256, size // SHARD_BYTES)
    fields = ["shard", *_SENT, *_SETTLED]

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 2 << 20):
            ids = part["doc_id"].to_numpy(zero_copy_only=False)
            keys, whole, check, text, place, counts = stretches([t or b"" for t in utf8_rows(part["text"])], window)
            owner = ids[text]
            order, later = _earlier_copy(keys, whole, check, owner)
            # what a smaller document of this very task has need not travel
            done, left = order[later], np.sort(order[~later])
            spans = merged(owner[done], place[done], place[done] + counts[done] - 1 + window)
            shard = (keys[left] % np.uint64(shards)).astype(np.int64)
            left = left[by := np.argsort(shard, kind="stable")]
            span_shard = spans[0] % shards
            spans = [x[np.argsort(span_shard, kind="stable")] for x in spans]
            numbers = np.union1d(shard, span_shard)
            sent = [keys[left] // np.uint64(shards), whole[left], check[left], owner[left], place[left], counts[left]]
            bounds = np.searchsorted(shard[by], [numbers, numbers + 1])
            span_bounds = np.searchsorted(np.sort(span_shard), [numbers, numbers + 1])
            columns = [[narrow(x[s:e], n) for s, e in bounds.T] for x, n in zip(sent, _SENT.values(), strict=True)]
            columns += [[narrow(x[s:e], n) for s, e in span_bounds.T] for x, n in zip(spans, _SETTLED.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(numbers), *(pa.array(c, pa.binary()) for c in columns)], fields)

    def settle(table: pa.Table) -> pa.Table:
        def read(name: str, size: int) -> np.ndarray:
            return np.concatenate([widen(x, size) for x in table[name].to_pylist()])

        keys, whole, checks, docs, place, counts = (read(*x) for x in _SENT.items())
        docs, place, end = docs.view(np.int64), place.view(np.int64), (place + counts).view(np.int64) - 1 + window
        order, later = _earlier_copy(keys, whole, checks, docs)
        done = order[later]
        spans = [np.concatenate((x[done], read(*y).view(np.int64))) for x, y in zip((docs, place, end), _SETTLED.items(), strict=True)]
        # of each key, the first documents of at least two different stretches remain
        open_ = order[~later]
        k, d = keys[open_], docs[open_]
        new = np.flatnonzero(np.concatenate(([True], k[1:] != k[:-1]))[: len(k)])
        sizes = np.diff(np.append(new, len(k)))
        differ = np.maximum.reduceat(d, new) != np.minimum.reduceat(d, new) if len(new) else np.zeros(0, bool)
        ask = np.repeat(differ, sizes)
        asked = open_[ask]
        return pa.table(
            {
                "doc_id": np.concatenate((spans[0], docs[asked])),
                "start": np.concatenate((spans[1], place[asked])),
                "end": np.concatenate((spans[2], end[asked])),
                "key": pa.array(np.concatenate((np.zeros(len(spans[0]), np.int64), scrambled(keys[asked]).view(np.int64))), mask=np.arange(len(spans[0]) + len(asked)) < len(spans[0])),
                "crowded": np.concatenate((np.zeros(len(spans[0]), bool), np.repeat(sizes > CROWD, sizes)[ask])),
            }
        )

    packed = docs.mapInArrow(send, ", ".join(f"{f} {'long' if f == 'shard' else 'binary'}" for f in fields))
    return packed.groupBy("shard").applyInArrow(settle, "doc_id long, start long, end long, key long, crowded boolean")


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts one after the other, each ended by 1 and their bytes raised by 2, with each one's start and length."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(sizes + 1) - (sizes + 1)
    joined = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int64) + 2
    joined[starts + sizes] = 1
    return joined, starts, sizes


def _least(values: np.ndarray, group: np.ndarray) -> np.ndarray:
    """The smallest value of each group, for groups numbered from 0."""
    order = np.argsort(group, kind="stable")
    return np.minimum.reduceat(values[order], np.searchsorted(group[order], np.arange(group.max() + 1)))


def repeated_windows(texts: list[bytes], docs: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, start) of every window of ``texts`` that also starts in a text of a smaller document.

    Texts are first cut down to the part in which the hash of a window occurs in
    several documents, and equal parts are taken once.  One suffix array of these
    parts then brings equal windows next to each other.
    """
    none = np.zeros(0, np.int64)
    joined, starts, sizes = _joined(texts)
    owner = np.repeat(np.arange(len(texts)), sizes + 1)
    hashes = window_hashes(prefix_sums(_BYTES[joined - 1 & 255]), window)
    inside = np.flatnonzero(np.arange(len(hashes)) + window <= (starts + sizes)[owner[: len(hashes)]])
    if not len(inside):
        return none, none
    _, same = np.unique(hashes[inside], return_inverse=True)
    doc = docs[owner[inside]]
    shared = inside[(_least(doc, same) != -_least(-doc, same))[same]]
    if not len(shared):
        return none, none
    whose, first = np.unique(owner[shared], return_index=True)
    begin = shared[first] - starts[whose]
    end = shared[np.append(first[1:], len(shared)) - 1] - starts[whose] + window
    number: dict[bytes, int] = {}
    part = np.array([number.setdefault(texts[i][s:e], len(number)) for i, s, e in zip(whose, begin, end, strict=True)])
    least = _least(docs[whose], part)

    joined, starts, sizes = _joined(list(number))
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    order = suffix_array(np.append(joined, 0))[1:]
    order = order[order + window <= (starts + sizes)[owner[order]]]
    views = np.lib.stride_tricks.sliding_window_view(joined.astype(np.uint16), window)
    new = np.ones(len(order), bool)
    for i in range(1, len(order), 8192):
        new[i : i + 8192] = (views[order[i : i + 8192]] != views[order[i - 1 : i + 8191][: len(order) - i]]).any(axis=1)
    earliest = np.empty(len(joined), np.int64)
    earliest[order] = np.minimum.reduceat(least[owner[order]], np.flatnonzero(new))[np.cumsum(new) - 1]

    counts = end - begin - window + 1
    text = np.repeat(np.arange(len(whose)), counts)
    offset = ranges(np.zeros(len(whose), np.int64), counts)
    later = docs[whose[text]] > earliest[starts[part[text]] + offset]
    return whose[text[later]], (begin[text] + offset)[later]


def dealt(first: int, last: int, begin: int, end: int, window: int, steps: int) -> Iterator[tuple[int, int, int, int]]:
    """Deal out the windows that start from ``first`` to ``last``, all of which contain the bytes from ``begin`` to ``end``.

    Each step adds half of a window's other bytes to those that it is known by,
    on the side where it has more of them, so equal windows are dealt alike.
    Yields the same four numbers for each part.
    """
    more = (window - (end - begin) + 1) // 2
    if first > last:
        return
    if not steps or not more:
        yield first, last, begin, end
        return
    yield from dealt(first, min(last, begin - more), begin - more, end, window, steps - 1)
    yield from dealt(max(first, begin - more + 1), last, begin, end + more, window, steps - 1)


def by_surroundings(text: bytes, window: int) -> Iterator[tuple[int, int, bytes]]:
    """Split a stretch into parts (start, end, known), ``known`` being bytes that all windows of the part contain.

    The windows are told apart by where their smallest k-mer first occurs and by what surrounds it.
    """
    hashes = window_hashes(prefix_sums(_BYTES[np.frombuffer(text, np.uint8)]), KMER)
    first = 0
    for place in np.flatnonzero(hashes == hashes.min()).tolist():
        for a, b, begin, end in dealt(first, min(place, len(text) - window), place, place + KMER, window, 2):
            yield a, b + window, text[begin:end]
        first = place + 1


def repeated_spans(docs: DataFrame, packed: DataFrame, window: int) -> DataFrame:
    """Spans (doc_id, start, end) of ``docs`` (doc_id, text) that strings of ``window`` bytes of smaller documents cover.

    ``packed`` has the same texts compressed, from which the bytes to compare are cut.
    """
    compared = stored(compare_stretches(docs, window))
    settled = compared.where("key is null").select("doc_id", "start", "end")
    asked = compared.where("key is not null")
    wanted = asked.groupBy("doc_id").agg(F.collect_list(F.struct("key", "start", "end", "crowded")).alias("wanted"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked, parts = batch["wanted"].flatten(), []
            sizes = batch["wanted"].value_lengths().to_numpy()
            key, start, end, crowded = asked.flatten()
            spans = iter(zip(start.to_pylist(), end.to_pylist(), strict=True))
            for packed, size in zip(batch["packed"], sizes.tolist(), strict=True):
                text = unpacked(packed.as_py())
                parts += [text[s:e] for s, e in islice(spans, size)]
            doc = pa.array(np.repeat(batch["doc_id"].to_numpy(), sizes))
            yield pa.RecordBatch.from_arrays([doc, key, start, crowded, pa.array(parts, pa.binary())], ["doc_id", "key", "start", "crowded", "part"])

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "part", 1 << 20):
            rows = [
                (doc, int.from_bytes(blake2b(known, digest_size=8).digest(), "big", signed=True), start + a, text[a:b])
                for doc, start, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "start", "part")), strict=True)
                for a, b, known in by_surroundings(text, window)
            ]
            yield pa.RecordBatch.from_pylist([dict(zip(plain.names, r, strict=True)) for r in rows], plain)

    def sort(table: pa.Table) -> pa.Table:
        docs, start = table["doc_id"].to_numpy(), table["start"].to_numpy()
        text, at = repeated_windows(table["part"].to_pylist(), docs, window)
        spans = merged(docs[text], start[text] + at, start[text] + at + window)
        return pa.table(dict(zip(("doc_id", "start", "end"), spans, strict=True)))

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "part", 1 << 20):
            texts = part["part"].to_pylist()
            counts = np.fromiter(map(len, texts), np.int64, len(texts)) - window + 1
            digests = [blake2b(t[i : i + window], digest_size=16).digest() for t in texts for i in range(len(t) - window + 1)]
            doc, start = np.repeat(part["doc_id"].to_numpy(), counts), ranges(part["start"].to_numpy(), counts)
            yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start), pa.array(digests, pa.binary())], ["doc_id", "start", "digest"])

    schema = "doc_id long, key long, start long, crowded boolean, part binary"
    parts = stored(packed.join(wanted, "doc_id").mapInArrow(cut, schema))
    # a k-mer in very many surroundings is split by them
    plain = pa.schema([("doc_id", pa.int64()), ("key", pa.int64()), ("start", pa.int64()), ("part", pa.binary())])
    near = stored(parts.where("crowded").mapInArrow(split, "doc_id long, key long, start long, part binary"))
    still = near.groupBy("key").count().where(F.col("count") > CROWD).select("key", F.lit(True).alias("crowded"))
    near = near.join(still, "key", "left").select("doc_id", "key", "start", "part", "crowded")
    few = parts.where("not crowded").select("doc_id", "key", "start", "part").union(near.where("crowded is null").drop("crowded"))
    shards = max(64, few.count() // SUFFIX_STRETCHES)
    sorted_ = few.groupBy(F.pmod("key", F.lit(shards)).alias("shard")).applyInArrow(sort, "doc_id long, start long, end long")
    # what is left has all but a few bytes of its windows in common: these are aggregated one by one
    single = near.where("crowded").mapInArrow(windows, "doc_id long, start long, digest binary")
    first = single.groupBy("digest").agg(F.min("doc_id").alias("first"))
    crowded = single.join(first, "digest").where("doc_id > first").select("doc_id", "start", (F.col("start") + window).alias("end"))
    return settled.union(sorted_).union(crowded)


def packed_texts(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with each text also compressed, for the shuffles that carry whole texts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zstandard import ZstdCompressor

        for part in slices(batches, "text", 8 << 20):
            packer = ZstdCompressor(level=3)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array([packer.compress(t or b"") for t in utf8_rows(part["text"])], pa.binary())], ["doc_id", "packed"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, packed binary")


def unpacked(data: bytes) -> bytes:
    from zstandard import ZstdDecompressor

    return ZstdDecompressor().decompress(data)


def remove_repeated(docs: DataFrame, window: int = 50) -> DataFrame:
    """Drop every byte of ``docs`` (doc_id, text) covered by ``window`` bytes that also start in a document with a smaller doc_id.

    Returns one row per input row: doc_id, n_bytes, n_removed, n_spans (runs
    of removed bytes) and kept, the remaining bytes, which need not be valid UTF-8.  Null
    texts are empty.  Rows without a doc_id stay whole and take nothing from
    others.  Rows that repeat a doc_id are one document: they lose nothing to
    each other, and what any of them loses all lose at the same places.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    packed = packed_texts(texts)
    spans = (
        repeated_spans(texts.where("doc_id is not null"), packed, window)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        .select("doc_id", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"))
    )

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "packed", 2 << 20):
            rows: list[tuple] = []
            for data, starts, ends in zip(part["packed"], part["starts"], part["ends"], strict=True):
                text = np.frombuffer(unpacked(data.as_py()), np.uint8)
                gone = np.zeros(len(text), bool)
                if starts.is_valid:
                    depth = np.zeros(len(text) + 1, np.int64)
                    for places, step in ((starts, 1), (ends, -1)):
                        np.add.at(depth, np.minimum(places.values.to_numpy(), len(text)), step)
                    gone = np.cumsum(depth[:-1]) > 0
                begins = gone & ~np.concatenate(([False], gone[:-1]))[: len(gone)]
                rows.append((len(text), int(gone.sum()), int(begins.sum()), text[~gone].tobytes()))
            numbers = [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], *numbers, pa.array([r[3] for r in rows], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            )

    joined = packed.join(spans, "doc_id", "left").select("doc_id", "packed", "starts", "ends")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
