"""Remove word passages that occur more than once, with a compacted de Bruijn graph of the corpus.

The edges of the graph are all runs of ``window`` words; an edge that occurs
at two places is a repeated window.  Edges are dealt out by the smallest hash
among their shorter runs, which neighbouring edges mostly share, so whole
non-branching stretches of the graph travel and are counted together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.batches import slices, utf8_rows
from tablelearn.llm.rolling import narrow, prefix_sums, ranges, runs, scrambled, sliding_minimum, widen, window_hashes
from tablelearn.session import shared_dir, ship_package

#: Bytes of text whose edges one shard counts.
SHARD_BYTES = 4 << 20


def stretches(texts: list[bytes | None], window: int, kmer: int) -> tuple[np.ndarray, ...]:
    """Maximal runs of neighbouring edges with one smallest k-mer hash.

    Returns for each run its key (that hash), its text, its first word there
    and its number of edges, and the hashes of all edges one after the other.
    """
    from xxhash import xxh3_64_intdigest

    words = [t.split() if t else [] for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    total = int(sizes.sum())
    empty = np.zeros(0, np.int64)
    if total < window:
        return empty.astype(np.uint64), empty, empty, empty, empty.astype(np.uint64)
    sums = prefix_sums(np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, total))
    edges = window_hashes(sums, window)
    keys = sliding_minimum(window_hashes(sums, kmer), window - kmer + 1)
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(texts)), sizes)[: len(edges)]
    inside = np.arange(len(edges)) + window <= ends[text]
    edges, keys, text, place = edges[inside], keys[inside], text[inside], np.flatnonzero(inside)
    new, counts = runs(keys, text, window - kmer + 1)
    return keys[new], text[new], place[new] - (ends - sizes)[text[new]], counts, edges


def repeated_spans(docs: DataFrame, window: int = 35, kmer: int = 10) -> DataFrame:
    """Word spans (doc, mark, start, end) of ``docs`` (doc, mark, text) that repeated windows cover; spans may touch or overlap.

    Windows count as equal if their own hashes and those of their smallest
    k-mers agree, 64 bits each.

    Equal stretches of one task travel once, with the list of their places,
    so a passage that very many documents share stays small.
    """
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(256, size // SHARD_BYTES)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 4 << 20):
            docs, marks = part["doc"].to_numpy(), part["mark"].to_numpy()
            keys, text, place, counts, edges = stretches(utf8_rows(part["text"]), window, kmer)
            if not len(keys):
                continue
            begin = np.cumsum(counts) - counts
            # the first and the last edge of a stretch hold all its words
            same = scrambled(edges[begin] + scrambled(edges[begin + counts - 1] + counts.astype(np.uint64)))
            order = np.lexsort((same, keys, (keys % np.uint64(shards))))
            shard = (keys % np.uint64(shards))[order]
            fresh = np.concatenate(([True], (same[order][1:] != same[order][:-1]) | (keys[order][1:] != keys[order][:-1])))
            heads = np.flatnonzero(fresh)
            copies = np.diff(np.append(heads, len(order)))
            firsts = np.flatnonzero(np.concatenate(([True], shard[1:] != shard[:-1])))
            columns: list[list] = [[] for _ in range(8)]
            for s, e in zip(firsts, np.append(firsts[1:], len(order)), strict=True):
                a, b = np.searchsorted(heads, [s, e])
                own, all_places = order[heads[a:b]], order[s:e]
                values = (
                    int(shard[s]),
                    keys[own].tobytes(),
                    counts[own].astype(np.uint16).tobytes(),
                    narrow(edges[ranges(begin[own], counts[own])], 8),
                    copies[a:b].astype(np.uint32).tobytes(),
                    docs[text[all_places]].tobytes(),
                    marks[text[all_places]].astype(np.uint32).tobytes(),
                    place[all_places].astype(np.uint32).tobytes(),
                )
                for column, value in zip(columns, values, strict=True):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])], _FIELDS
            )

    def count(table: pa.Table) -> pa.Table:
        joined = [b"".join(c.to_pylist()) for c in table.columns[1:]]
        hashes = np.concatenate([widen(x, 8) for x in table["edges"].to_pylist()])
        keys, counts = np.frombuffer(joined[0], np.uint64), np.frombuffer(joined[1], np.uint16).astype(np.int64)
        copies = np.frombuffer(joined[3], np.uint32).astype(np.int64)
        doc, mark, place = (np.frombuffer(x, t).astype(np.int64) for x, t in zip(joined[4:], (np.int64, np.uint32, np.uint32), strict=True))
        keys = np.repeat(keys, counts)
        order = np.lexsort((hashes, keys))
        new = np.concatenate(([True], (hashes[order][1:] != hashes[order][:-1]) | (keys[order][1:] != keys[order][:-1])))
        which = np.empty(len(order), np.int64)
        which[order] = np.cumsum(new) - 1
        repeated = np.bincount(which, np.repeat(copies, counts))[which] > 1
        # runs of repeated edges within a stretch, then one span for each place of the stretch
        stretch = np.repeat(np.arange(len(counts)), counts)
        offset = ranges(np.zeros(len(counts), np.int64), counts)
        opens = repeated & (np.concatenate(([True], ~repeated[:-1])) | (offset == 0))
        closes = repeated & (np.concatenate((~repeated[1:], [True])) | (offset == counts[stretch] - 1))
        owner = stretch[opens]
        times = copies[owner]
        at = ranges((np.cumsum(copies) - copies)[owner], times)
        start = place[at] + np.repeat(offset[opens], times)
        end = place[at] + np.repeat(offset[closes], times) + window
        return pa.table({"doc": doc[at], "mark": mark[at], "start": start, "end": end})

    packed = docs.mapInArrow(send, ", ".join(f"{f} {'long' if f == 'shard' else 'binary'}" for f in _FIELDS))
    return packed.groupBy("shard").applyInArrow(count, "doc long, mark long, start long, end long")


_FIELDS = ["shard", "keys", "counts", "edges", "copies", "docs", "marks", "places"]


def remove_repeated(docs: DataFrame, window: int = 35, kmer: int = 10) -> DataFrame:
    """Drop every word of ``docs`` (doc_id, text) that lies in ``window`` words which also start at another place.

    Words are separated by ASCII white space and compared unchanged.  Returns
    one row per input row: doc_id, n_words, n_removed and kept (the remaining
    words joined by one space).  Null and empty texts have no words.  Repeated
    rows are further places of the same windows, so they lose them all; other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    # Rows without an id, or with one that others have too, are told apart by their texts.
    own = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("doc")
    keyed = docs.select(F.col("doc_id").cast("long"), "text", own, F.coalesce(F.crc32("text"), F.lit(0)).alias("mark"))
    spans = (
        repeated_spans(keyed.select("doc", "mark", "text"), window, kmer)
        .groupBy("doc", "mark")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
        .select("doc", "mark", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"))
    )

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 4 << 20):
            n_words, n_removed, kept = [], [], []
            for text, starts, ends in zip(utf8_rows(part["text"]), part["starts"], part["ends"], strict=True):
                words = text.split() if text else []
                n_words.append(len(words))
                if starts.is_valid:
                    depth = np.zeros(len(words) + 1, np.int64)
                    np.add.at(depth, starts.values.to_numpy(), 1)
                    np.add.at(depth, ends.values.to_numpy(), -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            numbers = [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], *numbers, pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"]
            )

    joined = keyed.join(spans, ["doc", "mark"], "left").select("doc_id", "text", "starts", "ends")
    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
