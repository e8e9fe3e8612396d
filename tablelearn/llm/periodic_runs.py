"""Periodic runs of words, found by extending repeated seeds along diagonals.

A run is a stretch of a text that repeats itself with a period of q words: its
words i and i + q are equal throughout.  Written against itself, a text shows
the run as a match on the diagonal of lag q.  A run of at least ``SHORTEST``
words and two periods has a match of max(SHORTEST - q, q) words or more, so
every run of lag q < 2k shows itself by a repeated seed of k words, for
k = SEED, 2 SEED, 4 SEED, ...  Seeds are told apart exactly, by numbers that
each size takes from those of half its size.

A seed that repeats at a distance of up to k/2 lies in a periodic stretch,
where its occurrences are equally far apart.  There two occurrences followed by
the same distance are left out: the pair after them lies on the same match.
What remains grows with the length of a text and not with its square, even for
one word said a million times.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from tablelearn.llm.batches import map_column, utf8_rows
from tablelearn.llm.rolling import ranges

#: A run has at least this many words, and at least two periods.
SHORTEST = 12
#: The match that every run has at least: the least of max(SHORTEST - q, q) over all periods q.
SEED = SHORTEST // 2

RUNS = ArrayType(StructType().add("start", "long").add("length", "long").add("period", "long"))


def _joined(ids: np.ndarray, size: int, more: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Numbers of the stretches made of the ``size`` words at each place and those that ``other`` numbers after them.

    Only the places ``more`` are joined, all others get numbers of their own.
    """
    out = np.arange(len(ids), dtype=np.int64) + len(ids)
    more = more[more + size < len(ids)]
    out[more] = pd.factorize(ids[more] * (2 * len(ids)) + other[more + size])[0]
    return out


def _repeated(ids: np.ndarray) -> np.ndarray:
    """The places whose number occurs more than once."""
    return np.flatnonzero((np.bincount(ids, minlength=1) > 1)[ids])


def _seed_pairs(ids: np.ndarray, places: np.ndarray, k: int, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and lags (from ``least`` to ``most``) at which seeds of ``k`` words recur; one pair at least for each match."""
    span = len(ids) + most + 1
    keys = np.sort(ids[places] * span + places)
    at = keys % span
    gap = np.full(len(keys), span)
    same = np.flatnonzero(keys[1:] // span == keys[:-1] // span)
    gap[same] = at[same + 1] - at[same]
    last = np.flatnonzero(2 * gap > k)
    low, high = np.searchsorted(keys, keys[last] + least), np.searchsorted(keys, keys[last] + most, side="right")
    first, second = np.repeat(last, high - low), ranges(low, high - low)
    low, high = np.searchsorted(keys, keys[last] - most), np.searchsorted(keys, keys[last] - least, side="right")
    first = np.concatenate([first, ranges(low, high - low)])
    second = np.concatenate([second, np.repeat(last, high - low)])
    return at[first], at[second] - at[first]


def _uncovered(start: np.ndarray, lag: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Drop the seeds that the match of an earlier seed of the same lag has reached already."""
    order = np.lexsort((start, lag))
    start, lag = start[order], lag[order]
    new = np.ones(len(start), bool)
    new[1:] = (lag[1:] != lag[:-1]) | (start[1:] > start[:-1] + k)
    return start[new], lag[new]


def _reach(levels: list[tuple[int, np.ndarray]], a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
    """How many words from a and b on are equal; backward, how many before them."""
    total = np.zeros(len(a), np.int64)
    for size, ids in reversed(levels):
        for _ in range(2 if size == 1 else 1):
            if forward:
                x, y = a + total, b + total
            else:
                x, y = a - total - size, b - total - size
            total += size * ((np.minimum(x, y) >= 0) & (ids[np.maximum(x, 0)] == ids[np.maximum(y, 0)]))
    return total


def runs_of(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and smallest periods of all runs in a sequence of word numbers, by start and period.

    Several texts may follow each other if a number that occurs nowhere else
    stands after each.
    """
    ids = pd.factorize(words)[0].astype(np.int64)
    pairs = _joined(ids, 1, _repeated(ids), ids)
    triples = _joined(pairs, 2, _repeated(pairs), ids)
    levels = [(1, ids), (SEED // 2, triples)]
    places = _repeated(triples)
    found = []
    k, least = SEED, 1
    while len(places):
        half = levels[-1][1]
        ids = _joined(half, k // 2, places, half)
        places = _repeated(ids)
        levels.append((k, ids))
        start, lag = _uncovered(*_seed_pairs(ids, places, k, least, 2 * k - 1), k)
        found.append(np.stack([start, lag]))
        k, least = 2 * k, 2 * k
    start, lag = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    before = _reach(levels, start, start + lag, forward=False)
    length = before + _reach(levels, start, start + lag, forward=True) + lag
    runs = pd.DataFrame({"start": start - before, "length": length, "period": lag})
    runs = runs[(length >= SHORTEST) & (length >= 2 * lag)]
    runs = runs.groupby(["start", "length"], as_index=False)["period"].min().sort_values(["start", "period"])
    return tuple(runs[c].to_numpy(np.int64) for c in ("start", "length", "period"))


def _collapsed(words: list[bytes], runs: Iterable[tuple[int, int, int]]) -> bytes:
    """The words without those that a run repeats after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    if not change.any():
        return b" ".join(words)
    return b" ".join([w for w, n in zip(words, np.cumsum(change), strict=False) if not n])


def find_runs(docs: DataFrame, text: str = "text", slice_bytes: int = 4 << 20) -> DataFrame:
    """Add ``runs``, ``n_words`` and ``collapsed`` to the other columns of ``docs``, in place of ``text``.

    Words are what stands between ASCII white space, compared exactly.
    ``runs`` has every maximal stretch of words with its smallest period that
    holds at least 12 words and two periods, by start and period; start counts
    words from 0.  ``collapsed`` has the words without those that a run holds
    after its first period, joined by one space.  A null, empty or blank text
    has no runs and an empty collapsed text.  Columns with the names of the new
    ones are replaced.  A task needs about 8 bytes for each word of one text,
    times the number of seed sizes that repeat in it.
    """

    def columns(column: pa.Array) -> list[pa.Array]:
        texts = [(t or b"").split() for t in utf8_rows(column)]
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        ends = np.cumsum(counts + 1)
        begins = ends - counts - 1
        words = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode().indices.to_numpy(zero_copy_only=False)
        numbers = np.empty(ends[-1], np.int64)
        numbers[ends - 1] = -1 - np.arange(len(texts))
        numbers[ranges(begins, counts)] = words + np.repeat(np.arange(len(texts)), counts) * (len(words) + 1)
        start, length, period = runs_of(numbers)
        offsets = np.append(np.searchsorted(start, begins), len(start))
        start = start - np.repeat(begins, np.diff(offsets))
        runs = list(zip(start.tolist(), length.tolist(), period.tolist(), strict=True))
        left = [_collapsed(t, runs[a:b]) for t, a, b in zip(texts, offsets[:-1], offsets[1:], strict=True)]
        items = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)
        return [lists, pa.array(counts), pa.array(left, pa.binary()).cast(pa.string())]

    new = StructType().add("runs", RUNS).add("n_words", "long").add("collapsed", "string")
    return map_column(docs, text, new, columns, slice_bytes)
