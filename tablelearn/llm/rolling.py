"""Hashes of all windows of a sequence, and the smallest hash within each window."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def scrambled(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        factors = np.full(size + 1, base, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    return powers(_BASE), powers(_INVERSE)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Running polynomial of a sequence of 64-bit numbers, from which ``window_hashes`` takes any width."""
    up, _ = _powers(1 << len(values).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return sums


def window_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` values; it does not depend on where the run stands."""
    count = max(0, len(sums) - width)
    _, down = _powers(1 << (len(sums) - 1).bit_length())
    return scrambled((sums[width : width + count] - sums[:count]) * down[:count])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, by doubling the width looked at."""
    have = 1
    while have * 2 <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    rest = width - have
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def runs(keys: np.ndarray, owner: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of equal (key, owner), none longer than ``longest``."""
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]))))
    counts = np.diff(np.append(starts, len(keys)))
    parts = -(-counts // longest)
    cut = np.repeat(starts, parts) + longest * ranges(np.zeros(len(parts), np.int64), parts)
    return cut, np.diff(np.append(cut, len(keys)))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def narrow(x: np.ndarray, size: int) -> bytes:
    """The ``size`` low bytes of 64-bit numbers, one byte position after the other, which compresses well."""
    return np.ascontiguousarray(x).view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def widen(data: bytes, size: int) -> np.ndarray:
    """Undo ``narrow``; the high bytes are 0."""
    out = np.zeros((len(data) // size, 8), np.uint8)
    out[:, :size] = np.frombuffer(data, np.uint8).reshape(size, -1).T
    return out.view(np.uint64).reshape(-1)
