"""Cut tokenised documents and pack the pieces into training sequences with little padding."""

from __future__ import annotations

import os
import string
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.llm.batches import slices, utf8_rows
from tablelearn.session import shared_dir, ship_package

#: Words, runs of letters and signs among them, whose ids a task remembers, and the bytes of the longest.
KNOWN_WORDS, LONGEST_KNOWN = 500_000, 64
#: Signs that a tokenizer splits from the letters before them; an apostrophe may belong to a contraction.
_SIGNS = string.punctuation.replace("'", "")
#: Byte-level models write each byte as a printable character: its own if it has one, else the next from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_SIGNS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


class WordEncoder(dict):
    """Token ids of words, as little-endian unsigned 32-bit numbers, for a byte-level tokenizer that drops white space.

    The tokenizer must ignore case and split letters from other signs.  Words
    are remembered, and runs of letters go straight to its model.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        letters = text.rstrip(_SIGNS)
        lowered = letters.lower()
        # a capital sigma is lower-cased by its place in the word, which tokenizers do not do
        if letters.isalpha() and lowered.isalpha() and "\u03a3" not in letters and is_normalized("NFC", letters):
            written = lowered.encode()
            if (ids := self.get(written)) is None:
                ids = self._remember(written, self._of_letters(written))
            if len(letters) < len(text):
                signs = text[len(letters) :].encode()
                ids += self.get(signs) or self._remember(signs, self._of_text(signs.decode()))
        else:
            ids = self._of_text(text)
        return self._remember(word, ids)

    def _remember(self, word: bytes, ids: bytes) -> bytes:
        if len(word) <= LONGEST_KNOWN:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def _of_letters(self, letters: bytes) -> bytes:
        written = letters.decode("latin-1").translate(_BYTE_SIGNS)
        return array("I", [t.id for t in self._tokenizer.model.tokenize(written)]).tobytes()

    def _of_text(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: bytes | None) -> bytes:
        """The ids of a text; none for null."""
        return b"".join(map(self.__getitem__, text.split())) if text else b""


@cache
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and cut each document into pieces of at most ``capacity`` ids.

    ``tokenizer`` is the path of a tokenizer file whose pre-tokenizer drops
    white space and case; every document's ids end with ``end_id``, so that a null or
    empty text gives one piece of one id.  Returns doc_id, start (ids of the
    document before the piece), length, ids (little-endian unsigned 32-bit) and
    doc_tokens.
    """
    ship_package(docs.sparkSession)
    end = np.uint32(end_id).tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for part in slices(batches, "text", 4 << 20):
            rows, starts, cut, totals = [], [], [], []
            for row, text in enumerate(utf8_rows(part["text"])):
                ids = encoder.encode(text) + end
                for at in range(0, len(ids), 4 * capacity):
                    rows.append(row)
                    starts.append(at // 4)
                    cut.append(ids[at : at + 4 * capacity])
                    totals.append(len(ids) // 4)
            lengths = pa.array([len(x) // 4 for x in cut], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].take(pa.array(rows)), pa.array(starts, pa.int64()), lengths, pa.array(cut, pa.binary()), pa.array(totals, pa.int64())],
                ["doc_id", "start", "length", "ids", "doc_tokens"],
            )
        # workers live on, and later tasks need the memory
        encoder.clear()

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def fullest(counts: Counter[int], room: int) -> Counter[int]:
    """The multiset of available lengths whose sum is closest to ``room`` from below.

    Bit s of ``reach`` tells whether some choice sums to s.  Counts are added
    in doubling chunks, and the states before each chunk are kept to trace the
    choice back.
    """
    reach, trail, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, chunk = min(counts[length], room // length), 1
        while left and not reach >> room:
            take = min(chunk, left)
            trail.append((reach, length, take))
            reach |= reach << (length * take) & mask
            left -= take
            chunk *= 2
        if reach >> room:
            break
    chosen: Counter[int] = Counter()
    total = reach.bit_length() - 1
    for before, length, take in reversed(trail):
        if not before >> total & 1:
            chosen[length] += take
            total -= length * take
    return chosen


def fill_patterns(counts: Mapping[int, int], capacity: int) -> list[tuple[Counter[int], int]]:
    """Patterns (lengths in one sequence, number of such sequences) that use up all ``counts`` of piece lengths.

    Each pattern holds the longest length left and the multiset that leaves
    the least slack beside it, and is repeated while the counts last.  The
    number of patterns depends on the capacity, not on the number of pieces.
    """
    left, patterns = Counter({k: v for k, v in counts.items() if v}), []
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest(left, capacity - longest)
        left[longest] += 1
        chosen[longest] += 1
        times = min(left[length] // n for length, n in chosen.items())
        patterns.append((chosen, times))
        for length, n in chosen.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
    return patterns


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every row of ``pieces`` (doc_id, start, length, ...) a sequence_id and an offset in that sequence.

    The number of pieces of each length, at most ``capacity`` numbers, decides
    how sequences are filled (see ``fill_patterns``).  The pieces of one length are then
    numbered across the cluster and take their places by number.  Pieces must be between
    1 and ``capacity`` long; within a sequence offsets have no gaps.  All
    columns are kept, except that sequence_id and offset are replaced.
    """
    shared_dir(pieces.sparkSession)
    ship_package(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset").checkpoint()
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots, used, sequence = [], Counter(), 0
    for pattern, times in fill_patterns(counts, capacity):
        offset = 0
        for length, n in sorted(pattern.items(), reverse=True):
            slots.append((length, used[length], n, sequence, offset))
            used[length] += n * times
            offset += length * n
        sequence += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 5)

    # pieces of one length are numbered in groups of about the square root of all, so no length lands in one task
    groups = max(1, round(max(counts.values(), default=0) / max(256, sum(counts.values()) ** 0.5)))
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    by_salt = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    before = salted.groupBy("length", "_salt").agg(F.count("*").alias("n"))
    before = before.select("length", "_salt", F.coalesce(F.sum("n").over(by_salt), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("length", "_salt").orderBy("doc_id", "start")) - 1 + F.col("_before")
    numbered = salted.join(before, ["length", "_salt"]).withColumn("_number", number.cast("long")).select(*pieces.columns, "_number")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = table[:, 0] << 44 | table[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy().astype(np.int64), batch["_number"].to_numpy()
            _, begin, each, base, offset = table[np.searchsorted(first, length << 44 | rank, side="right") - 1].T
            own = [pa.array(base + (rank - begin) // each), pa.array(offset + (rank - begin) % each * length)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *own], [*batch.schema.names[:-1], "sequence_id", "offset"])

    return numbered.mapInArrow(run, schema)
