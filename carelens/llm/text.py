"""Vectorised word handling for text columns inside Arrow tasks.

A slice of a text column is one byte buffer. Word borders, word hashes and
per-document ranges come from numpy passes over that buffer, so the cost per
word stays far below that of a Python loop.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Text bytes handled at once; the arrays of a slice take about fifty times that.
SLICE_BYTES = 1 << 19

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Words of letters and digits: ASCII letters, digits and everything beyond ASCII.
ALNUM = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
# Words between white space: space, tab, line feed, vertical tab, form feed, carriage return.
SOLID = np.array([b not in b" \t\n\x0b\x0c\r" for b in range(256)])

_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


@dataclass
class Words:
    """Words of a slice: byte range of each, and each document's range of words."""

    data: np.ndarray  # text bytes, lower-cased if asked for
    at: np.ndarray  # byte offset of each document, and the end
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # index of each document's first word, and the end
    _sums: np.ndarray | None = None

    @property
    def count(self) -> np.ndarray:
        return np.diff(self.first)

    def doc(self) -> np.ndarray:
        """Document number of each word."""
        return np.repeat(np.arange(len(self.at) - 1), self.count)

    def hashes(self, start: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """64-bit hashes of byte ranges; by default of the words. Equal bytes hash equally."""
        start = self.start if start is None else start
        end = self.end if end is None else end
        powers, inverse = base_powers(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=self._sums[1:])
        return mixed((self._sums[end] - self._sums[start]) * inverse[start])


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and each row's offset; null rows are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data and len(column) else np.zeros(0, np.uint8)
    return data, at - at[0]


def split_words(column: pa.Array, keep: np.ndarray = ALNUM, lower: bool = True) -> Words:
    """Words of every row: longest runs of the bytes that ``keep`` marks."""
    data, at = column_bytes(column)
    if lower:
        data = LOWER[data]
    inside = keep[data]
    border = np.zeros(len(data) + 1, bool)  # a document begins or ends before this byte
    border[at] = True
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | border[1:-1]
    closes[:-1] &= ~inside[1:] | border[1:-1]
    start = np.flatnonzero(opens)
    return Words(data, at, start, np.flatnonzero(closes) + 1, np.searchsorted(start, at))


@dataclass
class LongWords:
    """Words of a slice and what was made of them; bytes count from each text's begin."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # index of each document's first word, and the end
    made: tuple[np.ndarray, ...]


def split_long(
    column: pa.Array, make: Callable[[Words], tuple[np.ndarray, ...]], keep: np.ndarray = ALNUM, most: int = 2 * SLICE_BYTES
) -> LongWords:
    """Lower-case words of every row, and arrays that ``make`` gives for them, one value a word.

    A text of more than ``most`` bytes is taken in pieces that end between words, so
    only the results grow with its length.
    """
    data, at = column_bytes(column)
    if len(data) <= most:
        words = split_words(column, keep)
        origin = np.repeat(at[:-1], words.count)
        return LongWords(words.start - origin, words.end - origin, words.first, make(words))
    starts, ends, counts, made = [], [], [], []
    for begin, stop in zip(at[:-1].tolist(), at[1:].tolist()):
        count, first = 0, begin
        while first < stop:
            last = min(first + most, stop)
            while last < stop and keep[data[last]]:  # to the end of the word
                run = keep[data[last : last + most]]
                last += len(run) if run.all() else int(np.argmin(run))
            piece = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), 1, [None, pa.py_buffer(np.array([0, last - first], np.int64)), pa.py_buffer(data[first:last])]
            )
            words = split_words(piece, keep)
            made.append(make(words))
            starts.append(words.start + first - begin)
            ends.append(words.end + first - begin)
            count += len(words.start)
            first = last
        counts.append(count)
    return LongWords(
        np.concatenate(starts), np.concatenate(ends), np.cumsum([0, *counts]), tuple(map(np.concatenate, zip(*made)))
    )


def hash_word(word: str) -> int:
    """The hash that ``Words.hashes`` gives this lower-case word."""
    words = split_words(pa.array([word]), SOLID, lower=False)
    return int(words.hashes(np.array([0]), np.array([len(words.data)]))[0])


class HashIndex:
    """Finds which of many hashes are among a few thousand known ones."""

    def __init__(self, known: Iterable[int]):
        self.known = np.unique(np.fromiter(known, np.uint64))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.known >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the known hashes, and the number of each in ``known``."""
        where = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        which = np.searchsorted(self.known, hashes[where])
        same = self.known[np.minimum(which, len(self.known) - 1)] == hashes[where] if len(self.known) else which < 0
        return where[same], which[same]


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``most`` bytes of text, or one longer row."""
    for batch in batches:
        _, at = column_bytes(batch[column])
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(at, at[row] + most, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def add_columns(
    docs: DataFrame, schema: str, function: Callable[[pa.RecordBatch], dict],
    text: str = "text", carry: tuple = (), see: tuple = (),
) -> DataFrame:
    """``docs`` columns named in ``carry``, and those ``function`` makes from each slice.

    ``schema`` declares the made columns; ``function`` gets ``text``, ``carry`` and ``see``.
    """
    kept = [docs.schema[c] for c in carry]
    made = StructType.fromDDL(schema)
    types = {f.name: to_arrow_type(f.dataType) for f in made}

    def run(batches):
        for part in slices(batches, text):
            new = function(part)
            yield pa.RecordBatch.from_arrays(
                [part[c] for c in carry] + [pa.array(new[n], kind) for n, kind in types.items()], [*carry, *types]
            )

    source = docs.select(*dict.fromkeys([*carry, text, *see]))
    return source.mapInArrow(run, StructType(kept + made.fields))


def sampled(key: str, share: float) -> Column:
    """True for about ``share`` of the keys, the same ones in every run."""
    return F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000)
