"""Benchmark decontamination with one Aho-Corasick automaton.

The automaton holds every window of every benchmark question and answer, over
word numbers, and each document is scanned once whatever the benchmark's size.
Matches are mapped back to words and characters of the original text.

A trie of all windows has a node for every run of words up to a window's length,
thirteen for each word of the benchmark. It isn't stored: a state is the least
position in the benchmark where its words stand, and their number. The next word
there leads on by itself, so only branches need an entry, at most one for each
position, and the longest proper suffix of a state begins one position later. That
takes about forty bytes a word, in one file that every executor gets from the shared
folder once and its workers map into memory together.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.shared_arrays import read_arrays, share_arrays
from carelens.llm.text import add_columns, split_long, split_words

# A text is scanned in stretches of so many words side by side.
STRETCH = 128


def _numbers(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Numbers of words from 1; 0 for words that the benchmark lacks."""
    at = np.searchsorted(vocabulary, hashes)
    known = vocabulary[np.minimum(at, len(vocabulary) - 1)] == hashes if len(vocabulary) else at < 0
    return np.where(known, at + 1, 0)


def build_automaton(items: list[np.ndarray], names: list[str | None], window: int) -> dict[str, np.ndarray]:
    """Arrays of the automaton for items given as word hashes. An item of fewer words than ``window`` is one window."""
    size = np.array([len(words) for words in items], np.int64)
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *items]))
    # All items in a row, each with a 0 behind it, and one more 0 where the root looks.
    word = np.concatenate([*(np.append(_numbers(vocabulary, words), 0) for words in items), [0]]).astype(np.int64)
    root = len(word) - 1
    item = np.repeat(np.arange(len(items)), size + 1)
    begin = np.cumsum(size + 1) - size - 1
    left = np.minimum((begin + size)[item] - np.arange(root), window)

    same = np.full(root, root)  # the least position with the same words, as many as the depth
    home = np.full(root + 1, root)
    shared = np.full(root + 1, -1)  # words that a position has in common with its home
    ends = np.zeros(root + 1, np.min_scalar_type(2 << window))  # lengths of the windows that end here, as bits
    branches, targets, owned, owners = [], [], [], []
    for depth in range(1, window + 1):
        live = np.flatnonzero(left >= depth)
        _, first, back = np.unique(same[live] * (len(vocabulary) + 1) + word[live + depth - 1], return_index=True, return_inverse=True)
        least = live[first][back]
        fresh = (least == live) & (same[live] != live)
        new = live[fresh]
        branches.append((same[new] * (window + 1) + depth - 1) * (len(vocabulary) + 1) + word[new + depth - 1])
        targets.append(new)
        home[new], shared[new] = same[new], depth - 1
        same[live] = least
        whole = live if depth == window else begin[size == depth]
        ends[live[np.isin(least, same[whole])] + depth - 1] |= ends.dtype.type(1 << depth)
        owned.append(same[whole] * (window + 1) + depth)
        owners.append(item[whole])
    copies = np.flatnonzero((shared[:-1] < 0) & (left > 0))
    home[copies], shared[copies] = same[copies], left[copies]

    branch, target = np.concatenate(branches), np.concatenate(targets)
    order = np.argsort(branch)
    known = np.array([name is not None for name in names], bool)
    owned, owners = np.concatenate(owned), np.concatenate(owners)
    pairs = np.unique((owned * len(items) + owners)[known[owners]])
    text = [(name or "").encode() for name in names]
    return {
        "vocabulary": vocabulary, "word": word.astype(np.int32), "home": home.astype(np.int32),
        "shared": shared.astype(np.min_scalar_type(-window - 1)), "ends": ends,
        "branch": np.append(branch[order], np.iinfo(np.int64).max), "target": target[order].astype(np.int32),
        "owned": pairs // max(len(items), 1), "owner": (pairs % max(len(items), 1)).astype(np.int32),
        "names": np.frombuffer(b"".join(text), np.uint8), "names_at": np.cumsum([0, *map(len, text)]),
    }


class Automaton:
    """Scans word numbers with the arrays of :func:`build_automaton`."""

    def __init__(self, arrays: dict[str, np.ndarray], window: int):
        self.__dict__.update(arrays)
        self.window, self.root = window, len(self.word) - 1

    def _least(self, at: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The least position with the same ``depth`` words as ``at``."""
        while len(copies := np.flatnonzero(self.shared[at] >= depth)):
            at[copies] = self.home[at[copies]]
        return at

    def _step(self, at: np.ndarray, depth: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """States after one more word each."""
        new_at, new_depth = np.full(len(at), self.root), np.zeros(len(at), np.int64)
        lane = np.flatnonzero(word)  # a word that no item has leads to the root
        at, depth, word = at[lane], depth[lane], word[lane]
        while len(lane):
            ahead = (self.word[at + depth] == word) & (depth < self.window)
            code = (at * (self.window + 1) + depth) * (len(self.vocabulary) + 1) + word
            entry = np.searchsorted(self.branch, code)
            turn = (self.branch[entry] == code) & ~ahead
            at[turn] = self.target[entry[turn]]
            done = ahead | turn
            new_at[lane[done]], new_depth[lane[done]] = at[done], depth[done] + 1
            lane, word, depth = lane[~done], word[~done], depth[~done] - 1
            at = self._least(np.where(depth > 0, at[~done] + 1, self.root), depth)
        return new_at, new_depth

    def matches(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, end and window of every match. Word number 0 is in no window.

        No state looks back further than a window, so stretches of the text are
        scanned side by side, each from a window before its own first word.
        """
        before, lanes = self.window - 1, -(-len(words) // STRETCH)
        padded = np.zeros(before + lanes * STRETCH, np.int64)
        padded[before : before + len(words)] = words
        start = np.arange(lanes) * STRETCH
        at, depth = np.full(lanes, self.root), np.zeros(lanes, np.int64)
        found = [np.zeros((3, 0), np.int64)]
        for step in range(before + STRETCH):
            at, depth = self._step(at, depth, padded[start + step])
            if step >= before:
                lengths = self.ends[at + depth - 1].astype(np.int64) & ((2 << depth) - 1)
                hit = np.flatnonzero(lengths)
                if len(hit):
                    found.append(np.stack([start[hit] + step - before + 1, at[hit] + depth[hit], lengths[hit]]))
        end, stop, lengths = np.concatenate(found, axis=1)
        out = [np.zeros((3, 0), np.int64)]
        for length in range(1, self.window + 1):
            here = np.flatnonzero(lengths >> length & 1)
            if len(here):
                least = self._least(stop[here] - length, np.full(len(here), length))
                out.append(np.stack([end[here] - length, end[here], least * (self.window + 1) + length]))
        return tuple(np.concatenate(out, axis=1))

    def items(self, windows: np.ndarray) -> list[str]:
        """Sorted ids of the items that have any of these windows."""
        first, end = np.searchsorted(self.owned, windows), np.searchsorted(self.owned, windows, "right")
        owners = np.unique(np.concatenate([np.zeros(0, np.int32), *(self.owner[a:b] for a, b in zip(first, end))]))
        return sorted({self.names[self.names_at[i] : self.names_at[i + 1]].tobytes().decode() for i in owners})


def _benchmark_words(items: DataFrame, key: str, text: str) -> tuple[list[np.ndarray], list[str | None]]:
    """Word hashes and ids of all items that have words."""

    def run(part: pa.RecordBatch) -> dict:
        words = split_words(part["_text"])
        hashes = words.hashes()
        return {"words": [hashes[a:b].tobytes() for a, b in pairwise(words.first.tolist())]}

    source = items.select(F.col(key).cast("string").alias("_key"), F.col(text).alias("_text"))
    rows = add_columns(source, "words binary", run, "_text", ("_key",)).where("length(words) > 0")
    found = [(np.frombuffer(row["words"], np.uint64), row["_key"]) for row in rows.toLocalIterator()]
    return [words for words, _ in found], [name for _, name in found]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13,
    key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Which words of every whole text stand in a benchmark window, one row per input row.

    Columns: the key; n_words; n_hit, the words inside any occurrence of a
    window; items, the sorted ids of the items with such windows; spans, the
    hit passages as word and character ranges of the original text. An item
    of fewer than ``window`` words (at most 60) is one window. Null and empty texts, and
    items without words, match nothing; words of an item without an id are
    hit, but name no item. Repeated rows each give a row; other columns are left out.

    The benchmark's word hashes pass through the driver, eight bytes a word. A
    very long text is split into words piece by piece.
    """
    if not 1 <= window <= 60:
        raise ValueError("window must be from 1 to 60 words")
    arrays = build_automaton(*_benchmark_words(benchmark, item_key, item_text), window)
    file = share_arrays(docs.sparkSession, arrays, "benchmark")

    def run(part: pa.RecordBatch) -> dict:
        known = Automaton(read_arrays(SparkFiles.get(file.name), file), window)
        pieces = split_long(part["_text"], lambda words: (_numbers(known.vocabulary, words.hashes()).astype(np.int32),))
        count = np.diff(pieces.first)
        # Texts in a row, each with a word behind it that is in no window.
        numbers = np.zeros(len(pieces.start) + len(count), np.int32)
        place = np.arange(len(pieces.start)) + np.repeat(np.arange(len(count)), count)
        numbers[place] = pieces.made[0]
        first, end, windows = known.matches(numbers)
        change = np.bincount(first, minlength=len(numbers) + 1) - np.bincount(end, minlength=len(numbers) + 1)
        hit = (np.cumsum(change)[:-1] > 0)[place]
        own = pieces.first + np.arange(len(pieces.first))  # where texts begin among the numbers
        doc = np.searchsorted(own, first, "right") - 1
        out = {"n_words": count, "n_hit": [], "items": [], "spans": []}
        for row, (a, b) in enumerate(pairwise(pieces.first.tolist())):
            inside = hit[a:b]
            total = int(inside.sum())
            out["n_hit"].append(total)
            out["items"].append(known.items(np.unique(windows[doc == row])) if total else [])
            out["spans"].append(_located(part["_text"][row].as_py(), inside, pieces.start[a:b], pieces.end[a:b]) if total else [])
        return out

    schema = "n_words long, n_hit long, items array<string>, spans array<struct<first_word: long, end_word: long, start: long, end: long>>"
    found = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    return add_columns(found, schema, run, "_text", ("_key",)).withColumnRenamed("_key", key)


def _located(text: str, hit: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[dict]:
    """Runs of hit words, with their characters in the text; ``start`` and ``end`` are the words' bytes."""
    border = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    data = np.frombuffer(text.encode(), np.uint8)
    out, letters, seen = [], 0, 0
    for first, last in zip(border[::2].tolist(), border[1::2].tolist()):
        span = {"first_word": first, "end_word": last}
        for name, byte in (("start", int(start[first])), ("end", int(end[last - 1]))):
            letters += int(np.count_nonzero((data[seen:byte] & 0xC0) != 0x80))
            span[name] = letters
            seen = byte
        out.append(span)
    return out
