"""Token ids of whole texts, each distinct word encoded once a worker.

The tokenizer drops white space and never joins text across it, so a text's
ids are those of its white-space-separated pieces. Byte-pair merging is the
dear part; remembering pieces makes its cost follow the vocabulary of the
corpus, not its length.
"""

from __future__ import annotations

import json
import os
import re
from itertools import chain, repeat
from unicodedata import is_normalized

import numpy as np
from tokenizers import Tokenizer

# Marks that encode as one token of their own after a letter.
MARKS = ".,"

# Pieces a worker remembers before it starts afresh; about 200 bytes each.
REMEMBERED = 1_000_000
REMEMBERED_LETTERS = 50_000_000


def read_tokenizer(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Definition of a tokenizer that drops white space; by default ``name`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes texts piece by piece, without special tokens.

    A piece is remembered as a word's number and a full stop or comma after it,
    which leaves far fewer words to merge than there are pieces.
    """

    _last: tuple[str, WordEncoder] | None = None  # a worker keeps the one it used last

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.vocabulary = self.tokenizer.get_vocab_size()
        # For words that normalising leaves alone and that stay in one part: white space ends them, nothing else.
        plain = json.loads(definition) | {"normalizer": None, "added_tokens": []}
        level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        plain["pre_tokenizer"] = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, level]}
        self.plain = Tokenizer.from_str(json.dumps(plain))
        self.ends_word = np.zeros(self.vocabulary, bool)
        for token, n in self.tokenizer.get_vocab().items():
            self.ends_word[n] = token.endswith("</w>")
        marks = [self.tokenizer.encode(mark, add_special_tokens=False).ids for mark in MARKS]
        self.marks = np.array([0, *(ids[0] for ids in marks)], np.uint32)
        self._forget()

    @classmethod
    def of(cls, definition: str) -> WordEncoder:
        if cls._last is None or cls._last[0] != definition:
            cls._last = definition, cls(definition)
        return cls._last[1]

    def _forget(self) -> None:
        self.piece: dict[str, int] = {}  # word number * 4 + mark after it
        self.word: dict[str, int] = {}
        self.letters = 0
        self.ids = np.zeros(1 << 20, np.uint32)
        self.at = np.zeros(1 << 18, np.int64)  # where the ids of each word begin

    def _learn(self, pieces: list[str]) -> None:
        marks = [_mark(piece) for piece in pieces]
        words = [piece[:-1] if mark else piece for piece, mark in zip(pieces, marks)]
        words = [word.lower() if word.isascii() and word.isalpha() else word for word in words]
        new = [word for word in dict.fromkeys(words) if word not in self.word]
        simple = [word for word in new if word.isalpha() and word.islower() and is_normalized("NFC", word)]
        ids = np.array(self.plain.encode_batch_fast([" ".join(simple)], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(simple):
            self._store(simple, ids, ends)
            simple = set(simple)
            new = [word for word in new if word not in simple]
        each = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        self._store(new, np.fromiter(chain.from_iterable(each), np.uint32), np.cumsum([len(i) for i in each], dtype=np.int64))
        number = self.word
        self.piece.update((piece, number[word] * 4 + mark) for piece, word, mark in zip(pieces, words, marks))
        self.letters += sum(map(len, pieces))

    def _store(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        n = len(self.word)
        start = self.at[n]
        if n + len(words) + 1 > len(self.at):
            self.at = np.concatenate([self.at, np.zeros(len(self.at) + len(words), np.int64)])
        if start + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(len(self.ids) + len(ids), np.uint32)])
        self.ids[start : start + len(ids)] = ids
        self.at[n + 1 : n + 1 + len(words)] = start + ends
        self.word.update(zip(words, range(n, n + len(words))))

    def encode(self, texts: list[str | None], end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each followed by ``end``, and where each text begins."""
        if len(self.piece) > REMEMBERED or self.letters > REMEMBERED_LETTERS:
            self._forget()
        rows = [_pieces(text) if text else [] for text in texts]
        count = np.fromiter(map(len, rows), np.int64, len(rows))
        pieces = list(chain.from_iterable(rows))
        code = np.fromiter(map(self.piece.get, pieces, repeat(-1)), np.int64, len(pieces))
        missing = np.flatnonzero(code < 0).tolist()
        if missing:
            unknown = [pieces[i] for i in missing]
            self._learn(list(dict.fromkeys(unknown)))
            code[missing] = np.fromiter(map(self.piece.__getitem__, unknown), np.int64, len(unknown))
        word, mark = code >> 2, code & 3
        size = self.at[word + 1] - self.at[word]
        first = np.concatenate([[0], np.cumsum(count)])
        # Each piece takes its word's ids and one for a mark, each text one for its end.
        takes = size + (mark > 0)
        ends = np.concatenate([[0], np.cumsum(takes)])
        at = ends[first] + np.arange(len(first))
        begins = ends[:-1] + np.repeat(np.arange(len(rows)), count)
        out = np.full(at[-1], end, np.uint32)
        marked = mark > 0
        out[(begins + size)[marked]] = self.marks[mark[marked]]
        inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        out[np.repeat(begins, size) + inside] = self.ids[np.repeat(self.at[word], size) + inside]
        return out, at


def _mark(piece: str) -> int:
    """Number of the mark after a word of letters, else 0."""
    return MARKS.find(piece[-1]) + 1 if len(piece) > 1 and piece[-2].isascii() and piece[-2].isalpha() else 0


def _pieces(text: str) -> list[str]:
    # Python also splits at the separators 1C to 1F, which are no white space to a tokenizer.
    return text.split() if text.isprintable() or not _SEPARATORS.search(text) else _SPACE.split(text)


_SEPARATORS = re.compile("[\x1c-\x1f]")
_SPACE = re.compile(r"[^\S\x1c-\x1f]+")
