"""Licence detection with a positional index of rare licence words.

Every licence passage is a template. The index files each template under its
rarest words (highest inverse document frequency among the templates), with
the word's position. A document looks up only those words; every hit proposes
where the template would start, proposals that enough rare words agree on are
kept, and the template's key words must then all stand at their places.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carelens.llm.text import HashIndex, add_columns, hash_word, split_words


@dataclass(frozen=True)
class Template:
    """A licence passage. Words in ``[...]`` are its key phrases, which must all match;
    without brackets the whole passage is one."""

    label: str
    passage: str
    exact: bool = False  # counted as a licence statement by its wording alone


# Short statements that name a licence outright.
STATEMENTS = (
    Template("mit", "under the mit license", exact=True),
    Template("apache-2", "apache license version 2", exact=True),
    Template("cc-by-nc", "cc by nc", exact=True),
)

# Opening or characteristic sentences of public licences and of their notices.
PASSAGES = (
    Template("mit", "[permission is hereby granted free of charge to any person obtaining a copy] of this [software and associated documentation files]"),
    Template("isc", "[permission to use copy modify and or distribute this software] for any purpose with or without fee is hereby granted"),
    Template("bsd", "[redistribution and use in source and binary forms] with or without modification [are permitted]"),
    Template("apache-2", "unless required by applicable law or agreed to in writing software [distributed under the license is distributed on an as is basis]"),
    Template("gpl", "[gnu general public license]"),
    Template("lgpl", "[gnu lesser general public license]"),
    Template("agpl", "[gnu affero general public license]"),
    Template("mpl-2", "subject to the terms of the [mozilla public license] v 2 0"),
    Template("cc-by", "[creative commons attribution] 4 0 international license"),
    Template("cc-by-nc", "[creative commons attribution noncommercial]"),
    Template("cc-by-sa", "[creative commons attribution sharealike]"),
    Template("cc0", "[creative commons zero]"),
    Template("unlicense", "this is free and [unencumbered software released into the public domain]"),
)


class LicenseIndex:
    """Postings of the templates' rare words: word -> (template, position)."""

    def __init__(self, templates: tuple[Template, ...], rare_words: int = 3, agreement: float = 0.5):
        self.templates = templates
        texts = [t.passage.replace("[", " ").replace("]", " ").split() for t in templates]
        spread = Counter(w for words in texts for w in set(words))
        idf = {w: math.log(len(texts) / n) for w, n in spread.items()}
        postings = defaultdict(list)
        self.words, self.keys, self.needed = [], [], []
        for number, (template, words) in enumerate(zip(templates, texts)):
            rarest = sorted(set(words), key=lambda w: (-idf[w], -len(w), w))[:rare_words]
            places = [i for i, w in enumerate(words) if w in rarest]
            for place in places:
                postings[hash_word(words[place])].append((number, place))
            self.words.append(np.array([hash_word(w) for w in words], np.uint64))
            self.keys.append(np.array(_key_places(template.passage), np.int64))
            # Key words always match, so only those among them can be asked for.
            sure = len(set(places) & set(self.keys[-1].tolist()))
            self.needed.append(max(1, min(sure, math.ceil(agreement * len(places)))))
        self.index = HashIndex(postings)
        self.postings = [postings[int(h)] for h in self.index.known]

    def find(self, words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Template number, first word (in the slice) and matching share of every place found."""
        hashes, doc = words.hashes(), words.doc()
        where, which = self.index.find(hashes)
        proposals = defaultdict(list)
        for known, posting in enumerate(self.postings):
            hits = where[which == known]
            for template, place in posting:
                proposals[template].append(hits - place)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for template, starts in sorted(proposals.items()):
            length = len(self.words[template])
            start, agreeing = np.unique(np.concatenate(starts), return_counts=True)
            start = start[(agreeing >= self.needed[template]) & (start >= 0) & (start + length <= len(hashes))]
            start = start[doc[start] == doc[start + length - 1]]
            keys = self.keys[template]
            start = start[(hashes[start[:, None] + keys] == self.words[template][keys]).all(axis=1)]
            share = (hashes[start[:, None] + np.arange(length)] == self.words[template]).mean(axis=1)
            found.append((np.full(len(start), template), start, share))
        return tuple(np.concatenate(part) for part in zip(*found))


def _key_places(passage: str) -> list[int]:
    if "[" not in passage:
        return list(range(len(passage.split())))
    places, word = [], 0
    for piece in passage.replace("[", "|[").replace("]", "|").split("|"):
        words = piece.lstrip("[").split()
        if piece.startswith("["):
            places += range(word, word + len(words))
        word += len(words)
    return places


def scan_licenses(
    docs: DataFrame, key: str = "doc_id", text: str = "text",
    statements: tuple[Template, ...] = STATEMENTS, passages: tuple[Template, ...] = PASSAGES,
) -> DataFrame:
    """Licence statements and passages in every whole text, one row per input row.

    Columns: the key; n_words; n_base, first_word and last_word (number of
    places of ``statements``, and the smallest and largest word they start at,
    NULL if none); base_labels and labels (distinct, sorted, comma-joined;
    labels also covers ``passages``); score, the best matching share of a
    passage, 0 without any; places, every match as label, first word and share.
    Null and empty texts have no words and no labels. Repeated rows each give a row.
    """
    index = LicenseIndex((*statements, *passages))
    labels = np.array([t.label for t in index.templates])
    exact = np.array([t.exact for t in index.templates])

    def scan(part: pa.RecordBatch) -> dict:
        words = split_words(part[text])
        template, start, share = index.find(words)
        doc = np.searchsorted(words.first, start, "right") - 1
        found = defaultdict(list)
        for d, t, place, s in sorted(zip(doc.tolist(), template.tolist(), (start - words.first[doc]).tolist(), share.tolist())):
            found[d].append((t, place, s))
        rows = [found.get(d, ()) for d in range(part.num_rows)]
        base = [[place for t, place, _ in row if exact[t]] for row in rows]
        return {
            "n_words": words.count,
            "n_base": [len(b) for b in base],
            "first_word": [min(b, default=None) for b in base],
            "last_word": [max(b, default=None) for b in base],
            "base_labels": [",".join(sorted({labels[t] for t, _, _ in row if exact[t]})) for row in rows],
            "labels": [",".join(sorted({labels[t] for t, _, _ in row})) for row in rows],
            "score": [max((s for _, _, s in row), default=0.0) for row in rows],
            "places": [[{"label": str(labels[t]), "word": place, "share": s} for t, place, s in row] for row in rows],
        }

    schema = (
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, places array<struct<label: string, word: long, share: double>>"
    )
    return add_columns(docs, schema, scan, text, (key,))
