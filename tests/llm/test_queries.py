"""The corpus queries over a folder of tables, each against plain Python. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from carelens.llm import queries
from carelens.llm.tokens import read_tokenizer
from tests.llm.test_operators import ITEM, LETTERS, SOLID, TEXTS, lower, prose

LABELLED = range(1000, 1300)
LICENCES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
URLS = [
    None, "no scheme", "http://a.com/x", "https://EXAMPLE.com/en/1?q", "http://www.example.com/en/", "http://b.net/es/1#f", "http://net/fr/",
    "http://b.net/de/", "http://notexample.com/en/", "http://x.org", "http://b.net?/es/", "http://example.com/EN/",
]
# Host and the start of a path, longest first.
RULES = [("www.example.com", "/en/", "allow"), ("example.com", "/en/", "block"), ("net", "/es/", "block"), ("net", "/fr/", "block"), ("com", "/", "allow")]


@pytest.fixture(scope="module")
def corpus():
    labelled = {
        n: ("grumblewort " if n % 3 == 0 else "") + prose(n, 40) + (" ## $$ || %%" * 20 if n % 4 == 0 else "") for n in LABELLED
    }
    copies = {500 + n: " ".join([*prose(2, 400).split(), *["end"] * n]) for n in range(4)}
    return {**dict(enumerate(TEXTS)), 60: "Apache license, version 2; CC-BY-NC", **copies, **labelled}


@pytest.fixture(scope="module")
def folder(spark, corpus, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    tables = {
        "documents": ([(n, text, "en", None if text is None else len(text)) for n, text in corpus.items()], "doc_id long, text string, lang string, n_chars long"),
        "labels": ([(n, int(n % 4 != 0), int(n % 3 == 0)) for n in LABELLED], "doc_id long, quality int, toxic int"),
        "benchmark": ([("q1", ITEM), ("q10", ITEM), ("q2", "naïve"), ("q3", None)], "item_id string, text string"),
        "pages": (
            [(n, url, f"<nav>Menu</nav><article><h1>Title {n}</h1><p>Some &amp; words\n in  a line.</p></article>" if n else None) for n, url in enumerate(URLS)],
            "page_id long, url string, html string",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows_of(frame, key="doc_id"):
    return {row[key]: row for row in frame.collect()}


def is_held_out(key: int) -> bool:
    return zlib.crc32(str(key).encode()) % 5 == 0


def test_license_scan(spark, folder, corpus):
    found = rows_of(queries.license_scan(spark, folder))
    assert found.keys() == corpus.keys()
    for n, text in corpus.items():
        words, starts = LETTERS.findall(lower(text or "")), defaultdict(list)
        for label, phrase in LICENCES.items():
            phrase = phrase.split()
            starts[label] += [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        places = sorted(sum(starts.values(), []))
        row = found[n]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(places), *([places[0], places[-1]] if places else [None] * 2))
        assert row.base_labels == ",".join(sorted(label for label in starts if starts[label]))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


@pytest.mark.parametrize("query, threshold, label", [
    (queries.toxicity_scores, 0.5, lambda n: n % 3 == 0), (queries.quality_scores, 0.3, lambda n: n % 4 != 0),
], ids=["toxicity", "quality"])
def test_learned_scores(spark, folder, corpus, query, threshold, label):
    found = rows_of(query(spark, folder))
    assert found.keys() == corpus.keys()
    for n, row in found.items():
        assert row.held_out == is_held_out(n) and 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    unseen = [n for n in LABELLED if is_held_out(n)]
    assert np.mean([found[n].predicted == label(n) for n in unseen]) > 0.9


def test_benchmark_contamination(spark, folder, corpus):
    found = rows_of(queries.benchmark_contamination(spark, folder))
    items = {"q1": LETTERS.findall(ITEM), "q10": LETTERS.findall(ITEM), "q2": ["naïve"]}
    for n, text in corpus.items():
        words, hit, names = LETTERS.findall(lower(text or "")), set(), set()
        for name, item in items.items():
            for first in range(max(1, len(item) - 12)):
                window = item[first : first + 13]
                for i in range(len(words) - len(window) + 1):
                    if words[i : i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        names.add(name)
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert tuple(found[n])[:6] == (n, len(words), len(hit), len(names), digest, bool(hit) and 20 * len(hit) >= len(words))


def encoded(corpus, end):
    encode = Tokenizer.from_str(read_tokenizer()).encode
    return {n: np.array([*encode(text or "", add_special_tokens=False).ids, end], "<u4") for n, text in corpus.items()}


def test_token_files(spark, folder, corpus):
    found, start = rows_of(queries.token_files(spark, folder)), 0
    for n, ids in sorted(encoded(corpus, 2).items()):
        assert tuple(found[n])[:4] == (n, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_packed_sequences(spark, folder, corpus):
    pieces, sequences, ids = defaultdict(int), defaultdict(list), encoded(corpus, 1)
    for row in queries.packed_sequences(spark, folder).collect():
        own = ids[row.doc_id]
        assert row.doc_tokens == len(own) and row.ids_crc32 == zlib.crc32(own[row.start : row.start + row.length].tobytes())
        pieces[row.doc_id] += row.length
        sequences[row.sequence_id].append((row.offset, row.length))
    assert pieces == {n: len(own) for n, own in ids.items()}
    for placed in sequences.values():
        ends = np.cumsum([0] + [length for _, length in sorted(placed)])
        assert [offset for offset, _ in sorted(placed)] == ends[:-1].tolist() and ends[-1] <= 2048


def test_quality_rules(spark, folder, corpus):
    found = rows_of(queries.quality_rules(spark, folder))
    for n, text in corpus.items():
        words, row = SOLID.findall(text or ""), found[n]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert row.base_failed == (len(words) < 20 or 100 * row.n_repeat_words > 30 * len(words))
        assert not (row.base_failed and row.kept)


def test_page_text(spark, folder):
    for n, row in rows_of(queries.page_text(spark, folder), "page_id").items():
        text = f"Title {n}\nSome & words in a line." if n else ""
        assert tuple(row)[:4] == (n, URLS[n], text, len(text))


def test_near_duplicate_groups(spark, folder, corpus):
    found = rows_of(queries.near_duplicate_groups(spark, folder))
    bits, group = {n: int(row.fingerprint, 16) for n, row in found.items()}, {n: n for n in corpus}
    while True:
        linked = {a: min(group[b] for b in bits if (bits[a] ^ bits[b]).bit_count() <= 2) for a in bits}
        if linked == group:
            break
        group = linked
    assert {n: row.component_id for n, row in found.items()} == group
    assert {group[n] for n in (0, 1, 2)} == {0}  # texts without words


def test_url_verdicts(spark, folder):
    for n, row in rows_of(queries.url_verdicts(spark, folder), "page_id").items():
        host, path = "", ""
        if URLS[n] and "://" in URLS[n]:
            host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", URLS[n].split("://", 1)[1]).groups()
        host = lower(host)
        fits = [(f"{h}{p}", verdict) for h, p, verdict in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        rule, verdict = fits[0] if fits else (None, "allow")
        assert tuple(row)[:5] == (n, host, path, rule, verdict)
