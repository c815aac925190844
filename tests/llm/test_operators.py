"""Corpus operators against brute force, on small rows made up for the tests.

The texts are invented; odd ones (null, blank, repeated, very long, beyond
ASCII) stand among ordinary ones, and every table has an extra column whose
name an operator also uses.
"""

from __future__ import annotations

import random
import re
import time
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carelens.llm import components, decontamination, html, licenses, packing, quality, rules, simhash, token_store, toxicity, urls
from carelens.llm.tokens import read_tokenizer
from carelens.llm.training import labelled_sample

LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SOLID = re.compile(r"[^\x20\x09-\x0D]+")
ITEM = "which of the seven rivers in this valley flows towards the northern sea before winter begins again"
COMMON = "the river of a town is in the north and its old bridge was built by hand for trade with the south".split()


def lower(text: str) -> str:
    return text.translate({c: c + 32 for c in range(65, 91)})


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(COMMON) + pick.choice(["", "", "er", "ly", ".", ","]) for _ in range(words))


TEXTS = [
    None, "", " \n\t ", "word", "Two words", prose(1, 60), prose(1, 60), prose(2, 400),
    "Released UNDER the MIT license. Again: under the mit-license; Licensed under CC BY-NC 4.0.",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this work and associated documentation files",
    prose(3, 30) + "\nÉté ∞ naïve\x85x\xa0y\x1cz 日本語 don't DON'T. J̌ " + prose(4, 30), prose(5, 40_000),
    prose(6, 50) + " " + ITEM.upper() + "! " + prose(7, 50), "a\na\n\nb\na\n" * 5, "#$% *** <|endoftext|> | a | b",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text, "score") for n, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(frame, key="doc_id"):
    rows = frame.collect()
    assert len({r[key] for r in rows}) == len(rows)
    return {r[key]: r for r in rows}


def test_license_places_match_brute_force(docs, empty):
    found = by_id(licenses.scan_licenses(docs))
    assert len(found) == len(TEXTS)
    for n, text in enumerate(TEXTS):
        words = LETTERS.findall(lower(text or ""))
        places = [
            i for t in licenses.STATEMENTS for i in range(len(words)) if words[i : i + len(t.passage.split())] == t.passage.split()
        ]
        assert (found[n].n_words, found[n].n_base) == (len(words), len(places))
        assert (found[n].first_word, found[n].last_word) == (min(places, default=None), max(places, default=None))
    assert found[8].base_labels == "cc-by-nc,mit" and found[8].score == 1.0
    assert found[9].labels == "" and found[5].score == 0.0  # a passage without its second key phrase doesn't count
    assert licenses.scan_licenses(empty).count() == 0


def test_benchmark_words_match_brute_force(spark, docs, empty):
    items = [(1, ITEM), (2, "naïve"), (3, None), (4, ""), (10, "Two words"), (11, ITEM), (12, "words " + ITEM)]
    found = by_id(decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")))
    for n, text in enumerate(TEXTS):
        words, hit, names = LETTERS.findall(lower(text or "")), set(), set()
        for item, content in items:
            own = LETTERS.findall(lower(content or ""))
            for window in {tuple(own[i : i + 13]) for i in range(max(1, len(own) - 12))} - {()}:
                for i in range(len(words) - len(window) + 1):
                    if tuple(words[i : i + len(window)]) == window:
                        hit.update(range(i, i + len(window)))
                        names.add(str(item))
        assert (found[n].n_words, found[n].n_hit, found[n]["items"]) == (len(words), len(hit), sorted(names))
    span = found[12].spans[0]
    assert TEXTS[12][span.start : span.end] == ITEM.upper()
    assert decontamination.find_contamination(empty, spark.createDataFrame(items, "item_id long, text string")).count() == 0
    nothing = decontamination.find_contamination(docs, spark.createDataFrame([], "item_id long, text string")).collect()
    assert len(nothing) == len(TEXTS) and not any(r.n_hit or r["items"] for r in nothing)


@pytest.mark.parametrize("window", [1, 3, 13, 20])
def test_automaton_finds_every_window(window):
    draw = random.Random(window)
    letters = "abc" if window < 13 else "ab"

    def words(n):
        return [draw.choice(letters) for _ in range(n)]

    items = [words(draw.randrange(1, 60)) for _ in range(30)] + [["a"] * 50, ["c"], ["b", "a"]]
    text = [*words(700), *items[3], "zz", *items[4], *["a"] * 300, "b"]
    hashed = {w: np.uint64(hash(w) & (1 << 62) - 1) for w in {*"abc", "zz"}}
    arrays = decontamination.build_automaton([np.array([hashed[w] for w in i]) for i in items], [str(n) for n in range(len(items))], window)
    automaton = decontamination.Automaton(arrays, window)
    numbers = decontamination._numbers(arrays["vocabulary"], np.array([hashed[w] for w in text]))
    found = defaultdict(set)
    for first, end, code in zip(*(column.tolist() for column in automaton.matches(numbers))):
        found[first, end] |= {*automaton.items(np.array([code]))}
    expected = defaultdict(set)
    for n, item in enumerate(items):
        for part in {tuple(item[i : i + window]) for i in range(max(1, len(item) - window + 1))}:
            for i in range(len(text) - len(part) + 1):
                if tuple(text[i : i + len(part)]) == part:
                    expected[i, i + len(part)].add(str(n))
    assert found == expected


def test_a_large_benchmark_takes_one_pass(spark):
    draw = random.Random(8)
    vocabulary = [f"w{n}" for n in range(5000)]
    items = [(n, " ".join(draw.choices(vocabulary, k=60))) for n in range(5000)] + [(None, "an item without any id")]
    assert sum(len(text) for _, text in items) > 1 << 20
    texts = [(n, " ".join(draw.choices(vocabulary, k=30)) + "; " + items[n * 7][1][:150].upper() + " end") for n in range(300)]
    texts += [(300, "Here is an item without any id."), (301, " ".join(t for _, t in items))]
    found = by_id(decontamination.find_contamination(
        spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ))
    for n in range(300):
        whole = [w for w in items[n * 7][1][:150].split(" ")]
        cut = whole[-1] not in items[n * 7][1].split(" ")[len(whole) - 1 : len(whole)]
        assert (found[n].n_hit, found[n]["items"]) == (len(whole) - cut, [str(n * 7)])
    assert (found[300].n_hit, found[300]["items"]) == (5, [])
    assert (found[301].n_hit, len(found[301]["items"])) == (found[301].n_words, 5000)
    span = found[301].spans[0]
    assert (span.start, span.end) == (0, len(texts[301][1]))


def expected_ids(end):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return [[*tokenizer.encode(text or "", add_special_tokens=False).ids, end] for text in TEXTS]


def test_token_store_round_trip(spark, docs, empty, scratch):
    token_store.write_tokens(docs, f"{scratch}/tokens", read_tokenizer(), 2)
    found, start = by_id(token_store.read_tokens(spark, f"{scratch}/tokens")), 0
    for n, ids in enumerate(expected_ids(2)):
        assert (found[n].start, found[n].n_tokens) == (start, len(ids))
        assert np.frombuffer(found[n]["ids"], "<u4").tolist() == ids
        start += len(ids)
    assert token_store.read_document(spark, f"{scratch}/tokens", 10).tolist() == expected_ids(2)[10]
    rows = spark.createDataFrame([(None, "a b"), (1, "one"), (2, "two words")], "doc_id long, text string").coalesce(1)
    token_store.write_tokens(rows, f"{scratch}/nulls", read_tokenizer(), 2)
    encode = Tokenizer.from_str(read_tokenizer()).encode
    assert token_store.read_document(spark, f"{scratch}/nulls", 2).tolist() == [*encode("two words", add_special_tokens=False).ids, 2]
    assert token_store.read_document(spark, f"{scratch}/nulls", 3) is None
    token_store.write_tokens(empty, f"{scratch}/none", read_tokenizer(), 2)
    assert token_store.read_tokens(spark, f"{scratch}/none").count() == 0


def test_a_key_that_most_rows_share_fills_several_shards(spark, scratch):
    rows = [(7, prose(n % 40, 30)) for n in range(600)] + [(n, "one two") for n in range(20) if n != 7]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    write = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in write}
    try:
        for name, value in write.items():
            spark.conf.set(name, value)
        token_store.write_tokens(docs, f"{scratch}/tokens", read_tokenizer(), 2)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert spark.read.parquet(f"{scratch}/tokens").where("array_contains(keys, 7)").select("shard").distinct().count() > 2
    found = sorted(token_store.read_tokens(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted(n for n, _ in rows)
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1].tolist()]


@pytest.mark.parametrize("width", [1, 3, 8, 11, 16, 17, 24, 31])
def test_any_range_of_packed_ids_unpacks(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 101).astype(np.uint32)
    packed = token_store.pack_ids(ids, width)
    assert len(packed) == -(-101 * width // 8)
    assert token_store.unpack_ids(packed, width, 13, 50).tolist() == ids[13:63].tolist()


def test_packed_sequences_hold_every_id_once(docs, empty):
    parts = packing.pack_sequences(docs, read_tokenizer(), 1).collect()
    own, sequences = defaultdict(dict), defaultdict(dict)
    for p in parts:
        own[p.doc_id][p.start] = np.frombuffer(p["ids"], "<u4").tolist()
        sequences[p.sequence_id][p.offset] = p.length
    for n, ids in enumerate(expected_ids(1)):
        assert [i for start in sorted(own[n]) for i in own[n][start]] == ids
    padding = used = 0
    for placed in sequences.values():
        end = 0
        for offset in sorted(placed):
            assert offset == end
            end += placed[offset]
        assert end <= 2048
        used += end
        padding += 0 if end & (end - 1) == 0 else 2048 - end
    assert padding < 0.05 * used
    assert packing.pack_sequences(empty, read_tokenizer(), 1).count() == 0


@pytest.mark.parametrize("most", [300, 1500, 2048, 9000])
def test_most_documents_that_fit_stay_whole(most):
    draw = np.random.default_rng(most)
    sizes = draw.integers(1, most + 1, 3000)
    packer = packing.Packer(2048, 0, 32)
    for key, size in enumerate(sizes.tolist()):
        packer.add(key, np.arange(size, dtype=np.uint32))
    packer.finish()
    own, used = defaultdict(list), defaultdict(int)
    for key, start, length, total, sequence, offset, ids in packer.taken():
        assert (total, len(ids), offset) == (sizes[key], 4 * length, used[sequence])
        own[key] += [(start, np.frombuffer(ids, np.uint32))]
        used[sequence] += length
    for key, size in enumerate(sizes.tolist()):
        parts = [ids for _, ids in sorted(own[key], key=lambda p: p[0])]
        assert np.array_equal(np.concatenate(parts), np.arange(size))
    assert max(used.values()) <= 2048
    assert sum(2048 - n for n in used.values() if n & (n - 1)) < 0.02 * sizes.sum()
    fitting = [len(own[key]) for key, size in enumerate(sizes) if size <= 2048]
    assert np.mean(np.array(fitting) == 1) > 0.8


def test_text_statistics_match_brute_force(docs, empty):
    found = by_id(rules.quality_votes(docs))
    for n, text in enumerate(TEXTS):
        text, seen, repeats, places, inside = text or "", set(), 0, defaultdict(list), set()
        words = SOLID.findall(text)
        for line in text.split("\n"):
            if SOLID.search(line):
                repeats += line in seen
                seen.add(line)
        for i in range(len(words) - 7):
            places[tuple(words[i : i + 8])].append(i)
        for starts in places.values():
            if len(starts) > 1:
                inside.update(k for i in starts for k in range(i, i + 8))
        r = found[n]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), repeats, len(inside))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text)) and 0 <= r.p_good <= 1
    assert rules.quality_votes(empty).count() == 0


def test_votes_reveal_bad_documents_without_labels():
    draw = np.random.default_rng(1)
    good = draw.random(20_000) < 0.8
    wrong = draw.random((20_000, 5)) < [0.05, 0.1, 0.2, 0.1, 0.3]
    votes = np.where(good[:, None] ^ wrong, 1, -1)
    patterns, back, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    found = rules.fit_votes(patterns, counts.astype(float)).kinds(patterns)[:, 0][back.ravel()] >= 0.5
    assert (found == good).mean() > 0.95


def test_near_duplicates_match_brute_force(spark, docs, empty):
    def bits(text):
        words = [w.encode() for w in SOLID.findall(lower(text or ""))]
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))

    near = [" ".join([*prose(2, 400).split(), *["end"] * k]) for k in range(12)]  # a chain of close texts
    rows = [*enumerate(TEXTS), *enumerate(near, 100)]
    found = by_id(simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    known = {n: bits(text) for n, text in rows}
    group = {n: n for n in known}
    for _ in rows:
        for a in known:
            group[a] = min(group[b] for b in known if (known[a] ^ known[b]).bit_count() <= 2)
    assert {n: r.component_id for n, r in found.items()} == group
    assert {n: r.fingerprint for n, r in found.items()} == {n: f"{b:016x}" for n, b in known.items()}
    assert simhash.near_duplicates(empty).count() == 0


def test_fingerprint_links_reach_all_within_two_bits(spark):
    draw = random.Random(3)
    known = {draw.getrandbits(64) - (1 << 63) for _ in range(40)}
    known |= {k ^ (1 << draw.randrange(63)) ^ (1 << draw.randrange(63)) for k in known for _ in range(5)} | {0, -1, 1}
    frame = spark.createDataFrame([(k,) for k in known], "bits long")
    found = {r.node: r.component for r in components.connected_components(simhash.links(frame)).collect()}
    group = {k: k for k in known}
    while True:
        new = {a: min(group[b] for b in known if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2) for a in known}
        if new == group:
            break
        group = new
    assert {k: found.get(k, k) for k in known} == group


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(n, n + 1) for n in range(1, 40)] + [(100, n) for n in range(101, 160)] + [(200, 200), (None, 3), (39, 5)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {(r.node, r.component) for r in found.collect()} == {(n, 1) for n in range(1, 41)} | {(n, 100) for n in range(100, 160)}


def _labelled(spark, bad, count=300):
    """Invented documents; every fourth is bad, which its text shows."""
    rows = [(n, bad(prose(n, 40 + n % 50)) if n % 4 == 0 else prose(n, 40 + n % 50)) for n in range(count)]
    docs = spark.createDataFrame([*rows, (-1, None), (-2, ""), (-3, "Ünïcode")], "doc_id long, text string")
    return docs, spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(count)] + [(5, None)], "doc_id long, bad int")


def test_toxic_words_are_found_in_held_out_documents(spark):
    # "grobian" stands for an insult.
    docs, labels = _labelled(spark, lambda text: text.replace(" the ", " the grobian ", 2) + " Grobianly")
    found = by_id(toxicity.toxicity(docs, labels.where("doc_id < 200"), label="bad"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all((found[n].score >= 0.5) == (n % 4 == 0) for n in range(300))
    assert {texts[n][s.start : s.end].lower()[:7] for n in found for s in found[n].spans} == {"grobian"}
    assert found[-1].score == found[-2].score == found[-3].score < 0.5
    assert toxicity.toxicity(docs, labels.limit(0), label="bad").where("score < 0 or score > 1").count() == 0


def test_a_repeated_key_gives_one_training_row(spark):
    docs = spark.createDataFrame([(1, "b"), (1, "a"), (1, None), (2, None), (3, "c")] + [(4, "d")] * 50, "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 0), (4, 1), (None, 1)], "doc_id long, bad int")
    texts, marks = labelled_sample(docs, labels, "bad")
    assert (texts.to_pylist(), marks.tolist()) == (["a", None, "d"], [1, 0, 1])


def test_marginals_match_enumeration_of_all_taggings(spark):
    index = toxicity.HashIndex([toxicity.split_words(toxicity.pa.array(["bad"])).hashes()[0]])
    model = toxicity.ToxicityModel(index, np.array([3.0]), -2.0, np.array([[0.0, -1.0], [-0.5, 0.7]]))
    words = "fine bad fine fine bad bad fine".split()
    _, found = model.marginals(toxicity.split_words(toxicity.pa.array(["", " ".join(words), "fine"])))
    total, toxic = 0.0, np.zeros(len(words))
    for tags in np.ndindex(*[2] * len(words)):
        score = sum(t * (model.bias + 3.0 * (w == "bad")) + model.steps[a, t] for a, t, w in zip((0, *tags), tags, words))
        total += np.exp(score)
        toxic += np.exp(score) * np.array(tags)
    assert np.allclose(found, (toxic / total)[[1, 4, 5]])


def test_marginals_across_very_long_runs():
    index = toxicity.HashIndex([toxicity.split_words(toxicity.pa.array(["bad"])).hashes()[0]])
    steps = np.array([[0.0, -8.0], [-8.0, 0.0]])  # tags seldom change, so words matter from afar
    model = toxicity.ToxicityModel(index, np.array([9.0]), -0.002, steps)
    words = ["fine"] * 700 + ["bad"] + ["fine"] * 3000 + ["bad"] + ["fine"] * 900
    weights = np.exp([[0, model.bias + 9.0 * (word == "bad")] for word in words])
    ahead, back = [np.array([1.0, 0.0])], [np.ones(2)]
    for weight in weights:
        ahead.append(ahead[-1] @ np.exp(steps) * weight)
        ahead[-1] /= ahead[-1].sum()
    for weight in weights[::-1]:
        back.append(np.exp(steps) @ (weight * back[-1]))
        back[-1] /= back[-1].sum()
    both = np.array(ahead[1:]) * np.array(back[-2::-1])
    at, found = model.marginals(toxicity.split_words(toxicity.pa.array([" ".join(words)])))
    assert at.tolist() == [700, 3701] and np.allclose(found, (both[:, 1] / both.sum(1))[at], atol=1e-9)


def test_quality_of_held_out_documents(spark):
    docs, labels = _labelled(spark, lambda text: text.upper().replace(" ", "!! "))
    good = labels.select("doc_id", (1 - F.col("bad")).alias("bad"))
    found = by_id(quality.quality(docs, good.where("doc_id < 200"), label="bad"))
    assert all((found[n].score >= 0.5) == (n % 4 != 0) for n in range(300))
    assert {r.score for r in quality.quality(docs, good.limit(0), label="bad").collect()} == {0.5}


def test_quality_learns_from_the_stated_length(spark):
    docs, labels = _labelled(spark, lambda text: text)
    docs = docs.withColumn("n_chars", F.when(F.col("doc_id") % 4 == 0, 5_000_000).when(F.col("doc_id") % 4 == 1, F.length("text")))
    found = by_id(quality.quality(docs, labels.where("doc_id < 200"), label="bad"))
    bad, good = (np.mean([found[n].score for n in range(200, 300) if (n % 4 == 0) == kind]) for kind in (True, False))
    assert bad > good + 0.3


def test_pairwise_scores_match_the_double_sum():
    draw = np.random.default_rng(2)
    m = len(quality.STRUCTURE)
    model = quality.QualityModel(draw.normal(size=m + quality.WORD_BUCKETS), draw.normal(size=(m + quality.WORD_BUCKETS, 3)))
    structure, bucket, weight, owner = quality.document_features(toxicity.pa.array(["A few words, a few.", None]), np.float64)
    found = model.raw(structure, bucket, weight, owner)[0]
    for n in range(2):
        x = np.zeros(m + quality.WORD_BUCKETS)
        x[:m] = structure[n]
        x[m + bucket[owner == n]] = weight[owner == n]
        used = np.flatnonzero(x)
        pairs = sum(model.factors[i] @ model.factors[j] * x[i] * x[j] for i in used for j in used if i < j)
        assert np.isclose(found[n], model.linear @ x + pairs)


PAGE = """<html><body class="has-sidebar"><header><h1>Site</h1></header><div class="cookie-notice">We use cookies on this site, accept them.</div>
<div class="content with-sidebar"><h1>Title &eacute;</h1><div class=text><p>First paragraph, long enough to be an article &amp; more.<p>Second
 paragraph<br>with <a href=x>a link</a> inside it.<ul><li>one<li>two</ul></div><div class="sidebar"><p>Side text, as long as an article.</p></div></div>
<div id="comments"><article class=comment><p>A reader says a very long thing, longer than the article itself, on and on and on.</p></article></div>
<form><p>Your address <input name=a></form><script>var x = "</p><p>no";</script><footer>2020</footer>"""


def test_article_without_what_surrounds_it(spark):
    pages = [(1, PAGE), (2, None), (3, ""), (4, "plain"), (5, "<p>a &lt;b&gt;<p"), (6, "<nav>menu</nav>"), (7, "<div>" * 5000 + "deep")]
    found = by_id(html.extract_pages(spark.createDataFrame([(n, "u", p) for n, p in pages], "page_id long, url string, html string")), "page_id")
    lines = ["Title é", "First paragraph, long enough to be an article & more.", "Second paragraph with a link inside it.", "one", "two"]
    assert found[1].text == "\n".join(lines) and found[1].n_chars == len(found[1].text)
    assert [found[n].text for n in range(2, 8)] == ["", "", "plain", "a <b>", "", "deep"]


@pytest.mark.parametrize("tag", [
    '<a href="x"">{}</a>', "<a title='x'' href=y>{}</a>", '<a href=x"y>{}</a>', '<a " href="a>b">{}</a>', "<a title = 'a>b'c\">{}</a>",
    "<svg/>{}", '<svg width="1" />{}', "<math/>{}", "<svg width=1/>drawn</svg>{}",
])
def test_a_tag_ends_where_browsers_end_it(tag):
    # Pages with stray quotes, made up for the test.
    page = "<article><p>First words, " + tag.format("more") + ' and <b class="c">others</b>.</p><p>Last "words".</p></article>'
    assert html.main_text(page) == 'First words, more and others.\nLast "words".'


@pytest.mark.parametrize("page", [
    "<form action=/>{0}{1}{2}</form>", "<form><main>{1}</main></form>{0}{2}", "{0}<div class='elementor-widget-container'><article>{1}</article></div>{2}",
    "{0}<article><div class='elementor-widget-heading'>{3}</div><div class='elementor-widget-text'>{4}</div></article>{2}",
    "{0}<div class='social-science'>{1}</div>{2}", "{0}<div class='social-science'>{3}</div><div class='social-science'>{4}</div>{2}",
    "{0}<article class=post><div class='content hidden md:block'>{1}</div></article>{2}", "{0}<div class=notice>{1}</div>{2}",
    "<form>{0}<div class='sidebar'><main>{1}</main></div>{2}</form>", "{0}<div style='display: none'>{1}</div>{2}", "{0}<aside><article>{1}</article></aside>{2}",
])
def test_a_wrapper_does_not_hide_the_article(page):
    first, last = "<h2>A title</h2><p>" + "Some words of the article. " * 9 + "</p>", "<p>" + "Its other words. " * 12 + "</p>"
    menu, notice = "<nav><a href=/>Home</a> menu</nav>", "<div class=cookie-notice><p>We use cookies.</p></div><footer>A footer</footer>"
    lines = html.main_text("<body>" + page.format(menu, first + last, notice, first, last)).split("\n")
    assert lines == ["A title", ("Some words of the article. " * 9).strip(), ("Its other words. " * 12).strip()]


def test_longer_surroundings_do_not_replace_a_short_article():
    side = "<p>" + "Words from somewhere else on the page. " * 5 + "</p>"
    for name in ("class=comments", "class=cookie-consent", "class=sidebar", "id=site-footer", "style='display:none'"):
        assert html.main_text(f"<div class=post><h1>Title</h1><p>A short article of one line.</p></div><div {name}>{side}</div>") == (
            "Title\nA short article of one line."
        )


@pytest.mark.parametrize("page", [
    "<div>" * 20_000 + "text " * 50 + "</section>" * 20_000, "<header>" * 20_000 + "x", "<li><ul>" + "<div>" * 20_000 + "<li></li>" * 20_000,
    "<nav>" * 5_000 + "<p>a few words" * 5_000, "<div class=ad>text" * 20_000,
], ids=["stray", "header", "list", "nav", "marked"])
def test_badly_nested_pages_take_no_longer_than_others(page):
    start = time.process_time()
    html.main_text(page)
    assert time.process_time() - start < 8  # it grew with the square of the depth, to minutes


def test_text_beside_the_densest_block_stays():
    five = "".join(f"<p>{'Some words of the article. ' * 9}{n}</p>" for n in range(5))
    page = "<body><a href=/>Home</a> &gt; <a href=/n>News</a><hr>Lead <b>sentence</b>.<div>{}</div>Last <a href=x>one</a>, a sentence.</body>"
    lines = html.main_text(page.format(five)).split("\n")
    assert (lines[0], len(lines), lines[-1]) == ("Lead sentence.", 7, "Last one, a sentence.")
    lines = html.main_text(page.format(f"<article>{five}</article>")).split("\n")
    assert len(lines) == 5


def test_blocks_follow_redirects_and_canonical_links(spark):
    rules_ = [urls.Rule("allow", "com"), urls.Rule("block", "bad.com"), urls.Rule("block", "net", "/x/"), urls.Rule("allow", "ok.bad.com", "/a")]
    canonical = '<head><link href="{}" rel="canonical">'
    pages = [
        (1, "https://A.bad.com/p?q#f", None), (2, "http://ok.bad.com/abc", ""), (3, "http://notbad.com/", canonical.format("http://bad.com/p")),
        (4, "http://one.org/1", canonical.format("/2")), (5, "http://one.org/2#top", '<meta http-equiv="refresh" content="0; url=http://y.net/x/1">'),
        (6, "http://one.org/3", ""), (7, None, PAGE), (8, "no scheme", ""), (9, "http://x.net?/x/", ""), (10, "http://new.org/", ""),
    ]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    redirects = spark.createDataFrame([("http://new.org/", "http://one.org/1")], "source string, target string")
    found = by_id(urls.judge_urls(frame, rules_, redirects), "page_id")
    assert (found[1].host, found[1].path, found[1].rule, found[1].verdict) == ("a.bad.com", "/p", "bad.com/", "block")
    assert (found[7].host, found[7].path, found[7].rule) == (found[8].host, found[8].path, found[8].rule) == ("", "", None)
    assert (found[9].host, found[9].path) == ("x.net", "")
    assert {n: r.verdict for n, r in found.items()} == {
        1: "block", 2: "allow", 3: "allow", 4: "block", 5: "block", 6: "allow", 7: "allow", 8: "allow", 9: "allow", 10: "block",
    }
    assert urls.judge_urls(frame.limit(0), rules_).count() == 0


def test_aliases_ignore_the_case_of_scheme_and_host(spark):
    pages = [(1, "http://one.org/1", ""), (2, "HTTP://One.org/1#top", ""), (3, "http://one.org/A", ""), (4, "http://one.org/a", ""), (5, "No#Scheme", "")]
    redirects = spark.createDataFrame([("http://ONE.org/1", "http://bad.com/"), ("http://One.org/A", "http://bad.com/")], "source string, target string")
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = by_id(urls.judge_urls(frame, [urls.Rule("block", "bad.com")], redirects), "page_id")
    assert [found[n].verdict for n in range(1, 6)] == ["block", "block", "block", "allow", "allow"]
