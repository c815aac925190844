"""Text-quality rules combined by weak supervision.

Every rule looks at one statistic of a document and votes "good", "bad" or
abstains. Nobody says which rules are right: expectation-maximisation over the
votes of all documents estimates each rule's accuracy and the share of good
documents, and a document's posterior probability of being good decides.

The model sees only how often each pattern of votes occurs, so it is fitted on
all documents from a table whose size the number of rules bounds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.text import SOLID, add_columns, mixed, split_words
from carelens.session import checkpointed

WINDOW = 8
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_MARK = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``bad`` holds, else good where ``good`` holds, else abstains."""

    name: str
    bad: str
    good: str


# Shares are of words unless named otherwise. Between the two limits a rule abstains.
RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols <= 0.02 * n_words"),
    Rule("shouting", "n_upper > 0.4 * n_letters", "n_upper <= 0.2 * n_letters"),
    Rule("repeated words", "n_repeat_words > 0.3 * n_words", "n_repeat_words <= 0.05 * n_words"),
    Rule("repeated lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines <= 0.1 * n_lines"),
    Rule("word length", "word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words", "word_chars BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("sentences", "n_stops < 0.01 * n_words", "n_stops BETWEEN 0.03 * n_words AND 0.4 * n_words"),
    Rule("letters", "n_letters < 0.7 * word_chars", "n_letters >= 0.85 * word_chars"),
    Rule("letterless words", "n_letterless > 0.2 * n_words", "n_letterless <= 0.05 * n_words"),
    Rule("short words", "n_short < 0.05 * n_words", "n_short >= 0.15 * n_words"),
    Rule("doubled marks", "n_doubled > 0.1 * n_words", "n_doubled <= 0.02 * n_words"),
)


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and the counts that rules rest on, for every whole text.

    n_words and word_chars (characters in them), words being separated by
    white space; n_symbols; n_lines with a word, and n_dup_lines equal to an
    earlier one; n_repeat_words, words inside windows of eight words that occur
    twice or more; n_letters (characters beyond ASCII included), n_upper,
    n_stops (sentence ends), n_doubled (marks that follow the same mark),
    n_letterless (words without a letter), and n_short, words of one to three
    letters, as running text in any language needs them.
    """

    def run(part: pa.RecordBatch) -> dict:
        words = split_words(part[text], SOLID, lower=False)
        data, at, docs = words.data, words.at, len(words.count)
        inside = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        per_doc = lambda mark: np.diff(np.concatenate([[0], np.cumsum(mark)])[at])
        doc = words.doc()
        lines, repeats = _lines(words)
        letter = ((data | 32) - np.uint8(97) < 26) | (data >= 0xC0)
        letters = np.concatenate([[0], np.cumsum(letter)])
        in_word = letters[words.end] - letters[words.start]
        return {
            "n_words": words.count,
            "word_chars": np.bincount(doc, inside[words.end] - inside[words.start], docs).astype(np.int64),
            "n_symbols": per_doc(_SYMBOL[data]),
            "n_lines": lines,
            "n_dup_lines": repeats,
            "n_repeat_words": np.bincount(doc, _repeated(words), docs).astype(np.int64),
            "n_letters": np.diff(letters[at]),
            "n_upper": per_doc(data - np.uint8(65) < 26),
            "n_stops": per_doc(np.isin(data, np.frombuffer(b".!?", np.uint8))),
            "n_doubled": per_doc(_MARK[data] & (data == np.append(data[1:], 0))),
            "n_letterless": np.bincount(doc, in_word == 0, docs).astype(np.int64),
            "n_short": np.bincount(doc, (in_word > 0) & (in_word <= 3), docs).astype(np.int64),
        }

    names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letters", "n_upper", "n_stops", "n_doubled", "n_letterless", "n_short")
    return add_columns(docs, ", ".join(f"{n} long" for n in names), run, text, (key,))


def _lines(words) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word per document, and those equal to an earlier line."""
    data, at, docs = words.data, words.at, len(words.count)
    feeds = np.flatnonzero(data == 10)
    start = np.union1d(at[:-1][np.diff(at) > 0], feeds + 1)
    start = start[start < len(data)]
    end = np.minimum(np.append(start[1:], len(data)), len(data))
    end = end - (data[end - 1] == 10) * (end > start)  # without its line feed
    has_word = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[has_word], end[has_word]
    doc = np.searchsorted(at, start, "right") - 1
    _, first = np.unique(mixed(words.hashes(start, end) + doc.astype(np.uint64)), return_index=True)
    count = np.bincount(doc, minlength=docs)
    return count, count - np.bincount(doc[first], minlength=docs)


def _repeated(words) -> np.ndarray:
    """Marks words inside a window of WINDOW words that its document has twice or more."""
    hashes, n = words.hashes(), len(words.start)
    out = np.zeros(n + 1, np.int64)
    if n >= WINDOW:
        start = np.arange(n - WINDOW + 1)
        doc = words.doc()
        start = start[doc[start] == doc[start + WINDOW - 1]]
        window = doc[start].astype(np.uint64)
        for k in range(WINDOW):
            window = mixed(window * np.uint64(0x9E3779B97F4A7C15) + hashes[start + k])
        order = np.argsort(window)
        same = window[order[1:]] == window[order[:-1]]
        again = np.zeros(len(start), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        np.add.at(out, start[again], 1)
        np.add.at(out, start[again] + WINDOW, -1)
    return np.cumsum(out[:-1]) > 0


@dataclass
class VoteModel:
    """A kind of good documents, number 0, and several kinds of bad ones.

    ``share`` is each kind's share of all documents; ``bad`` the chance, by kind
    and rule, that a vote is "bad" if the rule votes at all.
    """

    share: np.ndarray
    bad: np.ndarray

    def kinds(self, patterns: np.ndarray) -> np.ndarray:
        """Probability of each kind for rows of votes -1, 0 and 1; an abstention says nothing."""
        log = np.log(self.share) + (patterns == -1) @ np.log(self.bad).T + (patterns == 1) @ np.log(1 - self.bad).T
        chance = np.exp(log - log.max(1, keepdims=True))
        return chance / chance.sum(1, keepdims=True)


def fit_votes(patterns: np.ndarray, counts: np.ndarray, bad_kinds: int = 8, rounds: int = 100) -> VoteModel:
    """Expectation-maximisation over vote patterns and how many documents have each.

    Starts from good documents that one vote in ten is wrong about, and from
    the commonest patterns on whose badness two rules agree. These guesses stay in the
    fit as ten documents each, which keeps good documents kind number 0.
    """
    agreed = np.flatnonzero((patterns == -1).sum(1) >= 2)
    agreed = agreed[np.lexsort((*patterns[agreed].T, -counts[agreed]))][:bad_kinds]
    guess = np.vstack([np.full(patterns.shape[1], 0.1), np.full(patterns.shape[1], 0.7), 0.5 - 0.4 * patterns[agreed]])
    model = VoteModel(np.array([0.8, *[0.2 / (len(guess) - 1)] * (len(guess) - 1)]), guess)
    for _ in range(rounds):
        weight = model.kinds(patterns) * counts[:, None]
        bad, good = weight.T @ (patterns == -1), weight.T @ (patterns == 1)
        share = weight.sum(0) + 10
        model = VoteModel(share / share.sum(), (bad + 10 * guess) / (bad + good + 10))
    return model


def votes(rules: tuple[Rule, ...]) -> Column:
    """Votes of all rules on a row of statistics, as an array of -1, 0 and 1."""
    return F.array(*[F.expr(f"CASE WHEN {r.bad} THEN -1 WHEN {r.good} THEN 1 ELSE 0 END") for r in rules])


def quality_votes(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Statistics, votes and posterior probability of being good for every document.

    Null and empty texts have no words and are judged by the same votes.
    Repeated rows each give a row and count in the fit.
    """
    known = checkpointed(text_statistics(docs, key, text).withColumn("votes", votes(rules)), "votes")
    table = known.groupBy("votes").count().toPandas()  # at most 3 ** len(rules) rows
    patterns = np.array(table["votes"].tolist(), np.int64).reshape(-1, len(rules))
    posterior = fit_votes(patterns, table["count"].to_numpy(float)).kinds(patterns)[:, 0]
    judged = docs.sparkSession.createDataFrame(
        [(p.tolist(), float(q)) for p, q in zip(patterns, posterior)], "votes array<int>, p_good double"
    )
    return known.join(F.broadcast(judged), "votes")
