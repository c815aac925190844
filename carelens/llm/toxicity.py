"""Toxic spans from a linear-chain conditional random field.

Only whole documents carry labels, so words are labelled first: a word of a
toxic document counts as toxic if it, or its beginning, is significantly more
frequent in toxic documents than in the others. The field learns from these
labelled words. Forward-backward marginals then give each word's probability
of being toxic; a document's score is the calibrated chance that at least one
is, and words above one half are its offending spans.

Words without a learned feature all share one potential, so the chain steps
over runs of them with a power of one 2 x 2 matrix: the marginals are exact,
and the cost follows the few words that matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carelens.llm.text import HashIndex, Words, add_columns, slices, split_words
from carelens.llm.training import TRAINING_ROWS, calibration, labelled_sample, log_odds, logistic

# Beginnings of words that serve as features beside the whole word, in bytes.
PREFIXES = (4, 5)
# Labelled windows of this many words train the field.
WINDOW = 32
# Log odds below this all mean "no toxic word"; mislabelled documents there must not flatten the calibration.
LEAST_EVIDENCE = -4.0


def _features(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per kind of feature: word numbers and feature hashes."""
    out = [(np.arange(len(words.start)), words.hashes())]
    length = words.end - words.start
    for size in PREFIXES:
        which = np.flatnonzero(length >= size)
        start = words.start[which]
        out.append((which, words.hashes(start, start + size) ^ np.uint64(size)))
    return out


@dataclass
class ToxicityModel:
    index: HashIndex
    weights: np.ndarray  # of each known feature, for the toxic state
    bias: float
    steps: np.ndarray  # 2 x 2 log potentials from state to state
    slope: float = 1.0
    shift: float = 0.0

    def hits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers that have a known feature, ascending, and the sum of their weights."""
        found = [(which[where], known) for which, h in _features(words) for where, known in [self.index.find(h)]]
        number, weight = np.concatenate([n for n, _ in found]), self.weights[np.concatenate([k for _, k in found])]
        word, back = np.unique(number, return_inverse=True)
        return word, np.bincount(back, weight, len(word))

    def marginals(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers that have a known feature, and their probability of being toxic."""
        word, weight = self.hits(words)
        doc = np.searchsorted(words.first, word, "right") - 1
        first_hit = np.searchsorted(doc, np.arange(len(words.count) + 1))
        place = word - words.first[doc]
        many = np.diff(first_hit)
        before = np.where(np.arange(len(word)) == first_hit[doc], place, np.diff(word, prepend=0) - 1)
        after = words.first[doc + 1] - word - 1
        plain = np.exp(self.steps + [0, self.bias])
        step = np.exp(np.clip(self.steps + np.stack([0 * weight, weight + self.bias], 1)[:, None], -50, 50))
        into = _powers(plain, before) @ step  # across the plain words, then onto this one
        ahead, back = np.zeros((len(word), 2)), np.zeros((len(word), 2))
        order = np.argsort(-many, kind="stable")
        most = int(many.max(initial=0))
        alive = np.searchsorted(-many[order], -np.arange(most), "left")  # documents with more than k hits
        for k in range(most):
            now = first_hit[order[: alive[k]]] + k
            came = ahead[now - 1] if k else np.tile([1.0, 0.0], (len(now), 1))
            new = np.einsum("ni,nij->nj", came, into[now])
            ahead[now] = new / new.sum(1, keepdims=True)
        for k in range(most):
            now = first_hit[order[: alive[k]] + 1] - 1 - k
            new = np.einsum("nij,nj->ni", into[now + 1], back[now + 1]) if k else _powers(plain, after[now]).sum(2)
            back[now] = new / new.sum(1, keepdims=True)
        both = ahead * back
        return word, both[:, 1] / both.sum(1)

    def evidence(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log odds that a document has a toxic word; words with known features and their marginals."""
        word, p = self.marginals(words)
        doc = np.searchsorted(words.first, word, "right") - 1
        none = np.exp(np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-9)), len(words.count)))
        return np.maximum(log_odds(1 - none), LEAST_EVIDENCE), word, p


def _powers(matrix: np.ndarray, exponents: np.ndarray) -> np.ndarray:
    """The matrix to the power of each exponent, by repeated squaring, scaled to sum to one."""
    known, which = np.unique(exponents, return_inverse=True)
    out, square = np.tile(np.eye(2) / 2, (len(known), 1, 1)), matrix / matrix.sum()
    for bit in range(int(known.max(initial=0)).bit_length()):
        now = known >> bit & 1 == 1
        new = out[now] @ square
        out[now] = new / new.sum((1, 2), keepdims=True)
        square = square @ square
        square /= square.sum()
    return out[which]


def _labelled_words(texts: pa.Array, labels: np.ndarray) -> Iterator[tuple[Words, np.ndarray]]:
    row = 0
    for part in slices([pa.RecordBatch.from_arrays([texts], ["text"])], "text"):
        yield split_words(part["text"]), labels[row : row + part.num_rows]
        row += part.num_rows


def _telling_features(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Features significantly more frequent in documents labelled 1."""
    toxic = texts.filter(pa.array(labels > 0))
    known = [np.unique(h) for words, _ in _labelled_words(toxic, labels) for _, h in _features(words)]
    known = np.unique(np.concatenate(known)) if known else np.zeros(0, np.uint64)
    if not len(known):
        return known
    total, positive = np.zeros(len(known)), np.zeros(len(known))
    for words, y in _labelled_words(texts, labels):
        doc = words.doc()
        for which, h in _features(words):
            place = np.minimum(np.searchsorted(known, h), len(known) - 1)
            same = known[place] == h
            pair = np.unique(place[same] * len(y) + doc[which[same]])  # once a document
            np.add.at(total, pair // len(y), 1)
            np.add.at(positive, pair // len(y), y[pair % len(y)])
    share = labels.mean()
    spread = np.sqrt(total * max(share * (1 - share), 1e-9))
    chance = np.sqrt(2 * np.log(max(len(known), 2)))  # about what the best of so many reaches by luck
    return known[((positive - total * share) / spread >= chance) & (positive >= 0.5 * total)]


def train_toxicity(texts: pa.Array, labels: np.ndarray, steps: int = 150, rate: float = 0.3, ridge: float = 0.01) -> ToxicityModel:
    """Fit the field by gradient ascent on its conditional likelihood, then calibrate document scores."""
    index = HashIndex(_telling_features(texts, labels))
    model = ToxicityModel(index, np.zeros(len(index.known)), -4.0, np.zeros((2, 2)))
    window, place, feature, toxic = [], [], [], []
    offset = plain = 0
    for words, y in _labelled_words(texts, labels):
        doc = words.doc()
        at = np.arange(len(doc)) - words.first[doc]
        number = np.cumsum(at % WINDOW == 0) - 1 + offset  # windows begin with the document and every WINDOW words
        offset = number[-1] + 1 if len(number) else offset
        for which, h in _features(words):
            where, known = index.find(h)
            word = which[where]
            window.append(number[word])
            place.append(at[word] % WINDOW)
            feature.append(known)
            toxic.append(y[doc[word]])
    if len(index.known):
        kept, window = np.unique(np.concatenate(window), return_inverse=True)
        place, feature, toxic = np.concatenate(place), np.concatenate(feature), np.concatenate(toxic)
        plain = offset - len(kept)  # windows without any feature are all alike: the last row stands for them
        target = np.zeros((len(kept) + 1, WINDOW))
        target[window, place] = toxic
        share = np.ones(len(kept) + 1)
        share[-1] = plain
        _fit(model, window, place, feature, target, share, steps, rate, ridge)
    raw = [model.evidence(words)[0] for words, _ in _labelled_words(texts, labels)]
    model.slope, model.shift = calibration(np.concatenate(raw) if raw else np.zeros(0), labels)
    return model


def _fit(model, window, place, feature, target, share, steps, rate, ridge) -> None:
    """Adagrad on the log likelihood of the labelled windows."""
    n = len(target)
    total = share.sum()
    pairs = np.stack([np.pad(target, ((0, 0), (1, 0)))[:, :-1], target], 2).astype(int)  # state before, state
    counted = np.zeros((2, 2))
    np.add.at(counted, (pairs[..., 0].ravel(), pairs[..., 1].ravel()), np.repeat(share, WINDOW))
    moved = [np.full(len(model.weights), 1e-8), 1e-8, np.full((2, 2), 1e-8)]
    for _ in range(steps):
        emission = np.full((n, WINDOW), model.bias)
        np.add.at(emission, (window, place), model.weights[feature])
        step = np.exp(model.steps)
        on = np.exp(np.clip(emission, -30, 30))
        ahead, back = np.empty((WINDOW + 1, n, 2)), np.ones((WINDOW, n, 2))
        ahead[0] = [1, 0]  # what stands before a window counts as clean
        for t in range(WINDOW):
            ahead[t + 1] = ahead[t] @ step
            ahead[t + 1, :, 1] *= on[:, t]
            ahead[t + 1] /= ahead[t + 1].sum(1, keepdims=True)
        for t in range(WINDOW - 1, 0, -1):
            later = back[t].copy()
            later[:, 1] *= on[:, t]
            back[t - 1] = later @ step.T
            back[t - 1] /= back[t - 1].sum(1, keepdims=True)
        expected, p = np.zeros((2, 2)), np.empty((n, WINDOW))
        for t in range(WINDOW):
            later = back[t].copy()
            later[:, 1] *= on[:, t]
            both = ahead[t][:, :, None] * step * later[:, None, :]
            both /= both.sum((1, 2), keepdims=True)
            p[:, t] = both[:, 0, 1] + both[:, 1, 1]
            expected += np.einsum("n,nij->ij", share, both)
        error = (target - p) * share[:, None]
        slopes = (
            np.bincount(feature, error[window, place], len(model.weights)) / total - ridge * model.weights / total,
            error.sum() / total,
            (counted - expected) / total - ridge * model.steps / total,
        )
        for k, slope in enumerate(slopes):
            moved[k] = moved[k] + slope**2
        model.weights = model.weights + rate * slopes[0] / np.sqrt(moved[0])
        model.bias += rate * slopes[1] / np.sqrt(moved[1])
        model.steps = model.steps + rate * slopes[2] / np.sqrt(moved[2])
        model.steps[0, 0] = 0.0


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Toxicity of every whole text: the key, score (0 to 1) and spans.

    ``spans`` holds the offending words as start and end character in the text
    and probability. Null and empty texts get the score of a text without any
    toxic word, and no spans. Repeated rows each give a row.
    """

    def score(part: pa.RecordBatch) -> dict:
        words = split_words(part[text])
        raw, word, p = model.evidence(words)
        spans = [[] for _ in range(part.num_rows)]
        toxic = word[p >= 0.5]
        letters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)]) if len(toxic) else None
        for w, chance in zip(toxic.tolist(), p[p >= 0.5].tolist()):
            doc = int(np.searchsorted(words.first, w, "right")) - 1
            start, end = (int(letters[at] - letters[words.at[doc]]) for at in (words.start[w], words.end[w]))
            spans[doc].append({"start": start, "end": end, "probability": chance})
        return {"score": logistic(model.slope * raw + model.shift), "spans": spans}

    return add_columns(docs, "score double, spans array<struct<start: long, end: long, probability: double>>", score, text, (key,))


def toxicity(
    docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, key: str = "doc_id", text: str = "text", label: str = "toxic"
) -> DataFrame:
    """Train on at most about ``training_rows`` labelled documents, then score every document.

    Without labelled rows every document gets the same score.
    """
    return score_toxicity(docs, train_toxicity(*labelled_sample(docs, labels, label, training_rows, key, text)), key, text)
