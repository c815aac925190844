"""Text quality from a factorisation machine.

Each document is a sparse vector of hashed words, structure statistics and the
length that its table states. The machine scores it with a weight per feature and a
low-rank weight per pair of features; the sum-of-squares identity

    sum over pairs <v_i, v_j> x_i x_j = 1/2 sum over k ((sum v_ik x_i)^2 - sum v_ik^2 x_i^2)

makes that linear in the number of features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.text import SOLID, add_columns, slices, split_words
from carelens.llm.training import TRAINING_ROWS, labelled_sample, log_odds, logistic

# Hashed words share this many weights.
WORD_BUCKETS = 1 << 14
STRUCTURE = (
    "constant", "length", "words", "word length", "upper case", "digits", "symbols", "punctuation", "bars",
    "beyond ASCII", "lines", "line length", "repeated words", "repeated neighbours", "one-letter words",
    "stated length",
)


def document_features(
    column: pa.Array, dtype=np.float32, stated: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Structure statistics per document; bucket, weight and document of each distinct word.

    ``stated`` holds the characters that each document is said to have; where it is missing they are counted.
    """
    chars = pc.fill_null(pc.utf8_length(column), 0).cast(pa.float64())
    chars = chars if stated is None else pc.coalesce(stated.cast(pa.float64()), chars)
    words = split_words(column, SOLID, lower=False)
    data, at, docs = words.data, words.at, len(column)
    size = np.maximum(np.diff(at), 1)
    kinds = np.cumsum(np.vstack([np.zeros((1, 7), np.int32), _KIND[data]]), axis=0, dtype=np.int32)
    kinds = np.diff(kinds[at], axis=0) / size[:, None]
    doc, count = words.doc(), np.maximum(words.count, 1)
    hashes = words.hashes()
    bucket = (hashes >> np.uint64(50)).astype(np.int64)
    pair, seen = np.unique(doc * WORD_BUCKETS + bucket, return_counts=True)
    owner, bucket = pair // WORD_BUCKETS, pair % WORD_BUCKETS
    distinct = np.bincount(owner, minlength=docs)
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
    lines = kinds[:, 6] * size + 1
    length = words.end - words.start
    structure = np.stack([
        np.ones(docs), np.log1p(np.diff(at)) / 10, np.log1p(words.count) / 10,
        np.bincount(doc, length, docs) / count / 10, *kinds[:, :6].T,
        np.log1p(lines) / 10, np.log1p(size / lines) / 10, 1 - distinct / count,
        np.bincount(doc, same, docs) / count, np.bincount(doc, length == 1, docs) / count,
        np.log1p(np.maximum(chars.to_numpy(zero_copy_only=False), 0)) / 10,
    ], 1)
    weight = np.sqrt(seen / count[owner])  # squares sum to about one per document
    return structure.astype(dtype), bucket, weight.astype(dtype), owner


def _kinds() -> np.ndarray:
    """Per byte: upper case, digit, symbol, punctuation, bar, beyond ASCII, line feed."""
    out = np.zeros((256, 7), np.int32)
    for b in range(256):
        c = chr(b)
        out[b] = [b < 128 and c.isupper(), b < 128 and c.isdigit(), c in "#*$%&<>=@^~_\\{}[]", c in ".,;:!?", c == "|", b >= 128, c == "\n"]
    return out


_KIND = _kinds()


@dataclass
class QualityModel:
    """Weights and factors of the structure statistics, then of the word buckets."""

    linear: np.ndarray
    factors: np.ndarray
    prior: float = 0.0

    def raw(self, structure, bucket, weight, owner) -> tuple[np.ndarray, np.ndarray]:
        """Log odds per document, and the sums of factors that they rest on."""
        n, m = structure.shape
        word = m + bucket
        total = structure @ self.linear[:m] + np.bincount(owner, weight * self.linear[word], n) + self.prior
        sums = structure @ self.factors[:m]
        squares = structure**2 @ self.factors[:m] ** 2
        for k in range(self.factors.shape[1]):
            part = weight * self.factors[word, k]
            sums[:, k] += np.bincount(owner, part, n)
            squares[:, k] += np.bincount(owner, part**2, n)
        return total + 0.5 * (sums**2 - squares).sum(1), sums


def train_quality(
    texts: pa.Array, labels: np.ndarray, stated: pa.Array | None = None,
    rank: int = 4, passes: int = 60, rate: float = 0.1, ridge: float = 1e-4, seed: int = 7,
) -> QualityModel:
    """Fit by Adagrad over slices of the sample; the seed fixes the first factors."""
    random = np.random.default_rng(seed)
    m = len(STRUCTURE)
    model = QualityModel(np.zeros(m + WORD_BUCKETS), random.normal(0, 0.05, (m + WORD_BUCKETS, rank)))
    parts, row = [], 0
    stated = pa.nulls(len(texts), pa.int64()) if stated is None else stated
    for part in slices([pa.RecordBatch.from_arrays([texts, stated], ["text", "stated"])], "text", most=1 << 20):
        parts.append((document_features(part["text"], np.float64, part["stated"]), labels[row : row + part.num_rows]))
        row += part.num_rows
    if not row or labels.min() == labels.max():
        model.factors[:] = 0
        model.prior = float(log_odds((labels.sum() + 1) / (row + 2)))
        return model
    model.prior = float(log_odds(labels.mean()))
    moved_linear, moved_factors = np.full(m + WORD_BUCKETS, 1e-6), np.full(model.factors.shape, 1e-6)
    for _ in range(passes):
        for (structure, bucket, weight, owner), y in parts:
            raw, sums = model.raw(structure, bucket, weight, owner)
            error = (y - logistic(raw)) / len(y)
            word = m + bucket
            pull = error[owner] * weight
            slope = np.concatenate([structure.T @ error, np.bincount(bucket, pull, WORD_BUCKETS)]) - ridge * model.linear
            steep = np.empty_like(model.factors)
            own = np.concatenate([(structure**2).T @ error, np.bincount(bucket, pull * weight, WORD_BUCKETS)])
            for k in range(rank):
                shared = np.concatenate([
                    structure.T @ (error * sums[:, k]), np.bincount(bucket, pull * sums[owner, k], WORD_BUCKETS)
                ])
                steep[:, k] = shared - own * model.factors[:, k] - ridge * model.factors[:, k]
            moved_linear += slope**2
            moved_factors += steep**2
            model.linear += rate * slope / np.sqrt(moved_linear)
            model.factors += rate * steep / np.sqrt(moved_factors)
    return model


def score_quality(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text", stated: str = "n_chars") -> DataFrame:
    """The key and a quality score (0 to 1) of every whole text.

    Null and empty texts are scored as documents without words. Repeated rows each give a row.
    The column ``stated`` may be missing.
    """
    small = QualityModel(model.linear.astype(np.float32), model.factors.astype(np.float32), model.prior)

    def score(part: pa.RecordBatch) -> dict:
        return {"score": logistic(small.raw(*document_features(part[text], stated=part[stated]))[0].astype(float))}

    docs = docs if stated in docs.columns else docs.withColumn(stated, F.lit(None).cast("long"))
    return add_columns(docs, "score double", score, text, (key,), (stated,))


def quality(
    docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, key: str = "doc_id", text: str = "text", label: str = "quality",
    stated: str = "n_chars",
) -> DataFrame:
    """Train on at most about ``training_rows`` labelled documents, then score every document.

    Without labelled rows every document scores one half.
    """
    return score_quality(docs, train_quality(*labelled_sample(docs, labels, label, training_rows, key, text, stated)), key, text, stated)
