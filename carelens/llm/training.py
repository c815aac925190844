"""Bounded labelled samples and calibration for the classifiers trained here."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.text import sampled

# Labelled documents that a classifier learns from, at most about.
TRAINING_ROWS = 8_000


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, most_rows: int = TRAINING_ROWS, key: str = "doc_id", text: str = "text",
    also: str | None = None,
) -> tuple[pa.Array, np.ndarray] | tuple[pa.Array, np.ndarray, pa.Array]:
    """Texts and 0/1 labels of about ``most_rows`` labelled documents, chosen by a hash of the key.

    Rows without a label are left out; a key labelled twice counts as 1 if either label is.
    Of rows that share a key the least text is taken, so the sample stays small however often a key repeats.
    With ``also``, that column's values for the same rows come third; they are null if there is no such column.
    """
    labels = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    labels = labels.groupBy(F.col(key).alias("_key")).agg(F.max(F.col(label).cast("int")).alias("_label"))
    share = min(1.0, most_rows / max(1, labels.count()))
    chosen = labels if share == 1.0 else labels.where(sampled("_key", share))
    more = F.col(also) if also in docs.columns else F.lit(None).cast("long")
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"), more.alias("_also")).join(F.broadcast(chosen), "_key")
    rows = rows.groupBy("_key", "_label").agg(F.min(F.struct(F.col("_text").isNull(), "_text", "_also")).alias("_row"))
    rows = rows.select("_key", "_label", "_row._text", "_row._also")
    table = rows.toArrow().sort_by("_key").combine_chunks()  # one order in every run
    texts = table["_text"].combine_chunks()
    marks = table["_label"].to_numpy().astype(float)
    return (texts, marks) if also is None else (texts, marks, table["_also"].combine_chunks())


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def log_odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


def calibration(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift that turn a raw score into the log odds of label 1 (Platt scaling)."""
    n1, n0 = y.sum(), len(y) - y.sum()
    target = np.where(y > 0, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    features = np.stack([x, np.ones_like(x)], 1)
    weights = np.array([0.0, np.log((n1 + 1) / (n0 + 1))])
    for _ in range(steps if len(y) else 0):
        p = logistic(features @ weights)
        slope = features.T @ (target - p) - 1e-3 * weights
        weights = weights + np.linalg.solve((features.T * (p * (1 - p))) @ features + 1e-3 * np.eye(2), slope)
    return float(weights[0]), float(weights[1])
