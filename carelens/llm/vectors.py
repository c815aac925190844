"""Integer vectors from embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def _is_number(component: Column) -> Column:
    return component.isNotNull() & ~F.isnan(component) & (F.abs(component) != float("inf"))


def finite(vector: str) -> Column:
    """True for vectors that are there and hold neither nulls nor infinite or undefined numbers."""
    return F.coalesce(F.forall(F.col(vector).cast("array<double>"), _is_number), F.lit(False))


def scaled(vector: str, scale: int, shift: int = 0) -> Column:
    """Every component times ``scale``, rounded down, plus ``shift``, as longs."""
    return F.transform(F.col(vector).cast("array<double>"), lambda c: F.floor(c * float(scale)) + F.lit(shift).cast("long"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of long lists as rows of ``width`` numbers; shorter ones end in zeros."""
    values, at = column.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(lengths(column))])
    if len(values) == len(column) * width:
        return values.reshape(-1, width)
    out = np.zeros((len(column), width), np.int64)
    row = np.repeat(np.arange(len(column)), np.diff(at))
    out[row, np.arange(len(values)) - at[row]] = values
    return out


def lengths(column: pa.Array) -> np.ndarray:
    """Number of components of each vector."""
    return column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
