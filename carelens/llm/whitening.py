"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X are never multiplied into a covariance. From a random
direction on, the products Xv and X'u alternate; each is one pass over the
distributed rows and returns a few numbers per task. They reduce X to a small
bidiagonal matrix, whose singular value decomposition yields the components and
the deviations along them. Each new vector on either side is orthogonalised
against all earlier ones.

A left vector u is as long as the table, so it isn't stored: it equals Xw for a
short w, and tasks work it out anew from their own rows. A lost executor
therefore takes no state with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelens.llm.vectors import finite, lengths, matrix, scaled
from carelens.session import checkpointed

# Directions whose deviation is below this share of the largest are rounding errors.
LEAST_SHARE = 1e-9
# A component is settled once what it lacks falls below this share of the largest deviation.
SETTLED = 1e-14
SEED = 7


def _number_type(most: int) -> type:
    return np.int64 if most < 2**63 else object


class Rows:
    """The distinct vectors, packed into blocks that tasks multiply as they are."""

    def __init__(self, vectors: DataFrame):
        types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.int64(), pa.binary()]
        names = ["n", "shortest", "longest", "sums", "largest", "block"]

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    sizes = lengths(batch["vector"])
                    block = matrix(batch["vector"], int(sizes.max()))
                    sums = [str(s) for s in block.astype(object).sum(0)]  # exact at any size
                    row = [len(sizes), int(sizes.min()), int(sizes.max()), sums, int(np.abs(block).max(initial=0)), block.tobytes()]
                    yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, types)], names)

        schema = "n long, shortest long, longest long, sums array<string>, largest long, block binary"
        self.blocks = checkpointed(vectors.select("vector").distinct().mapInArrow(pack, schema), "whitening")
        found = self.blocks.agg(F.sum("n"), F.min("shortest"), F.max("longest"), F.max("largest")).first()
        self.n, shortest, self.width, largest = (int(x or 0) for x in found)
        if shortest != self.width:
            raise ValueError(f"vectors have {shortest} to {self.width} components; whitening needs one length")
        sums = self.blocks.select(F.posexplode("sums").alias("at", "part"))
        sums = sums.groupBy("at").agg(F.sum(F.col("part").cast("decimal(38,0)")))
        self.kind = _number_type(2 * self.n * max(1, largest))
        self.sums = np.array([int(s) for _, s in sorted(sums.collect())], self.kind)

    def total(self, function: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum over all blocks of what ``function`` makes of a block's centred rows."""
        n, sums, width, kind = self.n, self.sums, self.width, self.kind

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = 0.0
            for batch in batches:
                for block in batch["block"]:
                    rows = np.frombuffer(block.as_buffer(), np.int64).reshape(-1, width)
                    found = found + function(((rows.astype(kind) * n - sums) / n).astype(float))
            yield pa.RecordBatch.from_arrays([pa.array([np.ravel(found).tolist()])], ["sums"])

        # As many tasks as the cluster runs at once, so what they return doesn't grow with the table.
        tasks = self.blocks.sparkSession.sparkContext.defaultParallelism
        parts = self.blocks.select("block").coalesce(tasks).mapInArrow(run, "sums array<double>").collect()
        return sum(np.array(part.sums) for part in parts)


def _apart(vector: np.ndarray, others: np.ndarray) -> np.ndarray:
    """``vector`` without its share in the orthonormal columns ``others``."""
    for _ in range(2):
        vector = vector - others @ (others.T @ vector)
    return vector


def bidiagonalise(rows: Rows, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` leading right singular vectors of the centred rows, as columns, and their singular values.

    Where no new direction follows (some components are equally strong, or
    nothing is left), the chain goes on from another random one. It ends when the
    leading components are settled, or when there are as many vectors as dimensions.
    """
    width, pick = rows.width, np.random.default_rng(SEED)
    scale = float(np.sqrt(rows.total(lambda x: np.sum(x * x))[0]))  # no singular value is larger
    right, left = np.zeros((width, 0)), np.zeros((width, 0))  # columns v, and w with u = Xw
    small = np.zeros((0, 0))
    v, beta = None, 0.0
    while right.shape[1] < width:
        if v is None:
            v = _apart(pick.standard_normal(width), right)
            v, beta = v / np.linalg.norm(v), 0.0
        w = v - beta * left[:, -1] if beta else v
        while True:  # u = Xv without earlier u; again if most of it goes, as rounding errors would stay
            found = rows.total(lambda x, w=w: np.append((x @ left).T @ (x @ w), np.sum((x @ w) ** 2)))
            shares, before = found[:-1], found[-1]
            w, rest = w - left @ shares, before - shares @ shares
            if rest > before / 2 or before <= (LEAST_SHARE * scale) ** 2:
                break
        alpha = float(np.sqrt(max(rest, 0.0)))
        small = np.pad(small, (0, 1))
        small[-2:-1, -1] = beta
        right = np.column_stack([right, v])
        if alpha <= LEAST_SHARE * scale:  # the rows have no extent along v
            left, v = np.column_stack([left, np.zeros(width)]), None
            continue
        small[-1, -1] = alpha
        left = np.column_stack([left, w / alpha])
        v = _apart(rows.total(lambda x: x.T @ (x @ left[:, -1])), right)
        beta = float(np.linalg.norm(v))
        v = v / beta if beta > LEAST_SHARE * scale else None
        if v is not None and len(small) > k and np.all(beta * np.abs(np.linalg.svd(small)[0][-1, :k]) <= SETTLED * scale):
            break
    _, values, turns = np.linalg.svd(small)
    return (right @ turns.T)[:, :k], values[:k]


@dataclass
class Whitening:
    """Learned from the distinct vectors. Components are columns, by falling variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray  # share of each component in the whole variance
    identity_error: float  # largest entry of the whitened covariance minus the identity


def train_whitening(vectors: DataFrame, k: int = 16, scale: int = 64, shift: int = 0, vector: str = "embedding") -> Whitening:
    """Learn up to ``k`` components from the distinct vectors of a table.

    Vectors are multiplied by ``scale``, rounded down and shifted. Those that are
    NULL or hold NULL or non-finite components are left out; all others must be of
    one length. There are fewer components than ``k`` if the vectors extend in
    fewer directions, none for a single vector or an empty table.
    """
    rows = Rows(vectors.where(finite(vector)).select(scaled(vector, scale, shift).alias("vector")))
    if rows.n == 0 or rows.width == 0:
        nothing = np.zeros(0)
        return Whitening(rows.n, rows.sums, np.zeros((rows.width, 0)), nothing, nothing, 0.0)
    components, values = bidiagonalise(rows, k)
    real = values > LEAST_SHARE * max(values[0], 1e-300)
    components, deviations = components[:, real], values[real] / np.sqrt(rows.n)
    if not real.any():
        return Whitening(rows.n, rows.sums, components, deviations, deviations, 0.0)
    whole = rows.total(lambda x: np.append(np.sum(x * x), (x @ components / deviations).T @ (x @ components / deviations))) / rows.n
    error = np.abs(whole[1:].reshape(len(deviations), -1) - np.eye(len(deviations))).max()
    return Whitening(rows.n, rows.sums, components, deviations, deviations**2 / whole[0], float(error))


def whiten(
    vectors: DataFrame, model: Whitening, scale: int = 64, shift: int = 0, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Every vector on the components, each divided by its deviation.

    Columns: the key; deviation, the exact sum over dimensions of (n * x - sum)
    squared; whitened, one number per component. Repeated rows and NULL keys each
    give a row; vectors that training leaves out give none. Other columns are
    ignored, whatever their names.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch["vector"], len(model.sums))
            largest = int(np.abs(rows).max(initial=0))
            away = rows.astype(_number_type(2 * model.n * max(1, largest))) * model.n - model.sums
            kind = _number_type(max(1, rows.shape[1]) * int(np.abs(away).max(initial=0)) ** 2)
            apart = (away.astype(kind) ** 2).sum(1).tolist() if rows.shape[1] else [0] * len(rows)
            white = (away / model.n).astype(float) @ model.components / model.deviations
            at = pa.array(np.arange(len(rows) + 1) * white.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["_key"], pa.array(apart, pa.decimal128(38, 0)), pa.ListArray.from_arrays(at, white.ravel())], schema.names
            )

    rows = vectors.where(finite(vector)).select(F.col(key).alias("_key"), scaled(vector, scale, shift).alias("vector"))
    schema = StructType([rows.schema["_key"], *StructType.fromDDL("deviation decimal(38,0), whitened array<double>")])
    return rows.mapInArrow(run, schema).withColumnRenamed("_key", key)
