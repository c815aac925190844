"""Exact nearest vectors by inner product, term at a time.

Every component of a vector is a term, and its candidates with their weights
are the term's postings. A query adds each of its weights times the postings
to one score per candidate; the best scores are then told apart by partition
selection. All queries meet all candidates: both are cut into groups of bounded
size, each pair of groups is one task's work, and a pair passes on no more than
the best few candidates of each query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from carelens.llm.vectors import finite, lengths, matrix, scaled
from carelens.session import checkpointed

# Components in a group of candidates and in a group of queries: 2 and 32 MB in a task.
CANDIDATE_VALUES = 1 << 18
QUERY_VALUES = 1 << 22


class Postings:
    """For every term the candidates that have it, and their weights."""

    def __init__(self, vectors: np.ndarray):
        self.size, self.kind, self.terms = len(vectors), vectors.dtype, []
        for weights in vectors.T:
            at = np.flatnonzero(weights)
            # A list that most candidates are in is kept whole, so that it needs no positions.
            at = slice(None) if 2 * len(at) > len(weights) else at
            self.terms.append((at, np.ascontiguousarray(weights[at])))

    def scores(self, query: np.ndarray) -> np.ndarray:
        """Inner product of one query with every candidate."""
        total = np.zeros(self.size, self.kind)
        for term in np.flatnonzero(query):
            at, weights = self.terms[term]
            total[at] += weights * query[term]
        return total


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the lower position."""
    if k < len(scores):
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above, level = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        return np.concatenate([above, level[: k - len(above)]])
    return np.arange(len(scores))


def _number_type(queries: np.ndarray, candidates: np.ndarray) -> type:
    """The smallest whole-number type that no score can leave."""
    most = max(1, queries.shape[1]) * int(np.abs(queries).max(initial=0)) * int(np.abs(candidates).max(initial=0))
    return np.int32 if most < 2**31 else np.int64 if most < 2**63 else object


def _own_group(n: int) -> Column:
    return F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")


def _all_groups(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every row that ``is_query`` marks.

    Components are multiplied by ``scale`` and rounded down; scores are exact.
    Candidates are all rows but the query's own, so a repeated row finds its
    copy. Columns: query_id, rank (from 1), the candidate's key, score. Ties go
    to the smaller key, NULL last. Fewer than ``k`` candidates are all returned.

    Vectors that are NULL or hold NULL or non-finite components take no part. A
    shorter vector counts as if it ended in zeros. A score beyond a long is an
    error. Other columns of ``vectors`` are ignored, whatever their names.
    """
    spark, kind = vectors.sparkSession, vectors.schema[key].dataType
    rows = vectors.where(finite(vector)).select(
        F.col(key).alias("id"), scaled(vector, scale).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    # Stored once: then a row's number is the same whenever a task runs again.
    rows = checkpointed(rows.withColumn("row", F.monotonically_increasing_id()), "vectors")
    sizes = rows.agg(F.sum(F.size("vector")), F.sum(F.when(F.col("asks"), F.size("vector"))), F.count_if("asks"), F.count("*")).first()
    # Rows without components count as well.
    blocks = 1 + (int(sizes[0] or 0) + int(sizes[3])) // CANDIDATE_VALUES
    asked = 1 + (int(sizes[1] or 0) + int(sizes[2])) // QUERY_VALUES
    queries = rows.where("asks").select("id", "vector", "row", _own_group(asked).alias("asked"), _all_groups(blocks).alias("block"))
    candidates = rows.select("id", "vector", "row", _all_groups(asked).alias("asked"), _own_group(blocks).alias("block"))

    schema = StructType([
        StructField("row", rows.schema["row"].dataType), StructField("query_id", kind), StructField("found", kind),
        *StructType.fromDDL("score long"),
    ])

    def search(asking: pa.Table, known: pa.Table) -> pa.Table:
        known = known.take(pc.sort_indices(known, [("id", "ascending"), ("row", "ascending")]))
        asking, known = asking.combine_chunks(), known.combine_chunks()
        lists = [t["vector"].combine_chunks() for t in (asking, known)]
        width = int(max(lengths(c).max(initial=0) for c in lists))
        wanted, stored = (matrix(c, width) for c in lists)
        numbers = _number_type(wanted, stored)
        wanted, postings = wanted.astype(numbers), Postings(stored.astype(numbers))
        own = {row: at for at, row in enumerate(known["row"].to_pylist())}
        asks, finds, scores = [], [], []
        for n, row in enumerate(asking["row"].to_pylist()):
            total = postings.scores(wanted[n])
            found = best(total, k + (row in own))
            found = found[found != own.get(row, -1)][:k] if row in own else found
            asks.append(np.full(len(found), n))
            finds.append(found)
            scores.append(total[found])
        asks, finds, scores = (np.concatenate(x or [np.zeros(0, np.int64)]) for x in (asks, finds, scores))
        return pa.table([
            asking["row"].take(asks), asking["id"].take(asks), known["id"].take(finds), pa.array(scores.tolist(), pa.int64()),
        ], schema.names)

    pairs = blocks * asked
    spread = [frame.repartition(pairs, "asked", "block").groupBy("asked", "block") for frame in (queries, candidates)]
    found = spread[0].cogroup(spread[1]).applyInArrow(search, schema)
    order = Window.partitionBy("row").orderBy(F.desc("score"), F.asc_nulls_last("found"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("found").alias(key), "score")
