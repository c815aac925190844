"""Vector search and whitening against plain numpy, on small vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelens.llm import search, whitening

SCHEMA = "vec_id long, embedding array<float>, row string, score string"
NAN, INF = float("nan"), float("inf")
ODD = [(None, [0.5, 0.25]), (900, None), (901, [0.5, None]), (902, [NAN, 0.5]), (903, [INF, 0.5])]


def table(spark, rows):
    return spark.createDataFrame([(*row, "a", "b") for row in rows], SCHEMA).repartition(3)


def made_up(count: int, width: int, seed: int = 1) -> list[tuple[int, list[float]]]:
    # Many exact ties: components take few values, and some are zero.
    values = np.random.default_rng(seed).integers(-3, 4, (count, width)) / 8
    return [(n, row.tolist()) for n, row in enumerate(values)]


def expected(rows, asks, k, scale=256):
    whole = [(i, [int(np.floor(scale * np.float32(x))) for x in v]) for i, v in rows]
    out = []
    for own, (query, vector) in enumerate(whole):
        if query is not None and asks(query):
            scores = [(-sum(a * b for a, b in zip(vector, v)), i is None, i or 0, i) for n, (i, v) in enumerate(whole) if n != own]
            out += [(query, rank + 1, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=repr)


def found(frame):
    return sorted(map(tuple, frame.select("query_id", "rank", "vec_id", "score").collect()), key=repr)


@pytest.mark.parametrize("count, k", [(300, 5), (4, 5), (1, 5), (60, 1)])
def test_nearest_vectors_are_exact(spark, count, k):
    rows = made_up(count, 6)
    got = search.nearest_vectors(table(spark, rows), F.col("vec_id") % 7 == 0, k)
    assert found(got) == expected(rows, lambda i: i % 7 == 0, k)


def test_vectors_that_take_no_part_and_repeated_rows(spark):
    rows = [*made_up(20, 2), (3, [0.375, 0.375]), (3, [0.375, 0.375]), *ODD]
    usable = [row for row in rows if row[0] is None or row[0] < 900]
    got = search.nearest_vectors(table(spark, rows), F.col("vec_id") == 3, 4)
    assert found(got) == expected(usable, lambda i: i == 3, 4)


def test_search_in_many_groups(spark, monkeypatch):
    monkeypatch.setattr(search, "CANDIDATE_VALUES", 100)
    monkeypatch.setattr(search, "QUERY_VALUES", 50)
    rows = made_up(200, 4)
    got = search.nearest_vectors(table(spark, rows), F.col("vec_id") % 5 == 0, 6)
    assert found(got) == expected(rows, lambda i: i % 5 == 0, 6)


def test_large_components_and_vectors_of_unlike_length(spark):
    rows = [(0, [3e6, 1.0]), (1, [2e6]), (2, [-5e6, 4.0, 1.0]), (3, [])]
    got = search.nearest_vectors(table(spark, rows), F.col("vec_id") == 0)
    assert found(got) == expected(rows, lambda i: i == 0, 5)


def test_search_in_an_empty_table(spark):
    assert found(search.nearest_vectors(table(spark, []), F.lit(True))) == []
    assert found(search.nearest_vectors(table(spark, ODD[1:]), F.lit(True))) == []


def check_whitening(spark, rows, k, scale=64, shift=1_000_000):
    vectors = table(spark, rows)
    model = whitening.train_whitening(vectors, k, scale, shift)
    got = whitening.whiten(vectors, model, scale, shift).collect()
    usable = [(i, v) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v)]
    x = np.floor(scale * np.array([v for _, v in usable], np.float32).astype(float)).astype(np.int64) + shift
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    centred = distinct - sums / n
    covariance = centred.T @ centred / n
    values = np.linalg.eigvalsh(covariance)[::-1]
    rank = int((values > 1e-12 * values[0]).sum())
    size = min(k, rank)

    assert model.n == n and model.components.shape[1] == size
    assert np.allclose(model.deviations**2, values[:size], rtol=1e-10)
    assert np.allclose(covariance @ model.components, model.components * values[:size], atol=1e-9 * values[0])
    assert np.allclose(model.explained, values[:size] / values.sum(), rtol=1e-10)
    assert model.identity_error < 1e-9
    by_key = sorted(((r.vec_id, int(r.deviation), r.whitened) for r in got), key=repr)
    white = (x - sums / n) @ model.components / model.deviations
    expected = sorted(((i, int(d), w) for (i, _), d, w in zip(usable, ((n * x - sums) ** 2).sum(1), white.tolist())), key=repr)
    assert [row[:2] for row in by_key] == [row[:2] for row in expected]
    assert np.allclose([row[2] for row in by_key], [row[2] for row in expected], atol=1e-9)


def test_whitening_matches_a_full_decomposition(spark):
    numbers = np.random.default_rng(3).standard_normal((400, 9)) * np.linspace(0.1, 1, 9)
    rows = [(n, v.tolist()) for n, v in enumerate(numbers)]
    rows += [(5, rows[5][1])] * 300 + [(None, rows[6][1]), (900, None), (901, [None] * 9), (902, [NAN] * 9), (903, [INF] * 9)]
    check_whitening(spark, rows, 4)
    check_whitening(spark, rows, 16)


def test_whitening_where_components_are_equal_or_missing(spark):
    cross = [(n, v) for n, v in enumerate([[1.0, 0, 0, 2], [-1, 0, 0, 2], [0, 1, 0, 2], [0, -1, 0, 2], [0, 0, 1, 2], [0, 0, -1, 2]])]
    check_whitening(spark, [(n, [float(x) for x in v]) for n, v in cross], 16)  # three equal ones, and a constant
    check_whitening(spark, [(1, [0.5, 2.0]), (2, [0.25, 1.0])], 16)


def test_whitening_without_extent(spark):
    for rows in ([], [(1, [0.5, 0.25])], [(1, [0.5, 0.25]), (2, [0.5, 0.25])], [(1, None)]):
        model = whitening.train_whitening(table(spark, rows))
        assert model.components.shape[1] == 0 and model.identity_error == 0
        assert [r.whitened for r in whitening.whiten(table(spark, rows), model).collect()] == [[]] * sum(v is not None for _, v in rows)


def test_whitening_needs_one_length(spark):
    with pytest.raises(ValueError, match="1 to 2 components"):
        whitening.train_whitening(table(spark, [(1, [0.5]), (2, [0.5, 1.0])]))
