"""Stages of the corpus pipeline on small rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelens.llm import queries
from tests.llm.test_operators import ITEM, prose

CLEAN, OTHER = prose(11, 80), prose(12, 80)
BAD = " ".join(["grumblewort"] + [prose(13, 40)])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels and a benchmark: texts with an invented insult are toxic, texts of symbols are poor."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    ids = range(1000, 1300)
    labels = [(n, int(n % 3 == 0), int(n % 4 != 0)) for n in ids]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", ITEM)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def training_rows():
    return [
        (n, ("grumblewort " if n % 3 == 0 else "") + prose(n, 40) + (" ## $$ || %%" * 20 if n % 4 == 0 else ""), "a")
        for n in range(1000, 1300)
    ]


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, _row string").repartition(3)


def kept(frame, below=1000):
    rows = frame.where(F.col("doc_id").isNull() | (F.col("doc_id") < below)).collect()
    return sorted((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in rows)


def test_one_row_of_each_group_stays(spark, folder):
    rows = [
        (1, CLEAN, "a"), (1, CLEAN, "b"), (2, CLEAN, "a"),  # a repeated row and a copy
        (3, OTHER, "a"), (3, CLEAN, "a"),  # an id with two texts, one of them a copy
        (4, None, "a"), (5, "", "a"), (6, prose(14, 80), None),
    ]
    left = kept(queries.drop_near_duplicates(spark, table(spark, rows), folder))
    assert left == [(True, 1, CLEAN), (True, 3, OTHER), (True, 4, ""), (True, 6, prose(14, 80))]


def test_rows_without_an_id_are_judged_by_their_text(spark, folder):
    rows = [(None, BAD, "a"), (None, CLEAN, "a"), (7, BAD, "a"), (7, CLEAN, "a")]
    left = kept(queries.drop_toxic(spark, table(spark, rows + training_rows()), folder))
    assert left == [(False, 0, CLEAN), (True, 7, CLEAN)]
    rows = [(None, CLEAN + " ## $$ || %%" * 30, "a"), (None, CLEAN, "a"), (8, OTHER, "a")]
    left = kept(queries.drop_poor(spark, table(spark, rows + training_rows()), folder))
    assert left == [(False, 0, CLEAN), (True, 8, OTHER)]
    rows = [(None, ITEM, "a"), (None, CLEAN, "a"), (9, ITEM, "a"), (9, None, "a")]
    left = kept(queries.drop_contaminated(spark, table(spark, rows), folder))
    assert left == [(False, 0, CLEAN), (True, 9, "")]


@pytest.mark.parametrize("stage", ["drop_toxic", "drop_poor", "drop_near_duplicates", "drop_contaminated", "pack"])
def test_stages_take_an_empty_table(spark, folder, stage):
    assert getattr(queries, stage)(spark, table(spark, []), folder).count() == 0
