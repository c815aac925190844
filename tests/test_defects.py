"""Planted defects are found by the audit, whatever the partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelens.operators import cleaning
from tests.defects import inject_defects
from carelens.sources import read_visits_raw
from tests.compare import diff_rows


@pytest.fixture(scope="module")
def clean(spark, data_root):
    return cleaning.clean_visits(read_visits_raw(spark, f"{data_root}/sf0.01")).cache()


def test_injection_does_not_depend_on_partitioning(clean):
    a = inject_defects(clean, seed=5)
    b = inject_defects(clean.repartition(7), seed=5)
    assert not diff_rows([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()])


def test_audit_finds_planted_defects(clean):
    dirty = inject_defects(clean, seed=9).cache()
    raw = dirty.select([c for c in dirty.columns if not c.startswith("_planted_")])
    audit = {r.measure: r.row_count for r in cleaning.cleaning_audit(raw).collect()}
    planted = dirty.agg(*[F.count_if(F.col(c)).alias(c) for c in dirty.columns if c.startswith("_planted_")]).first()
    # The clean table has no day-first text, negative fee or impossible age.
    assert audit["Date Format (DD/MM/YYYY)"] == planted["_planted_day_first"]
    assert audit["Negative Session Fees"] == planted["_planted_negative_fee"]
    assert audit["Invalid Age (Dropped)"] == planted["_planted_bad_age"]
    valid = dirty.where(cleaning.valid_age())
    assert audit["Missing Therapist Names"] == valid.where(F.col("therapist_name").isNull()).count()
    assert audit["Invalid Satisfaction Scores"] == valid.where(F.col("_planted_unattended_score")).count()
    repeats_of_valid = valid.where(F.col("_planted_repeat")).count()
    assert audit["Exact Duplicate Rows"] >= repeats_of_valid
    assert audit["Rows Before"] - audit["Invalid Age (Dropped)"] - audit["Exact Duplicate Rows"] == audit["Rows After"]
    assert 0.02 < planted["_planted_day_first"] / clean.count() < 0.08
