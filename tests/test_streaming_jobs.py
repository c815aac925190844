"""Incremental jobs over a table's own files equal the batch jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelens.operators import cleaning
from carelens.operators.master import build_master
from carelens.plans import star
from carelens.sources import read_star, read_visits_raw
from carelens.streaming import jobs
from tests.compare import diff_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_streams_over_table_files(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    cleaned = cleaning.clean_visits(read_visits_raw(spark, data_dir))
    assert not diff_rows(_rows(jobs.stream_clean_visits(spark, data_dir)), _rows(cleaned))
    monthly = cleaned.where("appointment_date IS NOT NULL").groupBy("year", "month_num").agg(
        F.count("*"), F.coalesce(F.sum("revenue"), F.lit(0.0))
    )
    assert not diff_rows(_rows(jobs.stream_monthly_revenue(spark, data_dir)), _rows(monthly))
    t = read_star(spark, data_dir)
    billed = star.billing_by_month(t["billing"])
    assert not diff_rows(_rows(jobs.stream_billing_by_month(spark, data_dir)), _rows(billed))
    master = build_master(t["appointments"], t["patients"], t["clinicians"], t["billing"])
    assert not diff_rows(_rows(jobs.master_incremental_upsert(spark, data_dir)), _rows(master))
