"""Approximate results within their bounds, empty inputs, sinks and plan shape."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from carelens import schemas
from carelens.operators import cleaning
from carelens.plans import bi, dashboard, jobs, reports
from carelens.sources import read_csv_table, read_visits_raw, write_csv
from tests.compare import diff_rows


@pytest.fixture(scope="module")
def visits(spark, data_root):
    return cleaning.clean_visits(read_visits_raw(spark, f"{data_root}/sf0.01")).cache()


def test_empty_input(spark):
    v = cleaning.clean_visits(spark.createDataFrame([], schemas.VISITS_RAW))
    s = reports.executive_summary(v).first()
    assert s.total_appointments == 0 and s.total_revenue == 0 and s.most_active_department is None
    assert dashboard.yoy_kpis(v).count() == 0
    profile = bi.dataset_profile(v).collect()
    assert len(profile) == 24 and {r.row_count for r in profile} == {0}
    assert [r.data_type for r in profile][:3] == ["string", "date", "string"]
    assert dashboard.weekday_month_heatmap(v).where(F.col("Jan").isNull()).count() == 7
    assert dashboard.financial_kpis(v).first().collection_pct == 0.0


def test_shares_sum_to_one(visits):
    for frame, col in (
        (dashboard.type_breakdown(visits), "share"),
        (dashboard.age_distribution(visits), "share"),
        (reports.referral_share(visits), "Share"),
        (dashboard.payment_distribution(visits), "share"),
    ):
        assert frame.agg(F.sum(col)).first()[0] == pytest.approx(1.0)


def test_leakage_laws(visits):
    k = dashboard.financial_kpis(visits).first()
    from carelens.plans import analyses

    total = analyses.revenue_leakage(visits).agg(F.sum("Total_Leakage_INR")).first()[0]
    assert k.leakage == pytest.approx(total)
    w = {r.step: r for r in dashboard.revenue_waterfall(visits).collect()}
    assert w[4].running == w[3].running
    drill = dashboard.department_city_drilldown(visits)
    total_row = drill.where(F.col("level") == "all").first()["count"]
    assert drill.where(F.col("level") == "department").agg(F.sum("count")).first()[0] == total_row


def test_bi_extract_csv_round_trip(spark, visits, scratch):
    extract = bi.bi_export(visits)
    write_csv(extract, f"{scratch}/bi")
    back = read_csv_table(spark, f"{scratch}/bi", schemas.BI_EXTRACT)
    assert back.columns == extract.columns
    assert not diff_rows([tuple(r) for r in back.collect()], [tuple(r) for r in extract.collect()])
    assert extract.where(F.col("city").rlike(r"^\s|\s$")).count() == 0


def test_cleaned_table_csv_round_trip_reads_booleans(spark, visits, scratch):
    write_csv(visits, f"{scratch}/v")
    back = read_csv_table(spark, f"{scratch}/v", schemas.VISITS)
    assert not diff_rows([tuple(r) for r in back.collect()], [tuple(r) for r in visits.collect()])


def test_plans_have_no_python_and_prune_columns(spark, small_dir):
    for name in ("clean_visits", "department_performance", "financial_table", "build_master", "therapist_scorecard"):
        plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan, name
    q1 = jobs.department_performance(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in q1
    medians = cleaning.fee_medians(read_visits_raw(spark, small_dir))
    scan = medians._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<appointment_type:string,session_fee:double>" in scan


def test_views_answer_sql(spark, visits):
    from carelens.plans import analyses
    from carelens.sources import register_views

    register_views(spark, {"clinic_data": visits})
    got = spark.sql(
        "SELECT department AS Department_Name, count(patient_id) AS Total_Appointments, "
        "sum(revenue) AS Total_Revenue FROM clinic_data WHERE year = 2024 GROUP BY department"
    )
    assert not diff_rows([tuple(r) for r in got.collect()],
                         [tuple(r) for r in analyses.department_performance(visits).collect()])
