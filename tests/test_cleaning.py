"""Cleaning rules on hand-derived edge rows, and the audit's law on real tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from carelens import schemas
from carelens.operators import cleaning
from carelens.plans import analyses, dashboard, pipeline, reports
from carelens.sources import read_visits_raw
from tests.fixtures import EDGE_ROWS, raw_frame


@pytest.fixture(scope="module")
def edge_clean(spark):
    return cleaning.clean_visits(raw_frame(spark)).cache()


def test_edge_rows_survive_as_expected(edge_clean):
    rows = {(r.patient_id, r.date_fixed_flag): r for r in edge_clean.collect()}
    assert len(rows) == 5
    first = rows[("P1", False)]
    assert first.appointment_date == dt.date(2023, 1, 1) and first.is_weekend and first.age_group == "18-25"
    assert ("P1", True) in rows
    p2 = rows[("P2", True)]
    assert p2.appointment_date == dt.date(2024, 4, 3)
    assert p2.session_fee == 650.5 and p2.therapist_name == "A" and p2.revenue == 650.5
    p4 = rows[("P4", False)]
    assert p4.satisfaction_score is None and p4.age_group == "56+"
    p5 = rows[("P5", False)]
    assert p5.session_fee == 0.0 and p5.therapist_name is None and p5.age_group == "18-25"
    assert {r.patient_id for r in rows.values()} == {"P1", "P2", "P4", "P5"}


def test_columns_and_types(edge_clean):
    assert edge_clean.schema.fieldNames() == schemas.VISITS.fieldNames()
    assert [f.dataType for f in edge_clean.schema.fields] == [f.dataType for f in schemas.VISITS.fields]


def test_median_counts_dropped_rows(spark):
    med = {r.appointment_type: r for r in cleaning.fee_medians(raw_frame(spark)).collect()}
    assert med["Follow-up"].median_fee == 650.5
    assert med["Follow-up"].fee_count == 6 and med["Follow-up"].negative_count == 1
    assert med["Crisis Intervention"].median_fee is None and med["Crisis Intervention"].negative_count == 1


def test_audit_on_edge_rows(spark):
    audit = {r.measure: r.row_count for r in cleaning.cleaning_audit(raw_frame(spark)).collect()}
    assert audit == {
        "Rows Before": 8,
        "Rows After": 5,
        "Rows Dropped": 3,
        "Date Format (DD/MM/YYYY)": 2,
        "Negative Session Fees": 2,
        "Invalid Age (Dropped)": 2,
        "Missing Therapist Names": 2,
        "Invalid Satisfaction Scores": 1,
        "Exact Duplicate Rows": 1,
    }


def test_repeats_are_looked_for_after_one_shuffle(spark):
    # Before the shuffle, a task would have to remember every booking it scans.
    plan = cleaning.clean_visits(raw_frame(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]


@pytest.mark.parametrize("rows", [EDGE_ROWS, []], ids=["edge", "empty"])
def test_a_run_stores_the_cleaned_table_once(spark, scratch, rows):
    raw = raw_frame(spark, rows)
    cleaned, audit = pipeline.clean_and_audit(spark, raw, scratch)
    assert sorted(os.listdir(scratch)) == ["cleaning_audit", "visits"]
    assert cleaned.count() == cleaning.clean_visits(raw).count() and audit.collect() == cleaning.cleaning_audit(raw).collect()


def test_audit_on_empty_input_is_zeros(spark):
    empty = spark.createDataFrame([], schemas.VISITS_RAW)
    audit = cleaning.cleaning_audit(empty).collect()
    assert len(audit) == 9 and all(r.row_count == 0 for r in audit)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_law_on_tables(spark, data_root, folder):
    raw = read_visits_raw(spark, f"{data_root}/{folder}")
    audit = {r.measure: r.row_count for r in cleaning.cleaning_audit(raw).collect()}
    assert audit["Rows Before"] == raw.count()
    assert audit["Rows After"] == cleaning.clean_visits(raw).count()
    assert audit["Rows Before"] - audit["Invalid Age (Dropped)"] - audit["Exact Duplicate Rows"] == audit["Rows After"]


def test_headline_figures_on_edge_rows(edge_clean):
    k = dashboard.financial_kpis(edge_clean).first()
    assert (k.total_revenue, k.total_billed, k.leakage) == (1850.5, 2650.5, 800.0)
    s = reports.executive_summary(edge_clean).first()
    assert s.total_appointments == 5 and s.attendance_rate == pytest.approx(0.8)
    assert s.avg_satisfaction == pytest.approx(14 / 3) and s.avg_wait == pytest.approx(3.6)


def test_retention_weekend_and_wait_buckets(edge_clean):
    ret = {r.Retention_Category: r.Total_Patients for r in analyses.patient_retention(edge_clean).collect()}
    assert ret == {analyses.SINGLE_VISIT: 3, analyses.RETURNING: 1}
    days = {r.Day_Type: r.Total_Appointments for r in analyses.weekend_vs_weekday(edge_clean).collect()}
    assert days["Weekend"] == 3
    waits = {r.Wait_Time_Bucket: r.Patient_Count for r in analyses.wait_time_distribution(edge_clean).collect()}
    assert waits == {analyses.WAIT_FAST: 3, analyses.WAIT_STANDARD: 1, analyses.WAIT_DELAYED: 1}


def test_weekly_revenue_pairs_calendar_year_with_iso_week(edge_clean):
    weeks = {(r.year, r.week): r.revenue for r in dashboard.weekly_revenue(edge_clean).collect()}
    assert weeks[(2023, 52)] == 1200.0
    assert weeks[(2024, 1)] == 0.0
    assert weeks[(2024, 14)] == 650.5
    iso = {(r.year, r.week) for r in dashboard.weekly_revenue(edge_clean, iso_year=True).collect()}
    assert (2022, 52) in iso and (2025, 1) in iso


def test_missing_required_column_is_named(spark):
    raw = raw_frame(spark).drop("session_fee")
    with pytest.raises(ValueError, match="session_fee"):
        cleaning.clean_visits(raw)


def test_filters_apply_after_cleaning(edge_clean):
    sel = dashboard.apply_filters(edge_clean, years=[2024], cities=["All Cities"], departments=[])
    assert {r.patient_id for r in sel.collect()} == {"P2", "P4", "P5"}
    assert dashboard.apply_filters(edge_clean, years=["Both"]).count() == 5
    assert dashboard.apply_filters(edge_clean, cities=["Nowhere"]).count() == 0
    assert dashboard.apply_filters(edge_clean, departments=["Depression"]).where(F.col("year").isNull()).count() == 0


def test_large_lookups_take_the_join_path(spark):
    # Made-up lookups with more keys than a literal map holds.
    from carelens.operators.small import MAX_LITERAL_ROWS

    n = MAX_LITERAL_ROWS + 50
    medians = spark.createDataFrame(
        [(f"type-{i}", float(i)) for i in range(n)] + [("Follow-up", 650.5)], "appointment_type string, median_fee double"
    )
    donors = spark.createDataFrame(
        [(f"X{i}", f"Name {i}") for i in range(n)] + [("T01", "A")], "therapist_id string, donor_name string"
    )
    parsed = cleaning.parse_dates(raw_frame(spark))
    fixed = cleaning.backfill_names(cleaning.impute_negative_fees(parsed, medians), donors)
    rows = {r.patient_id: r for r in fixed.collect()}
    assert rows["P2"].session_fee == 650.5 and rows["P2"].therapist_name == "A"
    assert rows["P5"].session_fee == 0.0 and rows["P5"].therapist_name is None
    assert fixed.columns == parsed.columns


def test_strict_mode_rejects_unreadable_days(spark):
    good = raw_frame(spark)
    assert cleaning.clean_visits(good, strict=True).count() == 5
    # A made-up row with a junk day text.
    bad = raw_frame(spark, [("P7", "TBC", "T01", "A", "Follow-up", 30, True, 600.0, "Paid", 4.0, 2)])
    with pytest.raises(ValueError, match="TBC"):
        cleaning.clean_visits(good.unionByName(bad), strict=True)
    assert cleaning.clean_visits(good.unionByName(bad)).where(F.col("appointment_date").isNull()).count() == 1
