"""Reports over hand-worked logs: undated bookings, status spellings, written outputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from carelens.operators import cleaning
from carelens.plans import analyses, dashboard, jobs, reports
from tests.fixtures import EDGE_ROWS, raw_frame


def _log(spark, *rows):
    return cleaning.clean_visits(raw_frame(spark, rows))


def test_monthly_pivot_without_dated_bookings_has_only_the_total_row(spark):
    undated = _log(spark, ("P1", "unknown", "T01", "A", "Follow-up", 25, True, 600.0, "Paid", 5.0, 3))
    assert [tuple(r) for r in reports.monthly_trend_pivot(undated).collect()] == [("Grand Total",)]


def test_monthly_pivot_adds_up(spark):
    rows = reports.monthly_trend_pivot(_log(spark, *EDGE_ROWS)).collect()
    total = {r.Month: r for r in rows}["Grand Total"]
    assert total.Appts_2024 == sum(r.Appts_2024 or 0 for r in rows if r.Month != "Grand Total") == 3
    assert rows[-1].Month == "Grand Total"


def test_financial_table_keeps_statuses_that_differ_in_case_apart(spark):
    table = dashboard.financial_table(_log(
        spark,
        ("P1", "2024-01-01", "T01", "A", "Follow-up", 25, True, 600.0, "Paid", 5.0, 3),
        ("P2", "2024-01-02", "T01", "A", "Follow-up", 25, True, 50.0, "paid", 5.0, 3),
        ("P3", "2024-01-03", "T01", "A", "Follow-up", 25, True, 200.0, "Pending", 5.0, 3),
    ))
    first = table.first()
    assert (first.Paid, first.paid_2, first.Pending, first.Waived) == (600.0, 50.0, 200.0, 0.0)
    assert (first.Grand_Total, first.Total_Billed, first.Collection_Rate_Pct, first.Leakage) == (850.0, 800.0, 75.0, 200.0)


def test_revenue_leakage_by_hand(spark):
    row = analyses.revenue_leakage(_log(spark, *EDGE_ROWS)).first()
    # Pending: the crisis fee, whose type has no valid one, became 0. Waived: P4. P3 is dropped for its age.
    assert (row.Total_Pending_INR, row.Total_Waived_INR, row.Total_Leakage_INR) == (0.0, 800.0, 800.0)


def test_money_columns_have_the_published_type(spark, small_dir):
    assert dict(jobs.clinician_productivity(spark, small_dir).dtypes)["TotalRevenueGenerated"] == "decimal(20,2)"
    assert dict(jobs.revenue_by_gender(spark, small_dir).dtypes)["TotalRevenue"] == "decimal(20,2)"


def test_jobs_write_their_outputs_and_replace_earlier_ones(spark, small_dir, scratch):
    for _ in range(2):
        rows = jobs.bi_export(spark, small_dir, f"{scratch}/clean").count()
    assert spark.read.parquet(f"{scratch}/clean/visits").count() == rows
    assert spark.read.option("header", True).option("multiLine", True).csv(f"{scratch}/clean/bi_export").count() == rows
    assert spark.read.parquet(f"{scratch}/clean/cleaning_audit").count() > 0
    master = jobs.build_master(spark, small_dir, f"{scratch}/star")
    assert spark.read.parquet(f"{scratch}/star/master").count() == master.count()
    assert "PatientID" in spark.read.option("header", True).csv(f"{scratch}/star/dim_patients").columns
    assert master.where(F.col("Revenue").isNull()).count() == 0
