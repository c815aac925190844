"""Master join and star reports: multiplicities, shared names and checks."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from carelens import schemas
from carelens.operators.master import build_master
from carelens.plans import star
from carelens.sources import read_star


def _tables(spark):
    # Made-up star rows: two clinicians sharing a name, an appointment billed
    # twice, one with an exact double posting, one unbilled, one whose
    # patient and clinician are unknown.
    patients = spark.createDataFrame(
        [("P-1", "Ann", 30, "Female", "X", "Public", None), ("P-2", "Bo", None, "Male", "Y", None, None)],
        schemas.PATIENTS,
    )
    clinicians = spark.createDataFrame(
        [("C-1", "Dr. Same", "Counselor", "MSc", 5, None), ("C-2", "Dr. Same", "Psychiatrist", "MD", 9, None)],
        schemas.CLINICIANS,
    )
    import datetime as dt

    d = dt.date(2024, 3, 4)
    appointments = spark.createDataFrame(
        [
            ("A-1", "P-1", "C-1", d, 60, "Completed", "Therapy"),
            ("A-2", "P-2", "C-2", d, 30, "Completed", "Diagnosis"),
            ("A-3", "P-1", "C-1", dt.date(2024, 4, 1), 45, "No-show", "Therapy"),
            ("A-4", "P-9", "C-9", d, 45, "Cancelled", "Follow-up"),
        ],
        schemas.APPOINTMENTS,
    )
    m = Decimal
    billing = spark.createDataFrame(
        [
            ("I-1", "A-1", "P-1", m("150.00"), m("0.00"), m("150.00"), "Paid", "Cash", d),
            ("I-2", "A-1", "P-1", m("160.00"), m("10.00"), m("150.00"), "Pending", None, d),
            ("I-3", "A-2", "P-2", m("250.00"), m("20.00"), None, "Paid", "Cash", d),
            ("I-3", "A-2", "P-2", m("250.00"), m("20.00"), None, "Paid", "Cash", d),
            ("I-4", "A-4", "P-9", m("100.00"), m("0.00"), m("100.00"), "Paid", "Cash", d),
        ],
        schemas.BILLING,
    )
    feedback = spark.createDataFrame([("P-1", 8, 5, None), ("P-7", None, 3, "ok")], schemas.FEEDBACK)
    return patients, clinicians, appointments, billing, feedback


def test_master_multiplies_and_names(spark):
    patients, clinicians, appointments, billing, _ = _tables(spark)
    m = build_master(appointments, patients, clinicians, billing)
    assert m.columns == schemas.MASTER.fieldNames()
    counts = {r.AppointmentID: r[1] for r in m.groupBy("AppointmentID").count().collect()}
    assert counts == {"A-1": 2, "A-2": 2, "A-3": 1, "A-4": 1}
    a3 = m.where(F.col("AppointmentID") == "A-3").first()
    assert a3.Revenue == Decimal("0.00") and a3.Month == "2024-04" and a3.Name_clinician == "Dr. Same"
    a4 = m.where(F.col("AppointmentID") == "A-4").first()
    assert a4.Name_patient is None and a4.Name_clinician is None


def test_star_reports(spark):
    patients, clinicians, appointments, billing, feedback = _tables(spark)
    m = build_master(appointments, patients, clinicians, billing)
    perf = {r.Name_clinician: (r.Total_Sessions, r.Total_Revenue) for r in star.clinician_performance(m).collect()}
    assert perf == {"Dr. Same": (5, Decimal("300.00"))}
    prod = {r.ClinicianID: (r.TotalSessions, r.TotalRevenueGenerated)
            for r in star.clinician_productivity(clinicians, appointments, billing).collect()}
    assert prod == {"C-1": (2, Decimal("300.00")), "C-2": (2, None)}
    summary = star.star_summary(m, feedback).first()
    assert summary.total_patients == 3 and summary.total_appointments == 6
    assert summary.avg_satisfaction == 8.0 and summary.no_show_rate == 1 / 6
    gender = {r.Gender: (r.AverageAge, r.TotalRevenue) for r in star.revenue_by_gender(patients, billing).collect()}
    assert gender == {"Female": (30.0, Decimal("300.00")), "Male": (None, None)}
    insights = star.star_insights(m).first()
    assert insights.top_clinician == "Dr. Same" and insights.total_appointments == 6


def test_integrity_checks(spark):
    patients, clinicians, appointments, billing, feedback = _tables(spark)
    checks = {r.check: r.issue_count for r in star.star_integrity_check(
        patients, clinicians, appointments, billing, feedback).collect()}
    assert checks == {
        "appointment_unknown_patient": 1,
        "appointment_unknown_clinician": 1,
        "completed_without_invoice": 0,
        "invoice_not_completed": 1,
        "appointment_multiple_invoices": 1,
        "invoice_double_posted": 1,
        "final_amount_missing": 2,
        "feedback_unknown_patient": 1,
    }


def test_master_has_one_row_per_appointment_and_invoice(spark, small_dir):
    t = read_star(spark, small_dir)
    m = build_master(t["appointments"], t["patients"], t["clinicians"], t["billing"])
    billed = t["appointments"].join(t["billing"], "AppointmentID", "left_semi").count()
    unbilled = t["appointments"].count() - billed
    matched = t["billing"].join(t["appointments"], "AppointmentID", "left_semi").count()
    assert m.count() == unbilled + matched
