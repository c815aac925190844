"""Follow-up reports on a few rows made up for the test."""

from __future__ import annotations

import datetime
from decimal import Decimal

from carelens import schemas
from carelens.plans import analyses, followup, star
from tests.fixtures import raw_frame

DAY = datetime.date


def test_episodes_split_after_long_breaks(spark, scratch):
    rows = [("P1", day, "T01", "A", "Follow-up", 25, attended, fee, "Paid", None, 3) for day, attended, fee in [
        ("2024-01-01", True, 500.0), ("2024-01-01", False, 510.0), ("2024-03-31", True, 520.0), ("2024-06-30", True, 530.0),
    ]]
    raw_frame(spark, rows).write.parquet(f"{scratch}/visits_raw.parquet")
    found = [tuple(r) for r in followup.care_episodes(spark, scratch).orderBy("episode").collect()]
    assert found == [  # 90 days don't split, 91 do
        ("P1", 1, DAY(2024, 1, 1), DAY(2024, 3, 31), 3, 2, 1530.0, True),
        ("P1", 2, DAY(2024, 6, 30), DAY(2024, 6, 30), 1, 1, 530.0, False),
    ]
    assert followup.table_preview(spark, scratch, 3).count() == 3


def test_balances_count_an_invoice_once(spark, scratch):
    def bill(invoice, patient, amount, status, day):
        money = None if amount is None else Decimal(amount)
        return (invoice, "A-1", patient, Decimal(200), Decimal(0), money, status, "Cash", day)

    rows = [
        bill("1", "P-1", "100.00", "Pending", DAY(2024, 1, 1)), bill("1", "P-1", "100.00", "Pending", DAY(2024, 1, 1)),
        bill("2", "P-1", "50.00", "Pending", DAY(2024, 4, 1)), bill("3", "P-1", None, "Pending", DAY(2024, 4, 9)),
        bill("4", "P-2", "70.00", "Paid", DAY(2024, 4, 10)),
    ]
    spark.createDataFrame(rows, schemas.BILLING).write.parquet(f"{scratch}/billing.parquet")
    spark.createDataFrame([], schemas.PATIENTS).write.parquet(f"{scratch}/patients.parquet")
    found = [tuple(r) for r in followup.open_balances(spark, scratch).collect()]
    assert found == [("P-1", None, 3, *map(Decimal, ("150.00", "50.00", "0.00", "0.00", "100.00")), DAY(2024, 1, 1))]


def test_every_clinician_has_a_feedback_row(spark, small_dir):
    rows = followup.feedback_by_clinician(spark, small_dir).collect()
    assert len(rows) == 40 and len({r.ClinicianID for r in rows}) == 40
    assert all(r.AverageSatisfaction is None or 1 <= r.AverageSatisfaction <= 10 for r in rows)
    assert sum(r.FeedbackCount for r in rows) > 0


def bookings(spark, rows):
    """Cleaned bookings of (patient, day, department, wait, attended)."""
    blank = dict.fromkeys(schemas.VISITS.fieldNames())
    names = ["patient_id", "appointment_date", "department", "wait_time_days", "attended"]
    return spark.createDataFrame([tuple((blank | dict(zip(names, row))).values()) for row in rows], schemas.VISITS)


def test_waiting_list_by_hand(spark):
    found = analyses.waiting_list(bookings(spark, [
        ("P1", DAY(2024, 1, 5), "A", 3, True), ("P1", DAY(2024, 1, 5), "A", 0, False), ("P2", DAY(2024, 1, 4), "A", 2, True),
        ("P2", DAY(2024, 1, 4), None, 1, True), ("P3", DAY(2024, 1, 4), "A", None, True), ("P3", None, "A", 1, True), ("P3", DAY(2024, 1, 9), "A", -1, True),
    ]))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([
        ("A", DAY(2024, 1, 2), 2, 0, 2), ("A", DAY(2024, 1, 4), 0, 1, 1), ("A", DAY(2024, 1, 5), 1, 2, 0),
        (None, DAY(2024, 1, 3), 1, 0, 1), (None, DAY(2024, 1, 4), 0, 1, 0),
    ], key=repr)


def test_moves_between_departments_by_hand(spark):
    found = analyses.care_pathways(bookings(spark, [
        ("P1", DAY(2024, 1, 1), "A", 0, True), ("P1", DAY(2024, 1, 1), "A", 0, True), ("P1", DAY(2024, 1, 1), "B", 0, True),
        ("P1", DAY(2024, 1, 5), "A", 0, True), ("P1", DAY(2024, 1, 3), "B", 0, False), ("P1", DAY(2024, 1, 11), "A", 0, True),
        ("P2", DAY(2024, 1, 1), "A", 0, True), ("P2", DAY(2024, 1, 3), "B", 0, True), (None, DAY(2024, 1, 1), "A", 0, True),
    ]))
    assert sorted(map(tuple, found.collect())) == [("A", "A", 2, 1, 5.0, 2 / 3), ("A", "B", 1, 1, 2.0, 1 / 3), ("B", "A", 1, 1, 4.0, 1.0)]


def test_tasks_that_order_patient_days_have_a_fixed_length(spark, monkeypatch):
    monkeypatch.setattr(analyses, "DAYS_PER_TASK", 10)
    days = spark.range(95).withColumnRenamed("id", "patient_id")
    assert analyses.by_patient(days).rdd.getNumPartitions() == 10
    assert analyses.by_patient(days.limit(0)).rdd.getNumPartitions() == 1


def appointment(key, patient, clinician, status, day=1, session="Therapy"):
    return (key, patient, clinician, DAY(2024, 1, day), 30, status, session)


def invoice(key, appointment_id, patient, final, status="Paid"):
    final = None if final is None else Decimal(final)
    return (key, appointment_id, patient, Decimal(200), Decimal(20), final, status, "Cash", DAY(2024, 1, 1))


def test_invoices_that_do_not_fit_by_hand(spark):
    appointments = spark.createDataFrame([
        appointment("A1", "P1", "C1", "Completed"), appointment("A2", "P1", "C1", "Completed", session="Other"), appointment("A3", "P1", "C1", "Completed"),
        appointment("A4", "P1", "C1", "Cancelled"), appointment("A5", "P1", "C1", "No-show"),
    ], schemas.APPOINTMENTS)
    bills = [invoice("1", "A1", "P1", 150), invoice("2", "A3", "P1", 100), invoice("3", "A3", "P1", None), invoice("4", "A4", "P1", 90), invoice("5", "A9", "P1", 10)]
    for posted in (bills, bills + bills):  # posting again changes nothing
        found = star.billing_reconciliation(appointments, spark.createDataFrame(posted, schemas.BILLING))
        assert sorted(map(tuple, found.collect())) == [
            ("A2", "not_billed", "P1", "Other", 0, Decimal("0.00"), None),
            ("A3", "billed_repeatedly", "P1", "Therapy", 2, Decimal("280.00"), Decimal("150.00")),
            ("A4", "billed_not_held", "P1", "Therapy", 1, Decimal("90.00"), Decimal("0.00")),
            ("A9", "unknown_appointment", None, None, 1, Decimal("10.00"), Decimal("0.00")),
        ]


def test_patient_overview_by_hand(spark):
    patients = spark.createDataFrame([(p, None, None, None, None, None, DAY(2024, 1, 1)) for p in ("P1", "P2")], schemas.PATIENTS)
    appointments = spark.createDataFrame([
        appointment("A1", "P1", "C2", "Completed", 3), appointment("A2", "P1", "C1", "Completed", 4), appointment("A3", "P1", "C3", "Completed", 4),
        appointment("A4", "P1", "C9", "No-show", 8), appointment("A5", "P1", "C9", "Cancelled", 9), appointment("A6", "P9", "C1", "Completed", 9),
    ], schemas.APPOINTMENTS)
    billing = spark.createDataFrame([
        invoice("1", "A1", "P1", 150), invoice("1", "A1", "P1", 150), invoice("2", "A2", "P1", 50, "Pending"), invoice("3", "A2", "P1", None, "Pending"),
    ], schemas.BILLING)
    feedback = spark.createDataFrame([("P1", 4, 1, None), ("P1", 7, 1, None), ("P1", None, 1, None)], schemas.FEEDBACK)
    found = star.patient_overview(patients, appointments, billing, feedback)
    assert sorted(map(tuple, found.collect())) == [
        ("P1", 5, 3, 1, DAY(2024, 1, 4), "C1", 3, Decimal("200.00"), Decimal("50.00"), 5.5),
        ("P2", 0, 0, 0, None, None, 0, Decimal("0.00"), Decimal("0.00"), None),
    ]


def test_comment_words_by_hand(spark):
    comments = ["Good, GOOD naïve!", "good😀день 2x", None, "  ", "cafe\u0301_ß"]
    rows = [("P", score, None, text) for score, text in zip([2, 5, 1, 1, None], comments)]
    found = {r.word: (r.comments, r.avg_satisfaction, r.avg_improvement) for r in analyses.comment_words(spark.createDataFrame(rows, schemas.FEEDBACK)).collect()}
    assert found == {
        "good": (2, 3.5, None), "naïve": (1, 2.0, None), "день": (1, 5.0, None), "2x": (1, 5.0, None), "cafe\u0301": (1, None, None), "ß": (1, None, None),
    }
