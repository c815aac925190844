"""The release for analysis outside the clinic. Patients are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from carelens import schemas
from carelens.plans import jobs, release

DAY = dt.date(2024, 5, 17)


def master(spark, people):
    """One appointment per (id, age, gender, insurance)."""
    rows = [
        ("A", key, "C", DAY, 30, "Completed", "Therapy", "Ann Example", age, gender, "Hometown", insurance, DAY, "Dr. X", "Counselor",
         "MSc", 3, DAY, None, None, None, "Paid", "Cash", "2024-05", 2024, Decimal("12.50"))
        for key, age, gender, insurance in people
    ]
    return spark.createDataFrame(rows, schemas.MASTER)


def traits(found):
    return sorted({(r.age_group, r.Gender, r.InsuranceType) for r in found}, key=repr)


def test_small_groups_lose_their_traits(spark):
    five = [(f"P{n}", 25, "Female", "Public") for n in range(5)]
    four = [(f"Q{n}", 26, "Female", "Public") for n in range(4)]
    missing = [(f"R{n}", None, None, None) for n in range(5)]
    # A patient seen often is still one patient.
    people = five + four + [four[0]] * 10 + missing
    found = release.deidentified_extract(master(spark, people), "s").collect()
    assert len(found) == len(people)
    assert traits(found) == sorted([("18-25", "Female", "Public"), (None, None, None)], key=repr)
    assert sum(r.age_group == "18-25" for r in found) == 5
    found = release.deidentified_extract(master(spark, people), "s", least_patients=4).collect()
    assert ("26-35", "Female", "Public") in traits(found)


def test_codes_depend_on_the_secret_and_tell_patients_apart(spark):
    people = [("P1", 30, "Male", "Public"), ("P1", 30, "Male", "Public"), ("p1", 30, "Male", "Public"), ("P2", 30, "Male", "Public")]

    def codes(secret):
        return [r.patient_code for r in release.deidentified_extract(master(spark, people).coalesce(1), secret).collect()]

    first = codes("one")
    assert first == codes(b"one") and first[0] == first[1] and len(set(first)) == 3
    assert not set(first) & set(codes("two"))
    assert not set(codes(None)) & set(codes(None))


def test_nothing_else_gives_a_patient_away(spark, small_dir, scratch):
    found = jobs.deidentified_extract(spark, small_dir, "secret", f"{scratch}/out")
    whole = jobs.master(spark, small_dir)
    assert found.columns == ["patient_code", *release.TRAITS, *release.FACTS]
    assert found.count() == whole.count()
    values = {str(v) for row in found.collect() for v in row}
    for column in ("PatientID", "AppointmentID", "Name_patient", "Location", "Date"):
        assert not values & {str(r[0]) for r in whole.select(column).distinct().dropna().collect()}, column
    patients = whole.select("PatientID").distinct().count()
    assert found.select("patient_code").distinct().count() == patients
    plan = release.deidentified_extract(whole, "topsecret")._jdf.queryExecution().toString()
    assert "topsecret" not in plan


def test_an_empty_table(spark):
    assert release.deidentified_extract(master(spark, [])).count() == 0
