"""Deletion of expired patients on a few rows made up for the test."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from carelens import schemas
from carelens.plans import retention
from carelens.sources import TableStore

DAY = datetime.date
ROWS = {
    "patients": {"PatientID": ["old", "edge", "late", "owes", "new", "p1", None], "AdmissionDate": [
        DAY(2023, 1, 5), DAY(2023, 12, 31), DAY(2023, 12, 30), DAY(2022, 1, 1), DAY(2022, 1, 1), None, DAY(2020, 1, 1)]},
    "appointments": {"PatientID": ["old", "old", "new", "Old"], "Date": [
        DAY(2023, 2, 1), DAY(2023, 2, 1), DAY(2024, 12, 30), DAY(2023, 3, 3)]},  # an id in another case is another patient
    "billing": {"PatientID": ["old", "owes", "owes"], "Date": [DAY(2023, 3, 9), DAY(2022, 1, 1), DAY(2022, 1, 2)],
                "PaymentStatus": ["pending", "Paid", "Pending"]},
    "feedback": {"PatientID": ["old", "new", "nobody", "nobody", None]},
}


@pytest.fixture()
def tables(spark):
    made = {}
    for name, columns in ROWS.items():
        schema = schemas.TABLES[name]
        rows = [tuple(dict(zip(columns, row)).get(f.name) for f in schema) for row in zip(*columns.values())]
        made[name] = spark.createDataFrame([(*r,) for r in rows], schema=type(schema)([type(f)(f.name, f.dataType) for f in schema]))
    return made


def ids(store):
    return {name: sorted(str(r.PatientID) for r in store.read(name).select("PatientID").collect()) for name in retention.TABLES}


def test_expired_patients_go_from_all_tables(spark, tables, scratch):
    store = TableStore(spark, scratch)
    store.replace(**tables)
    before = store.read("patients")
    log = sorted(map(tuple, retention.purge_patients(store).collect()), key=str)
    # The latest appointment is on 2024-12-30, so 2023-12-31 is 365 days back.
    assert log == sorted([
        ("patients", "2023-03", 1, 1), ("patients", "2023-12", 1, 1), ("appointments", "2023-03", 3, 2),
        ("billing", "2023-03", 1, 1), ("feedback", "2023-03", 1, 1), ("feedback", None, 2, 1),
    ], key=str)
    assert ids(store) == {
        "patients": ["None", "edge", "new", "owes", "p1"], "appointments": ["new"], "billing": ["owes", "owes"], "feedback": ["None", "new"],
    }
    with pytest.raises(Exception, match="(?i)not exist|not found"):
        before.count()  # the tables with the deleted patients are gone
    assert retention.purge_patients(store).count() == 0


def test_nothing_goes_without_appointments_or_after_a_failure(spark, tables, scratch):
    store = TableStore(spark, scratch)
    store.replace(**{**tables, "appointments": tables["appointments"].limit(0)})
    assert retention.purge_patients(store).count() == 0
    store.replace(**{**tables, "feedback": tables["feedback"].drop("PatientID")})
    with pytest.raises(Exception, match="PatientID"):
        retention.purge_patients(store)
    assert store.read("patients").count() == len(ROWS["patients"]["PatientID"])
    assert store.read("patients").where(F.col("PatientID") == "old").count() == 1
