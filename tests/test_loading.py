"""Loading under declared keys, and stores that replace tables safely. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelens import schemas
from carelens.plans import loading
from carelens.sources import TableStore, write_parquet

DAY = dt.date(2024, 5, 1)


def patient(key, name="N"):
    return (key, name, 30, "Female", "Town", "Public", DAY)


def clinician(key):
    return (key, "Dr. N", "Counselor", "MSc", 3, DAY)


def appointment(key, patient_id, clinician_id, duration=30):
    return (key, patient_id, clinician_id, DAY, duration, "Completed", "Therapy")


def invoice(key, appointment_id, patient_id):
    return (key, appointment_id, patient_id, None, None, None, "Paid", "Cash", DAY)


@pytest.fixture()
def tables(spark):
    rows = {
        "patients": [patient("P1"), patient("P1", "Other"), patient("P2"), patient("p2")],
        "clinicians": [clinician("C1")],
        "appointments": [
            appointment("A1", "P1", "C1"), appointment("A1", "P2", "C1", 60), appointment("A1", "P9", "C1"),
            appointment("A2", "P9", "C9"), appointment("A3", "P2", "C9"), appointment("A4", None, "C1"), appointment("A5", "p2", "C1"),
        ],
        "billing": [
            invoice("I1", "A1", "P1"), invoice("I1", "A1", "P1"), invoice("I1", "A1", "P1"), invoice("I2", "A2", "P1"),
            invoice("I3", "A3", "P2"), invoice("I4", "A1", "P9"), invoice("I5", None, "P1"), invoice("I6", "A5", "p2"),
        ],
    }
    return {name: spark.createDataFrame(values, schemas.TABLES[name]) for name, values in rows.items()}


REJECTED = [
    ("appointments", "A1", "unknown_patient"), ("appointments", "A1", "duplicate_key"), ("appointments", "A2", "unknown_patient"),
    ("appointments", "A3", "unknown_clinician"), ("appointments", "A4", "unknown_patient"),
    ("billing", "I1", "duplicate_key"), ("billing", "I1", "duplicate_key"), ("billing", "I2", "unknown_appointment"),
    ("billing", "I3", "unknown_appointment"), ("billing", "I4", "unknown_patient"), ("billing", "I5", "unknown_appointment"),
    ("patients", "P1", "duplicate_key"),
]


def test_each_broken_key_is_set_aside_with_its_reason(spark, tables, scratch):
    store = TableStore(spark, scratch)
    for _ in range(2):  # a second run replaces the first
        assert sorted(map(tuple, loading.load_tables(tables, store).collect())) == sorted(REJECTED)
        for name, read in tables.items():
            good, bad = store.read(name), store.read(f"rejected_{name}")
            assert good.count() + bad.count() == read.count()
            assert sorted(map(repr, good.unionByName(bad.drop("reason")).collect())) == sorted(map(repr, read.collect()))
            assert good.groupBy(loading.STAR_KEYS[name].key).count().where("count > 1").count() == 0


def test_a_key_shared_by_most_rows(spark, tables, scratch):
    many = spark.range(20_000).select(F.lit("I1").alias("InvoiceID"), F.lit("A1").alias("AppointmentID"), F.lit("P1").alias("PatientID"))
    many = tables["billing"].limit(0).unionByName(many, allowMissingColumns=True)
    found = loading.load_tables({**tables, "billing": many}, TableStore(spark, scratch))
    assert found.where("source_table = 'billing'").groupBy("reason").count().collect() == [("duplicate_key", 19_999)]


def test_empty_tables(spark, tables, scratch):
    assert loading.load_tables({name: df.limit(0) for name, df in tables.items()}, TableStore(spark, scratch)).count() == 0


def test_a_failed_run_leaves_the_earlier_tables(spark, scratch):
    store = TableStore(spark, scratch)
    with pytest.raises(ValueError, match="no published table"):
        store.read("numbers")
    store.replace(numbers=spark.range(3))
    reader = store.read("numbers")
    version = store.new_version()
    version.write("numbers", spark.range(5))
    with pytest.raises(Exception, match="half-way"):
        version.write("more", spark.range(1).select(F.raise_error(F.lit("half-way")).alias("x")))
    assert TableStore(spark, scratch).read("numbers").count() == 3
    store.replace(numbers=spark.range(7))
    assert (reader.count(), store.read("numbers").count()) == (3, 7)


def test_only_own_replaced_tables_are_removed(spark, scratch):
    TableStore(spark, scratch).replace(numbers=spark.range(1))
    earlier = TableStore(spark, scratch).read("numbers")
    store, readers = TableStore(spark, scratch), []
    for rows in (2, 3, 4):
        store.replace(numbers=spark.range(rows))
        readers.append(store.read("numbers"))
    store.remove_replaced()
    assert (earlier.count(), readers[1].count(), readers[2].count()) == (1, 3, 4)
    with pytest.raises(Exception, match="(?i)not exist|not found"):
        readers[0].count()


def test_parts_that_are_not_rewritten_stay(spark, scratch):
    store, rows = TableStore(spark, scratch), spark.range(6).select("id", (F.col("id") % 3).alias("part"))
    for frame in (rows, rows.where("part = 1").withColumn("id", F.lit(9).cast("long"))):
        version = store.new_version(keep_tables=True)
        version.write_parts(frame, "part", lambda part: f"p{part}")
        version.publish()
    latest = store.latest()
    assert sorted(r.id for r in latest.read(["p0", "p1", "p2"], rows.select("id").schema).collect()) == [0, 2, 3, 5, 9, 9]


PARTED_WRITES = {
    "parts": lambda df, path: TableStore(df.sparkSession, path).new_version().write_parts(df, "part", str),
    "table": lambda df, path: TableStore(df.sparkSession, path).new_version().write("t", df, ("part",)),
    "folder": lambda df, path: write_parquet(df, path, partition_by=["part"]),
}


@pytest.mark.parametrize("how", PARTED_WRITES)
def test_parts_are_written_side_by_side_instead_of_sorted(spark, scratch, monkeypatch, how):
    name, seen, writer = "spark.sql.maxConcurrentOutputFileWriters", [], type(spark.range(1).write)
    write = writer.parquet
    monkeypatch.setattr(writer, "parquet", lambda self, path: (seen.append(int(spark.conf.get(name))), write(self, path)))
    before = spark.conf.get(name)
    PARTED_WRITES[how](spark.range(6).withColumn("part", F.col("id") % 3), scratch)
    assert seen[0] > 1 and spark.conf.get(name) == before
