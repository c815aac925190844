"""Deletion of patients whose retention period is over."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.session import work_dir
from carelens.sources.store import TableStore, remove_folder

TABLES = ("patients", "appointments", "billing", "feedback")
# The day on which a row shows contact with its patient; survey answers show none.
CONTACT_DAY = {"patients": "AdmissionDate", "appointments": "Date", "billing": "Date"}


def expired_patients(tables: dict[str, DataFrame], keep_days: int = 365) -> DataFrame:
    """Patients to delete: PatientID, last_contact, and their number of rows in each table.

    A patient expires if the last contact lies more than ``keep_days`` days before
    the latest appointment of all, or if there are survey answers only; never
    while an invoice is pending. Rows without a PatientID belong to nobody and
    expire never. Tables are counted by patient before they are put together, so
    an id with very many rows moves as one row a task.
    """
    parts = []
    for name in TABLES:
        day = F.col(CONTACT_DAY[name]) if name in CONTACT_DAY else F.lit(None).cast("date")
        pending = F.col("PaymentStatus") == "Pending" if name == "billing" else F.lit(False)
        parts.append(tables[name].where("PatientID IS NOT NULL").select(
            "PatientID", day.alias("day"), F.coalesce(pending, F.lit(False)).alias("pending"),
            *(F.lit(int(name == other)).alias(other) for other in TABLES),
        ))
    patients = reduce(DataFrame.unionByName, parts).groupBy("PatientID").agg(
        F.max("day").alias("last_contact"), F.max("pending").alias("pending"), *(F.sum(name).alias(name) for name in TABLES)
    )
    today = F.lit(tables["appointments"].agg(F.max("Date")).first()[0]).cast("date")
    survey_only = F.col("patients") + F.col("appointments") + F.col("billing") == 0
    late = F.datediff(today, "last_contact") > keep_days
    return patients.where(
        today.isNotNull() & ~F.col("pending") & (survey_only | F.coalesce(late, F.lit(False)))
    ).select("PatientID", "last_contact", *TABLES)


def purge_log(expired: DataFrame) -> DataFrame:
    """Rows and patients removed from each table by month of last contact; no ids."""
    counts = F.explode(F.array(*(F.struct(F.lit(name).alias("source_table"), F.col(name).alias("rows")) for name in TABLES)))
    return (
        expired.select(F.date_format("last_contact", "yyyy-MM").alias("last_contact_month"), counts.alias("removed"))
        .where("removed.rows > 0")
        .groupBy("removed.source_table", "last_contact_month")
        .agg(F.sum("removed.rows").alias("rows_removed"), F.count("*").alias("patients_removed"))
    )


def purge_patients(store: TableStore, keep_days: int = 365) -> DataFrame:
    """Delete expired patients from the tables of ``store`` and return the log, which the store keeps as ``purge_log``.

    All tables are replaced together: a run that fails half-way leaves the
    earlier ones readable. Afterwards the replaced tables that ``store`` itself
    wrote are deleted, and so is the list of expired ids. Folders that other
    runs wrote aren't touched; whoever keeps them has to delete them too.
    """
    tables = {name: store.read(name) for name in TABLES}
    listed = work_dir(store.spark, "retention")
    try:
        expired_patients(tables, keep_days).write.parquet(listed)
        expired = store.spark.read.parquet(listed)
        version = store.new_version(keep_tables=True)
        for name, rows in tables.items():
            version.write(name, rows.join(expired.select("PatientID"), "PatientID", "left_anti").select(rows.columns))
        version.write("purge_log", purge_log(expired))
        version.publish()
    finally:
        remove_folder(store.spark, listed)
    store.remove_replaced(keep=1)
    return store.read("purge_log")
