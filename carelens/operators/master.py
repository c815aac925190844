"""The master reporting table: appointments with patient, clinician and invoice details.

Join plan at scale: clinicians are a fixed, tiny dimension and are broadcast
after a size check; patients are broadcast only while their count is within
a bound and otherwise joined by a sort-merge join whose skewed partitions
adaptive execution splits; billing is as large as appointments and is joined
by ``AppointmentID`` with a shuffle on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens import schemas
from carelens.operators.small import broadcast_if_small
from carelens.sources.tables import require_columns

# Patients are broadcast up to this many rows (a few short columns each).
MAX_BROADCAST_PATIENTS = 500_000

BILLING_COLUMNS = ["Amount", "Discount", "Final_Amount", "PaymentStatus", "PaymentMode"]


def patient_details(patients: DataFrame) -> DataFrame:
    require_columns(patients, schemas.PATIENTS.fieldNames(), "patients")
    return patients.select(
        F.col("PatientID").alias("_p_id"),
        F.col("Name").alias("Name_patient"),
        "Age",
        "Gender",
        "Location",
        "InsuranceType",
        "AdmissionDate",
    )


def clinician_details(clinicians: DataFrame) -> DataFrame:
    require_columns(clinicians, schemas.CLINICIANS.fieldNames(), "clinicians")
    return clinicians.select(
        F.col("ClinicianID").alias("_c_id"),
        F.col("Name").alias("Name_clinician"),
        "Specialization",
        "Qualification",
        "Experience_Yrs",
        "HireDate",
    )


def add_revenue(df: DataFrame) -> DataFrame:
    """``Revenue``: the invoice's final amount, 0 when unbilled; Pending invoices count."""
    return df.withColumn("Revenue", F.coalesce(F.col("Final_Amount"), F.lit(0)).cast(schemas.MONEY))


def build_master(
    appointments: DataFrame,
    patients: DataFrame | None,
    clinicians: DataFrame | None,
    billing: DataFrame | None,
    max_broadcast_patients: int = MAX_BROADCAST_PATIENTS,
) -> DataFrame:
    """One row per appointment and matching billing row (unbilled appointments
    once, with NULL billing columns). Keys match with SQL semantics.

    A report that needs no column of a table passes None for it: the table
    isn't read or joined, and the result lacks its columns."""
    require_columns(appointments, schemas.APPOINTMENTS.fieldNames(), "appointments")
    joined = appointments.withColumns({"Month": F.date_format("Date", "yyyy-MM"), "Year": F.year("Date")})
    if billing is not None:
        require_columns(billing, ["AppointmentID", *BILLING_COLUMNS], "billing")
        bills = billing.select(F.col("AppointmentID").alias("_b_id"), *BILLING_COLUMNS)
        joined = add_revenue(joined.join(bills, F.col("AppointmentID") == F.col("_b_id"), "left"))
    if patients is not None:
        pats = broadcast_if_small(patient_details(patients), max_broadcast_patients)
        joined = joined.join(pats, F.col("PatientID") == F.col("_p_id"), "left")
    if clinicians is not None:
        clin = broadcast_if_small(clinician_details(clinicians))
        joined = joined.join(clin, F.col("ClinicianID") == F.col("_c_id"), "left")
    return joined.select([c for c in schemas.MASTER.fieldNames() if c in joined.columns])
