"""Analyses and reports over the normalised booking and billing tables.

Revenue here is invoiced money (decimal), unlike the cleaned booking log's
collected revenue. Clinicians are counted by id in ``clinician_productivity``
and by name in the master-table reports, where two clinicians sharing a name
are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions import pct, ratio, round2
from carelens.operators.measures import rows, top_key
from carelens.operators.small import broadcast_if_small


# --- over the base tables --------------------------------------------------------

def billing_by_month_unordered(billing: DataFrame) -> DataFrame:
    """Invoiced final amount and invoice rows per billing month (streaming-safe: no sort)."""
    return billing.groupBy(F.date_format("Date", "yyyy-MM").alias("Month")).agg(
        F.sum("Final_Amount").alias("TotalRevenue"), F.count("InvoiceID").alias("TotalInvoices")
    )


def billing_by_month(billing: DataFrame) -> DataFrame:
    """Invoiced final amount and invoice rows per billing month, newest first."""
    return billing_by_month_unordered(billing).orderBy(F.desc_nulls_last("Month"))


def clinician_productivity(clinicians: DataFrame, appointments: DataFrame, billing: DataFrame) -> DataFrame:
    """Completed and billed sessions and billed revenue per clinician id.

    Billing is pre-aggregated per appointment (rows, summed final amount)
    on the same key the join shuffles on, so the join adds no exchange and
    an appointment with many postings leaves each map task as one row.
    """
    per_appt = billing.groupBy("AppointmentID").agg(
        F.count(F.lit(1)).alias("_bills"), F.sum("Final_Amount").alias("_amount")
    )
    completed = appointments.where(F.col("Status") == "Completed").select("AppointmentID", "ClinicianID")
    clin = broadcast_if_small(
        clinicians.select(
            F.col("ClinicianID").alias("_c_id"), F.col("Name").alias("ClinicianName"), "Specialization"
        )
    )
    pairs = completed.join(per_appt, "AppointmentID").join(clin, F.col("ClinicianID") == F.col("_c_id"))
    return (
        pairs.groupBy("ClinicianID", "ClinicianName", "Specialization")
        .agg(F.sum("_bills").alias("TotalSessions"), F.sum("_amount").cast("decimal(20,2)").alias("TotalRevenueGenerated"))
        .orderBy(F.desc_nulls_last("TotalRevenueGenerated"), "ClinicianID")
    )


def revenue_by_gender(patients: DataFrame, billing: DataFrame) -> DataFrame:
    """Invoiced revenue and invoice-weighted mean age per patient gender.

    Billing is pre-aggregated per patient before the join, so a patient
    with a third of all invoices still shuffles as one row per map task.
    """
    per_patient = billing.groupBy("PatientID").agg(
        F.count(F.lit(1)).alias("_bills"), F.sum("Final_Amount").alias("_amount")
    )
    pairs = patients.select("PatientID", "Gender", "Age").join(per_patient, "PatientID")
    aged = F.col("Age").isNotNull()
    return (
        pairs.groupBy("Gender")
        .agg(
            F.try_divide(
                F.sum(F.when(aged, F.col("Age") * F.col("_bills"))).cast("double"),
                F.sum(F.when(aged, F.col("_bills"))).cast("double"),
            ).alias("AverageAge"),
            F.sum("_amount").cast("decimal(20,2)").alias("TotalRevenue"),
        )
        .orderBy(F.asc_nulls_last("Gender"))
    )


def status_distribution(appointments: DataFrame) -> DataFrame:
    """Appointments per status with their percentage of all appointments."""
    counts = appointments.groupBy("Status").agg(rows().alias("Count"))
    total = F.sum("Count").over(Window.partitionBy())
    return counts.withColumn("Percentage", round2(pct(F.col("Count"), total))).orderBy(F.desc("Count"), "Status")


def session_type_demand(appointments: DataFrame) -> DataFrame:
    """Appointments per session type, any status, most demanded first."""
    return appointments.groupBy("SessionType").agg(rows().alias("Frequency")).orderBy(F.desc("Frequency"), "SessionType")


INTEGRITY_CHECKS = [
    "appointment_unknown_patient",
    "appointment_unknown_clinician",
    "completed_without_invoice",
    "invoice_not_completed",
    "appointment_multiple_invoices",
    "invoice_double_posted",
    "final_amount_missing",
    "feedback_unknown_patient",
]


def star_integrity_check(
    patients: DataFrame, clinicians: DataFrame, appointments: DataFrame, billing: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Broken references and billing anomalies, one row per check (0 when clean).

    Billing is reduced once: exact copies collapse map-side into one row per
    distinct posting (the copy count kept), then one row per appointment id.
    That per-appointment table is already partitioned by ``AppointmentID``,
    so the full join with appointments shuffles only the appointments side;
    every appointment and invoice check is then one aggregate over the join.
    Patient references of appointments and feedback are checked in one
    anti join.
    """
    postings = billing.groupBy(*billing.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_appt = postings.groupBy(F.col("AppointmentID").alias("_b_id")).agg(
        F.sum("_copies").alias("_rows"),
        F.count_distinct("InvoiceID").alias("_invoices"),
        F.sum(F.col("_copies") - 1).alias("_dups"),
        F.sum(F.when(F.col("Final_Amount").isNull(), F.col("_copies")).otherwise(0)).alias("_no_final"),
    )
    clin = broadcast_if_small(clinicians.select(F.col("ClinicianID").alias("_c_id")).distinct())
    appts = appointments.select("AppointmentID", "ClinicianID", "Status").join(
        clin, F.col("ClinicianID") == F.col("_c_id"), "left"
    )
    both = appts.join(per_appt, F.col("AppointmentID") == F.col("_b_id"), "full")
    has_appt = F.col("AppointmentID").isNotNull()
    completed = F.coalesce(F.col("Status") == "Completed", F.lit(False))
    counts = both.agg(
        F.count_if(has_appt & F.col("_c_id").isNull()).alias("appointment_unknown_clinician"),
        F.count_if(has_appt & completed & F.col("_b_id").isNull()).alias("completed_without_invoice"),
        F.coalesce(F.sum(F.when(~completed, F.col("_rows"))), F.lit(0)).alias("invoice_not_completed"),
        F.count_if(F.col("_invoices") >= 2).alias("appointment_multiple_invoices"),
        F.coalesce(F.sum("_dups"), F.lit(0)).alias("invoice_double_posted"),
        F.coalesce(F.sum("_no_final"), F.lit(0)).alias("final_amount_missing"),
    )
    refs = appointments.select("PatientID", F.lit("appointment_unknown_patient").alias("_check")).unionByName(
        feedback.select("PatientID", F.lit("feedback_unknown_patient").alias("_check"))
    )
    known = patients.select(F.col("PatientID").alias("_p_id")).distinct()
    unknown = refs.join(known, F.col("PatientID") == F.col("_p_id"), "left_anti").groupBy("_check").count()
    patient_counts = unknown.agg(
        *[
            F.coalesce(F.sum(F.when(F.col("_check") == c, F.col("count"))), F.lit(0)).alias(c)
            for c in ("appointment_unknown_patient", "feedback_unknown_patient")
        ]
    )
    ref_row = patient_counts.select(
        "appointment_unknown_patient", "feedback_unknown_patient"
    )
    merged = counts.select(
        "*",
        ref_row.select("appointment_unknown_patient").scalar().alias("appointment_unknown_patient"),
        ref_row.select("feedback_unknown_patient").scalar().alias("feedback_unknown_patient"),
    )
    pairs = F.array(
        *[F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("issue_count")) for c in INTEGRITY_CHECKS]
    )
    return merged.select(F.inline(pairs))


def clinician_no_show_rates(clinicians: DataFrame, appointments: DataFrame) -> DataFrame:
    """Appointments, no-shows, cancellations and no-show rate per clinician id,
    for scheduling reviews; ids without a clinician row keep a NULL name."""
    names = broadcast_if_small(
        clinicians.select(F.col("ClinicianID").alias("_c_id"), F.col("Name").alias("ClinicianName"))
    )
    status = F.col("Status")
    per = appointments.groupBy("ClinicianID").agg(
        rows().alias("Appointments"),
        F.count_if(status == "No-show").alias("No_Shows"),
        F.count_if(status == "Cancelled").alias("Cancellations"),
    )
    return (
        per.join(names, F.col("ClinicianID") == F.col("_c_id"), "left")
        .select(
            "ClinicianID",
            "ClinicianName",
            "Appointments",
            "No_Shows",
            "Cancellations",
            ratio("No_Shows", "Appointments").alias("No_Show_Rate"),
        )
        .orderBy(F.desc("No_Show_Rate"), "ClinicianID")
    )


# What a session costs before extras and discounts.
BASE_RATES = {"Therapy": 150, "Diagnosis": 250, "Follow-up": 100, "Consultation": 120}


def billing_reconciliation(appointments: DataFrame, billing: DataFrame) -> DataFrame:
    """Appointments whose invoices don't fit what happened, with the money involved.

    An invoice counts once however often it was posted. Invoices are added up per
    appointment before the join.
    """
    amount = F.coalesce("Final_Amount", F.col("Amount") - F.col("Discount"))
    billed = billing.dropDuplicates(["InvoiceID"]).groupBy(F.col("AppointmentID").alias("_billed")).agg(
        rows().alias("invoices"), F.sum(amount).alias("billed_amount")
    )
    both = appointments.join(billed, F.col("AppointmentID") == F.col("_billed"), "full")
    known, held = F.col("AppointmentID").isNotNull(), F.coalesce(F.col("Status") == "Completed", F.lit(False))
    invoices = F.coalesce("invoices", F.lit(0)).cast("long")
    issue = (
        F.when(~known, "unknown_appointment")
        .when(held & (invoices == 0), "not_billed")
        .when(held & (invoices > 1), "billed_repeatedly")
        .when(~held & (invoices > 0), "billed_not_held")
    )
    rate = F.try_element_at(F.create_map(*[F.lit(x) for pair in BASE_RATES.items() for x in pair]), F.col("SessionType"))
    return both.select(
        F.coalesce("AppointmentID", "_billed").alias("AppointmentID"), issue.alias("issue"), "PatientID", "SessionType",
        invoices.alias("invoices"), F.coalesce("billed_amount", F.lit(0)).cast("decimal(20,2)").alias("billed_amount"),
        F.when(held, rate).otherwise(0).cast("decimal(10,2)").alias("expected_amount"),
    ).where(F.col("issue").isNotNull())


def patient_overview(patients: DataFrame, appointments: DataFrame, billing: DataFrame, feedback: DataFrame) -> DataFrame:
    """Every patient's appointments, main clinician, invoices, debt and survey answers.

    Each table is added up per patient before it is joined, so invoices and answers
    never multiply appointments, and a patient with very many rows leaves each task as few.
    """
    held = F.col("Status") == "Completed"
    per_clinician = appointments.groupBy("PatientID", "ClinicianID").agg(
        rows().alias("n"), F.count_if(held).alias("completed"), F.count_if(F.col("Status") == "No-show").alias("no_shows"),
        F.max(F.when(held, F.col("Date"))).alias("last"),
    )
    # Most completed appointments first, then the one seen last, then the smallest id.
    rank = F.struct(-F.col("completed"), -F.unix_date("last"), "ClinicianID")
    seen = per_clinician.groupBy("PatientID").agg(
        F.sum("n").alias("appointments"), F.sum("completed").alias("completed"), F.sum("no_shows").alias("no_shows"),
        F.max("last").alias("last_visit"),
        F.min_by("ClinicianID", F.when(F.col("completed") > 0, rank)).alias("main_clinician"),
    )
    amount = F.coalesce("Final_Amount", F.lit(0))
    owed = F.when(F.col("PaymentStatus") == "Pending", amount).otherwise(0)
    billed = billing.dropDuplicates(["InvoiceID"]).groupBy("PatientID").agg(
        rows().alias("invoices"), F.sum(amount).alias("billed"), F.sum(owed).alias("outstanding")
    )
    answers = feedback.groupBy("PatientID").agg(F.avg("SatisfactionScore").alias("avg_satisfaction"))
    joined = patients.select("PatientID")
    for table in (seen, billed, answers):
        joined = joined.join(table, "PatientID", "left")

    def count(name: str):
        return F.coalesce(name, F.lit(0)).cast("long").alias(name)

    def money(name: str):
        return F.coalesce(name, F.lit(0)).cast("decimal(20,2)").alias(name)

    return joined.select(
        "PatientID", *map(count, ["appointments", "completed", "no_shows"]), "last_visit", "main_clinician",
        count("invoices"), money("billed"), money("outstanding"), "avg_satisfaction",
    )


# --- over the master table -----------------------------------------------------------


def revenue_by_insurance(m: DataFrame) -> DataFrame:
    """Per patient insurance type (NULL kept, for unknown patients or types):
    appointments, invoices, invoiced revenue and the share still pending."""
    pending = F.col("PaymentStatus") == "Pending"
    return (
        m.groupBy("InsuranceType")
        .agg(
            F.count_distinct("AppointmentID").alias("Appointments"),
            F.count("Amount").alias("Invoices"),
            F.sum("Revenue").alias("Revenue"),
            F.sum(F.when(pending, F.col("Revenue"))).alias("_pending"),
        )
        .select(
            "InsuranceType",
            "Appointments",
            "Invoices",
            "Revenue",
            F.try_divide(F.coalesce(F.col("_pending"), F.lit(0)).cast("double"), F.col("Revenue").cast("double")).alias(
                "Pending_Share"
            ),
        )
        .orderBy(F.asc_nulls_last("InsuranceType"))
    )

def clinician_performance(m: DataFrame) -> DataFrame:
    """Appointments of any status and revenue per clinician name (shared names merged)."""
    return (
        m.where(F.col("Name_clinician").isNotNull())
        .groupBy("Name_clinician")
        .agg(F.count("AppointmentID").alias("Total_Sessions"), F.sum("Revenue").alias("Total_Revenue"))
        .orderBy(F.desc_nulls_last("Total_Revenue"), "Name_clinician")
    )


def patients_by_gender(m: DataFrame) -> DataFrame:
    """Distinct patients with an appointment, per gender."""
    return (
        m.where(F.col("Gender").isNotNull())
        .groupBy("Gender")
        .agg(F.count_distinct("PatientID").alias("PatientCount"))
        .orderBy("Gender")
    )


def star_insights(m: DataFrame) -> DataFrame:
    """Revenue, appointments, revenue per appointment and the clinician name with most revenue."""
    g = m.groupingSets([[], ["Name_clinician"]], "Name_clinician").agg(
        F.grouping_id().alias("_set"), F.sum("Revenue").alias("_rev"), rows().alias("_rows")
    )
    overall = F.col("_set") == 1
    total = F.coalesce(F.max(F.when(overall, F.col("_rows"))), F.lit(0)).cast("long")
    revenue = F.max(F.when(overall, F.col("_rev")))
    return g.agg(
        revenue.alias("total_revenue"),
        total.alias("total_appointments"),
        F.coalesce(ratio(revenue, total), F.lit(0.0)).alias("revenue_per_appointment"),
        top_key("Name_clinician", "_rev", F.col("_set") == 0).alias("top_clinician"),
    )


def star_summary(m: DataFrame, feedback: DataFrame) -> DataFrame:
    """Patients seen, appointments, revenue, mean feedback score (1-10) and no-show rate."""
    satisfaction = feedback.select(F.avg("SatisfactionScore").cast("double")).scalar()
    return m.agg(
        F.count_distinct("PatientID").alias("total_patients"),
        rows().alias("total_appointments"),
        F.sum("Revenue").alias("total_revenue"),
        satisfaction.alias("avg_satisfaction"),
        ratio(F.count_if(F.col("Status") == "No-show"), rows()).alias("no_show_rate"),
    )


def star_monthly_revenue(m: DataFrame) -> DataFrame:
    """Revenue per appointment month, unbilled months shown as 0."""
    return m.groupBy("Month").agg(F.sum("Revenue").alias("Revenue")).orderBy("Month")
