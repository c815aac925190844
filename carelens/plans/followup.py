"""Reports for following up on patients: episodes of care, open balances, feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.plans.analyses import by_patient
from carelens.plans.jobs import visits
from carelens.session import checkpointed
from carelens.sources import read_table


def care_episodes(spark: SparkSession, data_dir: str, gap_days: int = 90) -> DataFrame:
    """Each patient's bookings grouped into episodes, split by breaks of more than ``gap_days``.

    Bookings are first added up per patient and day, so even an id that many
    patients share has no more rows to order than there are days.
    """
    days = checkpointed(
        visits(spark, data_dir)
        .where(F.col("appointment_date").isNotNull())
        .groupBy("patient_id", "appointment_date")
        .agg(F.count("*").alias("bookings"), F.count_if("attended").alias("attended"), F.sum("revenue").alias("revenue"))
    )
    in_order = Window.partitionBy("patient_id").orderBy("appointment_date")
    pause = F.datediff("appointment_date", F.lag("appointment_date").over(in_order))
    numbered = (
        by_patient(days.where(F.col("patient_id").isNotNull()))
        .withColumn("_starts", F.when(pause <= gap_days, 0).otherwise(1))
        .withColumn("episode", F.sum("_starts").over(in_order).cast("int"))
    )
    latest = days.select(F.max("appointment_date")).scalar()
    return (
        numbered.groupBy("patient_id", "episode")
        .agg(
            F.min("appointment_date").alias("start_date"),
            F.max("appointment_date").alias("end_date"),
            F.sum("bookings").alias("bookings"),
            F.sum("attended").alias("attended"),
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        )
        .withColumn("is_closed", F.datediff(latest, "end_date") > gap_days)
    )


def open_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each patient still owes, by age of the invoice on the latest billing day."""
    billing = read_table(spark, data_dir, "billing")
    today = billing.select(F.max("Date")).scalar()
    pending = billing.where("PaymentStatus = 'Pending'").dropDuplicates(["InvoiceID"])
    amount = F.coalesce("Final_Amount", F.lit(0))
    owed = pending.select("PatientID", "Date", amount.alias("amount"), F.datediff(today, "Date").alias("age"))

    def due(low: int, high: int | None, name: str):
        within = F.col("age") >= low if high is None else F.col("age").between(low, high)
        return F.sum(F.when(within, F.col("amount")).otherwise(0)).cast("decimal(20,2)").alias(name)

    totals = owed.groupBy("PatientID").agg(
        F.count("*").alias("open_invoices"),
        F.sum("amount").cast("decimal(20,2)").alias("open_amount"),
        due(0, 30, "due_0_30"), due(31, 60, "due_31_60"), due(61, 90, "due_61_90"), due(91, None, "due_over_90"),
        F.min("Date").alias("oldest_date"),
    )
    names = read_table(spark, data_dir, "patients").select("PatientID", F.col("Name").alias("PatientName"))
    columns = totals.columns
    return totals.join(names, "PatientID", "left").select(columns[0], "PatientName", *columns[1:])


def feedback_by_clinician(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean survey answers of the patients that each clinician saw in a completed appointment."""
    scores = {"Satisfaction": "SatisfactionScore", "Improvement": "ImprovementIndex"}
    # Answers are added up per patient first; a patient then counts once for each clinician.
    answers = read_table(spark, data_dir, "feedback").groupBy("PatientID").agg(
        F.count("*").alias("n"),
        *[f(column).alias(f"{f.__name__}_{name}") for name, column in scores.items() for f in (F.sum, F.count)],
    )
    seen = read_table(spark, data_dir, "appointments").where("Status = 'Completed'").select("ClinicianID", "PatientID").distinct()
    totals = seen.join(answers, "PatientID").groupBy("ClinicianID").agg(
        *[F.sum(c).alias(c) for c in answers.columns if c != "PatientID"]
    )
    return read_table(spark, data_dir, "clinicians").join(totals, "ClinicianID", "left").select(
        "ClinicianID", F.col("Name").alias("ClinicianName"), "Specialization",
        F.coalesce("n", F.lit(0)).cast("long").alias("FeedbackCount"),
        *[F.try_divide(F.col(f"sum_{n}").cast("double"), F.col(f"count_{n}")).alias(f"Average{n}") for n in scores],
    )


def table_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """A few rows of the cleaned bookings."""
    return visits(spark, data_dir).limit(n)
