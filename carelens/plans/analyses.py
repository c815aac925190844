"""The ten standing questions asked of the cleaned booking table.

Each function takes the cleaned bookings (``clean_visits``) and returns one
small result table. Group keys are kept exactly as stored, NULL included,
and ``Total_*`` booking counts count rows with a patient id. Percentages
are rounded half up to two places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions import crisis_exact, pct, ratio, round2
from carelens.operators.measures import attended, booked, mean, rows
from carelens.session import checkpointed

DEFAULT_YEAR = 2024
MIN_SESSIONS = 50
TOP_K = 3


def department_performance(v: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Bookings and collected revenue per department for one year, highest revenue first."""
    return (
        v.where(F.col("year") == year)
        .groupBy(F.col("department").alias("Department_Name"))
        .agg(booked().alias("Total_Appointments"), F.sum("revenue").alias("Total_Revenue"))
        .orderBy(F.desc_nulls_last("Total_Revenue"), F.asc_nulls_last("Department_Name"))
    )


def monthly_appointments(v: DataFrame) -> DataFrame:
    """Bookings per calendar month of each year, in time order (undated bookings first)."""
    return (
        v.groupBy(
            F.col("year").alias("Appt_Year"),
            F.col("month_num").alias("Appt_Month"),
            F.col("month").alias("Month_Name"),
        )
        .agg(booked().alias("Total_Appointments"))
        .orderBy("Appt_Year", "Appt_Month")
    )


def top_therapists(v: DataFrame, min_sessions: int = MIN_SESSIONS, k: int = TOP_K) -> DataFrame:
    """The ``k`` best-rated (therapist, department) pairs with at least
    ``min_sessions`` attended bookings; unscored sessions count toward the
    minimum. Ties go to the smaller name, then department."""
    return (
        v.where(F.col("attended"))
        .groupBy(F.col("therapist_name").alias("Therapist"), F.col("department").alias("Department"))
        .agg(round2(mean("satisfaction_score")).alias("Avg_Satisfaction"), booked().alias("Total_Sessions"))
        .where(F.col("Total_Sessions") >= min_sessions)
        .orderBy(
            F.desc_nulls_last("Avg_Satisfaction"),
            F.asc_nulls_last("Therapist"),
            F.asc_nulls_last("Department"),
        )
        .limit(k)
    )


def attendance_by_city_type(v: DataFrame) -> DataFrame:
    """Booked, attended and attendance rate for every city and appointment type."""
    return (
        v.groupBy(F.col("city").alias("City"), F.col("appointment_type").alias("Appt_Type"))
        .agg(booked().alias("Total_Booked"), attended().alias("Total_Attended"))
        .withColumn("Attendance_Rate_Pct", round2(pct("Total_Attended", "Total_Booked")))
        .orderBy(F.asc_nulls_first("City"), F.desc_nulls_last("Attendance_Rate_Pct"), F.asc_nulls_first("Appt_Type"))
    )


SINGLE_VISIT = "Single Visit (Dropout Risk)"
RETURNING = "Returning Patient (2+ Visits)"


def patient_retention(v: DataFrame) -> DataFrame:
    """Patients who booked once versus returned, with their share of all patients.

    A patient's visits are its dated bookings, no-shows included. The
    per-patient count is pre-aggregated map-side, so the walk-in placeholder
    id, however many rows it holds, leaves each task as one row.
    """
    per_patient = (
        v.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.count("appointment_date").alias("visits"))
    )
    by_category = per_patient.groupBy(
        F.when(F.col("visits") == 1, F.lit(SINGLE_VISIT)).otherwise(F.lit(RETURNING)).alias("Retention_Category")
    ).agg(F.count(F.lit(1)).alias("Total_Patients"))
    base = F.sum("Total_Patients").over(Window.partitionBy())
    return by_category.withColumn("Pct_Of_Total_Base", round2(pct(F.col("Total_Patients"), base))).orderBy(
        "Retention_Category"
    )


def revenue_leakage(v: DataFrame) -> DataFrame:
    """Pending, waived and combined uncollected fees per department, largest first.

    Every department appears, even without such fees; non-matching rows add
    0 and missing fees are skipped.
    """
    status = F.col("payment_status")
    fee = F.col("session_fee")

    def fees(pred):
        return F.sum(F.when(pred, fee).otherwise(F.lit(0.0)))

    return (
        v.groupBy(F.col("department").alias("Department"))
        .agg(
            fees(status == "Pending").alias("Total_Pending_INR"),
            fees(status == "Waived").alias("Total_Waived_INR"),
            fees(status.isin("Pending", "Waived")).alias("Total_Leakage_INR"),
        )
        .orderBy(F.desc_nulls_last("Total_Leakage_INR"), F.asc_nulls_last("Department"))
    )


def weekend_vs_weekday(v: DataFrame) -> DataFrame:
    """Weekend against weekday bookings: volume, average fee, revenue, attendance."""
    return (
        v.groupBy(F.when(F.col("is_weekend"), F.lit("Weekend")).otherwise(F.lit("Weekday")).alias("Day_Type"))
        .agg(
            booked().alias("Total_Appointments"),
            round2(mean("session_fee")).alias("Avg_Session_Fee"),
            F.sum("revenue").alias("Total_Revenue"),
            attended().alias("_attended"),
        )
        .withColumn("Attendance_Rate_Pct", round2(pct("_attended", "Total_Appointments")))
        .drop("_attended")
        .orderBy("Day_Type")
    )


WAIT_FAST = "0-3 Days (Fast)"
WAIT_STANDARD = "4-7 Days (Standard)"
WAIT_DELAYED = "8+ Days (Delayed)"


def wait_bucket(col: str = "wait_time_days"):
    wait = F.col(col)
    return F.when(wait <= 3, WAIT_FAST).when(wait <= 7, WAIT_STANDARD).otherwise(WAIT_DELAYED)


def wait_time_distribution(v: DataFrame) -> DataFrame:
    """Share of bookings seen fast, standard or delayed.

    ``Patient_Count`` counts bookings with a patient id; the denominator is
    every cleaned row.
    """
    grouped = v.groupBy(wait_bucket().alias("Wait_Time_Bucket")).agg(
        booked().alias("Patient_Count"), rows().alias("_rows")
    )
    all_rows = F.sum("_rows").over(Window.partitionBy())
    return (
        grouped.withColumn("Pct_Of_Total", round2(pct(F.col("Patient_Count"), all_rows)))
        .drop("_rows")
        .orderBy("Wait_Time_Bucket")
    )


def crisis_seasonality(v: DataFrame) -> DataFrame:
    """Crisis intervention bookings per calendar month, years pooled."""
    return (
        v.where(crisis_exact())
        .groupBy(F.col("month_num").alias("Appt_Month_Num"), F.col("month").alias("Month_Name"))
        .agg(booked().alias("Total_Crisis_Sessions"))
        .orderBy("Appt_Month_Num")
    )


def referral_effectiveness(v: DataFrame) -> DataFrame:
    """Bookings, attended sessions and attendance rate per referral channel."""
    return (
        v.groupBy(F.col("referral_source").alias("Referral_Channel"))
        .agg(booked().alias("Total_Referred"), attended().alias("Attended_Sessions"))
        .withColumn("Attendance_Rate_Pct", round2(pct("Attended_Sessions", "Total_Referred")))
        .orderBy(F.desc_nulls_last("Attendance_Rate_Pct"), F.asc_nulls_last("Referral_Channel"))
    )


RETURN_WINDOW_DAYS = 90


def patient_cohort_retention(v: DataFrame, days: int = RETURN_WINDOW_DAYS) -> DataFrame:
    """Per cohort (month of a patient's first dated booking): patients, those
    who booked again within ``days`` after that first day, and the share.

    No join: bookings are first counted per (patient, day) -- pre-aggregated
    map-side, so the walk-in placeholder id, however many rows it holds,
    shrinks to one row per day -- then each patient keeps its (day, count)
    pairs, at most one per calendar day of the log, and the returns are
    summed from them. The placeholder id counts as one patient.
    """
    per_day = (
        v.where(F.col("patient_id").isNotNull() & F.col("appointment_date").isNotNull())
        .groupBy("patient_id", "appointment_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_patient = per_day.groupBy("patient_id").agg(
        F.min("appointment_date").alias("_first"),
        F.collect_list(F.struct("appointment_date", "n")).alias("_days"),
    )
    first = F.col("_first")
    back = F.filter(
        "_days", lambda d: (d["appointment_date"] > first) & (d["appointment_date"] <= F.date_add(first, days))
    )
    returns = F.aggregate(back, F.lit(0).cast("long"), lambda acc, d: acc + d["n"])
    return (
        per_patient.groupBy(F.date_format("_first", "yyyy-MM").alias("cohort_month"))
        .agg(F.count(F.lit(1)).alias("patients"), F.count_if(returns > 0).alias("returned"))
        .withColumn("return_rate", ratio("returned", "patients"))
        .orderBy("cohort_month")
    )


def waiting_list(v: DataFrame) -> DataFrame:
    """Bookings requested, due and still waiting, per department and day.

    Every booking is a request, its wait before the appointment, and an appointment.
    They are added up per day first, so the running total goes over days.
    """
    day = F.col("appointment_date")
    events = F.array(
        F.struct(F.date_sub(day, F.col("wait_time_days")).alias("day"), F.lit(1).alias("requested"), F.lit(0).alias("due")),
        F.struct(day.alias("day"), F.lit(0).alias("requested"), F.lit(1).alias("due")),
    )
    per_day = (
        v.where(day.isNotNull() & (F.col("wait_time_days") >= 0))
        .select("department", F.inline(events))
        .groupBy("department", "day")
        .agg(F.sum("requested").alias("requested"), F.sum("due").alias("due"))
    )
    so_far = Window.partitionBy("department").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("waiting", F.sum(F.col("requested") - F.col("due")).over(so_far))


# Patient days that one task puts in order, whatever the length of the log.
DAYS_PER_TASK = 250_000


def by_patient(days: DataFrame) -> DataFrame:
    """Stored rows per patient and day, dealt out by patient to as many tasks as their number asks for.

    Putting a patient's days in order takes several times their stored size in memory,
    so tasks get a fixed number of rows instead of a fixed number of bytes.
    """
    return days.repartition(max(1, -(-days.count() // DAYS_PER_TASK)), "patient_id")


def care_pathways(v: DataFrame) -> DataFrame:
    """Moves of patients from each department of one visit day to each of the next.

    Visits are reduced to one row per patient and day, and stored, before they are put in order,
    so an id that very many bookings share has no more rows than there are days.
    """
    seen = v.where(F.col("attended") & F.col("patient_id").isNotNull() & F.col("appointment_date").isNotNull() & F.col("department").isNotNull())
    per_day = seen.groupBy("patient_id", "appointment_date").agg(F.collect_set("department").alias("departments"))
    days = by_patient(checkpointed(per_day, "care_pathways"))
    in_order = Window.partitionBy("patient_id").orderBy("appointment_date")
    moves = days.select(
        "patient_id", "departments", F.lead("departments").over(in_order).alias("next"),
        F.datediff(F.lead("appointment_date").over(in_order), "appointment_date").alias("days"),
    )
    moves = moves.select("patient_id", "next", "days", F.explode("departments").alias("from_department"))
    moves = moves.select("patient_id", "days", "from_department", F.explode("next").alias("to_department"))
    # Moves are added up per patient first, which also tells the patients apart.
    per_patient = moves.groupBy("from_department", "to_department", "patient_id").agg(rows().alias("moves"), F.sum("days").alias("days"))
    totals = per_patient.groupBy("from_department", "to_department").agg(
        F.sum("moves").alias("moves"), rows().alias("patients"), F.sum("days").alias("_days")
    )
    whole = F.sum("moves").over(Window.partitionBy("from_department"))
    return totals.select("from_department", "to_department", "moves", "patients", ratio("_days", "moves").alias("avg_days"), ratio("moves", whole).alias("share"))


# Letters with their accents, and digits, of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def comment_words(feedback: DataFrame) -> DataFrame:
    """Every word of the survey comments: how many comments hold it, and the mean scores of those.

    Words are in lower case, and one repeated in a comment counts once. Comments
    are taken apart inside the scan's task, and a word that most of them hold is
    added up there before it is sent on.
    """
    words = F.array_distinct(F.transform(F.regexp_extract_all("Comments", F.lit(WORD), 0), F.lower))
    return (
        feedback.select(F.explode(words).alias("word"), "SatisfactionScore", "ImprovementIndex")
        .groupBy("word")
        .agg(
            F.count("*").alias("comments"),
            F.avg("SatisfactionScore").alias("avg_satisfaction"),
            F.avg("ImprovementIndex").alias("avg_improvement"),
        )
    )
