"""Tables behind the management workbook and the printed insights report.

Rates here are fractions in 0-1 unless a name says ``pct``; nothing is
rounded, and rows with a NULL group key are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions import band_report, crisis_exact, inr_text, pct, ratio
from carelens.operators.measures import attended, booked, mean, rows, sum0, top_key, top_value
from carelens.session import checkpointed

LOW_ATTENDANCE_THRESHOLD = 0.8


def executive_summary(v: DataFrame) -> DataFrame:
    """One-row headline figures: bookings, revenue, attendance, satisfaction,
    wait, the busiest department and the therapist with most bookings.

    One scan: grouping sets compute the overall figures and the per-department
    and per-therapist row counts together; a second tiny aggregate picks the
    leaders (ties to the smallest name).
    """
    g = v.groupingSets([[], ["department"], ["therapist_name"]], "department", "therapist_name").agg(
        F.grouping_id().alias("_set"),
        rows().alias("_rows"),
        F.sum("revenue").alias("_revenue"),
        attended().alias("_attended"),
        mean("satisfaction_score").alias("_sat"),
        mean("wait_time_days").alias("_wait"),
    )
    overall = F.col("_set") == 3
    total = F.coalesce(F.max(F.when(overall, F.col("_rows"))), F.lit(0)).cast("long")
    return g.agg(
        total.alias("total_appointments"),
        F.coalesce(F.max(F.when(overall, F.col("_revenue"))), F.lit(0.0)).alias("total_revenue"),
        ratio(F.max(F.when(overall, F.col("_attended"))), total).alias("attendance_rate"),
        F.max(F.when(overall, F.col("_sat"))).alias("avg_satisfaction"),
        F.max(F.when(overall, F.col("_wait"))).alias("avg_wait"),
        top_key("department", "_rows", F.col("_set") == 1).alias("most_active_department"),
        top_key("therapist_name", "_rows", F.col("_set") == 2).alias("top_therapist"),
    )


def monthly_trend_pivot(v: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Months as rows, one group of columns per year, and a ``Grand Total`` row.

    ``Appts_<Y>`` counts bookings with a patient id, ``Rev_<Y>`` sums revenue
    and ``AttRate_<Y>`` is the month's attendance fraction; a month absent
    in a year has NULL cells. The total row sums the first two and takes
    the plain mean of the monthly rates. ``years`` defaults to those present
    (found with one small distinct query).
    """
    dated = v.where(F.col("appointment_date").isNotNull())
    # Aggregate to one row per (month, year) first: the pivot and its total
    # row then work on a few dozen stored rows, and finding the years present
    # reads them instead of cleaning the log a second time.
    cells = checkpointed(
        dated.groupBy("month_num", "month", "year").agg(
            booked().alias("Appts"),
            F.sum("revenue").alias("Rev"),
            ratio(attended(), rows()).alias("AttRate"),
        )
    )
    if years is None:
        years = sorted(r[0] for r in cells.select("year").distinct().collect())
    per_month = cells.groupBy("month_num", "month")
    per_month = per_month.pivot("year", years).agg(
        F.first("Appts").alias("Appts"), F.first("Rev").alias("Rev"), F.first("AttRate").alias("AttRate")
    ) if years else per_month.agg(F.count("*").alias("_"))
    names = []
    for measure in ("Appts", "Rev", "AttRate"):
        for y in years:
            per_month = per_month.withColumnRenamed(f"{y}_{measure}", f"{measure}_{y}")
            names.append(f"{measure}_{y}")
    totals = per_month.agg(
        F.count("*").alias("_"),  # the total row stands even without any dated booking
        *[
            (F.avg(n) if n.startswith("AttRate") else F.sum(n)).alias(n)
            for n in names
        ]
    ).select(F.lit(13).alias("month_num"), F.lit("Grand Total").alias("Month"), *names)
    months = per_month.select("month_num", F.col("month").alias("Month"), *names)
    return months.unionByName(totals).orderBy("month_num").drop("month_num")


def department_analysis(v: DataFrame) -> DataFrame:
    """Per-department bookings, attendance, satisfaction, revenue and wait, busiest first."""
    return (
        v.where(F.col("department").isNotNull())
        .groupBy(F.col("department").alias("Department"))
        .agg(
            booked().alias("Total_Appointments"),
            attended().alias("Attended"),
            ratio(attended(), rows()).alias("Attendance_Rate"),
            mean("satisfaction_score").alias("Avg_Satisfaction"),
            sum0("revenue").alias("Total_Revenue"),
            mean("wait_time_days").alias("Avg_Wait_Time"),
        )
        .orderBy(F.desc("Total_Appointments"), "Department")
    )


def therapist_scorecard(v: DataFrame) -> DataFrame:
    """Per (therapist name, id, department): bookings, attendance, satisfaction,
    revenue, crisis sessions and the workbook's performance band."""
    return (
        v.where(F.col("therapist_name").isNotNull() & F.col("department").isNotNull())
        .groupBy(
            F.col("therapist_name").alias("Therapist"),
            F.col("therapist_id").alias("Therapist_ID"),
            F.col("department").alias("Department"),
        )
        .agg(
            booked().alias("Total_Sessions"),
            ratio(attended(), rows()).alias("Attendance_Rate"),
            mean("satisfaction_score").alias("Avg_Satisfaction"),
            sum0("revenue").alias("Total_Revenue"),
            F.count_if(crisis_exact()).alias("Crisis_Handled"),
        )
        .withColumn("Performance_Band", band_report("Avg_Satisfaction"))
        .orderBy(F.desc("Total_Sessions"), "Therapist", "Therapist_ID", "Department")
    )


def therapist_lookup(v: DataFrame) -> DataFrame:
    """Distinct (therapist id, name) pairs as stored, missing names kept."""
    return (
        v.select("therapist_id", "therapist_name")
        .distinct()
        .orderBy(F.asc_nulls_last("therapist_id"), F.asc_nulls_last("therapist_name"))
    )


def low_attendance_months(v: DataFrame, threshold: float = LOW_ATTENDANCE_THRESHOLD) -> DataFrame:
    """Each dated (year, month) with its attendance fraction and whether it is below ``threshold``."""
    return (
        v.where(F.col("appointment_date").isNotNull())
        .groupBy("year", "month_num")
        .agg(ratio(attended(), rows()).alias("attendance_rate"))
        .withColumn("below_threshold", F.col("attendance_rate") < F.lit(threshold))
        .orderBy("year", "month_num")
    )


def city_breakdown(v: DataFrame) -> DataFrame:
    """Bookings and collected revenue per city as stored."""
    return (
        v.where(F.col("city").isNotNull())
        .groupBy(F.col("city").alias("City"))
        .agg(booked().alias("Appts"), sum0("revenue").alias("Revenue"))
        .orderBy(F.desc("Appts"), "City")
    )


def referral_share(v: DataFrame) -> DataFrame:
    """Bookings per referral source and each source's share of them."""
    counts = (
        v.where(F.col("referral_source").isNotNull())
        .groupBy(F.col("referral_source").alias("Referral_Source"))
        .agg(booked().alias("Appts"))
    )
    total = F.sum("Appts").over(Window.partitionBy())
    return counts.withColumn("Share", ratio(F.col("Appts"), total)).orderBy(F.desc("Appts"), "Referral_Source")


def business_insights(v: DataFrame) -> DataFrame:
    """One-row figures of the printed insights report.

    The busiest department is the one with most bookings with a patient id;
    the top therapist has the highest mean score over attended bookings (no
    minimum; names without scores never win). Ties go to the smallest name.
    """
    g = v.groupingSets([[], ["department"], ["therapist_name"]], "department", "therapist_name").agg(
        F.grouping_id().alias("_set"),
        rows().alias("_rows"),
        booked().alias("_booked"),
        F.sum("revenue").alias("_revenue"),
        attended().alias("_attended"),
        mean("satisfaction_score").alias("_sat"),
        F.avg(F.when(F.col("attended"), F.col("satisfaction_score"))).alias("_att_sat"),
        mean("wait_time_days").alias("_wait"),
    )
    overall = F.col("_set") == 3
    total = F.coalesce(F.max(F.when(overall, F.col("_rows"))), F.lit(0)).cast("long")
    att = F.max(F.when(overall, F.col("_attended")))
    return g.agg(
        total.alias("total_appointments"),
        F.max(F.when(overall, F.col("_revenue"))).alias("total_revenue"),
        pct(att, total).alias("attendance_pct"),
        F.max(F.when(overall, F.col("_sat"))).alias("avg_satisfaction"),
        F.max(F.when(overall, F.col("_wait"))).alias("avg_wait"),
        top_key("department", "_booked", F.col("_set") == 1).alias("top_department"),
        top_value("department", "_booked", F.col("_set") == 1).alias("top_department_appts"),
        top_key("therapist_name", "_att_sat", F.col("_set") == 2).alias("top_therapist"),
        top_value("therapist_name", "_att_sat", F.col("_set") == 2).alias("top_therapist_score"),
        (F.lit(100.0) * (F.lit(1.0) - ratio(att, total))).alias("dropout_risk_pct"),
    )


def department_revenue_display(v: DataFrame) -> DataFrame:
    """Per-department revenue and leakage with Indian-rupee display strings."""
    status = F.col("payment_status")
    return (
        v.where(F.col("department").isNotNull())
        .groupBy("department")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.coalesce(
                F.sum(F.when(status.isin("Pending", "Waived"), F.col("session_fee"))), F.lit(0.0)
            ).alias("leakage"),
        )
        .withColumn("revenue_text", inr_text("revenue"))
        .withColumn("leakage_text", inr_text("leakage"))
        .orderBy("department")
    )


def therapist_monthly_trend(v: DataFrame) -> DataFrame:
    """Per therapist name and dated month: bookings, attendance fraction and
    mean score, to spot a therapist whose attendance or ratings decline."""
    return (
        v.where(F.col("therapist_name").isNotNull() & F.col("appointment_date").isNotNull())
        .groupBy("therapist_name", "year", "month_num")
        .agg(
            rows().alias("appointments"),
            ratio(attended(), rows()).alias("attendance_rate"),
            mean("satisfaction_score").alias("avg_satisfaction"),
        )
        .orderBy("therapist_name", "year", "month_num")
    )
