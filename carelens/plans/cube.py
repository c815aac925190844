"""Additive booking totals, stored once, from which many reports follow.

The totals are kept by month, city and department, and within these by the values
of one category at a time. A report that needs at most one category reads the
few stored rows instead of the bookings, so the number of scans of the booking
table doesn't grow with the number of such reports.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions import crisis_exact
from carelens.operators.measures import over_totals, sum0
from carelens.plans import analyses, dashboard, reports

CATEGORIES = ["therapist_name", "appointment_type", "payment_status", "referral_source", "age_group", "patient_gender"]
KEYS = ["year", "month_num", "city", "department", "category", "value"]
TOTALS = [
    "bookings", "appointments", "attended", "crisis_bookings", "revenue", "fee_total", "fee_count", "score_total", "score_count",
    "wait_total", "wait_count",
]

# Reports that follow from the totals, each with the category it needs (any will do where it needs none).
CUBE_REPORTS: dict[str, tuple[Callable[[DataFrame], DataFrame], str]] = {
    "department_performance": (analyses.department_performance, "age_group"),
    "monthly_appointments": (analyses.monthly_appointments, "age_group"),
    "attendance_by_city_type": (analyses.attendance_by_city_type, "appointment_type"),
    "revenue_leakage": (analyses.revenue_leakage, "payment_status"),
    "crisis_seasonality": (analyses.crisis_seasonality, "appointment_type"),
    "referral_effectiveness": (analyses.referral_effectiveness, "referral_source"),
    "executive_summary": (reports.executive_summary, "therapist_name"),
    "monthly_trend_pivot": (reports.monthly_trend_pivot, "age_group"),
    "department_analysis": (reports.department_analysis, "age_group"),
    "low_attendance_months": (reports.low_attendance_months, "age_group"),
    "city_breakdown": (reports.city_breakdown, "age_group"),
    "referral_share": (reports.referral_share, "referral_source"),
    "department_revenue_display": (reports.department_revenue_display, "payment_status"),
    "yoy_kpis": (dashboard.yoy_kpis, "age_group"),
    "monthly_trend": (dashboard.monthly_trend, "age_group"),
    "type_breakdown": (dashboard.type_breakdown, "appointment_type"),
    "referral_counts": (dashboard.referral_counts, "referral_source"),
    "satisfaction_gauge": (dashboard.satisfaction_gauge, "age_group"),
    "department_satisfaction": (dashboard.department_satisfaction, "age_group"),
    "department_revenue_tree": (dashboard.department_revenue_tree, "age_group"),
    "age_distribution": (dashboard.age_distribution, "age_group"),
    "gender_distribution": (dashboard.gender_distribution, "patient_gender"),
    "city_revenue_per_visit": (dashboard.city_revenue_per_visit, "age_group"),
    "department_city_drilldown": (dashboard.department_city_drilldown, "age_group"),
    "financial_kpis": (dashboard.financial_kpis, "payment_status"),
    "revenue_waterfall": (dashboard.revenue_waterfall, "payment_status"),
    "monthly_fees_by_status": (dashboard.monthly_fees_by_status, "payment_status"),
    "payment_distribution": (dashboard.payment_distribution, "payment_status"),
    "leakage_by_department": (dashboard.leakage_by_department, "payment_status"),
    "financial_table": (dashboard.financial_table, "payment_status"),
}


def booking_totals(v: DataFrame) -> DataFrame:
    """One row per year, month, city, department, category and value that occur together.

    Every booking counts once in each category. One pass over the bookings: each is
    added up under its six categories before anything is sent on. ``revenue_count``
    tells revenue of 0 from none known.
    """
    values = F.array(*[F.struct(F.lit(c).alias("category"), F.col(c).alias("value")) for c in CATEGORIES])
    measured = ["patient_id", "attended", "appointment_type", "revenue", "session_fee", "satisfaction_score", "wait_time_days"]
    return v.select(*KEYS[:4], F.inline(values), *measured).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count("patient_id").alias("appointments"),
        F.count_if("attended").alias("attended"),
        F.count_if(crisis_exact()).alias("crisis_bookings"),
        sum0("revenue").alias("revenue"),
        sum0("session_fee").alias("fee_total"), F.count("session_fee").alias("fee_count"),
        sum0("satisfaction_score").alias("score_total"), F.count("satisfaction_score").alias("score_count"),
        F.coalesce(F.sum("wait_time_days"), F.lit(0)).cast("long").alias("wait_total"), F.count("wait_time_days").alias("wait_count"),
        F.count("revenue").alias("revenue_count"),
    )


def as_bookings(totals: DataFrame, category: str) -> DataFrame:
    """The totals of one category under the column names of the booking table.

    Sums are NULL where no value was known, and a month stands for its days.
    """
    day = F.make_date("year", "month_num", F.lit(1))

    def known(total: str, count: str):
        return F.when(F.col(count) > 0, F.col(total))

    return totals.where(F.col("category") == category).select(
        "year", "month_num", "city", "department", F.col("value").alias(category),
        day.alias("appointment_date"), F.date_format(day, "MMMM").alias("month"),
        "bookings", "appointments", "attended", "fee_count", "score_count", "wait_count",
        known("revenue", "revenue_count").alias("revenue"), known("fee_total", "fee_count").alias("session_fee"),
        known("score_total", "score_count").alias("satisfaction_score"), known("wait_total", "wait_count").alias("wait_time_days"),
    )


def report_from_totals(name: str, totals: DataFrame, years=(), cities=(), departments=()) -> DataFrame:
    """A report of :data:`CUBE_REPORTS` from stored totals, under a selection if one is given."""
    build, category = CUBE_REPORTS[name]
    with over_totals():
        return build(dashboard.apply_filters(as_bookings(totals, category), years, cities, departments))
