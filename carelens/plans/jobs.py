"""Runnable jobs: each reads the clinic tables from ``data_dir`` and returns
one result DataFrame. Reports are lazy; jobs that write tables run at once.

Flat-log jobs read ``visits_raw`` and clean it first, so every result is
over the whole cleaned log; star jobs read the normalised tables. The
functions are named after the result they produce.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carelens import schemas
from carelens.operators import cleaning
from carelens.operators.master import build_master as _build_master
from carelens.plans import analyses, approx, bi, cube, dashboard, forecast, loading, pipeline, release, reports, retention, star
from carelens.session import checkpointed, work_dir
from carelens.sources import TableStore, read_star, read_table, read_visits_raw

# The selection the dashboard opens with: the latest full year in the two
# busiest clinics, every department.
SAVED_YEARS = (2024,)
SAVED_CITIES = ("Varunapur", "Ostwick")
SAVED_DEPARTMENTS = ()


def visits(spark: SparkSession, data_dir: str, cleaned: str | None = None) -> DataFrame:
    """The cleaned booking table: the one stored in the folder ``cleaned``, else the whole raw log of ``data_dir``, cleaned."""
    if cleaned:
        return spark.read.parquet(cleaned).select(schemas.VISITS.fieldNames())
    return cleaning.clean_visits(read_visits_raw(spark, data_dir))


def over_visits(report: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A job that runs ``report`` over the cleaned bookings.

    ``cleaned`` names a table stored by an earlier run, which saves cleaning
    the log again. Years, cities and departments select bookings after the
    cleaning; further options go to the report.
    """

    def job(spark, data_dir, cleaned: str | None = None, years=(), cities=(), departments=(), **options):
        selected = dashboard.apply_filters(visits(spark, data_dir, cleaned), years, cities, departments)
        return report(selected, **options)

    job.__name__, job.__doc__ = report.__name__, report.__doc__
    return job


def master(spark: SparkSession, data_dir: str, details: tuple = ("patients", "clinicians", "billing")) -> DataFrame:
    """Appointments with the columns of the tables in ``details``."""
    t = read_star(spark, data_dir)
    return _build_master(t["appointments"], *[t[n] if n in details else None for n in ("patients", "clinicians", "billing")])


# --- cleaning ------------------------------------------------------------------

def clean_visits(spark, data_dir, out_dir: str | None = None):
    """Write the cleaned table, its BI extract and the audit; return the stored table."""
    return pipeline.run_clean(spark, data_dir, out_dir or work_dir(spark, "clean_visits"))


def cleaning_audit(spark, data_dir):
    return cleaning.cleaning_audit(read_visits_raw(spark, data_dir))


def fee_medians(spark, data_dir):
    return cleaning.fee_medians(read_visits_raw(spark, data_dir))


def bi_export(spark, data_dir, out_dir: str | None = None):
    """Write the cleaned table and the extract as a header CSV folder; return the extract's rows."""
    return bi.bi_export(pipeline.run_clean(spark, data_dir, out_dir or work_dir(spark, "bi_export")))


dataset_profile = over_visits(bi.dataset_profile)


# --- standing analyses ------------------------------------------------------------

department_performance = over_visits(analyses.department_performance)
monthly_appointments = over_visits(analyses.monthly_appointments)
top_therapists = over_visits(analyses.top_therapists)
attendance_by_city_type = over_visits(analyses.attendance_by_city_type)
patient_retention = over_visits(analyses.patient_retention)
revenue_leakage = over_visits(analyses.revenue_leakage)
weekend_vs_weekday = over_visits(analyses.weekend_vs_weekday)
wait_time_distribution = over_visits(analyses.wait_time_distribution)
crisis_seasonality = over_visits(analyses.crisis_seasonality)
referral_effectiveness = over_visits(analyses.referral_effectiveness)


# --- workbook and printed report -----------------------------------------------------

executive_summary = over_visits(reports.executive_summary)
monthly_trend_pivot = over_visits(reports.monthly_trend_pivot)
department_analysis = over_visits(reports.department_analysis)
therapist_scorecard = over_visits(reports.therapist_scorecard)
therapist_lookup = over_visits(reports.therapist_lookup)
low_attendance_months = over_visits(reports.low_attendance_months)
city_breakdown = over_visits(reports.city_breakdown)
referral_share = over_visits(reports.referral_share)
business_insights = over_visits(reports.business_insights)
department_revenue_display = over_visits(reports.department_revenue_display)


# --- dashboard -----------------------------------------------------------------------

filter_options = over_visits(dashboard.filter_options)


def filtered_visits(spark, data_dir, years=SAVED_YEARS, cities=SAVED_CITIES, departments=SAVED_DEPARTMENTS):
    return dashboard.apply_filters(visits(spark, data_dir), years, cities, departments)


yoy_kpis = over_visits(dashboard.yoy_kpis)
monthly_trend = over_visits(dashboard.monthly_trend)
attendance_breakdown = over_visits(dashboard.attendance_breakdown)
type_breakdown = over_visits(dashboard.type_breakdown)
referral_counts = over_visits(dashboard.referral_counts)
satisfaction_gauge = over_visits(dashboard.satisfaction_gauge)
weekday_month_heatmap = over_visits(dashboard.weekday_month_heatmap)
department_satisfaction = over_visits(dashboard.department_satisfaction)
department_revenue_tree = over_visits(dashboard.department_revenue_tree)
therapist_performance = over_visits(dashboard.therapist_performance)
workload_trendline = over_visits(dashboard.workload_trendline)
top_crisis_therapists = over_visits(dashboard.top_crisis_therapists)
age_distribution = over_visits(dashboard.age_distribution)
gender_distribution = over_visits(dashboard.gender_distribution)
city_revenue_per_visit = over_visits(dashboard.city_revenue_per_visit)
department_city_drilldown = over_visits(dashboard.department_city_drilldown)
referral_attendance = over_visits(dashboard.referral_attendance)
age_by_type = over_visits(dashboard.age_by_type)
financial_kpis = over_visits(dashboard.financial_kpis)
revenue_waterfall = over_visits(dashboard.revenue_waterfall)
monthly_fees_by_status = over_visits(dashboard.monthly_fees_by_status)
payment_distribution = over_visits(dashboard.payment_distribution)
leakage_by_department = over_visits(dashboard.leakage_by_department)
weekly_revenue = over_visits(dashboard.weekly_revenue)
financial_table = over_visits(dashboard.financial_table)


def dashboard_page_bundle(
    spark, data_dir, page: str = "executive_overview", years=SAVED_YEARS, cities=SAVED_CITIES, departments=SAVED_DEPARTMENTS,
    cleaned: str | None = None,
):
    """Every dataset of one page under a selection, as (dataset, row JSON) rows.

    The selected bookings are stored once, and all datasets read them there.
    """
    selected = dashboard.apply_filters(visits(spark, data_dir, cleaned), years, cities, departments)
    return pipeline.page_bundle(checkpointed(selected, "dashboard_page_bundle"), page)


def filtered_dashboard(
    spark, data_dir, years=SAVED_YEARS, cities=SAVED_CITIES, departments=SAVED_DEPARTMENTS, cleaned: str | None = None,
    out_dir: str | None = None,
):
    """Write the datasets of all pages under one selection; return their numbers."""
    selected = dashboard.apply_filters(visits(spark, data_dir, cleaned), years, cities, departments)
    return pipeline.filtered_dashboard(selected, TableStore(spark, out_dir or work_dir(spark, "filtered_dashboard")))


def report_cube(spark, data_dir, cleaned: str | None = None, out_dir: str | None = None):
    """Store additive totals of the whole log, replacing earlier ones, and return them."""
    store = TableStore(spark, out_dir or work_dir(spark, "report_cube"))
    store.replace(totals=cube.booking_totals(visits(spark, data_dir, cleaned)))
    return store.read("totals").select(*cube.KEYS, *cube.TOTALS)


# --- BI views ------------------------------------------------------------------------

def over_extract(view: Callable[[DataFrame], DataFrame]) -> Callable[..., DataFrame]:
    """A job that computes one view of the BI extract, without writing the extract."""

    def on_extract(v: DataFrame) -> DataFrame:
        return view(bi.bi_export(v))

    on_extract.__name__, on_extract.__doc__ = view.__name__, view.__doc__
    return over_visits(on_extract)


bi_view_department_attendance = over_extract(bi.bi_view_department_attendance)
bi_view_age_group_by_month = over_extract(bi.bi_view_age_group_by_month)
bi_view_monthly_revenue_running = over_extract(bi.bi_view_monthly_revenue_running)
bi_view_payment_status = over_extract(bi.bi_view_payment_status)


# --- approximate ----------------------------------------------------------------------

approx_distinct_patients_by_month = over_visits(approx.approx_distinct_patients_by_month)
approx_fee_quantiles = over_visits(approx.approx_fee_quantiles)


def approx_clean_visits(spark, data_dir):
    return approx.approx_clean_visits(read_visits_raw(spark, data_dir))


# --- star tables ----------------------------------------------------------------------

def load_star_tables(spark, data_dir, out_dir: str | None = None):
    """Load patients, clinicians, appointments and invoices under their keys; return the rows set aside, with the reason."""
    return loading.load_tables(read_star(spark, data_dir), TableStore(spark, out_dir or work_dir(spark, "load_star_tables")))


def build_master(spark, data_dir, out_dir: str | None = None):
    """Write the master table and the dimension exports; return the stored master table."""
    return pipeline.export_star(spark, data_dir, out_dir or work_dir(spark, "build_master"))


def retention_purge(spark, data_dir, keep_days: int = 365, out_dir: str | None = None):
    """Store the patient, appointment, invoice and survey tables, delete expired patients from them, and return the log."""
    store, tables = TableStore(spark, out_dir or work_dir(spark, "retention_purge")), read_star(spark, data_dir)
    store.replace(**{name: tables[name] for name in retention.TABLES})
    return retention.purge_patients(store, keep_days)


def deidentified_extract(spark, data_dir, secret: bytes | str | None = None, out_dir: str | None = None):
    """Write the master table without anything that reveals a patient, replacing an earlier extract, and return it."""
    store = TableStore(spark, out_dir or work_dir(spark, "deidentified_extract"))
    store.replace(extract=release.deidentified_extract(master(spark, data_dir), secret))
    return store.read("extract")


def billing_by_month(spark, data_dir):
    return star.billing_by_month(read_table(spark, data_dir, "billing"))


def clinician_productivity(spark, data_dir):
    t = read_star(spark, data_dir)
    return star.clinician_productivity(t["clinicians"], t["appointments"], t["billing"])


def revenue_by_gender(spark, data_dir):
    t = read_star(spark, data_dir)
    return star.revenue_by_gender(t["patients"], t["billing"])


def status_distribution(spark, data_dir):
    return star.status_distribution(read_table(spark, data_dir, "appointments"))


def session_type_demand(spark, data_dir):
    return star.session_type_demand(read_table(spark, data_dir, "appointments"))


def star_integrity_check(spark, data_dir):
    t = read_star(spark, data_dir)
    return star.star_integrity_check(t["patients"], t["clinicians"], t["appointments"], t["billing"], t["feedback"])


def clinician_performance(spark, data_dir):
    return star.clinician_performance(master(spark, data_dir, ("clinicians", "billing")))


def patients_by_gender(spark, data_dir):
    return star.patients_by_gender(master(spark, data_dir, ("patients",)))


def star_insights(spark, data_dir):
    return star.star_insights(master(spark, data_dir, ("clinicians", "billing")))


def star_summary(spark, data_dir):
    return star.star_summary(master(spark, data_dir, ("billing",)), read_table(spark, data_dir, "feedback"))


def star_monthly_revenue(spark, data_dir):
    return star.star_monthly_revenue(master(spark, data_dir, ("billing",)))


# --- further clinic reports -------------------------------------------------------------

therapist_monthly_trend = over_visits(reports.therapist_monthly_trend)


def clinician_no_show_rates(spark, data_dir):
    t = read_star(spark, data_dir)
    return star.clinician_no_show_rates(t["clinicians"], t["appointments"])


def revenue_by_insurance(spark, data_dir):
    return star.revenue_by_insurance(master(spark, data_dir))


patient_cohort_retention = over_visits(analyses.patient_cohort_retention)
waiting_list = over_visits(analyses.waiting_list)
care_pathways = over_visits(analyses.care_pathways)
booking_forecast = over_visits(forecast.booking_forecast)


def billing_reconciliation(spark, data_dir):
    return star.billing_reconciliation(read_table(spark, data_dir, "appointments"), read_table(spark, data_dir, "billing"))


def patient_overview(spark, data_dir):
    t = read_star(spark, data_dir)
    return star.patient_overview(t["patients"], t["appointments"], t["billing"], t["feedback"])


def comment_words(spark, data_dir):
    return analyses.comment_words(read_table(spark, data_dir, "feedback"))
