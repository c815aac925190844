"""Whole runs: raw log to every published table, workbooks, dashboard bundles.

The nightly run does the expensive work once. The repaired log is
deduplicated in a single shuffle, whose tasks write the cleaned table. The written
table cuts the lineage (a lost executor re-reads it instead of re-running the
cleaning), and the audit, the BI extract and every report are derived from it.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens import schemas
from carelens.operators import cleaning
from carelens.operators.master import build_master
from carelens.plans import analyses, bi, cube, dashboard, reports, star
from carelens.session import checkpointed, work_dir
from carelens.sources import TableStore, read_csv_table, read_star, read_visits_raw, write_csv, write_parquet

# Report tables of the nightly run, each a function of the cleaned bookings.
NIGHTLY_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "department_performance": analyses.department_performance,
    "monthly_appointments": analyses.monthly_appointments,
    "top_therapists": analyses.top_therapists,
    "attendance_by_city_type": analyses.attendance_by_city_type,
    "patient_retention": analyses.patient_retention,
    "revenue_leakage": analyses.revenue_leakage,
    "weekend_vs_weekday": analyses.weekend_vs_weekday,
    "wait_time_distribution": analyses.wait_time_distribution,
    "crisis_seasonality": analyses.crisis_seasonality,
    "referral_effectiveness": analyses.referral_effectiveness,
    "executive_summary": reports.executive_summary,
    "monthly_trend_pivot": reports.monthly_trend_pivot,
    "department_analysis": reports.department_analysis,
    "therapist_scorecard": reports.therapist_scorecard,
    "therapist_lookup": reports.therapist_lookup,
    "low_attendance_months": reports.low_attendance_months,
    "city_breakdown": reports.city_breakdown,
    "referral_share": reports.referral_share,
    "business_insights": reports.business_insights,
    "department_revenue_display": reports.department_revenue_display,
}

# Sheets of the management workbook.
WORKBOOK_SHEETS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "Executive Summary": reports.executive_summary,
    "Monthly Trend": reports.monthly_trend_pivot,
    "Department Analysis": reports.department_analysis,
    "Therapist Performance": reports.therapist_scorecard,
    "Therapist Lookup": reports.therapist_lookup,
    "City Breakdown": reports.city_breakdown,
    "Referral Share": reports.referral_share,
    "Age Groups": dashboard.age_distribution,
    "Full Data": lambda v: v,
}


def _manifest(spark: SparkSession, outputs: dict[str, str], same_rows: dict[str, str] | None = None) -> DataFrame:
    """One row per written output: name, path and row count read back from it.

    ``same_rows`` names, for outputs written as CSV, the stored table they were
    made from row by row; its files hold their row count ready.
    """
    same_rows = same_rows or {}
    parts = [
        spark.read.parquet(same_rows.get(name, path)).agg(
            F.lit(name).alias("output"), F.lit(path).alias("path"), F.count(F.lit(1)).alias("row_count")
        )
        for name, path in outputs.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Report tables are small, independent jobs; submitting several at once keeps
# the executors busy instead of idling between one tiny job and the next.
CONCURRENT_WRITES = 8


def write_all(frames: dict[str, DataFrame], paths: dict[str, str], concurrency: int = CONCURRENT_WRITES) -> None:
    """Write each frame to its path as Parquet, ``concurrency`` jobs at a time."""
    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        futures = [pool.submit(write_parquet, frames[name], paths[name]) for name in frames]
        for f in futures:
            f.result()


def sheet_file_name(sheet: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in sheet).lower()


def clean_and_audit(spark: SparkSession, raw: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the cleaned table, then the audit that follows from it; return both, read back from storage."""
    visits_path = f"{out_dir}/visits"
    write_parquet(cleaning.clean_visits(raw), visits_path, partition_by=["year"])
    cleaned = spark.read.schema(schemas.VISITS).parquet(visits_path).select(schemas.VISITS.fieldNames())
    write_parquet(cleaning.audit_of(raw, cleaned), f"{out_dir}/cleaning_audit")
    return cleaned, spark.read.parquet(f"{out_dir}/cleaning_audit")


def run_clean(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Clean the raw log: write the cleaned table (partitioned by year, so
    year filters prune files), the BI extract as a header CSV folder and the
    audit, replacing earlier runs. Returns the cleaned table."""
    cleaned, _ = clean_and_audit(spark, read_visits_raw(spark, raw_dir), out_dir)
    write_csv(bi.bi_export(cleaned), f"{out_dir}/bi_export")
    return cleaned


def nightly_report_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One run from the raw log to the cleaned table, BI extract, audit and
    every report table under ``out_dir`` (default: a new folder under the
    shared checkpoint root). Returns the manifest of what was written.

    Additive reports are derived from booking totals that one scan of the cleaned
    table yields; only the others read the table again.
    """
    out_dir = out_dir or work_dir(spark, "nightly_report_run")
    cleaned = run_clean(spark, data_dir, out_dir)
    outputs = {name: f"{out_dir}/{name}" for name in ("visits", "cleaning_audit", "bi_export")}
    outputs["booking_totals"] = f"{out_dir}/booking_totals"
    write_parquet(cube.booking_totals(cleaned), outputs["booking_totals"])
    totals = spark.read.parquet(outputs["booking_totals"])
    paths = {name: f"{out_dir}/reports/{name}" for name in NIGHTLY_REPORTS}
    paths |= {name: f"{out_dir}/dashboard/{name}" for names in dashboard.PAGES.values() for name in names}
    frames = {
        name: cube.report_from_totals(name, totals) if name in cube.CUBE_REPORTS
        else NIGHTLY_REPORTS[name](cleaned) if name in NIGHTLY_REPORTS
        else dashboard.dataset(cleaned, name)
        for name in paths
    }
    write_all(frames, paths)
    outputs.update(paths)
    return _manifest(spark, outputs, {"bi_export": outputs["visits"]})


# Reports of a run over CSV logs.
CSV_REPORTS = [
    "executive_summary", "monthly_trend_pivot", "department_analysis", "therapist_scorecard", "therapist_lookup",
    "low_attendance_months", "city_breakdown", "referral_share", "business_insights",
]


def _table_totals(name: str, table: DataFrame) -> DataFrame:
    """A table's rows and its revenue, NULL if it has no such column."""
    revenue = next((F.col(c) for c in table.columns if c.lower() in ("revenue", "total_revenue")), None)
    total = F.lit(None) if revenue is None else F.coalesce(F.sum(revenue), F.lit(0.0))
    return table.agg(F.lit(name).alias("output"), F.count(F.lit(1)).alias("row_count"), total.cast("double").alias("revenue_total"))


def csv_report_run(spark: SparkSession, csv_path: str, out_dir: str | None = None) -> DataFrame:
    """From a booking log in header CSV files to every management report.

    The files are parsed once and the log is cleaned once; all reports read the stored
    cleaned table. A run replaces the tables of the one before in the store at
    ``out_dir`` together, when all are written. Returns the rows and the revenue of each table.
    """
    version = TableStore(spark, out_dir or work_dir(spark, "csv_report_run")).new_version()
    raw = checkpointed(read_csv_table(spark, csv_path, schemas.VISITS_RAW), "csv_report_run")
    cleaned = version.write("clean_visits", cleaning.clean_visits(raw), ("year",))
    frames = {"bi_export": bi.bi_export(cleaned), "cleaning_audit": cleaning.audit_of(raw, cleaned)}
    frames |= {name: NIGHTLY_REPORTS[name](cleaned) for name in CSV_REPORTS}
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        written = dict(zip(frames, pool.map(version.write, frames, frames.values())))
    version.publish()
    return reduce(DataFrame.unionByName, [_table_totals(name, table) for name, table in {"clean_visits": cleaned, **written}.items()])


def management_workbook(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The workbook's sheets, each written as a header CSV folder (the detail
    sheet is the whole cleaned table). Returns the manifest."""
    out_dir = out_dir or work_dir(spark, "management_workbook")
    cleaned, _ = clean_and_audit(spark, read_visits_raw(spark, data_dir), f"{out_dir}/_stage")
    outputs = {}
    for sheet, build in WORKBOOK_SHEETS.items():
        frame = build(cleaned)
        base = f"{out_dir}/{sheet_file_name(sheet)}"
        if sheet == "Full Data":
            write_csv(bi.bi_export(frame), base)
            outputs[sheet] = base
        else:
            outputs[sheet] = f"{base}_parquet"
            write_parquet(frame, outputs[sheet])
            write_csv(spark.read.parquet(outputs[sheet]), base)
    return _manifest(spark, outputs, {"Full Data": f"{out_dir}/_stage/visits"})


STAR_SHEETS = ["Summary", "Monthly Revenue", "Clinician Performance", "Demographics", "Master Data"]


def export_star(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the master table and the unchanged dimension exports
    (``dim_patients``, ``dim_clinicians``, ``fact_feedback``); return master read back."""
    t = read_star(spark, data_dir)
    write_parquet(build_master(t["appointments"], t["patients"], t["clinicians"], t["billing"]), f"{out_dir}/master")
    write_csv(t["patients"], f"{out_dir}/dim_patients")
    write_csv(t["clinicians"], f"{out_dir}/dim_clinicians")
    write_csv(t["feedback"], f"{out_dir}/fact_feedback")
    return spark.read.parquet(f"{out_dir}/master")


def star_workbook(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The star workbook: summary, monthly revenue, clinician performance,
    demographics and the raw master data. Returns the manifest."""
    out_dir = out_dir or work_dir(spark, "star_workbook")
    m = export_star(spark, data_dir, f"{out_dir}/_stage")
    feedback = read_star(spark, data_dir)["feedback"]
    sheets = {
        "Summary": star.star_summary(m, feedback),
        "Monthly Revenue": star.star_monthly_revenue(m),
        "Clinician Performance": star.clinician_performance(m),
        "Demographics": star.patients_by_gender(m),
        "Master Data": m,
    }
    outputs = {}
    for sheet, frame in sheets.items():
        base = f"{out_dir}/{sheet_file_name(sheet)}"
        write_parquet(frame, base)
        outputs[sheet] = base
    return _manifest(spark, outputs)


def filtered_dashboard(selected: DataFrame, store: TableStore) -> DataFrame:
    """Rebuild the datasets of all dashboard pages over the selected bookings.

    The selection is stored once, and additive datasets come from its totals. Each
    dataset becomes a table of ``store``, replacing that of the selection before.
    Returns every number of every dataset; none for a selection without bookings.
    """
    spark, version = store.spark, store.new_version()
    selected = checkpointed(selected, "filtered_dashboard")
    totals = checkpointed(cube.booking_totals(selected), "filtered_dashboard")
    names = [name for page in dashboard.PAGES.values() for name in page]
    frames = [cube.report_from_totals(n, totals) if n in cube.CUBE_REPORTS else dashboard.dataset(selected, n) for n in names]
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        written = dict(zip(names, pool.map(version.write, names, frames)))
    version.publish()
    found = reduce(DataFrame.unionByName, [dashboard.as_measures(frame, name) for name, frame in written.items()])
    return found if selected.head(1) else spark.createDataFrame([], found.schema)


def page_bundle(v: DataFrame, page: str) -> DataFrame:
    """All datasets of one dashboard page as (dataset, row) rows, each row its JSON text.

    Every dataset reads ``v`` anew, so pass a stored table.
    """
    out = None
    for name, frame in dashboard.page_datasets(v, page).items():
        part = frame.select(F.lit(name).alias("dataset"), F.to_json(F.struct(*frame.columns)).alias("row"))
        out = part if out is None else out.unionByName(part)
    return out
