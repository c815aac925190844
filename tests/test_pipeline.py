"""Whole runs write every output and agree with the individual jobs."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from carelens import schemas
from carelens.plans import dashboard, jobs, pipeline
from carelens.sources import TableStore, read_csv_table
from tests.compare import diff_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_nightly_run_writes_everything(spark, small_dir, scratch):
    manifest = {r.output: r for r in pipeline.nightly_report_run(spark, small_dir, scratch).collect()}
    expected = {"visits", "cleaning_audit", "bi_export", *pipeline.NIGHTLY_REPORTS}
    for names in dashboard.PAGES.values():
        expected.update(names)
    assert expected <= set(manifest)
    cleaned = jobs.clean_visits(spark, small_dir)
    assert manifest["visits"].row_count == cleaned.count()
    stored = spark.read.parquet(manifest["visits"].path).select(schemas.VISITS.fieldNames())
    assert not diff_rows(_rows(stored), _rows(cleaned))
    audit = spark.read.parquet(manifest["cleaning_audit"].path)
    assert not diff_rows(_rows(audit), _rows(jobs.cleaning_audit(spark, small_dir)))
    stored_q = spark.read.parquet(manifest["revenue_leakage"].path)
    assert not diff_rows(_rows(stored_q), _rows(jobs.revenue_leakage(spark, small_dir)))
    csv = read_csv_table(spark, f"{scratch}/bi_export", schemas.BI_EXTRACT)
    assert csv.count() == manifest["visits"].row_count


def test_workbooks(spark, small_dir, scratch):
    sheets = {r.output: r.row_count for r in pipeline.management_workbook(spark, small_dir, f"{scratch}/wb").collect()}
    assert set(sheets) == set(pipeline.WORKBOOK_SHEETS)
    assert sheets["Full Data"] == jobs.clean_visits(spark, small_dir).count()
    assert sheets["Monthly Trend"] == 13
    star_sheets = {r.output: r.row_count for r in pipeline.star_workbook(spark, small_dir, f"{scratch}/sw").collect()}
    assert star_sheets["Summary"] == 1
    assert star_sheets["Master Data"] == jobs.build_master(spark, small_dir).count()
    dims = spark.read.option("header", True).csv(f"{scratch}/sw/_stage/dim_clinicians")
    assert dims.count() == 40


def test_page_bundle_holds_each_dataset(spark, small_dir):
    bundle = jobs.dashboard_page_bundle(spark, small_dir, page="financial_analysis", years=["Both"], cities=[])
    counts = {r.dataset: r["count"] for r in bundle.groupBy("dataset").count().collect()}
    assert set(counts) == set(dashboard.PAGES["financial_analysis"])
    kpis = json.loads(bundle.where(F.col("dataset") == "financial_kpis").first().row)
    direct = jobs.financial_kpis(spark, small_dir).first()
    assert abs(kpis["total_revenue"] - direct.total_revenue) < 1e-6


def test_rerun_replaces_the_whole_cleaned_table(spark, small_dir, scratch):
    from carelens.plans.dashboard import apply_filters
    from carelens.sources import write_parquet

    cleaned = jobs.clean_visits(spark, small_dir)
    write_parquet(cleaned, f"{scratch}/v", partition_by=["year"])
    write_parquet(apply_filters(cleaned, years=[2024]), f"{scratch}/v", partition_by=["year"])
    years = {r.year for r in spark.read.parquet(f"{scratch}/v").select("year").distinct().collect()}
    assert years == {2024}


def test_all_pages_under_one_selection(spark, small_dir, scratch):
    selection = {"years": [2024], "cities": ["Varunapur"]}
    found = jobs.filtered_dashboard(spark, small_dir, **selection, out_dir=scratch).collect()
    numbers = {(r.dataset, r.row_key, r.measure): r.value for r in found}
    assert len(numbers) == len(found)
    assert {r.dataset for r in found} == {name for names in dashboard.PAGES.values() for name in names}
    stored = TableStore(spark, scratch)
    for name in ("therapist_performance", "financial_table", "weekly_revenue", "department_city_drilldown"):
        expected = getattr(jobs, name)(spark, small_dir, **selection)
        assert not diff_rows(_rows(stored.read(name)), _rows(expected)), name
        for row in expected.collect():
            key = "|".join("" if row[k] is None else str(row[k]) for k in dashboard.DATASET_KEYS[name])
            for column, kind in expected.dtypes:
                if kind in ("bigint", "double"):
                    assert numbers[name, key, column] == pytest.approx(row[column]), (name, key, column)
    assert jobs.filtered_dashboard(spark, small_dir, cities=["None such"], out_dir=scratch).count() == 0
