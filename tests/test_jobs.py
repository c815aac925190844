"""Jobs start from the raw log, a CSV of it, or a stored cleaned table, and take a selection."""

from __future__ import annotations

from carelens.operators import cleaning
from carelens.plans import dashboard, jobs
from carelens.sources import read_visits_raw, write_csv
from tests.compare import diff_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_reports_read_a_stored_table(spark, small_dir, scratch):
    jobs.clean_visits(spark, small_dir, scratch)
    stored = jobs.referral_counts(spark, "/no/raw/log", cleaned=f"{scratch}/visits")
    assert not diff_rows(_rows(stored), _rows(jobs.referral_counts(spark, small_dir)))


def test_reports_take_a_selection(spark, small_dir):
    cleaned = cleaning.clean_visits(read_visits_raw(spark, small_dir))
    city = cleaned.where("city IS NOT NULL").first().city
    direct = dashboard.type_breakdown(cleaned.where(cleaned.city == city))
    assert not diff_rows(_rows(jobs.type_breakdown(spark, small_dir, cities=[city])), _rows(direct))
    assert len(_rows(jobs.top_therapists(spark, small_dir, min_sessions=1, k=2))) == 2


def test_jobs_start_from_a_csv_log(spark, small_dir, scratch):
    write_csv(read_visits_raw(spark, small_dir), f"{scratch}/log.csv")
    from_csv = jobs.cleaning_audit(spark, f"{scratch}/log.csv")
    assert not diff_rows(_rows(from_csv), _rows(jobs.cleaning_audit(spark, small_dir)))
