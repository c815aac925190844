"""Incremental jobs equal their batch counterparts, across restarts and retries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelens.operators import cleaning
from carelens.operators.master import build_master
from carelens.plans import star
from carelens.sources import read_star, read_visits_raw
from carelens.streaming.billing_stream import BillingByMonthStream
from carelens.streaming.clean_stream import CleanVisitsStream
from carelens.streaming.master_upsert import MasterUpsert
from tests.compare import diff_rows
from tests.fixtures import EDGE_ROWS, raw_frame


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _land(df, folder, chunks):
    """Append ``df`` to ``folder`` as ``chunks`` files, in hash order of a row id."""
    tagged = df.withColumn("_c", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(chunks)))
    for i in range(chunks):
        tagged.where(F.col("_c") == i).drop("_c").coalesce(1).write.mode("append").parquet(folder)


def test_clean_stream_matches_batch_after_restart(spark, small_dir, scratch):
    raw = read_visits_raw(spark, small_dir)
    first, second = raw.randomSplit([0.5, 0.5], seed=7)
    job = CleanVisitsStream(spark, f"{scratch}/landing", f"{scratch}/store", with_monthly=True)
    _land(first, f"{scratch}/landing", 2)
    job.run(max_files_per_trigger=1)
    _land(second, f"{scratch}/landing", 3)
    job.run(max_files_per_trigger=1)
    assert not diff_rows(_rows(job.visits()), _rows(cleaning.clean_visits(raw)))
    batch_monthly = (
        cleaning.clean_visits(raw)
        .where(F.col("appointment_date").isNotNull())
        .groupBy("year", "month_num")
        .agg(F.count(F.lit(1)), F.coalesce(F.sum("revenue"), F.lit(0.0)))
    )
    assert not diff_rows(_rows(job.monthly_revenue()), _rows(batch_monthly))


def test_late_file_changes_earlier_repairs(spark, scratch):
    # Made-up rows: the later file moves the Follow-up median and supplies a
    # donor name for T03, so rows of the first file must be rewritten.
    early = raw_frame(spark, [r for r in EDGE_ROWS if r[0] in ("P2", "P5")])
    late = raw_frame(spark, [r for r in EDGE_ROWS if r[0] not in ("P2", "P5")]
                     + [("P9", "2024-01-07", "T03", "C", "Crisis Intervention", 30, True, 1000.0, "Paid", 4.0, 1)])
    job = CleanVisitsStream(spark, f"{scratch}/landing", f"{scratch}/store")
    early.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    job.run()
    before = {r.patient_id: r for r in job.visits().collect()}
    assert before["P2"].session_fee == 0.0 and before["P5"].therapist_name is None
    late.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    job.run()
    after = {r.patient_id: r for r in job.visits().collect()}
    assert after["P2"].session_fee == 650.5 and after["P5"].therapist_name == "C"
    assert not diff_rows(_rows(job.visits()), _rows(cleaning.clean_visits(early.unionByName(late))))


def test_clean_stream_batch_retry_counts_once(spark, scratch):
    raw = raw_frame(spark)
    job = CleanVisitsStream(spark, f"{scratch}/landing", f"{scratch}/store")
    job.process_batch(raw, 0)
    job.process_batch(raw, 0)
    assert not diff_rows(_rows(job.visits()), _rows(cleaning.clean_visits(raw)))


def test_billing_stream_matches_batch(spark, small_dir, scratch):
    billing = read_star(spark, small_dir)["billing"]
    job = BillingByMonthStream(spark, f"{scratch}/landing", f"{scratch}/store")
    _land(billing, f"{scratch}/landing", 2)
    job.run(max_files_per_trigger=1)
    _land(billing.limit(0), f"{scratch}/landing", 1)
    job.run()
    assert not diff_rows(_rows(job.result()), _rows(star.billing_by_month(billing)))


def test_master_upsert_replaces_unbilled_rows_and_ignores_retries(spark, small_dir, scratch):
    t = read_star(spark, small_dir)
    appts, billing = t["appointments"], t["billing"]
    job = MasterUpsert(spark, f"{scratch}/store", t["patients"], t["clinicians"])
    job.merge_batch(0, appts, None)
    unbilled = job.master().where(F.col("Amount").isNull()).count()
    assert unbilled == appts.count()
    half_a, half_b = billing.randomSplit([0.5, 0.5], seed=3)
    job.merge_batch(1, None, half_a)
    job.merge_batch(1, None, half_a)
    job.merge_batch(2, None, half_b)
    expected = build_master(appts, t["patients"], t["clinicians"], billing)
    assert not diff_rows(_rows(job.master()), _rows(expected))


def test_master_upsert_streams(spark, small_dir, scratch):
    t = read_star(spark, small_dir)
    job = MasterUpsert(spark, f"{scratch}/store", t["patients"], t["clinicians"])
    _land(t["billing"], f"{scratch}/bills", 2)
    _land(t["appointments"], f"{scratch}/appts", 2)
    job.run_streams(f"{scratch}/appts", f"{scratch}/bills", max_files_per_trigger=1)
    expected = build_master(t["appointments"], t["patients"], t["clinicians"], t["billing"])
    assert not diff_rows(_rows(job.master()), _rows(expected))


def test_master_upsert_invoices_before_appointments(spark, small_dir, scratch):
    t = read_star(spark, small_dir)
    appts, billing = t["appointments"], t["billing"]
    early, late = appts.randomSplit([0.5, 0.5], seed=11)
    job = MasterUpsert(spark, f"{scratch}/store", t["patients"], t["clinicians"])
    job.merge_batch(0, early, billing)
    job.merge_batch(1, late, None)
    job.merge_batch(1, late, None)
    expected = build_master(appts, t["patients"], t["clinicians"], billing)
    assert not diff_rows(_rows(job.master()), _rows(expected))


def test_clean_stream_starts_with_an_empty_file(spark, scratch):
    job = CleanVisitsStream(spark, f"{scratch}/landing", f"{scratch}/store")
    raw = raw_frame(spark)
    raw.limit(0).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    job.run()
    raw.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    job.run()
    assert not diff_rows(_rows(job.visits()), _rows(cleaning.clean_visits(raw)))


def test_master_upsert_retries_invoices_after_their_appointments_arrived(spark, small_dir, scratch):
    t = read_star(spark, small_dir)
    job = MasterUpsert(spark, f"{scratch}/store", t["patients"], t["clinicians"])
    job.merge_batch(0, None, t["billing"])
    job.merge_batch(1, t["appointments"], None)
    job.merge_batch(0, None, t["billing"])
    expected = build_master(t["appointments"], t["patients"], t["clinicians"], t["billing"])
    assert not diff_rows(_rows(job.master()), _rows(expected))


def test_compaction_merges_files_and_keeps_every_row(spark, small_dir, scratch):
    raw = read_visits_raw(spark, small_dir).where("appointment_date LIKE '2024-01%' OR appointment_date LIKE '2024-02%' OR appointment_date IS NULL")
    first, second = raw.randomSplit([0.7, 0.3], seed=7)
    job = CleanVisitsStream(spark, f"{scratch}/landing", f"{scratch}/store")
    for n, part in enumerate(first.randomSplit([1.0] * 3, seed=1)):
        job.process_batch(part.repartition(4), n)
    reader, before = job.visits(), _rows(job.visits())
    job.compact(rows_per_file=100)
    assert reader.count() == len(before)  # a reader that began before the switch
    for _ in range(2):  # once more changes nothing
        assert not diff_rows(_rows(job.visits()), before)
        assert all(r.files <= -(-r.bookings // 100) for r in job.files_per_month().collect())
        job.compact(rows_per_file=100)
    assert max(r.files for r in job.files_per_month().collect()) > 1

    # The last batch may be repeated after the merge, and later ones are taken in as usual.
    job.process_batch(first.randomSplit([1.0] * 3, seed=1)[2].repartition(2), 2)
    assert not diff_rows(_rows(job.visits()), before)
    job.process_batch(second, 3)
    job.compact()
    assert not diff_rows(_rows(job.visits()), _rows(cleaning.clean_visits(raw)))
    assert {r.files for r in job.files_per_month().collect()} == {1}


def test_small_files_are_merged_without_a_shuffle(spark, scratch):
    job = CleanVisitsStream(spark, f"{scratch}/landing", f"{scratch}/store")
    spark.range(50).repartition(5).write.parquet(f"{scratch}/month")
    merged = job._in_few_files(spark.read.parquet(f"{scratch}/month"), 1000)
    assert merged.rdd.getNumPartitions() == 1
    assert "Exchange" not in merged._jdf.queryExecution().executedPlan().toString()


def test_a_failed_merge_leaves_the_table(spark, scratch, monkeypatch):
    job = CleanVisitsStream(spark, f"{scratch}/landing", f"{scratch}/store")
    job.process_batch(raw_frame(spark), 0)
    before = _rows(job.visits())

    def fail(self, df, rows_per_file):
        return df.withColumn("_file", F.raise_error(F.lit("half-way")).cast("int"))

    with monkeypatch.context() as patch:
        patch.setattr(CleanVisitsStream, "_in_few_files", fail)
        with pytest.raises(Exception, match="half-way"):
            job.compact()
    assert not diff_rows(_rows(job.visits()), before)
    job.compact()
    assert not diff_rows(_rows(job.visits()), before)
