"""Incremental jobs over the files of a clinic table, each taking ``(spark, data_dir)``.

Each processes all files that are there, under a new store in the shared work
folder. To keep a store current as files arrive, use the classes directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.session import work_dir
from carelens.sources import read_table
from carelens.streaming.billing_stream import BillingByMonthStream
from carelens.streaming.clean_stream import ROWS_PER_FILE, CleanVisitsStream
from carelens.streaming.master_upsert import MasterUpsert


def _files(data_dir: str, table: str) -> str:
    """Pattern for a table's files: a stream takes a plain path for a folder, but a table may be one file."""
    return f"{data_dir.rstrip('/')}/{{{table}.parquet}}"


def stream_clean_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned booking table, kept from the files of the raw log."""
    job = CleanVisitsStream(spark, _files(data_dir, "visits_raw"), work_dir(spark, "stream_clean_visits"))
    job.run()
    return job.visits()


def compact_visits_store(spark: SparkSession, data_dir: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Keep the cleaned table from the files of the raw log, then merge its small files; files per month."""
    job = CleanVisitsStream(spark, _files(data_dir, "visits_raw"), work_dir(spark, "compact_visits_store"))
    job.run()
    job.compact(rows_per_file)
    return job.files_per_month()


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings and collected revenue per month, kept from the files of the raw log."""
    store = work_dir(spark, "stream_monthly_revenue")
    job = CleanVisitsStream(spark, _files(data_dir, "visits_raw"), store, with_monthly=True)
    job.run()
    return job.monthly_revenue()


def stream_billing_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoiced amount and invoices per month, kept from the files of the invoice table."""
    job = BillingByMonthStream(spark, _files(data_dir, "billing"), work_dir(spark, "stream_billing_by_month"))
    job.run()
    return job.result()


def master_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master table, merged from the files of appointments and invoices."""
    patients, clinicians = read_table(spark, data_dir, "patients"), read_table(spark, data_dir, "clinicians")
    job = MasterUpsert(spark, work_dir(spark, "master_incremental_upsert"), patients, clinicians)
    job.run_streams(_files(data_dir, "appointments"), _files(data_dir, "billing"))
    return job.master()
