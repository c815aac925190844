"""CSV logs: what a text may hold, and the report run over them. Rows are made up for the tests."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from carelens import schemas
from carelens.plans import jobs, pipeline
from carelens.sources import TableStore, read_csv_table, read_visits_raw, sinks, write_csv
from tests.compare import diff_rows

TEXTS = ["a,b", 'say "hi"', '"', "two\nlines", "two\r\nlines", "\n", " padded\t", "back\\slash", '\\"', "'", "é日本😀", "#x", "NULL", "null", "a;b|c", ',"\n,"']
SCHEMA = StructType([StructField("id", IntegerType()), StructField("text", StringType()), StructField("more", StringType())])


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_texts_survive_a_round_trip(spark, scratch):
    rows = [(n, text, TEXTS[-1 - n]) for n, text in enumerate(TEXTS)] + [(None, None, "x"), (99, "", None)]
    write_csv(spark.createDataFrame(rows, SCHEMA).repartition(3), f"{scratch}/t")
    expected = [(i, text or None, more) for i, text, more in rows]
    assert sorted(_rows(read_csv_table(spark, f"{scratch}/t", SCHEMA)), key=repr) == sorted(expected, key=repr)


def test_columns_in_any_order_and_other_spellings(spark, tmp_path):
    (tmp_path / "a.csv").write_text('text,extra,more,id\n"one\ntwo",1,,7.0\n"",2,"say ""x""",x\n')
    found = _rows(read_csv_table(spark, str(tmp_path), SCHEMA))
    assert found == [(7, "one\ntwo", None), (None, None, 'say "x"')]
    (tmp_path / "a.csv").write_text("text,id\nx,1\n")
    with pytest.raises(ValueError, match="more"):
        read_csv_table(spark, str(tmp_path), SCHEMA)


def test_report_run_over_csv_logs(spark, small_dir, scratch):
    raw = read_visits_raw(spark, small_dir).withColumn("city", F.concat("city", F.lit(', "old"\ntown ')))
    write_csv(raw.repartition(5), f"{scratch}/log")
    raw.write.parquet(f"{scratch}/data/visits_raw.parquet")
    first = _rows(pipeline.csv_report_run(spark, f"{scratch}/log", f"{scratch}/out"))
    again = _rows(pipeline.csv_report_run(spark, f"{scratch}/log", f"{scratch}/out"))
    assert not diff_rows(first, again)
    totals = {name: (rows, revenue) for name, rows, revenue in first}
    assert set(totals) == {"clean_visits", "bi_export", "cleaning_audit", *pipeline.CSV_REPORTS}
    store = TableStore(spark, f"{scratch}/out")
    assert not diff_rows(_rows(store.read("clean_visits").select(schemas.VISITS.fieldNames())), _rows(jobs.visits(spark, f"{scratch}/data")))
    for name in ["cleaning_audit", *pipeline.CSV_REPORTS]:
        expected = getattr(jobs, name)(spark, f"{scratch}/data")
        assert not diff_rows(_rows(store.read(name)), _rows(expected)), name
        assert totals[name][0] == expected.count()
    revenue = [totals[name][1] for name in ("clean_visits", "bi_export", "executive_summary", "business_insights")]
    assert revenue == pytest.approx([revenue[0]] * 4)
    assert totals["cleaning_audit"][1] is None and totals["therapist_lookup"][1] is None


def test_written_files_are_compressed_and_of_limited_length(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "ROWS_PER_CSV_FILE", 10)
    sinks.write_csv(spark.range(25).coalesce(1), f"{scratch}/t")
    assert len(glob.glob(f"{scratch}/t/*.csv.gz")) == 3
    assert spark.read.option("header", True).csv(f"{scratch}/t").count() == 25
