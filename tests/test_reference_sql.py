"""Every job with a reference SQL statement returns the same rows as that
statement run in DuckDB over the same Parquet files."""

from __future__ import annotations

import pytest

from carelens.plans import jobs, sql
from tests.compare import diff_rows, duck_connection

# Statements that describe a building block rather than a job result.
_BUILDING_BLOCKS = {"clean_visits", "bi_export", "build_master"}


def _job(name):
    return getattr(jobs, name)


@pytest.mark.parametrize("name", sql.names())
def test_job_matches_reference_sql(spark, small_dir, name):
    df = _job(name)(spark, small_dir)
    con = duck_connection(small_dir)
    result = con.execute(sql.statement(name))
    duck_cols = [d[0] for d in result.description]
    duck_rows = result.fetchall()
    assert df.columns == duck_cols
    problems = diff_rows([tuple(r) for r in df.collect()], duck_rows)
    assert not problems, "\n".join(problems)
