"""Reports from stored totals equal those over the bookings."""

from __future__ import annotations

import pytest

from carelens.plans import cube, dashboard, jobs
from tests.compare import diff_rows

SELECTIONS = {"everything": {}, "some": {"years": [2024], "cities": ["Varunapur", "Ostwick"]}, "nothing": {"departments": ["None such"]}}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def stored(request, spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("cube"))
    visits = jobs.visits(spark, f"{data_root}/{request.param}")
    visits.write.parquet(f"{folder}/visits")
    visits = spark.read.parquet(f"{folder}/visits")
    cube.booking_totals(visits).write.parquet(f"{folder}/totals")
    return visits, spark.read.parquet(f"{folder}/totals")


@pytest.mark.parametrize("selection", SELECTIONS)
def test_reports_from_totals(stored, selection):
    visits, totals = stored
    chosen = dashboard.apply_filters(visits, **SELECTIONS[selection])
    for name, (build, _) in cube.CUBE_REPORTS.items():
        expected, found = build(chosen), cube.report_from_totals(name, totals, **SELECTIONS[selection])
        assert found.dtypes == expected.dtypes, name
        problems = diff_rows([tuple(r) for r in found.collect()], [tuple(r) for r in expected.collect()])
        assert not problems, (name, problems)


def test_each_category_holds_every_booking(stored):
    visits, totals = stored
    assert {r["sum(bookings)"] for r in totals.groupBy("category").sum("bookings").collect()} == {visits.count()}
