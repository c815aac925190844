"""Column expressions at their edges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelens.functions import band_dashboard, band_report, inr_text, parse_mixed_date, strip_text


def _one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"x {ddl}")


def test_rupee_grouping(spark):
    df = _one_col(spark, [999.0, 100000.0, -12345.0, None, 1234567.9, 0.0, -0.5], "double")
    got = [r[0] for r in df.select(inr_text("x")).collect()]
    assert got == ["₹999", "₹1,00,000", "₹-12,345", "₹0", "₹12,34,567", "₹0", "₹0"]


def test_report_band_edges(spark):
    df = _one_col(spark, [None, 2.99, 3.0, 4.0, 4.01, 5.0], "double")
    got = [r[0] for r in df.select(band_report("x")).collect()]
    assert got == ["N/A", "Needs Improvement", "Medium", "Medium", "High", "High"]


def test_dashboard_band_edges(spark):
    df = _one_col(spark, [None, 0.0, 3.0, 3.5, 3.51, 4.2, 4.21, 5.0, 5.1], "double")
    got = [r[0] for r in df.select(band_dashboard("x")).collect()]
    assert got == [None, None, "Needs Improvement", "Needs Improvement", "Medium", "Medium", "High", "High", None]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-03-04", dt.date(2024, 3, 4)),
        ("3/4/2024", dt.date(2024, 4, 3)),
        ("03/04/2024", dt.date(2024, 4, 3)),
        ("2024-1-5", dt.date(2024, 1, 5)),
        ("2024-02-30", None),
        ("31.12.2023", None),
        ("13/13/2024", None),
        ("", None),
        ("TBC", None),
        ("unknown", None),
        ("2024-01-05 ", None),
        ("2024", None),
        (None, None),
    ],
)
def test_parse_mixed_date(spark, text, expected):
    df = _one_col(spark, [text], "string")
    assert df.select(parse_mixed_date("x")).first()[0] == expected


def test_strip_text_keeps_inner_spaces(spark):
    # Padded values made up for the test: tabs, no-break and ideographic spaces.
    df = _one_col(spark, ["\tPort Salvane\t", " Kestrel Bay　", "  a  b ", None, ""], "string")
    got = [r[0] for r in df.select(strip_text("x")).collect()]
    assert got == ["Port Salvane", "Kestrel Bay", "a  b", None, ""]
    assert got[:3] == [s.strip() for s in ["\tPort Salvane\t", " Kestrel Bay　", "  a  b "]]


def test_no_python_in_expressions(spark):
    df = _one_col(spark, ["2024-03-04"], "string").select(parse_mixed_date("x"), strip_text(F.col("x")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_display_formats(spark):
    from carelens.functions import money_text, pct_text

    df = _one_col(spark, [1234.0, None, 85.04], "double")
    rows = df.select(money_text("x"), money_text("x", "$"), pct_text("x")).collect()
    assert tuple(rows[0]) == ("INR 1,234.00", "$1,234.00", "1,234.0%")
    assert tuple(rows[1]) == (None, None, None)
    assert rows[2][2] == "85.0%"


def test_mode_switches(spark):
    from carelens.functions import is_crisis, performance_band

    df = spark.createDataFrame([("Crisis Intervention", 4.1), ("emergency follow-up", 3.6), (None, None)], "t string, s double")
    got = [tuple(r) for r in df.select(is_crisis("t", "exact"), is_crisis("t", "keyword"),
                                       performance_band("s", "report"), performance_band("s", "dashboard")).collect()]
    assert got == [(True, True, "High", "Medium"), (False, True, "Medium", "Medium"), (False, False, "N/A", None)]
    with pytest.raises(ValueError):
        is_crisis("t", "other")


def test_dashboard_calendar(spark):
    from carelens.plans.dashboard import add_dashboard_calendar

    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (None,)], "appointment_date date")
    rows = add_dashboard_calendar(df).collect()
    assert (rows[0].month_short, rows[0].weekday_name, rows[0].iso_week) == ("Dec", "Monday", 1)
    assert rows[1].weekday_name is None
