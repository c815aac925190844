"""Forecast of bookings on series made up for the test."""

from __future__ import annotations

import datetime
from collections import defaultdict

import numpy as np

from carelens.plans.forecast import booking_forecast

START = datetime.date(2024, 10, 1)


def bookings(day: int, department: str, chance) -> int:
    """Bookings on a day counted from the start of the forecast."""
    weekday = (START + datetime.timedelta(day)).weekday()
    return {
        "weekdays": 0 if weekday > 4 else 20 + chance.poisson(3),
        "growing": chance.poisson(30 + 0.06 * (day + 400)),
        "shrinking": max(0, 40 - (day + 400) // 10),
        "chance": chance.poisson(12),
        "jump": chance.poisson(5 if day < -120 else 25),
        "closed": 3 if day < -380 else 0,
        "opened": chance.poisson(8) if day >= -30 else 0,
    }[department]


def test_forecast_beats_a_constant_where_there_is_a_pattern(spark):
    chance, rows, actual = np.random.default_rng(5), [], defaultdict(dict)
    for department in ("weekdays", "growing", "shrinking", "chance", "jump", "closed", "opened"):
        for day in range(-400, 91):
            date, n = START + datetime.timedelta(day), bookings(day, department, chance)
            actual[department][day] = n
            rows += [(department, date)] * n
    rows += [(None, START - datetime.timedelta(3)), ("chance", None), ("later", START)]
    found = defaultdict(dict)
    for r in booking_forecast(spark.createDataFrame(rows, "department string, appointment_date date")).collect():
        found[r.department][(r.day - START).days] = r.expected_bookings
    assert found.keys() == actual.keys() and all(sorted(days) == list(range(91)) for days in found.values())
    assert min(min(days.values()) for days in found.values()) >= 0
    for department, days in found.items():
        level = np.mean([actual[department][d] for d in range(-91, 0)])
        constant = np.mean([abs(actual[department][d] - level) for d in range(91)])
        error = np.mean([abs(actual[department][d] - n) for d, n in days.items()])
        share = {"weekdays": 0.3, "growing": 0.95, "shrinking": 0.3}.get(department, 1.05)
        assert error <= share * constant, department


def test_no_bookings_no_forecast(spark):
    assert booking_forecast(spark.createDataFrame([], "department string, appointment_date date")).count() == 0
