"""The no-show model on bookings made up for the tests, where what no-shows depend on is known."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from carelens import schemas
from carelens.plans import jobs, risk

START = dt.date(2024, 10, 1)


def bookings(spark, chance, n=6000, seed=1):
    """Bookings over 2024; ``chance`` gives a booking's probability to be missed from its patient, wait and weekday."""
    pick, rows = random.Random(seed), []
    for _ in range(n):
        day = dt.date(2024, 1, 1) + dt.timedelta(pick.randrange(366))
        patient, wait = pick.randrange(300), pick.choice([None, *range(30)])
        missed = pick.random() < chance(patient, wait or 0, day.weekday())
        row = dict.fromkeys(schemas.VISITS.fieldNames())
        row |= {
            "patient_id": f"P{patient}" if patient else None, "appointment_date": day, "therapist_id": f"T{pick.randrange(9)}", "attended": not missed,
            "wait_time_days": wait, "appointment_type": pick.choice([None, "Follow-up", "Group Session"]), "session_fee": pick.choice([None, 500.0, 900.0]),
            "satisfaction_score": None if missed else 4.0, "payment_status": "Waived" if missed else "Paid", "revenue": 0.0 if missed else 500.0,
            "session_duration_mins": 30, "city": pick.choice(["A", "B", None]),
        }
        rows.append(tuple(row.values()))
    return spark.createDataFrame(rows, schemas.VISITS).repartition(4)


def losses(spark, table):
    """Mean log loss of the scores, and of always answering the earlier share."""
    known = table.where(F.col("appointment_date") < START)
    share = known.where(~F.col("attended")).count() / known.count()
    keys = ["patient_id", "appointment_date", "therapist_id", "appointment_type"]
    scores = risk.score_no_shows(table).collect()
    later = table.where(F.col("appointment_date") >= START).collect()
    assert len(scores) == len(later) and all(0 < r.no_show_probability < 1 for r in scores)
    # Bookings that agree in what is returned may differ in their scores: their mean stands for each.
    by_key, counts = {}, {}
    for r in scores:
        key = tuple(r[k] for k in keys)
        by_key[key], counts[key] = by_key.get(key, 0) + r.no_show_probability, counts.get(key, 0) + 1

    def loss(p, attended):
        return -math.log(1 - p if attended else p)

    ours = [loss(by_key[k] / counts[k], r.attended) for r in later for k in [tuple(r[k] for k in keys)]]
    return sum(ours) / len(ours), sum(loss(share, r.attended) for r in later) / len(later)


@pytest.mark.parametrize("chance", [
    lambda patient, wait, weekday: 0.6 if wait > 14 else 0.1,
    lambda patient, wait, weekday: 0.7 if weekday == 2 else 0.15,
    lambda patient, wait, weekday: 0.8 if patient % 5 == 0 else 0.1,
], ids=["wait", "weekday", "patient"])
def test_learns_what_no_shows_depend_on(spark, chance):
    ours, constant = losses(spark, bookings(spark, chance))
    assert ours < 0.93 * constant


def test_learns_nothing_from_chance(spark):
    for n in (300, 6000):
        ours, constant = losses(spark, bookings(spark, lambda *_: 0.2, n))
        assert ours < 1.05 * constant


def test_later_outcomes_are_not_used(spark):
    table = bookings(spark, lambda patient, wait, weekday: 0.6 if wait > 14 else 0.1, 2000)
    later = F.col("appointment_date") >= START
    other = table.withColumns({
        "attended": F.when(later, ~F.col("attended")).otherwise(F.col("attended")), "revenue": F.when(later, 7.0).otherwise(F.col("revenue")),
        "satisfaction_score": F.lit(1.0), "payment_status": F.lit("Pending"),
    })
    first, second = (sorted(map(tuple, risk.score_no_shows(t).collect()), key=repr) for t in (table, other))
    assert [r[:4] for r in first] == [r[:4] for r in second]
    assert [r[4] for r in first] == pytest.approx([r[4] for r in second])


def test_without_both_outcomes(spark):
    table = bookings(spark, lambda *_: 0.0, 200)
    chances = {r.no_show_probability for r in risk.score_no_shows(table).collect()}
    assert len(chances) == 1 and 0 < chances.pop() < 0.02
    assert risk.score_no_shows(table.limit(0)).count() == 0
    only_later = table.where(F.col("appointment_date") >= START)
    assert {r.no_show_probability for r in risk.score_no_shows(only_later).collect()} == {0.5}


def test_every_recent_booking_is_scored(spark, small_dir):
    expected = jobs.visits(spark, small_dir).where(F.col("appointment_date") >= START)
    scores = risk.no_show_risk(spark, small_dir)
    assert scores.count() == expected.count() and scores.where("no_show_probability IS NULL").count() == 0


def test_record_and_bookings_share_one_shuffle_of_the_log(spark, small_dir):
    dated = jobs.visits(spark, small_dir).where(F.col("appointment_date").isNotNull())
    joined = risk.with_record(dated, F.lit(START))
    rows = joined.collect()
    plan = joined._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in plan and plan.count("FileScan") == 1
    assert len(rows) == dated.count() and all(r.earlier == r.missed == 0 for r in rows if r.patient_id is None)
